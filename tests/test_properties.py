"""Properties: locale amounts round-trip, results ignore partitioning, loads account for every row."""

from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimsight.functions import locale_amount
from claimsight.plans.expenses import consolidate_expenses
from claimsight.plans.warehouse import bulk_load, check_dimension, check_facts, create_warehouse
from claimsight.session import fresh_dir
from claimsight.sinks.delimited import write_delimited
from claimsight.sources.tables import read_table


def brazilian(value: Decimal) -> str:
    """Write a two-place amount as 1.234.567,89."""
    sign = "-" if value < 0 else ""
    whole, cents = f"{abs(value):.2f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return f"{sign}{'.'.join(groups)},{cents}"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, places=2, allow_nan=False), min_size=1,
                max_size=30))
def test_locale_amount_inverts_formatting(spark, values):
    df = spark.createDataFrame([(brazilian(v),) for v in values], "v string")
    got = [r[0] for r in df.select(locale_amount(F.col("v"))).collect()]
    assert got == values


def test_consolidation_ignores_partitioning(spark, small_dir):
    ledger = read_table(spark, small_dir, "ledger_lines")
    insurers = read_table(spark, small_dir, "insurers")
    one = Counter(tuple(r) for r in consolidate_expenses(ledger.coalesce(1), insurers).collect())
    many = Counter(tuple(r) for r in consolidate_expenses(ledger.repartition(7), insurers.repartition(3)).collect())
    assert one == many


def test_loads_account_for_every_row(spark, odd_dir):
    insurers = read_table(spark, odd_dir, "insurers")
    dim = check_dimension(insurers)
    assert dim.count() == insurers.count()
    assert dim.filter("accepted").select("cnpj").distinct().count() == dim.filter("accepted").count()
    consolidated = consolidate_expenses(read_table(spark, odd_dir, "ledger_lines"), insurers)
    facts = check_facts(consolidated, dim.filter("accepted").select("cnpj"))
    assert facts.count() == consolidated.count()
    ids = sorted(r.id for r in facts.filter("accepted").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_bulk_load_maps_by_name_and_rejects(spark):
    db = create_warehouse(spark, fresh_dir(spark, "t_bulk"))
    # Invented registry rows; the second has a three-letter state.
    rows = [("SP", "100001", "11222333000181", "ALFA", "Medicina"), ("SPX", "100002", "00123456000149", "B", "Coop")]
    path = fresh_dir(spark, "t_bulk_file")
    write_delimited(spark.createDataFrame(rows, "UF string, REG string, CNPJ string, NOME string, MOD string"), path)
    mapping = {"registro_ans": "REG", "cnpj": "CNPJ", "razao_social": "NOME", "modalidade": "MOD", "uf": "UF"}
    checked = bulk_load(spark, path, f"{db}.operadoras_cadastrais", mapping)
    assert sorted((r.cnpj, r.reason) for r in checked.collect()) == [
        ("00123456000149", "too_long"), ("11222333000181", None)]
    stored = spark.table(f"{db}.operadoras_cadastrais").collect()
    assert [(r.registro_ans, r.uf) for r in stored] == [("100001", "SP")]


def test_dimension_merge_is_idempotent_and_order_free(spark, small_dir):
    from claimsight.operators.dimension import merge_dimension, read_dimension
    from claimsight.plans.registry import DIMENSION_COLUMNS, latest_states

    releases = read_table(spark, small_dir, "registry_releases")
    dates = sorted(r[0] for r in releases.select("release_date").distinct().collect())
    late, early = dates[len(dates) // 2:], dates[:len(dates) // 2]
    order = ["last_release", "UF", "Razao_Social", "CNPJ"]
    path = fresh_dir(spark, "t_dim_merge") + "/dimension"
    stored = []
    for part in (late, early, late):
        batch = latest_states(releases.filter(F.col("release_date").isin(part)))
        merge_dimension(spark, path, batch, "REGISTRO_OPERADORA", order=order)
        stored.append(spark.read.parquet(path).count())
    got = Counter(tuple(r) for r in read_dimension(spark, path, "REGISTRO_OPERADORA", order).select(*DIMENSION_COLUMNS).collect())
    assert got == Counter(tuple(r) for r in latest_states(releases).select(*DIMENSION_COLUMNS).collect())
    assert stored[2] == stored[1], "a replayed merge writes no unchanged rows"
