"""Stored corrections, as-of joins and the development triangle, on rows worked out by hand."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsight.operators.as_of import join_as_of
from claimsight.operators.batches import BatchTable
from claimsight.plans.claims_over_time import unreported_claims_estimate
from claimsight.plans.expenses import expense_report_job
from claimsight.plans.ledger_table import append_versions, ledger_table, quarters_stored
from claimsight.plans.reconciliation import expense_report_reconciliation_job
from claimsight.plans.restatements import CHANGES, fact_history, sync_facts
from claimsight.session import fresh_dir

FACTS = "cnpj string, ano int, trimestre int, valor_despesa decimal(18,2)"


def standing(table):
    return {(r.id, r.cnpj, r.valor_despesa) for r in fact_history(table).filter("removed is null").collect()}


def test_corrections_keep_ids_and_repeating_one_writes_nothing(spark):
    table = BatchTable(spark, fresh_dir(spark, "t_facts"), CHANGES)
    one, two, three = Decimal("1.00"), Decimal("2.00"), Decimal("3.00")
    first = spark.createDataFrame([("b", 2025, 1, one), (None, None, None, two), ("a", 2025, 1, one), ("a", 2025, 1, one)], FACTS)
    sync_facts(table, first)
    assert standing(table) == {(1, None, two), (2, "a", one), (3, "b", one)}
    second = spark.createDataFrame([(None, None, None, two), ("a", 2025, 1, three), ("a", 2024, 1, three)], FACTS)
    sync_facts(table, second)
    assert standing(table) == {(1, None, two), (4, "a", three), (5, "a", three)}
    before = table.batches()
    sync_facts(table, second)
    assert table.batches() == before
    sync_facts(table, first)
    assert {i for i, _, _ in standing(table)} == {1, 6, 7}, "ids of removed facts are never given again"
    assert fact_history(table).count() == 7


def test_a_stopped_append_adds_nothing_and_a_merge_keeps_all_rows(spark):
    table = BatchTable(spark, fresh_dir(spark, "t_batches"), "id long")
    assert table.read().count() == 0
    for i in range(3):
        table.append(spark.range(i, i + 1))
    # A batch without its log entry, as a stop between the two writes leaves it.
    spark.range(50, 60).write.parquet(f"{table.path}/data/batch=stopped")
    early = table.read()
    table.merge()
    assert len(table.batches()) == 1
    for rows in (early, table.read()):
        assert sorted(r.id for r in rows.collect()) == [0, 1, 2]
    table.merge()
    table.remove_replaced()
    assert len(table.batches()) == 1 and sorted(r.id for r in table.read().collect()) == [0, 1, 2]


def test_a_merge_limits_rows_per_file_and_a_stopped_run_is_carried_on(spark, odd_dir):
    ledger = spark.read.parquet(f"{odd_dir}/ledger_lines.parquet")
    names = sorted(r[0] for r in ledger.select("archive").distinct().collect())[:3]
    table = ledger_table(spark, fresh_dir(spark, "t_ledger"))
    append_versions(table, ledger.filter(F.col("archive").isin(names[:2])))
    assert append_versions(table, ledger.filter(F.col("archive").isin(names))) == ledger.filter(
        F.col("archive") == names[2]).select("archive_modified").distinct().count()
    before = {(r.ANO, r.TRIMESTRE): (r.appends, r.lines, r.closing) for r in quarters_stored(table).collect()}
    table.merge(rows_per_file=1000)
    merged = quarters_stored(table).collect()
    assert {(r.ANO, r.TRIMESTRE): (r.appends, r.lines, r.closing) for r in merged} == before
    assert all(r.files <= -(-r.lines // 1000) for r in merged)


def test_each_append_reads_only_its_own_version(spark, odd_dir, monkeypatch):
    ledger = spark.read.parquet(f"{odd_dir}/ledger_lines.parquet")
    names = sorted(r[0] for r in ledger.select("archive").distinct().collect())[:2]
    table = ledger_table(spark, fresh_dir(spark, "t_apart"))
    files, append = [], table.append
    monkeypatch.setattr(table, "append", lambda rows: (files.append(set(rows.inputFiles())), append(rows)))
    count = append_versions(table, ledger.filter(F.col("archive").isin(names)))
    assert count == len(table.batches()) == len(files) > 1
    assert all(files) and len(set().union(*files)) == sum(map(len, files))


def test_versions_are_carried_forward(spark):
    day = datetime.date
    versions = spark.createDataFrame(
        [(1, day(2020, 1, 1), "b", "old"), (1, day(2021, 1, 1), "b", "late"), (1, day(2021, 1, 1), "a", "new"),
         (2, day(2022, 1, 1), "a", None)], "k int, since date, tie string, name string")
    rows = spark.createDataFrame([(k, day(y, 1, 1)) for k in (1, 2, 3, None) for y in (2019, 2020, 2021, 2023)] * 2, "k int, at date")
    found = join_as_of(rows, versions, "k", "at", "since", ["tie"]).collect()
    assert len(found) == 32
    assert {(r.k, r.at.year, r.name) for r in found if r.name} == {(1, 2020, "old"), (1, 2021, "new"), (1, 2023, "new")}
    assert {(r.k, r.at.year) for r in found if r.since and not r.name} == {(2, 2023)}


def test_triangle_worked_by_hand(spark):
    lines = [("1T2024.zip", 1, 100), ("2T2024.zip", 1, 50), ("2T2024.zip", 2, 200), ("3T2024.zip", 1, 30),
             ("3T2024.zip", 2, 40), ("3T2024.zip", 3, 300), ("1T2024.zip", 2, 999), ("other.zip", 1, 999)]
    claims = spark.createDataFrame([(a, 2024, q, Decimal(v)) for a, q, v in lines],
                                   "archive string, ANO int, TRIMESTRE int, amount decimal(18,2)")
    found = {r.TRIMESTRE: r for r in unreported_claims_estimate(claims).collect()}
    assert {q: (r.age, r.reported) for q, r in found.items()} == {1: (2, 180), 2: (1, 240), 3: (0, 300)}
    grown = [(150 + 240) / (100 + 200), 180 / 150]
    assert found[1].unreported == 0
    assert found[2].ultimate == pytest.approx(240 * grown[1])
    assert found[3].ultimate == pytest.approx(300 * grown[0] * grown[1])


def test_reported_amounts_add_up_to_the_report(spark, odd_dir):
    parts = expense_report_reconciliation_job(spark, odd_dir)
    extracts = spark.read.parquet(f"{odd_dir}/expense_extracts.parquet")
    assert parts.agg(F.sum("lines")).first()[0] == extracts.select("extract", "row_no").distinct().count()
    assert parts.agg(F.sum("report_amount")).first()[0] == expense_report_job(spark, odd_dir).agg(
        F.sum("Total_Despesas")).first()[0]
