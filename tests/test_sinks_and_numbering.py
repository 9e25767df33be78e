"""File round trips with awkward text, and gapless numbering across partitions."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsight.operators.numbering import number_rows
from claimsight.plans.delivery import fixed_decimals_round_trip, numbered_round_trip, zipped_round_trip
from claimsight.session import fresh_dir
from claimsight.sinks.zipped import _fs, read_zipped_csv, write_zipped_csv

# Invented consolidated rows with text that breaks naive CSV handling.
ROWS = [
    ("00123456000149", "ÉPSILON SAÚDE", 2025, "1T", Decimal("1.00")),
    ("00123456000149", 'A "QUOTED"; NAME', 2025, "2T", Decimal("1234567.89")),
    ("11222333000181", "line\nbreak", None, None, Decimal("0.01")),
    (None, None, 2024, "4T", Decimal("70.00")),
    ("11222333000181", "", 2024, "3T", Decimal("5.50")),
    ("11222333000181", "  padded  ", 2024, "3T", Decimal("5.50")),
]
SCHEMA = "CNPJ string, RazaoSocial string, ANO int, TRIMESTRE string, ValorDespesas decimal(18,2)"


@pytest.fixture(scope="module")
def consolidated(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_numbered_round_trip(spark, consolidated):
    back = numbered_round_trip(spark, consolidated, fresh_dir(spark, "t_numbered")).collect()
    assert sorted(r.row_number for r in back) == list(range(len(ROWS)))
    assert Counter(tuple(r)[1:] for r in back) == Counter(ROWS)


def test_zipped_round_trip(spark, consolidated):
    path = fresh_dir(spark, "t_zipped")
    back = zipped_round_trip(spark, consolidated, path).collect()
    assert Counter(tuple(r) for r in back) == Counter(ROWS)
    import os
    assert not [f for f in os.listdir(path) if f.endswith(".zip") and not f.startswith("part-")]


def test_fixed_decimals_round_trip(spark):
    report = spark.createDataFrame(
        [("SP", "A", Decimal("10.00"), 2.125, 0.0, 2), ("RJ", "B; C", Decimal("99.99"), 18664.975, 1414.5671, 1)],
        "UF string, RazaoSocial string, Total_Despesas decimal(28,2), Media_Despesas double, "
        "Desvio_Padrao double, rank int")
    path = fresh_dir(spark, "t_fixed")
    back = fixed_decimals_round_trip(spark, report, path).collect()
    assert [tuple(r) for r in back] == [
        ("RJ", "B; C", Decimal("99.99"), Decimal("18664.98"), Decimal("1414.57")),
        ("SP", "A", Decimal("10.00"), Decimal("2.12"), Decimal("0.00")),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_number_rows_is_gapless_and_ordered(spark, partitions):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2003).alias("k")).repartition(partitions)
    rows = number_rows(df, ["k"], name="n", start=1).collect()
    assert sorted(r.n for r in rows) == list(range(1, 2001))
    assert all(a.k < b.k for a, b in zip(sorted(rows, key=lambda r: r.n), sorted(rows, key=lambda r: r.n)[1:]))


def test_failed_zipped_write_publishes_nothing(spark):
    import os

    path = fresh_dir(spark, "t_zip_fail")
    rows = spark.range(0, 1000, numPartitions=4).select(
        F.col("id"), F.when(F.col("id") == 999, F.raise_error(F.lit("task fails on purpose"))).alias("boom"))
    with pytest.raises(Exception):
        write_zipped_csv(rows, path)
    assert [f for f in os.listdir(path) if f.endswith(".zip") or f.startswith("_staging")] == []


def test_zipped_files_hold_long_fields_and_many_batches(spark):
    path = fresh_dir(spark, "t_zip_long")
    rows = spark.range(0, 25000, numPartitions=1).select(
        F.col("id").cast("int").alias("ANO"), F.when(F.col("id") == 7, F.repeat(F.lit('é;"'), 100000)).alias("CNPJ"))
    write_zipped_csv(rows, path)
    back = read_zipped_csv(spark, path, "ANO int, CNPJ string")
    assert back.exceptAll(rows).count() == 0 and back.count() == 25000


def test_hadoop_names_of_s3_are_understood():
    system, path = _fs("s3a://bucket/folder?region=us-east-1")
    assert (system.type_name, path) == ("s3", "bucket/folder")
