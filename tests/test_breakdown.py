"""Claim expense taken apart, on rows worked out by hand, and its sums against the totals they come from."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsight.functions.names import name_key
from claimsight.operators.ledger import claim_lines
from claimsight.plans.claims import quarterly_claims_by_insurer
from claimsight.plans.claims_breakdown import (
    claims_by_residence_state,
    claims_change_drivers,
    claims_change_drivers_job,
    claims_without_double_counting,
)

CLAIMS = "registration long, ANO int, TRIMESTRE int, amount decimal(18,2)"
COVERED = "ANO int, TRIMESTRE int, REG_ANS string, UF string, CONTRATACAO string, BENEFICIARIOS int"


@pytest.fixture(scope="module")
def claims(spark):
    """Made-up claims: 1 stays, 2 leaves after 2023, 3 enters in 2024, 4 stays without known persons."""
    return spark.createDataFrame([(r, y, 1, Decimal(a)) for r, y, a in [
        (1, 2023, 100), (1, 2024, 180), (2, 2023, 40), (3, 2024, 7), (4, 2023, 5), (4, 2024, 6)]], CLAIMS)


@pytest.fixture(scope="module")
def covered(spark):
    return spark.createDataFrame([
        (2023, 1, "1", "SP", "a", 6), (2023, 1, "1", "SP", "b", 2), (2023, 1, "1", "RJ", "a", 2), (2024, 1, "1", "RJ", "a", 12),
        (2024, 1, "1", "SP", "a", 0), (2024, 2, "1", "SP", "a", 900), (2023, 1, "4", "SP", "a", None)], COVERED)


def test_totals_follow_the_persons_of_their_quarter(claims, covered):
    found = {(r.UF, r.ANO): tuple(r)[3:] for r in claims_by_residence_state(claims, covered).collect()}
    assert found == {("SP", 2023): (80.0, 1, 8, 10.0), ("RJ", 2023): (20.0, 1, 2, 10.0), (None, 2023): (45.0, 2, None, None),
                     ("RJ", 2024): (180.0, 1, 12, 15.0), (None, 2024): (13.0, 2, None, None)}


def test_change_is_split_into_its_drivers(spark, claims, covered):
    insurers = spark.createDataFrame([(str(n), "group") for n in (1, 2, 3, 4)], "REGISTRO_OPERADORA string, Modalidade string")
    row, = claims_change_drivers(claims, insurers, covered).collect()
    assert [row.Modalidade, row.ANO, *map(float, row[2:])] == ["group", 2024, 145, 193, 48, 7, -40, 20, 60, 1]


def test_drivers_add_up_to_the_change(spark, small_dir):
    rows = claims_change_drivers_job(spark, small_dir).collect()
    assert rows
    for r in rows:
        parts = [r.entered, r.departed, r.volume, r.cost, r.unexplained]
        assert sum(map(float, parts)) == pytest.approx(float(r.change), abs=0.01, rel=1e-9)


def test_accounts_below_a_filed_parent_count_once(spark, small_dir):
    ledger = spark.read.parquet(f"{small_dir}/ledger_lines.parquet")
    made = ledger.limit(1).select(*[c for c in ledger.columns if c not in ("CD_CONTA_CONTABIL", "VL_SALDO_INICIAL", "VL_SALDO_FINAL", "line_no")],
                                  F.inline(F.array(*[F.struct(
                                      F.lit(n).cast("long").alias("line_no"), F.lit(code).alias("CD_CONTA_CONTABIL"),
                                      F.lit(opening).alias("VL_SALDO_INICIAL"), F.lit(closing).alias("VL_SALDO_FINAL"))
                                      for n, (code, opening, closing) in enumerate([
                                          ("4111", "10,00", "100,00"), ("41112", "5,00", "60,00"), ("411123", "1,00", "20,00"),
                                          ("4112", "-3,00", "7,00"), ("4113", "unreadable", "1,00")])])))
    made = made.withColumn("DATA", F.lit("2025-01-01")).withColumn("REG_ANS", F.lit("1"))
    row, = claims_without_double_counting(made).collect()
    assert [float(x) for x in row[3:]] == [188, 80, 7, 101]
    totals = quarterly_claims_by_insurer(claim_lines(ledger)).select("registration", "ANO", "TRIMESTRE", "total")
    assert claims_without_double_counting(ledger).select(*totals.columns).exceptAll(totals).count() == 0


def test_name_key_ignores_case_accents_and_punctuation(spark):
    row = spark.range(1).select(name_key(F.lit("Açaí & Irmãos, n. 3")).alias("k")).first()
    assert row.k == "ACAIIRMAOSN3"
