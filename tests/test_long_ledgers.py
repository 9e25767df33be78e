"""Ledgers too long for few tasks: versions are broadcast, and lines are dealt out to tasks by the ledger's size."""

import re

import pytest

from claimsight.operators import ledger
from claimsight.plans.claims import balance_movement
from claimsight.plans.claims_over_time import filing_compliance
from claimsight.plans.quality import account_code_catalog, ledger_parse_quarantine, parent_child_double_count, restated_lines
from claimsight.session import fresh_dir

SCHEMA = ("archive string, archive_modified timestamp, member string, line_no long, DATA string, REG_ANS string, "
          "CD_CONTA_CONTABIL string, DESCRICAO string, VL_SALDO_INICIAL string, VL_SALDO_FINAL string")


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up lines of one archive in two versions: one amount corrected, one line without a date, one withdrawn, one copied."""
    rows = [("1T2024.zip", version, "a.csv", n, date, "7", code, "x", "1,00", amount) for version, n, date, code, amount in [
        ("2024-04-01", 1, "2024-03-31", "411", "10,00"), ("2024-04-01", 2, None, "4111", "5,00"),
        ("2024-04-01", 3, "2024-03-31", "4112", "2,00"), ("2024-05-01", 1, "2024-03-31", "411", "12,00"),
        ("2024-05-01", 1, "2024-03-31", "411", "12,00"), ("2024-05-01", 2, None, "4111", "6,00"),
        ("2024-05-01", 4, "2024-03-31", "4119", "abc")]]
    path = fresh_dir(spark, "t_long_ledger")
    spark.createDataFrame(rows, ", ".join(SCHEMA.split(", ")).replace("archive_modified timestamp", "archive_modified string")).selectExpr(
        "archive", "cast(archive_modified as timestamp) archive_modified", "* except (archive, archive_modified)").write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def dealt_to(df) -> list[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)]


def test_versions_are_broadcast_whatever_their_expected_size(spark, lines):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = balance_movement(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [account_code_catalog, ledger_parse_quarantine, balance_movement, parent_child_double_count])
def test_a_longer_ledger_is_dealt_out_to_more_tasks(lines, monkeypatch, job):
    expected = {tuple(r) for r in job(lines).collect()}
    assert not dealt_to(job(lines))
    monkeypatch.setattr(ledger, "TASK_BYTES", 100)
    found = job(lines)
    assert min(dealt_to(found)) > 8
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("job", [account_code_catalog, ledger_parse_quarantine])
def test_tasks_stay_small_where_a_shuffle_has_more_partitions(spark, lines, monkeypatch, job):
    # Partitions without a given number would be merged into a few large ones.
    monkeypatch.setattr(ledger, "TASK_BYTES", 100)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        found = dealt_to(job(lines))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found and 4 < min(found) < 5000


def test_filings_of_a_longer_ledger_are_dealt_out_to_more_tasks(spark, lines, monkeypatch):
    releases = spark.createDataFrame([("2023-12-31", "7", "1", "A", "k", "SP", None, "ATIVA")], (
        "release_date string, REGISTRO_OPERADORA string, CNPJ string, Razao_Social string, Modalidade string, UF string, "
        "Data_Registro_ANS string, situacao string")).selectExpr("cast(release_date as date) release_date", "* except (release_date)")
    monkeypatch.setattr(ledger, "TASK_BYTES", 100)
    found = filing_compliance(lines, releases)
    assert min(dealt_to(found)) > 8
    # Lines are shuffled once only: no second exchange has their numbers.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^\n]*line_no[^\n]*ENSURE_REQUIREMENTS", plan)


def test_restated_groups_are_compared_in_one_grouping(lines):
    found = restated_lines(lines)
    assert {(r.CD_CONTA_CONTABIL, r.DATA, *map(str, r[4:])) for r in found.collect()} == {
        ("411", "2024-03-31", "10.00", "12.00", "1", "1"), ("4111", None, "5.00", "6.00", "1", "1"),
        ("4112", "2024-03-31", "2.00", "None", "1", "0")}
    assert "FullOuter" not in found._jdf.queryExecution().executedPlan().toString()
