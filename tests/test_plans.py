"""Physical plans: pushdown, pruning, no Python in the hot path, bounded planning time."""

import re
import time

import pytest
from pyspark.sql import functions as F

from claimsight.operators.ledger import distinct_lines
from claimsight.plans.claims import quarterly_claims_by_insurer_job, top_insurers_per_state_job
from claimsight.plans.expenses import consolidate_expenses_job, insurer_expense_ranking_job
from claimsight.plans.quality import duplicate_ledger_lines, ledger_quality_by_archive_job
from claimsight.plans.warehouse import expenses_for_period, expenses_for_tax_id, store_bucketed, store_by_period
from claimsight.session import fresh_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_claim_prefix_reaches_the_scan(spark, small_dir):
    plan = plan_text(quarterly_claims_by_insurer_job(spark, small_dir))
    assert "StringStartsWith(CD_CONTA_CONTABIL,411)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flagship_plans_fast_without_python(spark, small_dir):
    start = time.time()
    df = insurer_expense_ranking_job(spark, small_dir)
    plan = plan_text(df)
    assert time.time() - start < 60
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    df = top_insurers_per_state_job(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_period_lookup_prunes_partitions(spark):
    rows = [("1", "A", 2025, "2T", 1), ("2", "B", 2025, "1T", 2), ("3", "C", 2024, "2T", 3)]
    df = spark.createDataFrame(rows, "CNPJ string, RazaoSocial string, ANO int, TRIMESTRE string, "
                                     "ValorDespesas int")
    stored = store_by_period(df, fresh_dir(spark, "t_period"))
    found = expenses_for_period(stored, 2025, "2T")
    assert [r.CNPJ for r in found.collect()] == ["1"]
    plan = plan_text(found)
    assert "PartitionFilters: [isnotnull(ANO" in plan and "(ANO#" in plan


@pytest.fixture
def bucket_db(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_buckets LOCATION '" + fresh_dir(spark, "t_buckets") + "'")
    yield "t_buckets"
    spark.sql("DROP DATABASE t_buckets CASCADE")


def test_tax_id_lookup_reads_one_bucket(spark, bucket_db):
    df = spark.range(0, 200).select(F.format_string("%014d", "id").alias("CNPJ"), F.col("id").alias("v"))
    df = df.unionByName(spark.createDataFrame([(None, -1)], "CNPJ string, v long"))
    stored = store_bucketed(df, f"{bucket_db}.by_cnpj", "CNPJ", 8)
    assert {tuple(r) for r in stored.drop("bucket").collect()} == {tuple(r) for r in df.collect()}
    assert stored.select("bucket").distinct().count() == 8
    before = spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    found = expenses_for_tax_id(stored, "00000000000042", 8)
    assert [tuple(r) for r in found.collect()] == [("00000000000042", 42)]
    assert "PartitionFilters: [isnotnull(bucket" in plan_text(found)
    assert spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled") == before


def test_a_tax_id_with_most_rows_has_several_writers(spark, bucket_db):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        df = spark.range(0, 100000, numPartitions=8).select(
            F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("CNPJ"), F.rand(1).alias("v"))
        stored = store_bucketed(df, f"{bucket_db}.hot", "CNPJ", 4)
    finally:
        spark.conf.set(size, before)
    hot = stored.filter("CNPJ = 'hot'").select(F.input_file_name().alias("file"))
    assert hot.select("file").distinct().count() > 1
    assert stored.count() == 100000


def test_consolidation_reads_claim_lines_once(spark, small_dir):
    df = consolidate_expenses_job(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("StringStartsWith(CD_CONTA_CONTABIL") == 1


def test_lines_are_dealt_out_before_they_are_grouped(spark):
    df = spark.createDataFrame([("a", "v", "m", i % 3, "x") for i in range(9)],
                               "archive string, archive_modified string, member string, line_no long, DATA string")
    for grouped, rows in ((distinct_lines(df), 3), (duplicate_ledger_lines(df), 3)):
        plan = plan_text(grouped)
        assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]
        assert grouped.count() == rows


def test_archive_quality_groups_lines_after_they_are_dealt_out(spark, small_dir):
    plan = plan_text(ledger_quality_by_archive_job(spark, small_dir))
    below = re.findall(r"Exchange hashpartitioning\([^\n]*line_no[^\n]*\n([^\n]*)", plan)
    assert below and not any("HashAggregate" in line for line in below)
