"""Tables of several files, exact rounding, link attributes, long chains and column pruning."""

import os

import pytest
from pyspark.sql import functions as F

from claimsight.functions.amounts import locale_amount, plain_amount
from claimsight.functions.html import clean_href, href_values
from claimsight.operators.components import star_components
from claimsight.plans import claims, quality
from claimsight.session import fresh_dir
from claimsight.sources.tables import read_table
from claimsight.streaming import jobs, ledger
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def split_dir(spark, small_dir):
    """The small tables, each stored as a folder of four part files."""
    folder = fresh_dir(spark, "t_part_files")
    for name in ("ledger_lines", "registry_releases", "insurers"):
        read_table(spark, small_dir, name).repartition(4).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", [jobs.stream_quarterly_claims_totals_job, jobs.stream_ledger_consolidation_job,
                                 jobs.stream_late_line_monitor_job, jobs.stream_registry_merge_job])
def test_streams_read_tables_of_several_files(spark, small_dir, split_dir, job):
    whole = spark_rows(job(spark, small_dir))
    assert whole and spark_rows(job(spark, split_dir)) == whole


def test_late_lines_count_the_same_file_by_file(spark, small_dir, split_dir):
    stream = ledger.read_ledger_stream(spark, f"{split_dir}/ledger_lines.parquet", files_per_batch=1)
    found = ledger.stream_late_line_monitor(spark, stream, fresh_dir(spark, "t_late_by_file"))
    assert spark_rows(found) == spark_rows(jobs.stream_late_line_monitor_job(spark, small_dir))


def test_amounts_are_rounded_once(spark):
    rows = spark.createDataFrame([("0,00499999999999", "0.00499999999999"), ("-1,005", "-1.005"), ("2,5", "2.5")], "a string, b string")
    found = rows.select(locale_amount(F.col("a")).cast("string"), plain_amount(F.col("b")).cast("string")).collect()
    assert [tuple(r) for r in found] == [("0.00", "0.00"), ("-1.01", "-1.01"), ("2.50", "2.50")]


def test_link_targets_inside_other_attributes_do_not_count(spark):
    page = """<a title="see href=x.zip" href="y.zip">a</a> <a data-href='n' HREF = 'z.zip'>b</a> <a name=q>c</a><a href=w.zip>"""
    row = spark.createDataFrame([(page,)], "html string").select(
        F.transform(href_values(F.col("html")), clean_href).alias("links")).first()
    assert row.links == ["y.zip", "z.zip", "w.zip"]


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = star_components(links).agg(F.count("node"), F.max("component")).first()
    assert tuple(found) == (1001, 0)


@pytest.mark.parametrize("query", [quality.ledger_line_parsing, quality.ledger_parse_quarantine, quality.late_filed_lines,
                                   quality.parent_child_double_count, quality.restated_lines, claims.balance_movement])
def test_descriptions_are_not_shuffled(spark, small_dir, query):
    plan = query(read_table(spark, small_dir, "ledger_lines"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "DESCRICAO" in line]
