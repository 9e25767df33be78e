"""Incremental, restartable ingestion of archives into an append-only ledger table.

Each run takes the archives not yet recorded in the ingestion log, in order
of publication time then URL, appends their lines to the ledger table under
a new batch id, and only then records the archives with that batch id in the
log.  Readers see only batches named in the log, so a run that stops
between the two writes leaves an invisible orphan batch, and the next run
ingests those archives again under a fresh id: nothing is lost and nothing
counted twice, and stored rows are never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators.ledger import LEDGER_COLUMNS
from claimsight.sources.archives import ledger_lines_of
from claimsight.session import fresh_dir
from claimsight.sources.paths import path_exists
from claimsight.sources.tables import read_table

INGESTED_COLUMNS = ["url", "modified", "member", "line", *LEDGER_COLUMNS]
LOG_SCHEMA = "url string, modified timestamp, batch string"


def _log(spark: SparkSession, log_path: str) -> DataFrame:
    if path_exists(spark, log_path):
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return spark.createDataFrame([], LOG_SCHEMA)


def ingest_run(spark: SparkSession, archives: DataFrame, table_path: str, log_path: str,
               max_archives: int | None = None) -> int:
    """One run: ingest up to ``max_archives`` pending archives; returns how many were ingested."""
    done = _log(spark, log_path).select("url", "modified")
    pending = archives.select("url", "modified").distinct().join(done, ["url", "modified"], "left_anti")
    pending = pending.orderBy("modified", "url")
    if max_archives is not None:
        pending = pending.limit(max_archives)
    batch = uuid.uuid4().hex
    chosen = pending.withColumn("batch", F.lit(batch)).checkpoint(eager=True)
    count = chosen.count()
    if count == 0:
        return 0
    todo = archives.join(chosen.select("url", "modified"), ["url", "modified"], "left_semi")
    lines = ledger_lines_of(todo).select(*INGESTED_COLUMNS).withColumn("batch", F.lit(batch))
    lines.write.mode("append").partitionBy("batch").parquet(table_path)
    # One file, so that the batch appears with all of its archives or not at all.
    chosen.select("url", "modified", "batch").coalesce(1).write.mode("append").parquet(log_path)
    return count


def read_ingested(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """The ledger table as committed: rows of batches recorded in the log."""
    committed = _log(spark, log_path).select("batch").distinct()
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], ", ".join(
            ["url string", "modified timestamp", "member string", "line bigint"]
            + [f"{c} string" for c in LEDGER_COLUMNS]))
    table = spark.read.parquet(table_path)
    return table.join(committed, "batch", "left_semi").select(*INGESTED_COLUMNS)


def ingest_until_done(spark: SparkSession, archives: DataFrame, table_path: str, log_path: str,
                      run_sizes: list[int | None]) -> DataFrame:
    """Run ingestion once per entry of ``run_sizes`` (None: all pending), then until nothing is pending."""
    for size in run_sizes:
        ingest_run(spark, archives, table_path, log_path, size)
    while ingest_run(spark, archives, table_path, log_path, None) > 0:
        pass
    return read_ingested(spark, table_path, log_path)


def archive_ingest_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all stored archives in two runs, the first stopped halfway, and read the table back."""
    archives = read_table(spark, data_dir, "ledger_archives")
    root = fresh_dir(spark, "ledger_ingest")
    half = max(archives.select("url", "modified").distinct().count() // 2, 1)
    return ingest_until_done(spark, archives, f"{root}/ledger", f"{root}/log", [half])
