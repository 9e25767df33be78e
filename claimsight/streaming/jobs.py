"""Streaming jobs over a data folder: the stored table is read as a file stream.

A table may be one file or a folder of part files.  A stream's source must be a
folder or a pattern, so the table's path ends in a one-letter pattern, which
matches both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.session import fresh_dir
from claimsight.sources.tables import read_table
from claimsight.streaming import ledger, registry


def _ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.read_ledger_stream(spark, f"{data_dir}/ledger_lines.parque[t]")


def stream_ledger_consolidation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.stream_ledger_consolidation(spark, _ledger_stream(spark, data_dir),
                                              read_table(spark, data_dir, "insurers"),
                                              fresh_dir(spark, "stream_consolidation"))


def stream_quarterly_claims_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.stream_quarterly_claims_totals(spark, _ledger_stream(spark, data_dir),
                                                 fresh_dir(spark, "stream_totals"))


def stream_late_line_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.stream_late_line_monitor(spark, _ledger_stream(spark, data_dir), fresh_dir(spark, "stream_late"))


def stream_registry_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = registry.read_release_stream(spark, f"{data_dir}/registry_releases.parque[t]")
    return registry.stream_registry_merge(spark, stream, fresh_dir(spark, "stream_registry"))
