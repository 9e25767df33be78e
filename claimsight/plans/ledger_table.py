"""The stored ledger table: typed lines, appended archive by archive and merged now and then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.operators.batches import BatchTable
from claimsight.plans.quality import ledger_line_parsing
from claimsight.session import checkpoint_root, fresh_dir
from claimsight.sources.paths import remove_folder
from claimsight.sources.tables import read_table

LINES = ("archive string, archive_modified timestamp, member string, line_no bigint, registration bigint, account string, "
         "statement_date date, ANO int, TRIMESTRE string, saldo_inicial decimal(18,2), saldo_final decimal(18,2)")
_VERSION = ["archive_modified", "archive"]


def ledger_table(spark: SparkSession, path: str) -> BatchTable:
    """The table of typed ledger lines at ``path``, kept apart by year and quarter."""
    return BatchTable(spark, path, LINES, ("ANO", "TRIMESTRE"))


def append_versions(table: BatchTable, ledger: DataFrame) -> int:
    """Append each archive version that the table lacks, the oldest first; returns how many.

    The missing versions' lines are first laid apart in one pass, a folder for each, so an append reads only its own.
    A run that stopped is carried on by the next one: what was appended is in the table, the rest is still missing.
    """
    checkpoint_root(table.spark)
    missing = ledger.select(*_VERSION).distinct().join(table.read().select(*_VERSION).distinct(), _VERSION, "left_anti")
    numbered = missing.dropna().select("*", F.row_number().over(Window.orderBy(*_VERSION)).alias("version")).checkpoint()
    if not (versions := numbered.count()):
        return 0
    apart = fresh_dir(table.spark, "ledger-versions")
    lines = ledger.drop("DESCRICAO").join(F.broadcast(numbered), _VERSION)
    lines.hint("rebalance", "version").write.partitionBy("version").parquet(f"{apart}/lines")
    schema = lines.drop("version").schema
    for version in range(1, versions + 1):
        table.append(ledger_line_parsing(table.spark.read.schema(schema).parquet(f"{apart}/lines/version={version}")))
    remove_folder(table.spark, apart)
    return versions


def quarters_stored(table: BatchTable) -> DataFrame:
    """Per quarter: archive versions with lines in it, files that a reader opens, lines and sum of closing balances."""
    return table.read().withColumn("_file", F.col("_metadata.file_path")).groupBy("ANO", "TRIMESTRE").agg(
        F.count_distinct(*_VERSION).alias("appends"), F.count_distinct("_file").alias("files"),
        F.count(F.lit(1)).alias("lines"), F.sum("saldo_final").cast("decimal(28,2)").alias("closing"))


def compact_ledger_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all archive versions one by one, merge the files they leave, and describe the table."""
    table = ledger_table(spark, fresh_dir(spark, "ledger-table"))
    append_versions(table, read_table(spark, data_dir, "ledger_lines"))
    table.merge()
    table.remove_replaced()
    return quarters_stored(table)
