"""Streaming ledger lines into derived claim tables.

Ledger lines arrive as files (one file source, files in arrival order).
Every micro-batch appends what it adds to the result to a folder of its own,
then logs itself by writing, as one file, the archive versions it has seen.
Nothing stored is rewritten or deleted.  A batch that stopped before its log
entry is not read and writes its folder anew when it is replayed; a logged one
is skipped.  The result is merged from the logged batches when it is read, so
it is current after every batch, whatever order versions and lines arrive in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.dates import archive_period, quarter_index, quarter_label
from claimsight.operators.ledger import LINE_KEY, claim_accounts, distinct_lines, registry_by_number, typed_lines
from claimsight.sources.paths import has_data, path_exists

LEDGER_SCHEMA = ("archive string, archive_modified timestamp, member string, line_no bigint, DATA string, "
                 "REG_ANS string, CD_CONTA_CONTABIL string, DESCRICAO string, VL_SALDO_INICIAL string, "
                 "VL_SALDO_FINAL string")
CONSOLIDATED_SCHEMA = "CNPJ string, RazaoSocial string, ANO int, TRIMESTRE string, ValorDespesas decimal(18,2)"
TOTALS_SCHEMA = "registration bigint, ANO int, TRIMESTRE int, total decimal(28,2), lines bigint"
STATE_COLUMNS = [*LINE_KEY, "REG_ANS", "registration", "statement_date", "ANO", "TRIMESTRE", "amount"]


def read_ledger_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Ledger lines as a stream of Parquet files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def append_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work_dir: str,
                 partial: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``partial`` of the batch's claim lines, then the log entry that makes them count."""
    entry = f"{work_dir}/versions/batch={batch_id}"
    if path_exists(spark, f"{entry}/_SUCCESS"):
        return
    claims = typed_lines(claim_accounts(batch)).select(*STATE_COLUMNS)
    partial(claims).write.mode("overwrite").parquet(f"{work_dir}/partials/batch={batch_id}")
    # Versions come from all lines: a new version without claim lines replaces the older one's as well.
    batch.groupBy("archive").agg(F.max("archive_modified").alias("archive_modified")).coalesce(1).write.mode(
        "overwrite").parquet(entry)


def current_partials(spark: SparkSession, work_dir: str) -> DataFrame:
    """Partials of all logged batches that belong to each archive's newest version."""
    log = spark.read.parquet(f"{work_dir}/versions")
    newest = log.groupBy("archive").agg(F.max("archive_modified").alias("archive_modified"))
    return spark.read.parquet(f"{work_dir}/partials").join(log.select("batch").distinct(), "batch", "left_semi").join(
        newest, ["archive", "archive_modified"], "left_semi").drop("batch")


def run_archive_stream(spark: SparkSession, stream: DataFrame, work_dir: str,
                       partial: Callable[[DataFrame], DataFrame],
                       publish: Callable[[DataFrame], DataFrame], result_schema: str) -> DataFrame:
    """Drive ``stream`` to the end of the available input and return the result.

    ``partial`` maps the claim lines of a batch to rows that keep ``archive``
    and ``archive_modified``; ``publish`` maps the current rows of all batches
    to the result and must count a line once that several batches delivered.
    Progress lives in ``work_dir/checkpoint``; rerunning resumes after the last
    committed batch.
    """
    needed = stream.select(*LINE_KEY, "DATA", "REG_ANS", "CD_CONTA_CONTABIL", "VL_SALDO_FINAL",
                           F.lit(None).cast("string").alias("VL_SALDO_INICIAL"))
    query = (needed.writeStream.foreachBatch(
        lambda batch, batch_id: append_batch(spark, batch, batch_id, work_dir, partial))
        .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if not has_data(spark, f"{work_dir}/versions"):
        return spark.createDataFrame([], result_schema)
    return publish(current_partials(spark, work_dir))


# -------------------------------------------------------------- consolidation

def consolidation_partial(insurers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Per archive version: distinct (tax id, year, quarter, amount) with the last name seen, in file order."""
    registry = registry_by_number(insurers, "CNPJ", "Razao_Social")

    def partial(lines: DataFrame) -> DataFrame:
        kept = lines.filter(F.col("amount") > 0).join(registry, "registration", "left")
        kept = kept.withColumn("TRIMESTRE", quarter_label(F.col("statement_date")))
        last = F.max(F.when(F.col("Razao_Social").isNotNull(),
                            F.struct("archive_modified", "line_no", "member", "archive",
                                     F.col("Razao_Social").alias("name"))))
        return kept.groupBy("archive", "archive_modified", "CNPJ", "ANO", "TRIMESTRE",
                            F.col("amount").alias("ValorDespesas")).agg(
            last.alias("_last"))

    return partial


def publish_consolidation(partials: DataFrame) -> DataFrame:
    """The consolidated table from the partials of all batches."""
    groups = partials.groupBy("CNPJ", "ANO", "TRIMESTRE", "ValorDespesas").agg(F.max("_last").alias("_last"))
    names = groups.filter(F.col("CNPJ").isNotNull()).groupBy("CNPJ").agg(F.max("_last").alias("_last")).select(
        "CNPJ", F.col("_last.name").alias("RazaoSocial"))
    return groups.join(names, "CNPJ", "left").select(
        "CNPJ", "RazaoSocial", F.col("ANO").cast("int").alias("ANO"), "TRIMESTRE",
        F.col("ValorDespesas").cast("decimal(18,2)").alias("ValorDespesas"))


# -------------------------------------------------------------- quarterly totals

def totals_partial(lines: DataFrame) -> DataFrame:
    """The claim lines that totals count, each once."""
    return distinct_lines(lines.filter(
        F.col("statement_date").isNotNull() & (F.col("amount") > 0) & F.col("registration").isNotNull()
    ).select(*LINE_KEY, "registration", "ANO", "TRIMESTRE", "amount"))


def publish_totals(lines: DataFrame) -> DataFrame:
    """Sum and count of claim lines per registration and quarter; a line of several batches counts once."""
    return distinct_lines(lines).groupBy("registration", "ANO", "TRIMESTRE").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("lines"))


def stream_ledger_consolidation(spark: SparkSession, stream: DataFrame, insurers: DataFrame,
                                work_dir: str) -> DataFrame:
    """Keep the consolidated claim-expense table current as ledger lines stream in."""
    return run_archive_stream(spark, stream, work_dir, consolidation_partial(insurers), publish_consolidation,
                              CONSOLIDATED_SCHEMA)


def stream_quarterly_claims_totals(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Keep per-registration quarterly claim totals current; republished archives replace older versions."""
    return run_archive_stream(spark, stream, work_dir, totals_partial, publish_totals, TOTALS_SCHEMA)


# -------------------------------------------------------------- late lines

def late_line_counts(stream: DataFrame) -> DataFrame:
    """Streaming count of late lines per archive version, with the oldest quarter reported.

    A line is late when its statement quarter precedes the quarter the
    archive name declares.  Copies of a late line count once however much
    later they arrive; only late lines, a small share, are remembered for that.
    """
    year, quarter = archive_period(F.col("archive"))
    late = typed_lines(stream).filter(
        quarter_index(F.col("ANO"), F.col("TRIMESTRE")) < quarter_index(year, quarter)).select(
        *LINE_KEY, "ANO", "TRIMESTRE").dropDuplicates(LINE_KEY)
    return late.groupBy("archive", "archive_modified").agg(
        F.count(F.lit(1)).alias("late_lines"), F.min(F.struct("ANO", "TRIMESTRE")).alias("_oldest"))


def stream_late_line_monitor(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Run the late-line count to the end of the available input and return its table."""
    result = f"{work_dir}/result"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.select("archive", "archive_modified", "late_lines",
                     F.col("_oldest.ANO").cast("int").alias("oldest_ano"),
                     F.col("_oldest.TRIMESTRE").cast("int").alias("oldest_trimestre")
                     ).write.mode("overwrite").parquet(result)

    query = (late_line_counts(stream).writeStream.outputMode("complete").foreachBatch(process)
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(result)
