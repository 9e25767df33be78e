"""Mixing document sources to target weights by systematic sampling.

Every source gets a target size in words: its weight's share of the total,
but at most ``max_repeats`` times what it has; what a full source cannot take
is shared out again among the others.  A source's documents are then laid end
to end, each as long as its expected number of copies (target / size), and a
document is emitted once for every whole number its stretch crosses, after one
random shift per source.  Documents are laid out from the longest to the
shortest, so a source's words miss its target by at most its longest document,
and of a few random shifts the one that misses least is taken.

A source may hold any share of all rows: its documents are dealt into cells by
length and a hash of the row, positions are counted inside a cell and shifted
by the running total over the source's cells, whose number does not grow with
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.operators.numbering import number_rows
from claimsight.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Cells of one length class of a source, so that equal documents do not meet in one task.
CELLS = 64
#: Random shifts drawn per source; the one whose words come nearest the target is used.
DRAWS = 32

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row ``(source, source_size)`` per source.

    Sources in code-point order, null last, take the ``weights`` in turn.  Targets add up to the total size as far
    as ``max_repeats`` allows.  A source without words gets 0.
    """
    order = [F.col("source").isNull(), F.col("source").cast("binary")]
    ranked = number_rows(sizes, order, "_rank").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               (F.col("_rank") % len(weights) + 1).cast("int"))).drop("_rank").checkpoint()
    limit = F.col("source_size") * F.lit(float(max_repeats))
    # Words per unit of weight among the sources that are not yet full; it only rises, and each step fills one more.
    total, level, before = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1.0
    while level > before:
        full = limit <= F.col("weight") * F.lit(level)
        held, weight = ranked.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, max(level, (total - (held or 0.0)) / weight if weight else level)
    return ranked.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: float = MAX_REPEATS, seed: int = 0, source_col: str = "source") -> DataFrame:
    """Add to every document how often the mix takes it.

    New columns: ``size``, ``source_size`` and ``target`` (of the document's source) and ``copies``, between 0 and
    ``max_repeats`` rounded up; columns of ``docs`` with these names are replaced.  Null is a source of its own.
    Equal rows are separate documents.  Documents without words are taken like others of their source; in a source
    without any words no document is taken.  The same rows and seed give the same mix in any partitioning.
    """
    checkpoint_root(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    # The key tells a null source from every text and joins as an ordinary value.
    key = F.coalesce(F.concat(F.lit("s"), F.col(source_col)), F.lit("")).alias("_key")
    row = F.xxhash64(*[F.col(c) for c in kept])
    length = F.floor(-8 * F.log2(F.col("size") + 1)).cast("int")
    # The documents' own columns stay in one struct, where no name can clash with those added here.
    rows = docs.select(F.struct(*kept).alias("_doc"), size.alias("size"), key, row.alias("_row")).select(
        "*", length.alias("_length")).withColumn("_cell", F.pmod("_row", F.lit(CELLS)))
    cell = ["_key", "_length", "_cell"]
    slim = rows.select(*cell, "_row", "size").checkpoint()
    cells = slim.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_words"))
    before = Window.partitionBy("_key").orderBy("_length", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    sources = cells.groupBy("_key").agg(F.sum("_words").alias("source_size")).withColumn(
        "source", F.when(F.col("_key") != "", F.expr("substring(_key, 2)")))
    targets = source_targets(sources.select("source", "source_size"), weights, max_repeats).withColumn(
        "_key", F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))).drop("source")
    starts = cells.select(*cell, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")).join(
        targets, "_key").checkpoint()
    inside = Window.partitionBy(*cell).orderBy(F.desc("size"), "_row")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def copies(shift: Column) -> Column:
        return F.floor(F.col("_at") * rate + shift) - F.floor((F.col("_at") - 1) * rate + shift)

    def placed(part: DataFrame) -> DataFrame:
        return part.join(starts, cell).withColumn("_at", F.col("_start") + F.row_number().over(inside))

    shifts = [F.pmod(F.xxhash64("_key", F.lit(seed), F.lit(k)), F.lit(1 << 30)) / F.lit(float(1 << 30))
              for k in range(DRAWS)]
    taken = placed(slim).groupBy("_key").agg(F.first("target").alias("_goal"), *[
        F.sum(F.col("size") * copies(shift)).alias(f"_taken{k}") for k, shift in enumerate(shifts)])
    best = taken.select("_key", F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"_taken{k}") - F.col("_goal")).alias("miss"), shift.alias("shift"))
        for k, shift in enumerate(shifts)]))["shift"].alias("_shift"))
    return placed(rows).join(best, "_key").select(
        "_doc.*", "size", "source_size", "target", copies(F.col("_shift")).cast("int").alias("copies"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """Emit every document as often as the mix takes it."""
    rest = [c for c in mixed.columns if c != "copies"]
    return mixed.select(F.explode(F.array_repeat(F.struct(*rest), F.col("copies"))).alias("_doc")).select("_doc.*")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each document."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words")).checkpoint()
    return mix_sources(sized, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
