"""Gapless row numbers in a total order, without a single-task window.

A ``row_number()`` window with no partition moves every row into one task.
Here the rows are range-partitioned and sorted by the order, each row gets
its position inside its partition, and a running total of partition sizes
(one row per partition, so of bounded size) shifts those positions into
global numbers.  The sorted rows are checkpointed first so that the sizes
and the positions come from the same partitioning even when a task reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.session import checkpoint_root


def _position() -> Column:
    """Place of a row within its partition, from 0."""
    return F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_number", start: int = 0) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order for the numbers to be reproducible.
    """
    return _with_numbers(_sorted_rows(df, order), name, start)


def number_all_and_some(df: DataFrame, order: list[Column | str], name: str, some: str, some_name: str,
                        start: int = 1, some_start: int = 1) -> DataFrame:
    """Number all rows as ``name``, and those with a true column ``some`` also as ``some_name``, in one sort.

    Rows without a true ``some`` have a NULL ``some_name``.  The rows stay sorted within their partitions.
    """
    rows = _with_numbers(_sorted_rows(df, order), name, start).withColumn("_nr_part", F.spark_partition_id())
    chosen = rows.filter(F.col(some)).withColumn("_nr_pos", _position())
    return _with_numbers(chosen, some_name, some_start).unionByName(
        rows.filter(~F.coalesce(F.col(some), F.lit(False))).drop("_nr_part").withColumn(some_name, F.lit(None).cast("bigint")))


def _sorted_rows(df: DataFrame, order: list[Column | str]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).withColumns({"_nr_part": F.spark_partition_id(), "_nr_pos": _position()}).checkpoint(eager=True)


def _with_numbers(tagged: DataFrame, name: str, start: int) -> DataFrame:
    """Turn places within partitions into numbers; ``tagged`` must give the same partitions whenever it is read."""
    sizes = tagged.groupBy("_nr_part").agg(F.count(F.lit(1)).alias("_nr_size"))
    offsets = sizes.select(
        "_nr_part",
        (F.sum("_nr_size").over(Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_nr_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_nr_part")
    value = F.coalesce(F.col("_nr_offset"), F.lit(0)) + F.col("_nr_pos") + F.lit(start)
    return numbered.withColumn(name, value.cast("bigint")).drop("_nr_part", "_nr_pos", "_nr_offset")
