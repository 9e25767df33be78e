"""A stored dimension keyed by one column, updated by merging batches.

The table is a folder of Parquet files to which a merge only appends the rows
that change a key's state; nothing stored is rewritten or deleted, so a merge
that stops midway loses nothing and can be repeated.  For each key the row
with the greatest ordering struct wins when the table is read, so replaying a
batch, or merging batches out of order, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.sources.paths import has_data


def _states(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One ``(key, state)`` per key, the state being the greatest struct of ``order`` and the other columns."""
    rest = [c for c in rows.columns if c != key and c not in order]
    return rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("state"))


def read_dimension(spark: SparkSession, path: str, key: str, order: list[str]) -> DataFrame:
    """The newest row of every key in the dimension stored at ``path``."""
    return _states(spark.read.parquet(path), key, order).select(key, "state.*")


def merge_dimension(spark: SparkSession, path: str, updates: DataFrame, key: str, order: list[str]) -> None:
    """Upsert ``updates`` into the dimension stored at ``path``.

    ``order`` names the columns whose struct decides which row of a key is
    newer (greatest wins).  ``updates`` may hold several rows per key.
    """
    changed = _states(updates, key, order)
    if has_data(spark, path):
        stored = _states(spark.read.parquet(path).select(*updates.columns), key, order).select(
            F.col(key).alias("_key"), F.col("state").alias("_stored"))
        changed = changed.join(stored, F.col(key).eqNullSafe(F.col("_key")), "left").filter(
            F.col("_stored").isNull() | (F.col("state") > F.col("_stored")))
    changed.select(key, "state.*").select(*updates.columns).write.mode("append").parquet(path)
