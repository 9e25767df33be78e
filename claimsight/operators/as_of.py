"""Joining each row with the version of a thing that was valid at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, order: list[str]) -> DataFrame:
    """Add to each row the columns of its key's latest version that began by the row's time.

    Rows and versions are sorted together by key and time, and the last version is carried forward: one shuffle and one
    pass, without comparing rows and versions pairwise.  ``versions`` has ``key`` and ``since``; of versions that begin at
    the same time the one that comes first in ``order`` counts.  Rows without a version by then get NULLs.  Both sides may
    have other columns, but no names in common except ``key``.
    """
    added = [c for c in versions.columns if c != key]
    both = rows.select(F.col(key), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row")).unionByName(
        versions.select(F.col(key), F.col(since).alias("_at"), F.struct(*added).alias("_version")), allowMissingColumns=True)
    # Within one time versions come before rows, and the one that counts comes last.
    line = Window.partitionBy(key).orderBy("_at", F.col("_row").isNotNull(), *[F.desc(f"_version.{c}") for c in order])
    carried = F.last("_version", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("_version", carried).filter("_row is not null").select("_row.*", *[f"_version.{c}" for c in added])
