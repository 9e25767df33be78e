"""A stored table that grows by whole batches, and can be merged into fewer files while it is read.

Every batch is written to a folder of its own and counts only once a log entry of one row names it, so a write that stops
midway adds nothing.  A merge writes the rows of several batches as a new one, whose entry also names those it replaces:
readers see all of the old batches or the new one.  A merge that stopped is simply done again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.sources.paths import has_data, remove_folder

_LOG = "batch string, replaces array<string>"


class BatchTable:
    """The table stored at ``path``; rows are kept apart by the columns ``apart``, so filters on them read only their files."""

    def __init__(self, spark: SparkSession, path: str, schema: str, apart: tuple[str, ...] = ()):
        self.spark, self.path, self.schema, self.apart = spark, path, schema, apart
        self._written: set[str] = set()

    def _entries(self) -> list:
        """The log: one entry per append and merge."""
        if not has_data(self.spark, f"{self.path}/log"):
            return []
        return self.spark.read.schema(_LOG).parquet(f"{self.path}/log").collect()

    def batches(self) -> list[str]:
        """Names of the batches that count now."""
        entries = self._entries()
        replaced = {batch for entry in entries for batch in entry["replaces"]}
        return sorted(entry["batch"] for entry in entries if entry["batch"] not in replaced)

    def read(self) -> DataFrame:
        """All rows of the table as it stands now; later appends and merges do not change what is read."""
        batches = self.batches()
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/data/batch={batch}" for batch in batches]
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*folders).drop("batch")

    def append(self, rows: DataFrame, replaces: list[str] | None = None) -> None:
        """Add ``rows`` as one batch, in place of the batches it ``replaces``."""
        batch = uuid.uuid4().hex
        rows.write.partitionBy(*self.apart).parquet(f"{self.path}/data/batch={batch}")
        self._written.add(batch)
        self.spark.createDataFrame([(batch, replaces or [])], _LOG).coalesce(1).write.mode("append").parquet(
            f"{self.path}/log")

    def merge(self, rows_per_file: int = 5_000_000) -> None:
        """Write all batches as one, with one file for each started ``rows_per_file`` rows that are kept together."""
        if len(old := self.batches()) < 2:
            return
        rows = self.read()
        key = F.struct(*self.apart, F.lit(0))
        files = rows.groupBy(key.alias("_key")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
        dealt = rows.join(F.broadcast(files), key.eqNullSafe(F.col("_key"))).withColumn(
            "_file", F.pmod(F.xxhash64(*rows.columns), "_files"))
        self.append(dealt.repartition(*self.apart, "_file").select(*rows.columns), old)

    def remove_replaced(self) -> None:
        """Delete the files of replaced batches that this object wrote, once nobody reads them any more."""
        for batch in self._written - set(self.batches()):
            remove_folder(self.spark, f"{self.path}/data/batch={batch}")
        self._written &= set(self.batches())
