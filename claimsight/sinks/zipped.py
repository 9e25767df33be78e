"""Delimited files delivered inside ZIP archives, written by Spark tasks.

A Python data source writer (``zipped_csv``) has every task write its rows as
one ``;``-separated UTF-8 CSV member inside one ZIP under a temporary name.
Only when all tasks have succeeded does the commit step publish the
archives under their final names; an aborted write removes the temporary
archives it made, so readers never see a partial archive.

In the files NULL is an empty field and every other value is quoted, so an
empty string survives the round trip.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

FORMAT = "zipped_csv"
_STAGING = "_staging"
BATCH_ROWS = 10_000


@dataclass
class _Written(WriterCommitMessage):
    staged: str | None
    final: str | None


def _fs(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path`` and the path on it; ``s3a`` and ``s3n`` are Hadoop's names for S3."""
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


class _ZippedCsvWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, overwrite: bool):
        self.path = options["path"].rstrip("/")
        self.member = options.get("member", "part.csv")
        self.job = options.get("job", uuid.uuid4().hex)

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        filled = (batch for batch in batches if batch.num_rows)
        first = next(filled, None)
        if first is None:
            return _Written(None, None)
        fs, root = _fs(self.path)
        staged = f"{root}/{_STAGING}-{self.job}/{part:05d}-{attempt}.zip"
        final = f"{root}/part-{part:05d}-{self.job}.zip"
        fs.create_dir(f"{root}/{_STAGING}-{self.job}", recursive=True)
        # Rows are compressed and stored as they arrive, so a task holds one batch at a time.
        with (fs.open_output_stream(staged) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book,
              book.open(self.member, "w", force_zip64=True) as packed,
              io.TextIOWrapper(packed, encoding="utf-8", newline="") as text):
            writer = csv.writer(text, delimiter=";", quotechar='"', doublequote=True, quoting=csv.QUOTE_NOTNULL,
                                lineterminator="\n")
            writer.writerow(first.schema.names)
            for batch in chain([first], filled):
                writer.writerows(zip(*[column.to_pylist() for column in batch.columns]))
        return _Written(staged, final)

    def _drop_staging(self, fs, root: str) -> None:
        staging = f"{root}/{_STAGING}-{self.job}"
        if fs.get_file_info(staging).type != pafs.FileType.NotFound:
            fs.delete_dir(staging)

    def commit(self, messages: list[_Written]) -> None:
        fs, root = _fs(self.path)
        for m in messages:
            if m is not None and m.staged:
                fs.move(m.staged, m.final)
        self._drop_staging(fs, root)

    def abort(self, messages: list[_Written]) -> None:
        fs, root = _fs(self.path)
        self._drop_staging(fs, root)


class ZippedCsvDataSource(DataSource):
    """``df.write.format("zipped_csv").option("path", ...).mode("append").save()``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> _ZippedCsvWriter:
        return _ZippedCsvWriter(self.options, overwrite)


def write_zipped_csv(df: DataFrame, path: str, member: str = "part.csv") -> None:
    """Write ``df`` as CSV members inside ZIP archives under ``path``, one archive per non-empty task."""
    spark = df.sparkSession
    spark.dataSource.register(ZippedCsvDataSource)
    as_text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    (as_text.write.format(FORMAT).mode("append").option("path", path).option("member", member)
     .option("job", uuid.uuid4().hex).save())


def _read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    for content in chain.from_iterable(pdf["content"] for pdf in batches):
        book = zipfile.ZipFile(io.BytesIO(content))
        for info in book.infolist():
            with io.TextIOWrapper(book.open(info), encoding="utf-8", newline="") as text:
                records = filter(None, csv.reader(text, delimiter=";", quotechar='"', doublequote=True,
                                                  quoting=csv.QUOTE_NOTNULL))
                header = next(records, None)
                while rows := list(islice(records, BATCH_ROWS)):
                    yield pd.DataFrame(rows, columns=header, dtype=object)


def read_zipped_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read every published archive under ``path`` back into rows of ``schema`` (text cast by name)."""
    typed = spark.createDataFrame([], schema)
    text_schema = ", ".join(f"`{f.name}` string" for f in typed.schema.fields)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.zip").load(path)
    rows = files.select("content").mapInPandas(_read_members, text_schema)
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in typed.schema.fields])
