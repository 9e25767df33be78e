"""Delimited source files: ``;``-separated Latin-1 text with a header row."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted empty field ("") is an empty string, an unquoted one is NULL.  The
# reader marks quoted empties with this control character, then restores "".
EMPTY_MARK = "\u0001"

# Options for raw source files as published: Latin-1, ';', '"' quotes with
# doubled quotes inside, quoted line breaks, blanks kept, empty field = NULL.
SOURCE_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
}

def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker back into empty strings in text columns."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(f"`{c}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")) for c in text})


def _first_record(spark: SparkSession, path: str, encoding: str, quote: str) -> str | None:
    """The text of a file's first record, which may span lines within quotes; None for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    where = jvm.org.apache.hadoop.fs.Path(path)
    stream = where.getFileSystem(conf).open(where)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(where)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, encoding))
    try:
        record = reader.readLine()
        while record is not None and record.count(quote) % 2 and (line := reader.readLine()) is not None:
            record += "\n" + line
        return record
    finally:
        reader.close()


def files_by_header(spark: SparkSession, paths: str | list[str], **options: str) -> dict[tuple[str, ...], list[str]]:
    """All files below ``paths``, grouped by their header.  Empty files are left out.

    Only the first record of each file is read, on the Spark driver, several files at a time; it holds the file list anyway.
    """
    options = {**SOURCE_OPTIONS, **options}
    files = [unquote(f) for f in spark.read.format("text").load(paths).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        records = pool.map(lambda f: _first_record(spark, f, options["encoding"], options["quote"]), files)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, record in sorted(zip(files, records, strict=True)):
        if record is not None:
            names = next(csv.reader([record.removeprefix("\ufeff")], delimiter=options["sep"], quotechar=options["quote"]))
            groups.setdefault(tuple(names), []).append(path)
    return groups


def scan_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType | str | None = None,
                   malformed: str | None = None, **options: str) -> DataFrame:
    """Read source files as one table, each value under its own header name wherever it stands in its file.

    Without a ``schema`` the table has the columns of all files, as text, in order of appearance.  With one it has the
    schema's columns; others are left out.  A column that a file lacks is NULL in its rows; of columns with the same name
    the first counts.  ``malformed`` names a text column that holds lines which do not fit their header, or whose values do
    not fit the schema; it is NULL for all good lines.  Without it such lines are read as far as they fit.
    """
    groups = files_by_header(spark, paths, **options)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if schema is None:
        schema = T.StructType([T.StructField(name, T.StringType()) for name in dict.fromkeys(
            name for header in groups for name in header)])
    kinds = {field.name: field.dataType for field in schema.fields}
    spare = [T.StructField(malformed, T.StringType())] if malformed else []
    whole = spark.createDataFrame([], T.StructType([*schema.fields, *spare]))
    reader = spark.read.options(**{**SOURCE_OPTIONS, **options})
    if malformed:
        reader = reader.option("columnNameOfCorruptRecord", malformed)
    for header, files in groups.items():
        places = T.StructType([T.StructField(f"_{i}", kinds.get(name, T.StringType())) for i, name in enumerate(header)] + spare)
        rows = restore_empty_strings(reader.schema(places).csv(files))
        whole = whole.unionByName(rows.select(
            *[F.col(f"_{header.index(name)}").alias(name) for name in kinds if name in header],
            *[f"`{field.name}`" for field in spare]), allowMissingColumns=True)
    return whole


def scan_inferred(spark: SparkSession, paths: str | list[str], pinned: dict[str, T.DataType] | None = None,
                  **options: str) -> DataFrame:
    """Read source files inferring numeric columns; everything else stays text.

    A column whose values are all whole numbers is read as 64-bit integers, one with other numbers as doubles.
    ``pinned`` columns get the given type (for example a tax id as text, so leading zeros survive).  Dates and flags are
    not guessed: they stay text.
    """
    pinned = pinned or {}
    text = scan_delimited(spark, paths, **options)
    free = [c for c in text.columns if c not in pinned]
    fits = [F.count(F.col(f"`{c}`").try_cast(kind)) for c in free for kind in ("string", "bigint", "double")]
    counts = iter(text.agg(*fits).first()) if free else iter(())
    kinds = dict(pinned)
    for c, (filled, whole, number) in zip(free, zip(counts, counts, counts, strict=True), strict=True):
        kinds[c] = "bigint" if whole == filled > 0 else "double" if number == filled > 0 else "string"
    return text.select(*[F.col(f"`{c}`").try_cast(kinds[c]).alias(c) for c in text.columns])
