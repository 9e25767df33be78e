"""Delimited text files as downstream tools read them: ``;``-separated, UTF-8, with a header.

NULL is written as an empty field and an empty string as ``""``, values keep
their surrounding blanks, and decimals are written in plain notation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators.numbering import number_rows
from claimsight.sources.delimited import EMPTY_MARK, restore_empty_strings

WRITE_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
}


def write_delimited(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as ``;``-separated UTF-8 files with a header row."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_delimited` with an explicit schema."""
    return restore_empty_strings(spark.read.options(**READ_OPTIONS).schema(schema).csv(path))


def write_numbered(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Write ``df`` with a leading, unnamed 0-based row number column."""
    numbered = number_rows(df, order or df.columns, name="_row", start=0)
    write_delimited(numbered.select(F.col("_row").alias(""), *df.columns), path)


def fixed_decimals(df: DataFrame, columns: list[str], scale: int = 2, precision: int = 28) -> DataFrame:
    """Round statistics half to even to ``scale`` places as decimals (never exponent form)."""
    return df.withColumns({c: F.bround(F.col(c), scale).cast(f"decimal({precision},{scale})") for c in columns})
