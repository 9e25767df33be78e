"""Insurer registration numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def registration_number(c: Column) -> Column:
    """A registration as an integer, ignoring surrounding blanks and leading zeros.

    Text that is not all digits after trimming white space is NULL.
    """
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))
