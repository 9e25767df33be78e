"""Statement dates, quarters and the period an archive name declares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two layouts statement dates are written in, ISO first.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
_DATE_SHAPES = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")


def statement_date(c: Column) -> Column:
    """Read a statement date written ``yyyy-MM-dd`` or ``dd/MM/yyyy``.

    Only real calendar dates in exactly those shapes are accepted; anything
    else (``2025-02-30``, ``junk``, blank, NULL) is NULL.
    """
    iso = F.when(c.rlike(_DATE_SHAPES[0]), F.try_to_date(c, DATE_FORMATS[0]))
    dmy = F.when(c.rlike(_DATE_SHAPES[1]), F.try_to_date(c, DATE_FORMATS[1]))
    return F.coalesce(iso, dmy)


def quarter_label(d: Column) -> Column:
    """Quarter of a date as ``1T`` .. ``4T``; NULL for a NULL date."""
    return F.concat(F.quarter(d).cast("string"), F.lit("T"))


def archive_period(name: Column) -> tuple[Column, Column]:
    """Year and quarter declared by an archive name ``<q>T<yyyy>.zip``.

    Returns ``(year, quarter)`` as integers, NULL when the name has another shape.
    """
    pattern = r"^([1-4])T([0-9]{4})\.zip$"
    matches = name.rlike(pattern)
    year = F.when(matches, F.regexp_extract(name, pattern, 2).cast("int"))
    quarter = F.when(matches, F.regexp_extract(name, pattern, 1).cast("int"))
    return year, quarter


def quarter_index(year: Column, quarter: Column) -> Column:
    """A running quarter number, so that consecutive quarters differ by one."""
    return year * 4 + (quarter - 1)
