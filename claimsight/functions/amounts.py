"""Money amounts as written in ledgers and extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any amount a ledger holds; narrower input is exact.
_WIDE = "decimal(38,10)"


def _rounded(text: Column, scale: int, precision: int) -> Column:
    """Round once: digits behind the first one that decides are cut, not rounded, before the cast."""
    deciding = F.regexp_replace(text, rf"^(\s*[+-]?[0-9]*\.[0-9]{{{scale + 1}}})[0-9]+(\s*)$", "$1$2")
    return F.round(deciding.try_cast(_WIDE), scale).try_cast(f"decimal({precision},{scale})")


def locale_amount(c: Column, scale: int = 2, precision: int = 18) -> Column:
    """Parse an amount written in Brazilian form, ``1.234.567,89``.

    Every ``.`` is removed and ``,`` becomes the decimal point, then the text
    is read as a decimal and rounded half away from zero to ``scale`` places.
    So ``1234.56`` reads as 123456.00 and ``0,004`` as 0.00.  Anything that is
    not a number afterwards (``abc``, ``R$ 1,00``, ``1,2,3``, blank) is NULL.
    """
    text = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return _rounded(text, scale, precision)


def plain_amount(c: Column, scale: int = 2, precision: int = 18) -> Column:
    """Parse an amount written with a decimal point, plain or in exponent form.

    The value is rounded half away from zero to ``scale`` places; text that is
    not a number is NULL.
    """
    return _rounded(c, scale, precision)
