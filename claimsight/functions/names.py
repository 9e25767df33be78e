"""Comparing legal names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _without_accents() -> dict[str, str]:
    """Accented Latin capitals and their plain letters."""
    letters = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    plain = {c: unicodedata.normalize("NFD", c)[0] for c in letters if c.isupper()}
    return {c: base for c, base in plain.items() if c != base}


_PLAIN = _without_accents()


def name_key(name: Column) -> Column:
    """The letters and digits of a name in capitals without accents; names with the same key are taken as equal."""
    plain = F.translate(F.upper(name), "".join(_PLAIN), "".join(_PLAIN.values()))
    return F.regexp_replace(plain, r"[^\p{L}\p{Nd}]", "")
