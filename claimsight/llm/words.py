"""Word and word-sequence hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the six ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return); all six are single bytes in
UTF-8, so words can be cut on bytes.  Texts are handled in pieces of about
``CHUNK`` bytes, whole texts each, so memory follows the longest text and
never the table.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True

# Odd 64-bit constants: the golden ratio and the two multipliers of the splitmix64 finaliser.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def odd_constants(n: int, seed: int) -> np.ndarray:
    """``n`` reproducible odd 64-bit multipliers."""
    steps = (np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) * np.uint64(_GOLDEN)
    return mix(steps) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = odd_constants(256, 1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWERED_VALUES = _BYTE_VALUES[_LOWER]
_POWERS = _powers(_BASE, CHUNK)
_INVERSES = _powers(_BASE_INVERSE, CHUNK)


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    first: int  # index of the first text within the column
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # byte positions within ``data``
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray  # byte positions of the texts within ``data``

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the ``len + 1`` offsets of its texts (a null text is empty)."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def iter_words(column: pa.Array, lower: bool = False, between: np.ndarray = _BLANK) -> Iterator[Words]:
    """Hash every word of a text column, in pieces of whole texts; ``lower`` folds A-Z.

    ``between`` tells for each of the 256 bytes whether it separates words; bytes of non-ASCII characters must not.
    """
    data, at = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK, side="right")) - 1)
        last = min(last, len(column))
        yield _words(data[at[first]:at[last]], at[first:last + 1] - at[first], first, lower, between)
        first = last


def _words(data: np.ndarray, at: np.ndarray, first: int, lower: bool, between: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(between[data], out=inside[:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True  # a word also ends where its text ends
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:]
    starts = np.flatnonzero(begins)
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:] = inside[:-1] & (~inside[1:] | edge[1:])
    ends = np.flatnonzero(stops)
    offsets = np.searchsorted(starts, at)
    powers, inverses = _POWERS, _INVERSES
    if len(data) > CHUNK:
        powers, inverses = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWERED_VALUES if lower else _BYTE_VALUES)[data] * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(first, offsets, hashes, starts, ends, data, at)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words of one text, with ``len + 1`` text offsets."""
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    n = len(words.hashes) - size + 1
    if n <= 0 or offsets[-1] == 0:
        return np.zeros(0, np.uint64), np.zeros(len(words) + 1, np.int64)
    joined = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(odd_constants(size, 2)):
        joined += words.hashes[k:k + n] * factor
    starts = np.repeat(words.offsets[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    return mix(joined[starts]), offsets
