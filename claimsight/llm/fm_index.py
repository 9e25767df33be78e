"""A compressed full-text index over integer symbols, searched for many patterns at once with numpy.

The index keeps the Burrows-Wheeler transform of the text in a wavelet matrix:
one bit vector per bit of a symbol, with running counts for constant-time rank.
Patterns are matched backwards, one symbol per step, each step narrowing an
interval of suffixes.  Suffixes are ordered by their first ``DEPTH`` symbols
only, which is enough for patterns up to that length and keeps building fast.
"""

from __future__ import annotations

import numpy as np

DEPTH = 16


class _Bits:
    """Bits packed 64 to a word, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        octets = np.packbits(bits, bitorder="little")
        packed[:len(octets)] = octets
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])[:-1]
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones among the first ``at`` bits."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Index of ``text``, an array of symbols from 1 on in which 0 separates pieces; it must end with 0."""

    def __init__(self, text: np.ndarray, window: int):
        """``window`` is the pattern length whose suffix classes :meth:`shorten` falls back to (at most DEPTH)."""
        n = len(text)
        rank, parts, step = text.astype(np.int64), [], 1
        while step < DEPTH:
            parts.append(rank)
            key = rank * (int(rank.max()) + 2)
            key[:n - step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            fresh = np.ones(n, bool)
            fresh[1:] = key[order[1:]] != key[order[:-1]]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(fresh) - 1
            step *= 2
        self.suffixes = order
        # Suffixes that agree in their first ``window`` symbols form a class; two overlapping ranks compare them.
        power = window.bit_length() - 1
        half = parts[power]
        late = np.zeros(n, np.int64)
        late[:n - (window - (1 << power))] = half[window - (1 << power):]
        a, b = half[order], late[order]
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        self.class_starts, self.size = starts, n
        self.class_of = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(np.append(starts, n)))
        last = text[order - 1].astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        self.symbol_starts = np.searchsorted(self._codes(last), self._codes(np.arange(int(text.max()) + 1)))

    def _codes(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols with their bits reversed, the order in which the last level holds them."""
        out = np.zeros(len(symbols), np.int64)
        for place, (bit, _) in enumerate(self.levels):
            out |= (symbols >> bit & 1) << place
        return out

    def _count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``at`` entries of the transform."""
        for bit, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> bit & 1, bits.zeros + ones, at - ones)
        return at - self.symbol_starts[symbols]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put one symbol before each pattern whose suffixes are ``[low, high)``; absent patterns get ``low == high``."""
        first = self.first[symbols]
        both = self._count(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return first + both[:len(low)], first + both[len(low):]

    def shorten(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of the first ``window`` symbols of the patterns at ``low``, and its interval."""
        classes = self.class_of[low]
        ends = np.append(self.class_starts[1:], self.size)
        return classes, self.class_starts[classes], ends[classes]
