"""Words and shingles of whole text columns as numpy arrays.

Executors receive texts in Arrow batches. These helpers hash every word of a
batch at once from its UTF-8 bytes, so no Python code runs per word. Batches
are taken in slices of about ``SLICE_BYTES`` of text (a longer single text is
a slice of its own), which bounds the working memory.

A word is a run of bytes other than the space and the bytes 0x09 to 0x0D, or
than those a caller names; with ``fold`` the letters A-Z count as a-z. A null
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: For work that looks at each text alone: arrays of eight bytes for each byte of
#: a slice are most of a worker's memory, and workers keep what they once took.
SMALL_SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    def row(base):
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


class SpanHash:
    """Hashes of any spans of an array of bytes or 64-bit values, each in
    constant time."""

    def __init__(self, raw: np.ndarray):
        size = 1 << max(12, int(len(raw) + 1).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:len(raw)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` values."""
        if length >= len(self._sums):
            return np.zeros(0, np.uint64)
        sums = self._sums[length:] - self._sums[:-length]
        return mix(sums * self._inverse[:len(sums)])


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of ``column`` as (first row, bytes, row offsets) slices of up
    to ``size`` bytes, or of one longer text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        last = min(last, len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


class Words:
    """The words of one slice of texts: byte ``starts`` and ``ends``, their
    64-bit ``hashes``, and ``first``: row i has words first[i]:first[i+1].
    ``spans`` hashes any other bytes of the slice. ``separators`` says of each
    of the 256 byte values whether it lies between words."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, fold: bool = True, separators: np.ndarray = _SPACE):
        self.raw = _FOLD[raw] if fold else raw
        space = separators[raw]
        begins = ~space
        begins[1:] &= space[:-1]
        stops = np.zeros(len(raw) + 1, bool)
        stops[1:-1] = space[1:] & ~space[:-1]
        if len(raw):
            stops[-1] = not space[-1]
        inner = offsets[(offsets > 0) & (offsets < len(raw))]
        begins[inner] = ~space[inner]
        stops[inner] = ~space[inner - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, offsets)
        self.spans = SpanHash(self.raw)
        self.hashes = self.spans(self.starts, self.ends)

    def windows(self, length: int, hashes: np.ndarray | None = None) -> np.ndarray:
        """A hash of the ``length`` words from each word on; windows that run
        past their text must be ignored by the caller."""
        hashes = self.hashes if hashes is None else hashes
        out = np.zeros(len(hashes), np.uint64)
        for k in range(min(length, len(hashes))):
            out[:len(hashes) - k] = out[:len(hashes) - k] * _STEP + hashes[k:]
        return mix(out)

    def shingles(self, length: int) -> Iterator[np.ndarray]:
        """For each text the sorted distinct hashes of its shingles of
        ``length`` words. A shorter text is one shingle, its whole sequence;
        a text without words has none."""
        hashes = self.windows(length)
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist(), strict=True):
            if b - a >= length:
                found = np.sort(hashes[a:b - length + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for k in range(a, b):
                    whole = whole * _STEP + self.hashes[k:k + 1]
                yield mix(whole)
            else:
                yield np.zeros(0, np.uint64)
