"""Words, shingles and hashes of many texts at once, from Arrow's own buffers.

An Arrow string column is one run of UTF-8 bytes plus offsets, so numpy can
hash every word of a batch in a few passes, without a Python object per word.
Hashes are polynomials over bytes modulo 2**64: with prefix sums the hash of any
byte range is one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_FOLD = np.arange(256)
_FOLD[65:91] += 32
FOLDED = _FOLD.astype(np.uint8)
"""Each byte with A-Z as a-z."""
FOLDED_VALUES = _BYTE_VALUES[_FOLD]
"""Value of each byte with A-Z read as a-z."""


class _Powers:
    """Powers of the base and of its inverse, grown to the longest range seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


class RangeHash:
    """64-bit hashes of byte ranges of ``data``."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        up, self._down = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows of a string column.

    A slice holds about ``most`` bytes, or one text that is longer; NULL counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_table(separators: bytes = WHITE_SPACE) -> np.ndarray:
    """For each byte, whether it separates words."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


_WHITE = word_table()


def word_ranges(data: np.ndarray, offsets: np.ndarray, separates: np.ndarray = _WHITE
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words begin in that list."""
    gap = separates[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # between bytes: a text begins or ends here
    edge[offsets] = True
    before = np.empty(len(data), dtype=bool)
    before[:1] = True
    before[1:] = gap[:-1]
    after = np.empty(len(data), dtype=bool)
    after[-1:] = True
    after[:-1] = gap[1:]
    starts = np.flatnonzero(~gap & (before | edge[:-1]))
    ends = np.flatnonzero(~gap & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_count(text: Column) -> Column:
    """Number of words of a text column, counted in the JVM; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def shingles(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's runs begin.

    ``words`` are word hashes, ``first`` the place of each text's first word.  A text with
    fewer words has them all as one run; a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    places = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(places[-1]) - places[:-1][text] + first[:-1][text]
    short = np.flatnonzero(counts[text] < size)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    hashes = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        part = mix(padded[at + k] + _U(k + 1))
        if len(short):
            part[short[counts[text[short]] <= k]] = 0
        hashes = hashes * _U(_BASE) + part
    return mix(hashes), places


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5,
                      separates: np.ndarray = _WHITE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a slice, A-Z read as a-z."""
    starts, ends, first = word_ranges(data, offsets, separates)
    hashes, places = shingles(RangeHash(data, FOLDED_VALUES)(starts, ends), first, size)
    return [np.unique(hashes[a:b]) for a, b in zip(places[:-1], places[1:])]


def ragged(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat).cast(kind))


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, separates: np.ndarray = _WHITE) -> np.ndarray:
    """A number for each word of ``word_ranges``, the same for equal words only, below their count."""
    letters = data[~separates[data]]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)
