"""Whole texts as flat NumPy arrays.

An Arrow batch of strings already is one byte buffer with offsets. The helpers
here expose it that way, so that hashing and splitting run over millions of
bytes per NumPy call instead of once per row. Long batches are handled in
slices of whole documents, which bounds the memory of the eight-byte
intermediates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string column as UTF-8 bytes; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if len(filled) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = filled.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about ``limit`` bytes; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


class SpanHashes:
    """64-bit hashes of any spans of one byte array, from prefix sums.

    Spans of equal bytes have equal hashes wherever they stand. ``fold`` maps
    each byte first, for instance to lower case.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, fold: np.ndarray | None = None) -> None:
        n = len(data)
        if len(SpanHashes._powers) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            for name, step in (("_powers", _MULTIPLIER), ("_inverses", _INVERSE)):
                steps = np.full(size, step, np.uint64)
                steps[0] = 1
                setattr(SpanHashes, name, np.multiply.accumulate(steps))
        table = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data] * SpanHashes._powers[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * SpanHashes._inverses[starts] + (ends - starts).astype(np.uint64))


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the words of each text, A-Z in lower case.

    Words are runs of bytes other than space, tab, line and page breaks. The
    words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first = np.flatnonzero(starts)
    hashes = SpanHashes(data, LOWER_CASE).of(first, np.flatnonzero(ends) + 1)
    return hashes, np.searchsorted(first, offsets)


_STEPS = mix(np.arange(101, 133, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of runs of ``words`` words.

    A text with fewer words has one hash, of all of them; one without words
    has none.
    """
    hashes, bounds = word_hashes(data, offsets)
    n = len(hashes) - words + 1
    runs = np.zeros(max(n, 0), np.uint64)
    for k in range(words):
        runs += hashes[k : k + max(n, 0)] * _STEPS[k]
    runs = mix(runs)
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= words:
            sets.append(np.unique(runs[first : last - words + 1]))
        elif last > first:
            short = (hashes[first:last] * _STEPS[: last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
