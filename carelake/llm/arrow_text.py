"""Whole texts as flat byte arrays, so per-word work runs in numpy and Arrow instead of Python.

A text column of an Arrow batch is already one buffer of UTF-8 bytes plus offsets. The helpers
here find word boundaries in that buffer, build the array of words without copying strings, and
bound how much text is handled at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Byte to byte, with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Byte to the same byte.
AS_IS = np.arange(256, dtype=np.uint8)

#: Text bytes handled at a time; work arrays take some 30 times as much memory.
SLICE_BYTES = 2 << 20

#: Odd factors for the bytes of a word by their place.
LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its ``len + 1`` offsets into them; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of at most ``limit`` text bytes (one row may exceed it)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings that lie end to end in ``data``."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    )


def words(column: pa.Array, between: np.ndarray = WHITE, case: np.ndarray = LOWER) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts as one binary array, and each text's word count.

    A word is a run of bytes other than those that ``between`` marks. ``case`` maps its bytes, as a
    rule to lower-case A-Z.
    """
    data, offsets = flat_text(column)
    if not len(data):
        return binary_array(data, np.zeros(1, np.int64)), np.zeros(len(offsets) - 1, np.int64)
    solid = ~between[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = solid[edges]  # a text's first byte starts a word even if the text before ends in one
    place = np.flatnonzero(first)
    kept = np.cumsum(solid, dtype=np.int64)
    starts = np.append(kept[place] - 1, kept[-1])
    counts = np.diff(np.searchsorted(place, offsets))
    data = data[solid]
    return binary_array(case[data], starts), counts


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + length - 1`` of every range, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each consecutive run of ``counts`` values; 0 for an empty run."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit spread over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _layout(found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array and the offsets into them."""
    offsets = np.frombuffer(found.buffers()[1], np.int32)[found.offset : found.offset + len(found) + 1].astype(np.int64)
    return np.frombuffer(found.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(found: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, none of which is empty."""
    if not len(found):
        return np.empty(0, np.uint64)
    data, offsets = _layout(found)
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    return mixed(np.add.reduceat((data + np.uint64(1)) * LETTERS[place & 4095], offsets[:-1]) + lengths.astype(np.uint64))


def byte_grams(found: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word with the ``order`` bytes before it, as one number.

    Words are read with a space at each end; the leading one is context only, and missing bytes
    before it are 0. Also returns the number of grams per word.
    """
    if not len(found):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    data, offsets = _layout(found)
    lengths = np.diff(offsets)
    starts = np.cumsum(lengths + order + 1) - lengths
    padded = np.zeros(starts[-1] + lengths[-1] + 1, np.int64)
    padded[starts - 1] = padded[starts + lengths] = 0x20
    padded[ranges(starts, lengths)] = data
    at = ranges(starts, lengths + 1)
    gram = np.zeros(len(at), np.int64)
    for back in range(order, -1, -1):
        gram = gram << 8 | padded[at - back]
    return gram, lengths + 1
