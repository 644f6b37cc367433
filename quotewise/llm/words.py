"""Vectorised word and shingle hashing over Arrow string columns.

A word is a maximal run of bytes other than the six ASCII white-space bytes
(0x20 and 0x09 to 0x0D), with A-Z lower-cased.  All of that holds on UTF-8
bytes, so a batch of texts is hashed with a few numpy passes over its buffer
instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

#: A 64-bit value for each byte; A-Z share the values of a-z.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]

#: Bytes hashed at a time, which bounds the temporary arrays.
_SLICE = 1 << 20

#: Bytes of text handled at a time in a Python task, which bounds its memory.
BLOCK = 4 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over their whole range."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:count]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about :data:`BLOCK` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + BLOCK, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's bounds in the word list."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word ends where its text ends
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte span; spans ascend without overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, origin + _SLICE, side="right")))
        part = data[origin:int(ends[stop - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * _powers(_BASE, len(part)), out=sums[1:])
        begin, end = starts[at:stop] - origin, ends[at:stop] - origin
        out[at:stop] = (sums[end] - sums[begin]) * _powers(_BASE_INVERSE, len(part))[begin]
        at = stop
    return mix(out)


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a string column, and each text's bounds in that list."""
    data, bounds = text_bytes(column)
    starts, ends, words = word_bounds(data, bounds)
    return hash_spans(data, starts, ends), words


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive words, by its first word."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, width):
        out = out * _SHINGLE_BASE + words[k:k + count]
    return mix(out)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``width``-word shingle hashes.

    A text with fewer words has its whole word sequence as the only shingle; a
    text without words has none.
    """
    words, bounds = hash_words(column)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        yield np.unique(hash_runs(words[begin:end], min(width, int(end - begin)))) if end > begin else words[:0]
