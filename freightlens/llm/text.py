"""Whole Arrow batches of text as byte arrays: cutting them into bounded slices, finding words, hashing them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# ASCII white space, which separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LONG_WORD = 64
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole rows of about ``max_bytes`` of text each (one longer row stands alone).

    Yields the rows, their UTF-8 bytes and the offsets of each row in them. NULL text counts as empty.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(column):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            end = min(end, len(column))
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def runs(mark: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of marked bytes; a run never crosses from one row into the next."""
    if not len(mark):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(mark) + 1, bool)
    edge[offsets] = True
    first = mark.copy()
    first[1:] &= ~mark[:-1] | edge[1:-1]
    last = mark.copy()
    last[:-1] &= ~mark[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, which the bytes marked in ``space`` part."""
    start, end = runs(~space[data], offsets)
    return start, end, rows_of(start, offsets)


def rows_of(position: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, position, "right") - 1


def power_table(base: int, n: int) -> np.ndarray:
    """Powers 0 to n-1 of an odd base modulo 2**64, kept for the next call."""
    known = _powers[base]
    if len(known) < n:
        known = np.full(n + n // 4, base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, of which any span's hash follows in constant time."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power_table(_BASE, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each span, whatever its position."""
    return mix((prefix[end] - prefix[start]) * power_table(_INVERSE, len(prefix))[start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each word. Long words, which could be built to collide in a polynomial hash, get XXH64."""
    out = span_hash(prefix_hash(data), start, end)
    for i in np.flatnonzero(end - start > _LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]].tobytes(), 7)
    return out


def joined_words(
    data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text with A-Z in lower case and one space after each word, with each word's start, end and row there."""
    ink = ~space[data]
    start, end, row = words(data, offsets, space)
    lengths = end - start
    new_start = np.cumsum(lengths + 1) - lengths - 1
    out = np.full(int(lengths.sum()) + len(start), 0x20, np.uint8)
    out[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(start)), lengths)] = LOWER[data[ink]]
    return out, new_start, new_start + lengths, row


def per_row(row: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of the weights (or the count) of each row's items."""
    return np.bincount(row, weights, minlength=n)[:n]
