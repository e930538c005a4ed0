"""Hashes of words and word shingles for whole Arrow batches of text, computed with numpy.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased.  All work is on UTF-8 bytes, so a
batch costs a few vector operations per byte, whatever the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SHINGLE_WORDS = 5

# Odd multiplier of the rolling polynomial over bytes; odd numbers have inverses modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
# Bytes hashed at once: bounds the working arrays, whatever the length of a text.
_STEP = 1 << 20


def bound_batches(spark: SparkSession, most: int = 1 << 23) -> None:
    """Has the session send at most ``most`` bytes to a Python worker at a time; a batch of long texts would fill it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most))


def pieces(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Start and number of rows of pieces with about ``most`` bytes of text, so that working arrays stay small."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
        yield at, to - at
        at = to


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, of a key and a text, in batches with little text each."""
    for batch in batches:
        for at, size in pieces(batch.column(1)):
            yield batch.slice(at, size)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values, so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column in a row, and where each text starts and ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _step_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for one step; every step of every batch needs the same."""
    return _powers(_BASE, _STEP), _powers(pow(_BASE, -1, 1 << 64), _STEP)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and the range of words of each text.

    The hash of a word is a polynomial of its bytes, read off running sums.
    """
    separator = np.zeros(256, dtype=bool)
    separator[[32, 9, 10, 11, 12, 13]] = True
    value = np.arange(256, dtype=np.uint64) + np.uint64(1)
    value[65:91] += np.uint64(32)
    gap = separator[data]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first, last = ~gap, ~gap
    if len(data):
        first[1:] &= gap[:-1]
        last[:-1] &= gap[1:]
        first[inner] = ~gap[inner]
        last[inner - 1] = ~gap[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    power, inverse = _step_powers()
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _STEP, side="right")))
        lo, hi = starts[at], ends[to - 1]
        if len(power) < hi - lo:
            power, inverse = _powers(_BASE, hi - lo), _powers(pow(_BASE, -1, 1 << 64), hi - lo)
        total = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(value[data[lo:hi]] * power[:hi - lo], out=total[1:])
        s, e = starts[at:to] - lo, ends[at:to] - lo
        hashes[at:to] = (total[e] - total[s]) * inverse[s]
        at = to
    return mix(hashes), starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray,
                   size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words of each text, in order, and the range of each text.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.empty(int(made.sum()), dtype=np.uint64)
    whole = np.repeat(counts < size, made)
    if len(words) >= size:
        rolled = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for k in range(size):
            rolled = rolled * _WORD_BASE + words[k:len(words) - size + 1 + k]
        room = np.repeat(bounds[1:], counts) - np.arange(len(words))
        out[~whole] = rolled[room[:len(rolled)] >= size]
    short = np.flatnonzero((counts > 0) & (counts < size))
    value = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        value[more] = value[more] * _WORD_BASE + words[bounds[short[more]] + k]
    out[whole] = value + counts[short].astype(np.uint64)
    return mix(out), np.concatenate([[0], np.cumsum(made)])
