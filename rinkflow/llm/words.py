"""Vectorised word hashing over Arrow string columns.

Texts arrive in tasks as Arrow arrays, whose UTF-8 bytes lie end to end in
one buffer.  Splitting into words, hashing the words and hashing word
n-grams are numpy operations over that buffer, so no Python string is made
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the numpy arrays of one task.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a slice of texts, in order.

    ``hashes`` are 64-bit word hashes, ``counts`` the words of each text,
    ``first`` the index of each text's first word; ``starts`` and ``ends``
    are byte positions in the slice's buffer.
    """
    hashes: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(row, rows, bytes, offsets)`` for runs of rows of up to ``limit`` text bytes.

    A null counts as an empty text; a text longer than ``limit`` comes alone.
    """
    column_ = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    n = len(column_)
    if n == 0:
        return
    _, offsets, data = column_.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column_.offset:column_.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop - row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


@lru_cache(maxsize=8)
def _letters(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash value of each byte (A-Z as a-z) and whether it belongs to words."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return mix(codes * np.uint64(_BASE) + np.uint64(1)), inside


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


def split_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """Words of texts given as bytes; ``separators`` are the bytes between words.

    Words never cross texts.  A-Z and a-z count as the same letters.
    """
    values, inside = _letters(separators)
    word = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], word))
    after = np.concatenate((word, [False]))
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    edges = np.searchsorted(starts, offsets)
    return Words(hashes, np.diff(edges), edges[:-1], starts, ends)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """64-bit hashes of all runs of ``n`` words; item ``i`` covers words ``i`` to ``i + n - 1``."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[i:i + size]
    return mix(out)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Sorted distinct ``n``-word shingles of each text.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    all_grams = grams(words.hashes, n)
    out = []
    for first, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= n:
            out.append(np.unique(all_grams[first:first + count - n + 1]))
        elif count:
            out.append(grams(words.hashes[first:first + count], count) ^ np.uint64(count))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
