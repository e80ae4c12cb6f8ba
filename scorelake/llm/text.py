"""Whole-column text helpers on the bytes of Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts on end, and the offsets where each begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def runs_of_texts(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive texts (first, end) of together at most ``limit`` bytes, or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = max(end, first + 1)
        yield first, end
        first = end


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words do not run across texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~is_space(data)
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | fresh[:-1])), np.flatnonzero(inside & (~after | fresh[1:])) + 1


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def first_of_equals(values: np.ndarray) -> np.ndarray:
    """Which entries of a sorted array differ from the one before."""
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return fresh


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span [start, end) of bytes, equal for equal spans.

    Differences of one running polynomial sum, shifted back to the span's start,
    so the cost does not depend on how long or how many the spans are.
    """
    base = np.uint64(0x9E3779B97F4A7C15)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    n = len(data) + 1
    sums = np.zeros(n, np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _powers(base, n)[:-1]
    np.cumsum(terms, out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _powers(inverse, n)[starts])


POWERS_KEPT = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _kept_powers(base)[:n] if n <= POWERS_KEPT else _new_powers(base, n)


@lru_cache
def _kept_powers(base: np.uint64) -> np.ndarray:
    return _new_powers(base, POWERS_KEPT)


def _new_powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def word_shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``words`` words, and where each text's begin.

    A-Z count as a-z and white space does not matter; a text of fewer words is one shingle.
    """
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    starts, ends = word_bounds(lower, offsets)
    hashes = np.append(span_hashes(lower, starts, ends), np.zeros(words, np.uint64))
    bounds = np.searchsorted(starts, offsets)
    end = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(starts))
    begins = np.flatnonzero((at + words <= end) | (at == np.repeat(bounds[:-1], np.diff(bounds))))
    shingles = np.zeros(len(begins), np.uint64)
    for k in range(words):
        inside = begins + k < end[begins]
        shingles = mix64(shingles + np.uint64(k)) + np.where(inside, hashes[begins + k], np.uint64(0))
    return shingles, np.searchsorted(begins, bounds)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two shingle sets; two empty sets are equal."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both) if len(a) or len(b) else 1.0
