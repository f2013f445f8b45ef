"""Words and word shingles of many texts at once, as 64-bit hashes, from Arrow buffers.

A word's hash is a polynomial in its bytes modulo 2**64, so all words of a batch follow from
one running sum over its bytes. Words are ``[^\\x20\\x09-\\x0D]+`` unless a caller gives other
separators; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled in one step; one longer text is a step of its own.
STEP_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
_powers = {}


class Words(NamedTuple):
    """Words of consecutive texts: text i has hashes[first[i]:first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, STEP_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Steps of (number of the first text, bytes, offsets of the texts in them); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, fold: np.ndarray = LOWER, stem: int = 0) -> Words:
    """The words of one step of texts(); with stem, only their first bytes count for the hash."""
    n = len(data)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < n]
    begins[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((fold[data].astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    until = np.minimum(starts + stem, ends) if stem else ends
    hashes = (sums[until] - sums[starts]) * powers(pow(BASE, -1, 2**64), n + 1)[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of size words, and the first of each text; a shorter text is one run."""
    count, lengths = len(found.hashes), np.diff(found.first)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    whole = np.arange(count) + size <= np.repeat(found.first[1:], lengths)
    runs, short = np.zeros(count, np.uint64), []
    for j in range(size):
        runs = mix(runs * np.uint64(BASE) + padded[j : j + count])
        at = found.first[:-1][lengths == j + 1]
        if j + 1 < size and len(at):
            short.append((at, mix(runs[at] ^ np.uint64(j + 1))))
    for at, run in short:
        runs[at], whole[at] = run, True
    return runs[whole], np.concatenate([[0], np.cumsum(whole)])[found.first]
