"""Words and word shingles of Arrow text columns as hash arrays.

Python tasks get documents as Arrow batches.  These helpers work on the bytes of
a whole batch at once, so that no Python string is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_STEP = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that end a word: ASCII white space only, or all ASCII but letters and digits.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_STEP + 1, _BASE)
_INV = _powers(_STEP + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))


@dataclass
class Words:
    """Words of a batch of texts; those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data and at[-1] > at[0] else np.zeros(int(at[-1]), dtype=np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each stretch of ``data``, bytes or hashes, from running sums; ``ends`` must not fall."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _STEP, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        power, inverse = (_POW, _INV) if b - a <= _STEP else (_powers(b - a + 1, _BASE), _powers(b - a + 1, _INV[1]))
        total = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum((data[a:b].astype(np.uint64) + np.uint64(1)) * power[: b - a], out=total[1:])
        out[i:j] = (total[ends[i:j] - a] - total[starts[i:j] - a]) * inverse[starts[i:j] - a]
        i = j
    return mix(out)


def words(texts: pa.Array, breaks: np.ndarray = SPACE, keep: np.ndarray = _LOWER) -> Words:
    """Find and hash the words of each text; ASCII letters are lower-cased first."""
    data, offsets = text_bytes(texts)
    data = keep[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), stretch_hashes(data, starts, ends))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and the bounds of each text's share.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = w.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(bounds[-1]) + np.repeat(w.bounds[:-1] - bounds[:-1], n)
    end = np.repeat(w.bounds[1:], n)
    out = np.full(len(at), size, dtype=np.uint64)
    for k in range(size):
        there = at + k < end
        value = w.hashes[np.minimum(at + k, max(len(w.hashes) - 1, 0))] if len(at) else out
        out = out * _BASE + np.where(there, value, np.uint64(0))
    return mix(out), bounds


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each have about ``size`` bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
