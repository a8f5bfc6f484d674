"""Stretches of a text in which the same words come again and again, found by block convolution."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import mix, slices, words

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: A prime under 2**31 with roots of unity of order 2**27, and a generator of its units.
_PRIME, _GENERATOR = 15 * 2**27 + 1, 31
_P = np.uint64(_PRIME)
#: Numbers that are transformed at once.
_AT_ONCE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_AS_IS = np.arange(256, dtype=np.uint8)


@lru_cache(maxsize=64)
def _roots(half: int, back: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * half, or of its inverse."""
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
    root = pow(root, -1, _PRIME) if back else root
    out = np.ones(half, dtype=np.uint64)
    size = 1
    while size < half:
        out[size : 2 * size] = out[:size] * np.uint64(pow(root, size, _PRIME)) % _P
        size *= 2
    return out


def _forward(x: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    rows, size = x.shape
    half = size // 2
    while half:
        x = x.reshape(rows, -1, 2, half)
        u, v = x[:, :, 0], x[:, :, 1]
        x = np.stack([(u + v) % _P, (u + _P - v) * _roots(half, False) % _P], axis=2)
        half //= 2
    return x.reshape(rows, size)


def _backward(x: np.ndarray) -> np.ndarray:
    """Undo :func:`_forward`."""
    rows, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(rows, -1, 2, half)
        u, v = x[:, :, 0], x[:, :, 1] * _roots(half, True) % _P
        x = np.stack([(u + v) % _P, (u + _P - v) % _P], axis=2)
        half *= 2
    return x.reshape(rows, size) * np.uint64(pow(size, -1, _PRIME)) % _P


def zero_mismatches(blocks: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Where each block of B numbers occurs in the 2 * B - 1 numbers of its window, as a matrix of B places.

    The squared differences of a block and a place sum to a**2 + b**2 - 2 * a * b; the
    products come from one cyclic convolution.  All sums are exact modulo a prime
    near 2**31, so no occurrence is missed, and a false one is as rare as one in 2**31.
    """
    size = blocks.shape[1]
    a, b = np.zeros((2, len(blocks), 2 * size), dtype=np.uint64)
    a[:, :size], b[:, : 2 * size - 1] = blocks[:, ::-1], following
    products = _backward(_forward(a) * _forward(b) % _P)[:, size - 1 : 2 * size - 1]
    sums = np.zeros((len(b), 2 * size), dtype=np.uint64)
    np.cumsum(b[:, : 2 * size - 1] ** 2 % _P, axis=1, out=sums[:, 1:])
    squares = (a * a % _P).sum(axis=1)[:, None] + sums[:, size:] - sums[:, :size]
    return squares % _P == 2 * products % _P


class _Stretches:
    """Hashes of any stretch of a sequence, to tell how far two of its places agree."""

    def __init__(self, x: np.ndarray):
        self.size = len(x)
        power, self.inverse = np.ones((2, len(x) + 1), dtype=np.uint64)
        for out, base in ((power, _BASE), (self.inverse, pow(_BASE, -1, 1 << 64))):
            out[1:] = base
            np.multiply.accumulate(out, out=out)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(x * power[:-1], dtype=np.uint64)])

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def agree(self, a: np.ndarray, distance: np.ndarray, back: bool) -> np.ndarray:
        """How many items from ``a`` on, or before it, equal those ``distance`` later."""
        room = a if back else self.size - a - distance
        far = np.zeros(len(a), dtype=np.int64)
        step = 1 << max(int(room.max(initial=0)), 1).bit_length() - 1
        while step:
            more = np.minimum(far + step, room)
            start, end = (a - more, a - far) if back else (a + far, a + more)
            far = np.where(self._hash(start, end) == self._hash(start + distance, end + distance), more, far)
            step //= 2
        return far


def _next_same(x: np.ndarray) -> np.ndarray:
    """How far the next equal item is; the length of ``x`` if there is none."""
    order = np.argsort(x, kind="stable")
    same = x[order[1:]] == x[order[:-1]]
    out = np.full(len(x), len(x), dtype=np.int64)
    out[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return out


def find_runs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of each maximal run of a sequence of random 64-bit numbers, by start and period.

    A run of period q has a block of B numbers, B the largest power of two up to q, at
    a multiple of B, which comes again q places later.  For each B, blocks are looked
    up in the places B to 2 * B - 1 after them, and each occurrence is extended both
    ways.  Left out beforehand are blocks with a number that doesn't come again soon
    enough, and those deep inside a known run, which only yield multiples of its period.
    """
    start, end, period = (np.zeros(0, dtype=np.int64) for _ in range(3))
    furthest, size, stretches, small = _next_same(x), 1, None, x % _P
    while LEAST_PERIODS * size <= len(x):
        first = size * np.flatnonzero(furthest < 2 * size)
        if len(start):  # runs are sorted by start
            reach = np.concatenate([[0], np.maximum.accumulate(end)])[np.searchsorted(start, first, "right")]
            first = first[reach < first + 3 * size]
        for i in range(0, len(first), at_once := max(1, _AT_ONCE // size)):
            at = first[i : i + at_once, None]
            places = at + np.arange(size, 3 * size - 1)
            following = np.where(places < len(x), small[np.minimum(places, len(x) - 1)], np.uint64(0))
            block, shift = np.nonzero(zero_mismatches(small[at + np.arange(size)], following))
            a, d = at[block, 0], shift + size
            a, d = a[a + d + size <= len(x)], d[a + d + size <= len(x)]
            if not len(a):
                continue
            stretches = stretches or _Stretches(x)
            s, e = a - stretches.agree(a, d, True), a + d + stretches.agree(a, d, False)
            whole = (e - s >= np.maximum(LEAST_WORDS, LEAST_PERIODS * d)) & (e - d >= a + size)
            start, end, period = (np.concatenate([old, new[whole]]) for old, new in ((start, s), (end, e), (period, d)))
        order = np.lexsort([period, end, start])
        start, end, period = start[order], end[order], period[order]
        new = np.ones(len(start), dtype=bool)  # multiples of a period give the same run again
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        start, end, period = start[new], end[new], period[new]
        furthest = furthest[: len(furthest) // 2 * 2].reshape(-1, 2).max(axis=1)
        size *= 2
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        w = words(batch.column("text"), keep=_AS_IS)
        start, end, period = find_runs(mix(w.hashes + mix(w.owner.astype(np.uint64) + np.uint64(1))))
        owner = np.searchsorted(w.bounds, start, "right") - 1
        change = np.zeros(len(w.hashes) + 1, dtype=np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        kept = np.cumsum(change[:-1]) == 0
        texts = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            found = (text or "").encode().split()
            texts.append(b" ".join(compress(found, kept[w.bounds[i] : w.bounds[i + 1]].tolist())).decode())
        runs = pa.StructArray.from_arrays([pa.array(start - w.bounds[owner]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
        ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(texts, pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: doc_id, runs (start, length, period) and text, the text without them.

    A run is a stretch of words that repeats with its smallest period at least
    LEAST_PERIODS times, has at least LEAST_WORDS words and can't be made longer.
    Words are what white space parts, numbered from 0, in upper and lower case as they are.
    Of each run, the first period stays in the text; words are joined by one space.

    One row per input row, whatever its id; a null text counts as empty, and a
    text without words has no runs and becomes empty.  Each text is read whole by one task.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document of :func:`collapse_runs`: how many runs it has, its longest one, and digests of all runs and of the text.

    Of equally long runs the first counts, then the one with the smallest period.
    Digests are SHA-256; that of the runs is taken of a line ``start,length,period`` for each.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("_l.less")
    return found.withColumn("_l", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_l.start").alias("start"), length.alias("length"), F.col("_l.period").alias("period"),
        F.floor(1000 * length / F.col("_l.period")).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
