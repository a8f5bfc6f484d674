"""Documents that hold passages of a benchmark, also where their parts are in another order."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.near_duplicates import text_id
from churnlens.llm.tables import counted, read
from churnlens.llm.words import PUNCTUATION, shingles, slices, words

#: Shortest run of common words that counts, and the part of an item's words that such runs must cover.
TILE_WORDS = 5
COVERAGE = 0.5
#: Bytes of benchmark text that are compared with all documents in one pass.
BLOCK_BYTES = 8 << 20
_FILTER = np.uint64((1 << 22) - 1)


class Items:
    """A block of benchmark items with the places of all their seeds, runs of TILE_WORDS words."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        w = words(pa.array(texts, pa.string()), PUNCTUATION)
        seeds, bounds = shingles(w, TILE_WORDS)
        item = np.repeat(np.arange(len(ids)), np.diff(bounds))
        whole = w.counts[item] >= TILE_WORDS
        order = np.argsort(seeds[whole], kind="stable")
        self.ids, self.sizes = ids, w.counts
        self.seeds, self.item = seeds[whole][order], item[whole][order]
        self.place = (np.arange(len(seeds)) - bounds[item])[whole][order]
        self.maybe = np.zeros(int(_FILTER) + 1, dtype=bool)
        self.maybe[(self.seeds & _FILTER).astype(np.int64)] = True

    def common(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a place in ``found`` and a seed (by number) with the same hash."""
        at = np.flatnonzero(self.maybe[(found & _FILTER).astype(np.int64)])
        low, high = (np.searchsorted(self.seeds, found[at], side) for side in ("left", "right"))
        n = high - low
        return np.repeat(at, n), np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


def tiles(item_places: np.ndarray, doc_places: np.ndarray, size: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: the longest common run that is free, again and again.

    Takes the places of common seeds and returns tiles (words, place in the item,
    place in the document), none of which overlap on either side.
    """
    order = np.lexsort((doc_places, doc_places - item_places))
    i, j = item_places[order], doc_places[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(j) != 1) | (np.diff(i) != 1)]))
    lengths = np.diff(np.append(new, len(i))) + size - 1
    queue = [(-int(n), int(a), int(b)) for n, a, b in zip(lengths, i[new], j[new], strict=True)]
    heapq.heapify(queue)
    in_item, in_doc, out = set(), set(), []
    while queue:
        n, a, b = heapq.heappop(queue)
        free = [k for k in range(-n) if a + k not in in_item and b + k not in in_doc]
        if len(free) == -n:
            out.append((-n, a, b))
            in_item.update(range(a, a - n))
            in_doc.update(range(b, b - n))
            continue
        for stretch in np.split(np.array(free, dtype=int), np.flatnonzero(np.diff(free) > 1) + 1):
            if len(stretch) >= size:
                heapq.heappush(queue, (-len(stretch), a + int(stretch[0]), b + int(stretch[0])))
    return out


def _leaks(items: Items, batch: pa.RecordBatch, coverage: float) -> Iterator[tuple]:
    w = words(batch.column("text"), PUNCTUATION)
    found, bounds = shingles(w, TILE_WORDS)
    at, seed = items.common(found)
    doc = np.searchsorted(bounds, at, "right") - 1
    pair = doc * len(items.ids) + items.item[seed]
    order = np.argsort(pair, kind="stable")
    cuts = np.flatnonzero(np.diff(pair[order], prepend=-1, append=-1)) if len(order) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        own = order[a:b]
        d, item = divmod(int(pair[own[0]]), len(items.ids))
        need = coverage * items.sizes[item]
        places = items.place[seed[own]]
        if len(np.unique(places[:, None] + np.arange(TILE_WORDS))) < need:
            continue
        taken = tiles(places, at[own] - bounds[d])
        if (covered := sum(t[0] for t in taken)) >= need:
            yield d, items.ids[item], covered / float(items.sizes[item]), len(taken), min(t[2] for t in taken)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each pair of a document and a benchmark item of which it has at least half the words in common runs.

    Words are compared without case (A-Z) and ASCII punctuation.  Returns doc_id, text_id (a hash of the text),
    item_id, coverage (part of the item's words), tiles (common runs) and
    first_word (where the first run begins in the document, from 0).  Documents
    without a leak have no row.

    Documents are read once for each block of benchmark items; a block has about
    ``block_bytes`` bytes and is all that a task holds of the benchmark.  Items of fewer than
    five words are never found.  Null texts have no words; null ids are returned
    as they are; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_id(F.col("text")).alias("text_id"), "text")
    schema = "doc_id long, text_id long, item_id long, coverage double, tiles int, first_word int"
    out = None
    for number in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).select(F.col("item_id").cast("long"), "text").collect()
        shared = spark.sparkContext.broadcast(Items([r[0] for r in own], [r[1] or "" for r in own]))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = list(_leaks(shared.value, batch, coverage))
                of = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(of), batch.column("text_id").take(of), pa.array([f[1] for f in found], pa.int64()),
                     pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.int32()), pa.array([f[4] for f in found], pa.int32())],
                    ["doc_id", "text_id", "item_id", "coverage", "tiles", "first_word"])

        part = rows.mapInArrow(find, schema)
        out = part if out is None else out.union(part)
    return out


def remove_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents without those that hold a benchmark item; all columns as they are."""
    gone = counted(benchmark_leaks(docs, benchmark, coverage).select(F.col("doc_id").alias("_gone"), "text_id").distinct(), row_bytes=24)
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone"]) & (text_id(docs["text"]) == gone["text_id"]), "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in all documents."""
    return benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
