"""Groups of similar texts from colliding bands of their signatures."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.tables import counted
from churnlens.llm.words import mix, shingles, slices, words
from churnlens.session import materialize

#: Texts are similar if they share this part of their distinct shingles of SHINGLE_WORDS words.
SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Rounds in which texts meet one leader of each bucket, before all others that are left.
LEADER_ROUNDS = 2
#: Registers of which each text carries two bits, and how many must agree before two texts are compared.  Pairs at the
#: threshold agree in 102 on average, and miss the limit once in 10,000 times; pairs that share half agree in 75.
SKETCHED, AGREEING = 120, 87
_EVEN = 0x5555555555555555
#: 64-bit numbers in which a text's shingles are counted by parity.
PARITY_WORDS = 16


def tune_bands(registers: int, similarity: float = SIMILARITY, recall: float = 0.99) -> tuple[int, int]:
    """Bands and rows in a band: the longest rows by which a pair at the threshold is still found with ``recall``."""
    rows = max(r for r in range(1, registers + 1) if r == 1 or 1 - (1 - similarity**r) ** (registers // r) >= recall)
    return registers // rows, rows


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signature[:, : bands * rows].reshape(len(signature), bands, rows).astype(np.uint64)
    keys = np.arange(bands, dtype=np.uint64)[None, :] + np.zeros((len(signature), 1), dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def sketch(signature: np.ndarray) -> pa.Array:
    """Two bits of each of the first SKETCHED registers, in four numbers."""
    bits = (mix(signature[:, :SKETCHED].astype(np.uint64)) & np.uint64(3)).reshape(len(signature), 4, SKETCHED // 4)
    packed = (bits << (2 * np.arange(SKETCHED // 4, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
    return lists(packed.view(np.int64).ravel(), 4 * np.arange(len(signature) + 1), pa.int64())


def _agreeing() -> Column:
    """In how many sketched registers two texts agree."""
    differ = [F.get("sketch", i).bitwiseXOR(F.get("_sketch", i)) for i in range(4)]
    return SKETCHED - sum((F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(_EVEN))) for x in differ), F.lit(0))


def _may_be_similar(similarity: float) -> Column:
    """Whether two sets could be similar by their parities, which differ in no more bits than the sets have unshared items.

    Never false for a similar pair.
    """
    differ = sum((F.bit_count(F.get("parity", i).bitwiseXOR(F.get("_parity", i))) for i in range(PARITY_WORDS)), F.lit(0))
    return differ * (1 + similarity) <= (1 - similarity) * (F.col("n") + F.col("_n")) + 1e-6


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def distinct_shingles(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many distinct shingles each text has."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    both = np.unique((owner << np.uint64(44)) | (found >> np.uint64(20)))
    return np.bincount((both >> np.uint64(44)).astype(np.int64), minlength=len(bounds) - 1)


def shingle_sets(texts: DataFrame) -> DataFrame:
    """(id, grams, n, parity) of (id, text): the distinct shingles of each text as 32-bit hashes, their number, and its parity by hash."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, bounds = shingles(words(batch.column("text")), SHINGLE_WORDS)
            owner = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(bounds))
            both = np.unique((owner << np.uint64(32)) | (found >> np.uint64(32)))
            ends = np.searchsorted(both, np.arange(batch.num_rows + 1, dtype=np.uint64) << np.uint64(32))
            values = (both & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            bits = 64 * PARITY_WORDS
            slot = (both >> np.uint64(32)) * np.uint64(bits) + both % np.uint64(bits)
            odd = (np.bincount(slot.astype(np.int64), minlength=batch.num_rows * bits) & 1).astype(np.uint8)
            parity = lists(np.packbits(odd, bitorder="little").view(np.int64), PARITY_WORDS * np.arange(batch.num_rows + 1), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists(values, ends, pa.int32()), pa.array(np.diff(ends).astype(np.int32)), parity],
                                             ["id", "grams", "n", "parity"])

    return texts.select("id", "text").mapInArrow(grams, "id long, grams array<int>, n int, parity array<long>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Components (a, b) to join: those of pairs of sets whose exact Jaccard similarity is at least ``similarity``.

    ``pairs`` has a and b, the ids of two sets, and component_a and component_b.
    """
    pairs = counted(pairs, row_bytes=48)
    others = counted(pairs.select(F.col("b").alias("id")).distinct(), row_bytes=16)
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("_a")).join(pairs, "a")
    right = sets.join(others, "id").select(F.col("id").alias("b"), F.col("grams").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    return left.join(right, "b").where(both >= similarity * (F.size("_a") + F.size("_b") - both)).select(
        F.col("component_a").alias("a"), F.col("component_b").alias("b")).distinct()


def similarity_groups(units: DataFrame, texts_of: Callable[[DataFrame], DataFrame], similarity: float = SIMILARITY) -> DataFrame:
    """Connected components of similar texts: id and component (the least id), for those with a similar one.

    ``units`` has an id, equal for equal texts, distinct (how many distinct shingles the text has), sketch and keys, its band keys;
    ``texts_of`` gets a table of ids and returns their (id, text).  Texts with a common key are in one bucket.

    Not all pairs of a bucket are compared: each text first meets a leader of its
    bucket, and in later rounds a member of the bucket's largest component, if it
    isn't in that yet.  As each bucket names another member, a text meets many.  Then the pairs that could still join two components are compared, all of
    them, so the groups are those that all pairs would give.
    """
    bands = units.select("id", "distinct", "sketch", F.explode("keys").alias("key"))
    shared = counted(bands.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("key"), row_bytes=16)
    members = materialize(bands.join(shared, "key").distinct())
    sets = materialize(shingle_sets(texts_of(counted(members.select("id").distinct(), row_bytes=16))))
    links, groups = None, None
    close = F.least("distinct", "_distinct") >= similarity * F.greatest("distinct", "_distinct") - 1e-6
    close &= _agreeing() >= AGREEING
    for step in range(LEADER_ROUNDS + 1):
        now = members.select("*", F.col("id").alias("component")) if groups is None else (
            members.join(counted(groups, row_bytes=24), "id", "left").withColumn("component", F.coalesce("component", "id")))
        if step < LEADER_ROUNDS:
            order = F.xxhash64("id")
            if groups is not None:  # a member of the bucket's largest component, another one in each bucket
                sizes = counted(groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")), row_bytes=16)
                now = now.join(sizes, "component", "left")
                order = F.struct(-F.coalesce("size", F.lit(1)), F.xxhash64(F.lit(step), "key", "id"))
            leader = F.min(F.struct(order.alias("order"), F.col("id").alias("_id"),
                                    F.col("component").alias("_component"), F.col("distinct").alias("_distinct"), F.col("sketch").alias("_sketch")))
            other = now.groupBy("key").agg(leader.alias("_l")).select("key", "_l.*")
        else:
            sizes = now.groupBy("key", "component").count()
            main = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("_parts"))
            now = materialize(now.join(counted(main.where("_parts > 1").drop("_parts"), row_bytes=24), "key").join(sets.drop("grams"), "id"))
            other = now.where("component <> main").drop("main")
            other = other.select("key", *(F.col(c).alias(f"_{c}") for c in other.columns if c != "key"))
            # a pair outside the main component is met from both sides, and one is enough
            close &= ((F.col("component") == F.col("main")) | (F.col("id") < F.col("_id"))) & _may_be_similar(similarity)
        pairs = now.join(other, "key").where((F.col("component") != F.col("_component")) & close)
        if step == 0:
            pairs = pairs.groupBy("id").agg(F.min(F.struct("order", "_id")).alias("_l")).select("id", "_l._id", F.col("id").alias("component"), F.col("_l._id").alias("_component"))
        pairs = materialize(pairs.select(F.col("id").alias("a"), F.col("_id").alias("b"), F.col("component").alias("component_a"),
                                         F.col("_component").alias("component_b")).distinct())
        if groups is not None and pairs.isEmpty():
            continue
        found = materialize(similar_pairs(pairs, sets, similarity))
        links = found if links is None else links.union(found)
        groups = connected_components(links)
    return groups
