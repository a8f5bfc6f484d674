"""Near copies of documents, by weighted MinHash signatures and an exact check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.similarity import SHINGLE_WORDS, band_keys, lists, similarity_groups, sketch, tune_bands
from churnlens.llm.tables import counted, read
from churnlens.llm.words import mix, shingles, slices, words
from churnlens.session import materialize

REGISTERS = 120
_ID_BITS = np.uint64(44)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def weighted_shingles(found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's number, the shingle and its weight, 1 + ln(times it occurs)."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    both, times = np.unique((owner << _ID_BITS) | (found >> (np.uint64(64) - _ID_BITS)), return_counts=True)
    return (both >> _ID_BITS).astype(np.int64), both & ((np.uint64(1) << _ID_BITS) - np.uint64(1)), 1 + np.log(times)


def prob_minhash(owner: np.ndarray, item: np.ndarray, weight: np.ndarray, texts: int, registers: int = REGISTERS,
                 slack: float = 2.0) -> np.ndarray:
    """Signatures that agree in a register with the probability Jaccard similarity of two weighted sets.

    Each item is a Poisson process whose rate is its weight; each of its arrivals
    falls on a register by chance, and a register keeps the item that arrives
    first.  Arrivals stop at a time by which all registers are likely full; the
    few texts that still have an empty one are done again with more ``slack``.
    """
    first = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, dtype=np.uint64)
    total = np.bincount(owner, weight, texts)
    limit = np.divide(registers * (np.log(registers) + slack), total, out=np.zeros(texts), where=total > 0)
    who, what, rate, time = owner, item, weight, np.zeros(len(item))
    state, draw = item * np.uint64(0x9E3779B97F4A7C15), 0
    while len(who):
        draw += 1
        state = mix(state + np.uint64(draw))
        time = time - np.log(_uniform(state)) / rate
        if draw > 1 and draw & (draw - 1) == 0:  # nothing after the last register's arrival can change a full signature
            limit = np.minimum(limit, first.reshape(texts, registers).max(axis=1))
        on = time <= limit[who]
        who, what, rate, time, state = who[on], what[on], rate[on], time[on], state[on]
        slot = who * registers + (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        kept[slot[won]] = what[won]
    kept = kept.reshape(texts, registers)
    missing = (total > 0) & np.isinf(first.reshape(texts, registers).max(axis=1))
    if missing.any():
        of = missing[owner]
        number = np.cumsum(missing) - 1
        kept[missing] = prob_minhash(number[owner[of]], item[of], weight[of], int(missing.sum()), registers, slack * 2)
    return kept


def plain_minhash(signature: np.ndarray, owner: np.ndarray, item: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Signatures of the same sets with equal weights, which differ only for texts that repeat a shingle."""
    plain = signature.copy()
    if repeats.any():
        of, number = repeats[owner], np.cumsum(repeats) - 1
        plain[repeats] = prob_minhash(number[owner[of]], item[of], np.ones(int(of.sum())), int(repeats.sum()), signature.shape[1])
    return plain


def text_id(text: Column) -> Column:
    """A 64-bit hash by which equal texts are one, with letters in lower case; null counts as empty."""
    return F.xxhash64(F.lower(F.coalesce(text, F.lit(""))))


def signatures(docs: DataFrame, registers: int = REGISTERS) -> DataFrame:
    """doc_id, id (of the text), words, distinct (how many distinct shingles), sketch, and the band keys, none for a text without words.

    A text that repeats shingles has the keys of its weighted signature and those of its plain one.  By the second it
    meets texts with the same shingles however often each repeats them.
    """
    bands, rows = tune_bands(registers)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            w = words(batch.column("text"))
            owner, item, weight = weighted_shingles(*shingles(w, SHINGLE_WORDS))
            signature = prob_minhash(owner, item, weight, batch.num_rows, registers)
            distinct = np.bincount(owner, minlength=batch.num_rows).astype(np.int32)
            repeats = np.bincount(owner, weight > 1, batch.num_rows) > 0
            plain = plain_minhash(signature, owner, item, repeats)
            keys = np.concatenate([band_keys(signature, bands, rows), band_keys(plain, bands, rows)], axis=1)
            used = np.repeat(np.stack([w.counts > 0, repeats], axis=1), bands, axis=1)
            ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("id"), pa.array(w.counts.astype(np.int32)), pa.array(distinct), sketch(plain), lists(keys[used], ends, pa.int64())],
                ["doc_id", "id", "words", "distinct", "sketch", "keys"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_id(F.col("text")).alias("id"), "text")
                .mapInArrow(sign, "doc_id long, id long, words int, distinct int, sketch array<long>, keys array<long>"))


def near_duplicates(docs: DataFrame, registers: int = REGISTERS) -> DataFrame:
    """The group of near copies of each document: doc_id, text_id, group_id (the least doc_id in it), group_size and kept.

    Two documents are linked if at least 0.8 of their distinct five-word shingles
    are common, with A-Z in lower case; groups are what links connect.  Bands of
    signatures, weighted by how often a shingle occurs and plain, find the candidates.  Equal texts are compared as one, so
    thousands of copies cost no more than one.

    One row per input row.  The document with the least id of a group is kept.
    A text without words, null or empty, is a group of its own; so is a row
    without an id.  Equal rows share one decision; rows with one id but different
    texts are documents of their own.  A text of fewer than five words is one shingle.
    """
    signed = materialize(signatures(docs, registers))

    def texts_of(ids: DataFrame) -> DataFrame:
        return docs.select(text_id(F.col("text")).alias("id"), "text").join(ids, "id").dropDuplicates(["id"])

    groups = counted(similarity_groups(signed.where("words > 0"), texts_of), row_bytes=24)
    marked = signed.select("doc_id", "id", "words").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    grouped = counted(marked.where("words > 0 and doc_id is not null").groupBy("component")
                            .agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), row_bytes=32)
    own = F.when((F.col("words") > 0) & F.col("doc_id").isNotNull(), F.col("component"))
    return (marked.withColumn("component", own).join(grouped, "component", "left")
                  .select("doc_id", F.col("id").alias("text_id"), F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
                  .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id"))))


def remove_near_duplicates(docs: DataFrame, registers: int = REGISTERS) -> DataFrame:
    """The documents without those of which a near copy with a smaller id stays; all columns as they are."""
    gone = counted(near_duplicates(docs, registers).where("not kept").select(F.col("doc_id").alias("_gone"), "text_id").distinct(), row_bytes=24)
    return docs.join(gone, (docs["doc_id"] == gone["_gone"]) & (text_id(docs["text"]) == gone["text_id"]), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))
