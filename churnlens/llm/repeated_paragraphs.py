"""Paragraphs that repeat, exactly or nearly, across documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.similarity import SHINGLE_WORDS, band_keys, distinct_shingles, lists, similarity_groups, sketch, tune_bands
from churnlens.llm.tables import counted, read
from churnlens.llm.words import Words, mix, shingles, slices, stretch_hashes, text_bytes, words
from churnlens.session import materialize

REGISTERS = 120
#: Shorter paragraphs repeat by chance or by custom, and stay.
PARAGRAPH_WORDS = 25


@dataclass
class Lines:
    """The lines with words of a batch of texts; the words of line i are ``bounds[i]`` to ``bounds[i + 1]``."""

    words: Words
    bounds: np.ndarray
    owner: np.ndarray  #: the text of each line
    number: np.ndarray  #: its number in the text, from 0, counting lines without words


def lines_of(texts: pa.Array) -> Lines:
    w, (_, offsets) = words(texts), text_bytes(texts)
    breaks = np.flatnonzero(w.data == 10)
    line, owner = np.searchsorted(breaks, w.starts), w.owner
    first = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    return Lines(w, np.append(first, len(line)), owner[first], line[first] - np.searchsorted(breaks, offsets[:-1])[owner[first]])


def paragraphs(docs: DataFrame, least_words: int = PARAGRAPH_WORDS) -> DataFrame:
    """Lines of enough words, and whole runs of neighbouring shorter lines that have enough together.

    Returns doc_id, paragraph (the number of the first line, from 0), lines (the
    numbers of all), id (a hash of the text) and text.  Lines without words don't count.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = lines_of(batch.column("text"))
            short = np.diff(x.bounds) < least_words
            begin = np.flatnonzero(np.append(True, ~(short[1:] & short[:-1]) | (x.owner[1:] != x.owner[:-1]))[: len(short)])
            end = np.append(begin[1:], len(short))[: len(begin)]
            enough = x.bounds[end] - x.bounds[begin] >= least_words
            begin, end = begin[enough], end[enough]
            a, b = x.words.starts[x.bounds[begin]], x.words.ends[x.bounds[end] - 1]
            text = [x.words.data[i:j].tobytes().decode("utf-8", "replace") for i, j in zip(a, b, strict=True)]
            numbers = [x.number[i:j] for i, j in zip(begin, end, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(x.owner[begin])), pa.array(x.number[begin].astype(np.int32)),
                                              pa.array(numbers, pa.list_(pa.int32())), pa.array(text, pa.string())], ["doc_id", "paragraph", "lines", "text"])

    text = F.lower("text")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, paragraph int, lines array<int>, text string")
                .select("doc_id", "paragraph", "lines", F.xxhash64(text).alias("id"), text.alias("text")))


def short_passages(docs: DataFrame, least_words: int = PARAGRAPH_WORDS) -> DataFrame:
    """The shortest runs of lines with enough words that begin or end with each shorter line.

    Any passage of twice as many words holds, for each of its shorter lines, such a
    run, whatever is around the passage.  Returns doc_id, paragraph (the number of the first
    line), lines (the numbers of the shorter ones) and passage (a hash of the words).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = lines_of(batch.column("text"))
            short = np.diff(x.bounds) < least_words
            at, n = np.flatnonzero(short), len(short)
            end = np.searchsorted(x.bounds, x.bounds[at] + least_words)
            begin = np.searchsorted(x.bounds, x.bounds[at + 1] - least_words, "right") - 1
            runs = np.concatenate([np.stack([at, end], axis=1)[end <= n], np.stack([begin, at + 1], axis=1)[begin >= 0]])
            begin, end = np.unique(runs[x.owner[runs[:, 0]] == x.owner[runs[:, 1] - 1]], axis=0).T
            before = np.concatenate([[0], np.cumsum(short)])
            bounds = np.concatenate([[0], np.cumsum(before[end] - before[begin])])
            inside = at[np.arange(bounds[-1]) + np.repeat(before[begin] - bounds[:-1], np.diff(bounds))]
            found = stretch_hashes(x.words.hashes, x.bounds[begin], x.bounds[end])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(x.owner[begin])), pa.array(x.number[begin].astype(np.int32)),
                                              lists(x.number[inside].astype(np.int32), bounds, pa.int32()), pa.array(found.view(np.int64))], ["doc_id", "paragraph", "lines", "passage"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, paragraph int, lines array<int>, passage long")


def in_several_places(places: DataFrame, place: Column) -> DataFrame:
    """The places of passages that have more than one, with kept, the first of them, and first_place, whether this is it."""
    firsts = counted(places.groupBy("passage").agg(F.min(place).alias("kept"), F.max(place).alias("_last")).where(~F.col("kept").eqNullSafe(F.col("_last")))
                           .select("passage", "kept"), row_bytes=40)
    return places.join(firsts, "passage").withColumn("first_place", place.eqNullSafe(F.col("kept")))


def shared_lines(places: DataFrame) -> DataFrame:
    """Lines of all places of passages that repeat: doc_id, paragraph, passage, kept_doc_id, kept_paragraph and first_place."""
    return in_several_places(places, F.struct("doc_id", "paragraph")).select(
        "doc_id", F.explode("lines").alias("paragraph"), "passage", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.paragraph").alias("kept_paragraph"), "first_place")


def _sliding(x: np.ndarray, size: int, of: np.ufunc) -> np.ndarray:
    """``of`` over each ``size`` values in a row, by doubling."""
    done, n = 1, len(x) - size + 1
    while done < size:
        step = min(done, size - done)
        x = of(x[: len(x) - step], x[step:])
        done += step
    return x[: max(n, 0)]


def inner_passages(docs: DataFrame, least_words: int = PARAGRAPH_WORDS) -> DataFrame:
    """Chosen stretches of ``least_words`` words anywhere in the texts, whatever lines they are in.

    Returns doc_id, at (the first word, counted in the text), paragraph (its line), passage (a hash of
    the words) and lines (the part of each line: paragraph, first_word and last_word).

    Of each ``least_words`` + 1 stretches in a row, the one with the least hash is chosen.  So the words themselves
    decide, and two texts that share twice ``least_words`` words in a row share a chosen stretch, wherever it stands
    and wherever lines end.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = lines_of(batch.column("text"))
            line = np.repeat(np.arange(len(x.bounds) - 1), np.diff(x.bounds))
            text = x.owner[line]
            n = max(len(line) - least_words + 1, 0)
            start = np.arange(n)
            inside = text[:n] == text[least_words - 1 :]
            found = stretch_hashes(x.words.hashes, start, start + least_words)
            whole = text[: max(n - least_words, 0)] == text[2 * least_words - 1 :]
            least = np.where(whole, _sliding(found, least_words + 1, np.minimum), np.uint64(0))
            edge = np.zeros(least_words, dtype=np.uint64)
            at = np.flatnonzero(inside & (_sliding(np.concatenate([edge, least, edge]), least_words + 1, np.maximum) == found)) if len(least) else np.zeros(0, dtype=np.int64)
            count = line[at + least_words - 1] - line[at] + 1
            ends = np.concatenate([[0], np.cumsum(count)])
            part = np.arange(ends[-1]) + np.repeat(line[at] - ends[:-1], count)
            first = np.maximum(np.repeat(at, count), x.bounds[part]) - x.bounds[part]
            last = np.minimum(np.repeat(at + least_words, count), x.bounds[part + 1]) - 1 - x.bounds[part]
            parts = pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in (x.number[part], first, last)], ["paragraph", "first_word", "last_word"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text[at])), pa.array((at - x.words.bounds[text[at]]).astype(np.int32)), pa.array(x.number[line[at]].astype(np.int32)),
                                              pa.array(found[at].view(np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)], ["doc_id", "at", "paragraph", "passage", "lines"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        choose, "doc_id long, at int, paragraph int, passage long, lines array<struct<paragraph: int, first_word: int, last_word: int>>")


def shared_stretches(places: DataFrame) -> DataFrame:
    """Stretches of lines that other places have too: doc_id, paragraph, first_word, last_word, passage, kept_doc_id, kept_paragraph and first_place."""
    shared = in_several_places(places, F.struct("doc_id", "at", "paragraph")).select("doc_id", "passage", "kept", "first_place", F.inline("lines"))
    in_line = Window.partitionBy("doc_id", "paragraph", "first_place").orderBy("first_word", "last_word")
    starts = F.coalesce(F.col("first_word") - F.lag("last_word").over(in_line) > 2, F.lit(False)).cast("int")
    return (shared.withColumn("_starts", starts).withColumn("_stretch", F.sum("_starts").over(in_line)).groupBy("doc_id", "paragraph", "first_place", "_stretch")
                  .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.min(F.struct("kept", "passage")).alias("_k"))
                  .select("doc_id", "paragraph", "first_word", "last_word", "_k.passage", F.col("_k.kept.doc_id").alias("kept_doc_id"), F.col("_k.kept.paragraph").alias("kept_paragraph"), "first_place"))


def minhash(places: DataFrame, registers: int = REGISTERS) -> DataFrame:
    """The places of paragraphs with words, sketch and keys, their MinHash band keys, in place of the text."""
    bands, rows = tune_bands(registers)
    seeds = mix(np.arange(1, 2 * registers + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(2, registers)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            w = words(batch.column("text"))
            found, bounds = shingles(w, SHINGLE_WORDS)
            some = np.diff(bounds) > 0
            least = np.zeros((batch.num_rows, registers), dtype=np.uint64)
            if len(found):
                for k in range(registers):
                    least[some, k] = np.minimum.reduceat(found * (seeds[0, k] | np.uint64(1)) + seeds[1, k], bounds[:-1][some])
            ends = np.concatenate([[0], np.cumsum(some * bands)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "paragraph", "lines", "id")), pa.array(distinct_shingles(found, bounds).astype(np.int32)), sketch(least), lists(band_keys(least, bands, rows)[some].ravel(), ends, pa.int64())],
                ["doc_id", "paragraph", "lines", "id", "distinct", "sketch", "keys"])

    return places.mapInArrow(sign, "doc_id long, paragraph int, lines array<int>, id long, distinct int, sketch array<long>, keys array<long>")


def repeated_places(docs: DataFrame, least_words: int = PARAGRAPH_WORDS) -> DataFrame:
    """All places of the paragraphs that :func:`repeated_paragraphs` finds, also those that stay.

    The columns are the same, and first_place, which is true where a passage stands first.  A line
    that is the first place of one passage and repeats another is listed as the repeat.
    """
    signed = materialize(minhash(paragraphs(docs, least_words)))

    def texts_of(ids: DataFrame) -> DataFrame:
        return paragraphs(docs, least_words).select("id", "text").join(ids, "id").dropDuplicates(["id"])

    groups = counted(similarity_groups(signed, texts_of), row_bytes=24)
    places = signed.select("doc_id", "paragraph", "lines", "id").join(groups, "id", "left").withColumn("passage", F.coalesce("component", "id"))
    found = shared_lines(places).union(shared_lines(materialize(short_passages(docs, least_words))))
    whole = counted(found.groupBy("doc_id", "paragraph").agg(F.min(F.struct("first_place", "kept_doc_id", "kept_paragraph", "passage")).alias("_first"))
                         .select("doc_id", "paragraph", "_first.passage", "_first.kept_doc_id", "_first.kept_paragraph", "_first.first_place"), row_bytes=48)
    parts = shared_stretches(materialize(inner_passages(docs, least_words)))
    listed = whole.select(F.col("doc_id").alias("_doc_id"), F.col("paragraph").alias("_paragraph"), F.col("first_place").alias("_stays"))
    parts = parts.join(listed, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("paragraph") == F.col("_paragraph")) & (F.col("first_place") | ~F.col("_stays")), "left_anti")
    return whole.unionByName(parts, allowMissingColumns=True)


def repeated_paragraphs(docs: DataFrame, least_words: int = PARAGRAPH_WORDS) -> DataFrame:
    """The paragraphs to remove since an earlier one is the same or nearly so.

    Paragraphs are similar if 0.8 of their distinct five-word shingles are common;
    those that similarity connects are one passage, and its first place, by document
    id and paragraph, stays.  Returns doc_id, paragraph, passage (an id), kept_doc_id,
    kept_paragraph, first_word and last_word, one row for each line to remove, or for each
    stretch of a line that stays otherwise; only stretches have first_word and last_word, counted from 0.

    Runs of shorter lines are paragraphs too.  Parts of them that repeat exactly
    are found by themselves, also where other lines are around them.  So are passages of
    twice ``least_words`` words or more that repeat exactly anywhere, inside longer lines or across
    the ends of lines; up to ``least_words`` words may stay at both ends of those.

    Equal paragraphs are compared once, by a hash.  Null texts have no
    paragraphs.  Null ids come first.  Rows that repeat an id and a text are one
    document.  A text without repeats, or an empty table, gives no rows.
    """
    return repeated_places(docs, least_words).where("not first_place").drop("first_place")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All places of the paragraphs that repeat among all documents."""
    return repeated_places(read(spark, data_dir, "documents"))
