"""The language of a text, by known words first and by parts of words where they are unknown."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import fold, read
from churnlens.llm.words import Words, slices, words

UNKNOWN = "und"
#: Labelled documents from which words are learned (about), and words kept of each language.
SAMPLE_DOCUMENTS = 10_000
KNOWN_WORDS = 5_000
#: Lengths of the word parts that stand in for unknown words, longest first.
PARTS = (5, 4, 3, 2, 1)
#: Words that a task remembers besides the known ones.
_REMEMBERED = 300_000
#: ASCII other than letters ends a word; other characters are looked at when a word is new.
_BREAKS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
letters = re.compile(r"[^\W\d_]+").findall


def _parts(word: str, n: int) -> Iterator[str]:
    word = f"<{word}>" if n > 1 else word
    return (word[i : i + n] for i in range(len(word) - n + 1))


class LanguageModel:
    """Log frequencies of words and word parts in each language."""

    def __init__(self, counts: dict[str, dict[str, int]], documents: dict[str, int]) -> None:
        """``counts``: times of each word by language; ``documents``: documents of each language."""
        self.languages = sorted(documents)
        total = sum(documents.values())
        self.prior = np.log([documents[x] / total for x in self.languages]) if total else np.zeros(0)
        self.words, self.word_values = self._table([Counter(counts.get(x, {})) for x in self.languages])
        self.parts, values = {}, []
        for n in PARTS:
            found = [Counter() for _ in self.languages]
            for own, language in zip(found, self.languages, strict=True):
                for word, times in counts.get(language, {}).items():
                    for part in _parts(word, n):
                        own[part] += times
            keys, table = self._table(found)
            self.parts |= {key: len(self.parts) + i for i, key in enumerate(keys)}
            values.append(table)
        self.part_values = np.concatenate([*values, np.zeros((1, len(self.languages)), dtype=np.float32)])

    def _table(self, found: list[Counter]) -> tuple[list[str], np.ndarray]:
        keys = sorted(set().union(*found))
        table = np.array([[own[key] for own in found] for key in keys], dtype=np.float64).reshape(len(keys), len(found))
        return keys, np.log((table + 0.5) / (table.sum(axis=0) + 1)).astype(np.float32)

    def unknown(self, words: list[str]) -> np.ndarray:
        """For each word the mean log frequencies of its longest known parts; without any, it tells nothing."""
        rows, sizes, get = [], [], self.parts.get
        for word in words:
            for n in PARTS:
                if own := [row for part in _parts(word, n) if (row := get(part)) is not None]:
                    break
            own = own or [len(self.part_values) - 1]
            rows += own
            sizes.append(len(own))
        ends = np.cumsum(sizes)
        return np.add.reduceat(self.part_values[rows], ends - sizes, axis=0) / np.array(sizes)[:, None]


class Reader:
    """Applies a model to batches of texts; remembers what it has found out about words."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        known = words(pa.array(model.words, pa.string()), _BREAKS).hashes
        order = np.argsort(known)
        self.known = self.first = (known[order], model.word_values[order], np.ones(len(order), dtype=bool))

    def _learn(self, w: Words, hashes: np.ndarray) -> None:
        at = np.searchsorted(self.known[0], hashes)
        missing = np.flatnonzero(np.append(self.known[0], [np.uint64(0)])[at] != hashes)
        fresh, at = np.unique(hashes[missing], return_index=True)
        if not len(fresh):
            return
        if len(self.known[0]) > _REMEMBERED:
            self.known = self.first
            return self._learn(w, hashes)
        at = missing[at]
        texts = [bytes(w.data[a:b]).decode("utf-8", "ignore").lower() for a, b in zip(w.starts[at], w.ends[at], strict=True)]
        real = np.array([any(map(str.isalpha, t)) for t in texts])
        values = self.model.unknown(texts).astype(np.float32) * real[:, None]
        both = [np.concatenate(pair) for pair in zip(self.known, (fresh, values, real), strict=True)]
        order = np.argsort(both[0], kind="stable")
        self.known = tuple(x[order] for x in both)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text."""
        w = words(texts, _BREAKS)
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        if not len(w.hashes) or not self.model.languages:
            return names.tolist(), scores
        self._learn(w, w.hashes)
        at = np.searchsorted(self.known[0], w.hashes)
        some = np.flatnonzero(w.counts)
        n = np.add.reduceat(self.known[2][at].astype(np.int64), w.bounds[some])
        total = np.add.reduceat(self.known[1][at], w.bounds[some], axis=0, dtype=np.float64)
        total = total / np.sqrt(np.maximum(n, 1))[:, None] + self.model.prior  # words of a text are not independent
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        names[some] = np.where(n > 0, np.array(self.model.languages, dtype=object)[chance.argmax(axis=1)], UNKNOWN)
        scores[some] = np.where(n > 0, chance.max(axis=1) / chance.sum(axis=1), 0)
        return names.tolist(), scores


def learn_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS, known_words: int = KNOWN_WORDS) -> LanguageModel:
    """Fit a model on text and lang of about ``sample`` documents, as many of each language as there are; rows without either are left out.

    A language with fewer documents than its share is learned from all of them.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    frequent = {x: n for x, n in sizes.items() if n * len(sizes) > sample}
    docs = docs.where(reduce(lambda rest, x: F.when(F.col("lang") == x, place < sample / len(sizes) / frequent[x] * (1 << 20)).otherwise(rest), frequent, F.lit(True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found: dict[str, Counter] = defaultdict(Counter)
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found[language].update(letters(text.lower()))
            rows = [(x, w, n) for x, own in found.items() for w, n in own.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    found = docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    for row in found.select("*", best.alias("_place")).where(F.col("_place") <= known_words).collect():
        counts[row.lang][row.word] = row.n
    return LanguageModel(counts, sizes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (a probability) of each row, from the text alone.

    Known words count by their log frequency in each language; an unknown word by the mean of its
    longest known parts.  A text that is null or has no letter is "und" with score
    0, and so is every text if the model has no language.  One row per input row, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in slices(batches, "text"):
            names, scores = reader.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(batch.num_columns - 1)), pa.array(names, pa.string()), pa.array(scores)],
                                             [*batch.schema.names[:-1], "lang_pred", "score"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name == "doc_id"]
    return docs.select("doc_id", "text").mapInArrow(score, ", ".join([*kinds, "lang_pred string", "score double"]))


def keep_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is known with a probability of ``least_score`` or more; all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in slices(batches, "text"):
            names, scores = reader.predict(batch.column("text"))
            yield batch.filter(pa.array([n != UNKNOWN and s >= least_score for n, s in zip(names, scores, strict=True)], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them; held_out marks the others."""
    docs = read(spark, data_dir, "documents")
    model = learn_languages(docs.where(fold(4) != 2))
    return identify_languages(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
