"""Toxicity of texts, from a weighted lexicon that also finds disguised words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import counted, fold, read
from churnlens.llm.words import slices
from churnlens.session import materialize

#: Labelled documents from which the lexicon is learned (about).
SAMPLE_DOCUMENTS = 20_000
#: Least log odds of a term between toxic and other documents, and the part of toxic documents that it must explain.
LEAST_WEIGHT = 4.0
LEAST_SHARE = 0.01
STEM_LETTERS = range(3, 13)

#: Cyrillic and Greek letters, and digits, that are read as Latin letters.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
_FOLD = str.maketrans(HOMOGLYPHS | DIGITS)
_letters = re.compile(r"[^\W_]+").findall


def folded(text: str) -> str:
    """Lower case, with lookalike letters and digits as the Latin letters that they stand for."""
    return text.lower().translate(_FOLD)


@dataclass
class ToxicityModel:
    """Word beginnings with weights, phrases in which they are harmless, and how weight and length make a score."""

    terms: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    scale: tuple[float, float, float] = (-4.0, 3.0, 0.0)  #: constant, by log weight, by log length

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in {*self.terms, *self.exceptions}:
            found.add_word(phrase, (len(phrase), self.terms.get(phrase, 0.0), phrase in self.exceptions))
        if len(found):
            found.make_automaton()
        return found

    def score(self, weight: np.ndarray, length: np.ndarray) -> np.ndarray:
        a, b, c = self.scale
        return 1 / (1 + np.exp(-np.clip(a + b * np.log1p(weight) + c * np.log1p(length), -30, 30)))


def matched(automaton: ahocorasick.Automaton, text: str) -> float:
    """Summed weight of the terms that begin a word of a folded text and are in no exception phrase."""
    if not len(automaton):
        return 0.0
    hits, spared = [], []
    for end, (size, weight, harmless) in automaton.iter(text):
        start = end + 1 - size
        if start and text[start - 1].isalnum():
            continue
        if harmless and (end + 1 == len(text) or not text[end + 1].isalnum()):
            spared.append((start, end))
        if weight:
            hits.append((start, end, weight))
    best = {start: weight for start, end, weight in hits if not any(a <= start and end <= b for a, b in spared)} if spared else {h[0]: h[2] for h in hits}
    return sum(best.values())


def _sizes(texts: list[str]) -> np.ndarray:
    return np.array([t.count(" ") + t.count("\n") + 1 for t in texts])


def _candidates(labelled: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Word beginnings that are much more frequent in toxic documents, with their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found[label].update({w[:n] for w in set(_letters(folded(text))) for n in STEM_LETTERS if n <= len(w)})
            stems = list(found[1])  # a stem needs toxic documents; the others are counted where those are
            rows = [stems + [s for s in found[0] if s not in found[1]]]
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.string()), pa.array([found[1][s] for s in rows[0]], pa.int64()), pa.array([found[0][s] for s in rows[0]], pa.int64())], ["stem", "toxic", "clean"])

    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    stems = (labelled.select("text", "toxic").mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                     .where((F.col("toxic") >= max(2, LEAST_SHARE * toxic)) & (odds >= LEAST_WEIGHT)))
    return {r.stem: r.weight for r in stems.select("stem", odds.alias("weight")).collect()}


def _cover(found: dict[str, set[int]], weights: dict[str, float], documents: int, times: int = 3) -> dict[str, float]:
    """Few terms that explain the toxic documents: the term that explains most of what is left, again and again.

    A document is explained by ``times`` terms.  Of equal terms the longest is taken, which spares more harmless words.
    """
    left, out = Counter({d: times for d in range(documents)}), {}
    while found:
        gain = {s: sum(left[d] > 0 for d in own) for s, own in found.items()}
        best = max(gain, key=lambda s: (gain[s] * weights[s], len(s), s))
        if gain[best] < max(2, LEAST_SHARE * documents):
            break
        out[best] = weights[best]
        left.subtract(d for d in found[best] if left[d] > 0)
        found = {s: own for s, own in found.items() if not s.startswith(best) and not best.startswith(s)}
    return out


def learn_toxicity(labelled: DataFrame, exceptions: set[str] = frozenset(), sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit a model on text and toxic (0 or 1) of about ``sample`` documents; rows with a null in either are left out.

    ``exceptions`` are phrases, as they stand in folded text, in which terms are harmless.  To them come the
    words of clean documents that begin like a term.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = sample / max(sample, labelled.count())
    labelled = materialize(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["text"]))
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    weights = _candidates(labelled, toxic, clean)
    stems = set(weights)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [[*{w[:n] for w in set(_letters(folded(text))) for n in STEM_LETTERS if w[:n] in stems}] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string()))], ["stems"])

    found: dict[str, set[int]] = {}
    for number, row in enumerate(labelled.where("toxic = 1").select("text").mapInArrow(mark, "stems array<string>").toLocalIterator()):
        for stem in row.stems:
            found.setdefault(stem, set()).add(number)
    model = ToxicityModel(_cover(found, weights, toxic), {folded(x) for x in exceptions})
    terms = tuple(model.terms)

    def harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = Counter((w, label) for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True) for w in set(_letters(folded(text))) if w.startswith(terms))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in own], pa.string()), pa.array([n * (1 if k[1] else 0) for k, n in own.items()], pa.int64()), pa.array([n * (0 if k[1] else 1) for k, n in own.items()], pa.int64())], ["word", "toxic", "clean"])

    if terms:
        words = labelled.select("text", "toxic").mapInArrow(harmless, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        model.exceptions |= {r.word for r in words.where(F.col("clean") / (clean + 1) > F.col("toxic") / (toxic + 1)).collect()}
    rows = _weights(labelled, model).select("toxic", "weight", "words").toPandas()
    model.scale = _fit(np.log1p(rows["weight"].to_numpy()), np.log1p(rows["words"].to_numpy()), rows["toxic"].to_numpy())
    return model


def _fit(weight: np.ndarray, length: np.ndarray, label: np.ndarray, steps: int = 30) -> tuple[float, float, float]:
    """Logistic regression with a small penalty, by Newton's method."""
    x = np.stack([np.ones(len(label)), weight, length], axis=1).astype(float)
    at = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at = at - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (p - label) + 0.1 * at)
    return tuple(float(a) for a in at)


def _weights(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``docs`` but text, with weight (of matched terms) and words (about how many the text has)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in slices(batches, "text"):
            texts = [folded(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array([matched(automaton, t) for t in texts], pa.float64()), pa.array(_sizes(texts), pa.int64())], [*kept, "weight", "words"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(weigh, f"{kinds}, weight double, words long") if docs.columns[-1] == "text" else docs.select(*kept, "text").mapInArrow(weigh, f"{kinds}, weight double, words long")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``docs`` but text, with score (0 to 1) and predicted (1 from 0.5 on).

    The whole text is searched.  Null and empty texts have no terms and get the lowest score of their length.
    One row per input row.  Columns named weight, words, score or predicted are replaced.
    """
    rows = _weights(docs.drop("weight", "words", "score", "predicted"), model)
    a, b, c = model.scale
    score = 1 / (1 + F.exp(-(a + b * F.log1p("weight") + c * F.log1p("words"))))
    return rows.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents, learned from the labels of four fifths of them; held_out marks the others."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = counted(read(spark, data_dir, "labels").where(fold(5) != 0).select("doc_id", "toxic"), row_bytes=24)
    model = learn_toxicity(docs.join(labels, "doc_id"))
    return score_toxicity(docs.select("doc_id", (fold(5) == 0).alias("held_out"), "text"), model).select("doc_id", "held_out", "score", "predicted", "weight")
