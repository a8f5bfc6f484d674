"""A log-bilinear language model over word classes, and the probability it gives to texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import fold, read
from churnlens.llm.words import slices, words
from churnlens.session import materialize

#: Classes that the network predicts: the end of a text, SHAPES classes of other words by length and last letter,
#: and the most frequent words, each on its own.
CLASSES = 1024
SHAPES = 63
WIDTH = 16
#: Frequent words whose counts every task holds; counts of the others are joined.
HELD_WORDS = 1 << 18
NOISE = 64
BATCH = 4096
#: Models that the last task averages.
MERGED = 32
_SHAPE = np.uint64(63)


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An id of each word, and the bounds of each text's words.  The last six bits are its shape, from 1 to 63."""
    w = words(texts)
    length = np.minimum(w.ends - w.starts, SHAPES // 3).astype(np.uint64)
    last = w.data[w.ends - 1].astype(np.uint64) if len(w.ends) else length
    return (w.hashes & ~_SHAPE) | (np.uint64(1) + (length - np.uint64(1)) * np.uint64(3) + last % np.uint64(3)), w.bounds


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            found, n = np.unique(word_ids(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Counts that every task holds; the size doesn't depend on the corpus."""

    held: np.ndarray  #: ids of frequent words, sorted
    counts: np.ndarray  #: how often each occurs
    classes: np.ndarray  #: its class
    totals: np.ndarray  #: tokens of each class
    unseen: np.ndarray  #: part of a shape's tokens that new words take, from the words seen once
    tokens: int
    types: int

    def classes_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word, and its place among the held words or -1."""
        at = np.minimum(np.searchsorted(self.held, ids), max(len(self.held) - 1, 0))
        found = self.held[at] == ids if len(self.held) else np.zeros(len(ids), dtype=bool)
        shape = (ids & _SHAPE).astype(np.int64)
        return np.where(found, self.classes[at] if len(self.held) else 0, shape), np.where(found, at, -1)


def learn_lexicon(counts: DataFrame, texts: int) -> Lexicon:
    """Sum up the word counts of a corpus of ``texts`` texts."""
    shape = F.col("word").bitwiseAND(F.lit(63))
    by_shape = counts.groupBy(shape.alias("shape")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types"), F.sum((F.col("n") == 1).cast("long")).alias("once")).collect()
    top = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toPandas()
    held, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    own = CLASSES - SHAPES - 1
    classes = (held & _SHAPE).astype(np.int64)
    totals, once = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_shape:
        totals[row["shape"]], once[row["shape"]] = row["n"], row["once"]
    np.subtract.at(totals, classes[:own], n[:own])
    np.subtract.at(once, classes[:own], n[:own] == 1)
    classes[:own] = SHAPES + 1 + np.arange(len(classes[:own]))
    totals[classes[:own]] = n[:own]
    totals[0] = texts
    order = np.argsort(held)
    return Lexicon(held[order], n[order], classes[order], totals, (once + 0.5) / (totals + 1), sum(r["n"] for r in by_shape) + texts, sum(r["types"] for r in by_shape) + (texts > 0))


def sequences(lexicon: Lexicon, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a batch, ends too: word id, class, held place, the two classes before, with bounds of the texts."""
    ids, bounds = word_ids(texts)
    kinds, held = lexicon.classes_of(ids)
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    inside = np.ones(len(ids) + len(ends), dtype=bool)
    inside[ends] = False
    token, place, word = np.zeros(len(inside), dtype=np.int64), np.full(len(inside), -1), np.zeros(len(inside), dtype=np.uint64)
    token[inside], place[inside], word[inside] = kinds, held, ids
    before = np.concatenate([[0], token[:-1]])
    further = np.concatenate([[0], before[:-1]])
    further[np.concatenate([[0], ends[:-1] + 1])[: len(ends)]] = 0  # nothing before the text counts
    return word, token, place, np.stack([before, further]), ends


class LogBilinear:
    """Predicts a class from the two before: a sum of their linearly changed vectors, times the class's own vector."""

    def __init__(self, totals: np.ndarray, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.noise = ((totals + 1) / (totals + 1).sum()).astype(np.float32)
        self.parts = [rng.normal(0, 0.1, (CLASSES, WIDTH)), rng.normal(0, 0.1, (CLASSES, WIDTH)), np.eye(WIDTH), np.eye(WIDTH) / 2, np.log(self.noise)]
        self.parts = [p.astype(np.float32) for p in self.parts]
        self.squares = [np.full_like(p, 1e-2) for p in self.parts]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts])

    def load(self, flat: np.ndarray) -> None:
        cuts = np.cumsum([p.size for p in self.parts])[:-1]
        self.parts = [x.reshape(p.shape).astype(np.float32) for x, p in zip(np.split(flat, cuts), self.parts, strict=True)]

    def step(self, context: np.ndarray, target: np.ndarray, rng: np.random.Generator, rate: float = 0.02) -> None:
        """Noise-contrastive estimation: tell the targets from classes drawn by frequency, which the batch shares."""
        source, own, first, second, bias = self.parts
        drawn = np.searchsorted(np.cumsum(self.noise), rng.random(NOISE, dtype=np.float32)).clip(max=CLASSES - 1)
        a, b = source[context[0]], source[context[1]]
        hidden = a @ first + b @ second
        chance = np.log(NOISE * self.noise)
        right = 1 / (1 + np.exp(-((hidden * own[target]).sum(axis=1) + bias[target] - chance[target]))) - 1
        wrong = 1 / (1 + np.exp(-(hidden @ own[drawn].T + bias[drawn] - chance[drawn])))
        back = right[:, None] * own[target] + wrong @ own[drawn]
        grads = [np.zeros_like(p) for p in self.parts]
        cells = np.arange(WIDTH)
        for grad, rows, values in ((grads[0], context[0], back @ first.T), (grads[0], context[1], back @ second.T), (grads[1], target, right[:, None] * hidden)):
            np.add.at(grad.reshape(-1), (rows[:, None] * WIDTH + cells).ravel(), values.ravel())
        np.add.at(grads[1], drawn, wrong.T @ hidden)
        grads[2], grads[3] = a.T @ back, b.T @ back
        np.add.at(grads[4], target, right)
        np.add.at(grads[4], drawn, wrong.sum(axis=0))
        for part, square, grad in zip(self.parts, self.squares, grads, strict=True):
            grad /= len(target)
            square += grad * grad
            part -= rate * grad / np.sqrt(square)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by the last class and by the one before it, and the log of their normaliser for each pair of classes."""
        source, own, first, second, bias = (p.astype(np.float64) for p in self.parts)
        near, far = source @ first @ own.T + bias, source @ second @ own.T
        return near.astype(np.float32), far.astype(np.float32), np.log(np.exp(near) @ np.exp(far).T).astype(np.float32)


def learn_texts(model: LogBilinear, lexicon: Lexicon, texts: pa.Array, rng: np.random.Generator) -> int:
    """Train on every token of a batch of texts, in random order; returns how many there are."""
    _, token, _, context, _ = sequences(lexicon, texts)
    chosen = rng.permutation(len(token))
    for i in range(0, len(chosen), BATCH):
        own = chosen[i : i + BATCH]
        model.step(context[:, own], token[own], rng)
    return len(token)


def train(docs: DataFrame, lexicon: Lexicon) -> LogBilinear:
    """Train on all texts: each task starts from one model and goes through its texts; the results are averaged by size."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lexicon)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, seen = LogBilinear(shared.value.totals), np.random.default_rng(11), 0
        for batch in slices(batches, "text"):
            seen += learn_texts(model, shared.value, batch.column("text"), rng)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([model.flat().tobytes()], pa.binary())], ["seen", "model"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0.0, 0
        for batch in batches:
            for n, flat in zip(batch.column("seen").to_pylist(), batch.column("model").to_pylist(), strict=True):
                total, seen = total + n * np.frombuffer(flat, dtype=np.float32).astype(np.float64), seen + n
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary())], ["seen", "model"])

    kind = "seen long, model binary"
    # each level has a shuffle of its own, so that no task reads more than its share of the models of the level before
    models = docs.select("text").mapInArrow(learn, kind).withColumn("part", F.spark_partition_id())
    models = models.repartition("part").drop("part").mapInArrow(average, kind)
    parts = models.repartition(MERGED).mapInArrow(average, kind).repartition(1).mapInArrow(average, kind).collect()
    model = LogBilinear(lexicon.totals)
    if parts:
        model.load(np.frombuffer(parts[0]["model"], dtype=np.float32))
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts under a model of the training texts.

    Returns the columns of ``docs`` but text, and n_tokens (words and one end),
    n_known (tokens that the training texts have), train_tokens, base_score (from word
    counts alone, with 0.1 added to each) and score.

    The model gives a probability to every word of the training texts and to the
    event of a new word: that of its class after the two classes before, times the
    word's share of its class.  New words take a part of each class of rare words, as
    large as that of words seen once.

    Null and empty texts have one token, the end.  Repeated rows are scored each.
    Columns that have the names of results are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score", "rare", "_row")
    counts = materialize(count_words(training))
    lexicon = learn_lexicon(counts, training.count())
    model = train(training, lexicon)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((lexicon, model.tables()))
    size = np.log10(lexicon.tokens + 0.1 * (lexicon.types + 1))
    kept = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, (near, far, total) = shared.value
        shapes = np.arange(CLASSES) <= SHAPES
        within = np.log10(lexicon.counts / lexicon.totals[lexicon.classes]) + np.where(shapes[lexicon.classes], np.log10(1 - lexicon.unseen[lexicon.classes]), 0)
        base = np.log10(lexicon.counts + 0.1) - size
        end = np.log10(lexicon.totals[0] + 0.1) - size
        for batch in slices(batches, "text"):
            word, token, place, (before, further), ends = sequences(lexicon, batch.column("text"))
            value = (near[before, token] + far[further, token] - total[before, further]).astype(np.float64) / np.log(10)
            held, last = place >= 0, np.zeros(len(token), dtype=bool)
            last[ends] = True
            value[held] += within[place[held]]
            plain = np.where(last, end, 0.0)
            plain[held] = base[place[held]]
            rest = ~held & ~last
            starts = np.concatenate([[0], ends[:-1] + 1])
            sums = [np.add.reduceat(x, starts) for x in (value, plain, held.astype(np.int64))]
            bounds = np.concatenate([[0], np.cumsum(rest)[ends]])
            rare = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(word[rest].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ["_row", *kept]), pa.array(ends - starts + 1, pa.int64()), pa.array(sums[2] + (lexicon.totals[0] > 0)), pa.array(sums[1]), pa.array(sums[0]), rare],
                                             ["_row", *kept, "n_tokens", "n_known", "base_score", "score", "rare"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    scored = materialize(docs.select(F.monotonically_increasing_id().alias("_row"), *kept, "text").mapInArrow(
        score, f"_row long, {kinds}, n_tokens long, n_known long, base_score double, score double, rare array<long>"))
    shapes = F.array(*[F.lit(float(x)) for x in lexicon.totals[: SHAPES + 1]]), F.array(*[F.lit(float(x)) for x in lexicon.unseen[: SHAPES + 1]])
    rare = scored.select("_row", F.explode("rare").alias("word")).join(counts, "word", "left")
    of = F.col("word").bitwiseAND(F.lit(63)).cast("int")
    share = F.when(F.col("n").isNull(), F.get(shapes[1], of)).otherwise(F.col("n") / F.get(shapes[0], of) * (1 - F.get(shapes[1], of)))
    rare = rare.groupBy("_row").agg(F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1)) - float(size)).alias("_base"), F.sum(F.log10(share)).alias("_score"))

    def add(name: str, more: str):
        return (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)

    return scored.drop("rare").join(rare, "_row", "left").select(
        *kept, "n_tokens", add("n_known", "_known"), F.lit(int(lexicon.tokens)).cast("long").alias("train_tokens"), add("base_score", "_base"), add("score", "_score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents under a model of nine tenths of them; held_out marks the others."""
    docs = read(spark, data_dir, "documents").select("doc_id", (fold(10) == 0).alias("held_out"), "text")
    return score_texts(docs, docs.where("not held_out"))
