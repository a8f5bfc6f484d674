"""Words that differ by one letter, by walking a distributed trie level by level."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import counted
from churnlens.llm.words import slices, stretch_hashes, text_bytes
from churnlens.session import materialize

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Words are compared from so many letters and so many occurrences on.
LEAST_LETTERS, LEAST_TIMES = 5, 3
#: A variant's usual form is at least so many times as frequent.
MORE_FREQUENT = 2


def word_counts(docs: DataFrame, letters: int = LEAST_LETTERS, times: int = LEAST_TIMES) -> DataFrame:
    """(word, n): how often each word occurs in all texts, with A-Z in lower case.

    A word is a stretch of Latin letters as long as can be.  Those with fewer than
    ``letters`` letters or ``times`` occurrences are left out; a null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = "\n".join(x for x in batch.column("text").to_pylist() if x)
            found = Counter(WORD.findall(text.encode().translate(LOWER).decode()))
            found = {w: n for w, n in found.items() if len(w) >= letters}
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes that each word leads through, as hashes of its beginnings."""
    for batch in slices(batches, "word"):
        data, offsets = text_bytes(batch.column("word"))
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        counts = np.diff(np.searchsorted(letters, offsets)) + 1
        bounds = np.concatenate([[0], np.cumsum(counts)])
        owner = np.repeat(np.arange(batch.num_rows), counts)
        depth = np.arange(bounds[-1]) - bounds[owner]
        last = depth == counts[owner] - 1
        ends = np.where(last, offsets[owner + 1], np.append(letters, 0)[np.minimum(np.arange(bounds[-1]) - owner, len(letters))])
        node = stretch_hashes(data, offsets[owner], ends).view(np.int64)
        child = pa.array(np.append(node[1:], 0), pa.int64(), mask=last)
        yield pa.RecordBatch.from_arrays([pa.array(node[bounds[1:] - 1][owner]), pa.array(depth.astype(np.int32)), pa.array(node), child], ["word_id", "depth", "node", "child"])


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the last node that it leads to."""
    for batch in slices(batches, "word"):
        data, offsets = text_bytes(batch.column("word"))
        yield pa.RecordBatch.from_arrays([pa.array(stretch_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)), batch.column("word")], ["word_id", "word"])


def _part(start: str, length: Column) -> Column:
    return F.substr("word", F.col(start) + 1, length)


def one_edit_later(words: DataFrame) -> DataFrame:
    """Pairs (word, other) where one letter in the second half of ``word`` is replaced or left out.

    A trie of all words is kept as a table of edges; nodes with one way on are skipped, so
    that an edge bears a label of one or more letters.  A search is a row of word, place
    and node.  It starts at each node of the word's own path, takes the one edit on an edge
    from there, and then follows the edges that equal the rest of the word, one level in each
    join.  Searches that reach the end of both words at once have found a pair.
    """
    places = materialize(words.select("word").mapInArrow(_places, "word_id long, depth int, node long, child long"))
    forks = places.groupBy("node").agg(F.min("child").alias("lo"), F.max("child").alias("hi"), F.count_if(F.col("child").isNull()).alias("ends"), F.min("depth").alias("depth"))
    forks = counted(forks.where("lo <> hi or ends > 0 or depth = 0").select("node"), row_bytes=16)
    named = materialize(words.select("word").mapInArrow(_named, "word_id long, word string"))
    after = F.lead(F.struct("depth", "node")).over(Window.partitionBy("word_id").orderBy("depth"))
    path = materialize(places.join(forks, "node").select("word_id", "depth", "node", after.alias("next")).where("next is not null").join(named, "word_id")
                             .select("word", "depth", "node", F.col("next.node").alias("child"), _part("depth", F.col("next.depth") - F.col("depth")).alias("label")))
    edges = path.groupBy("node", "child").agg(F.min("label").alias("label")).withColumn("head", F.left("label", F.lit(1)))
    edges = counted(edges, row_bytes=64)

    path = path.select("word", "depth", "node", F.left("label", F.lit(1)).alias("head"))
    aside = path.where(F.col("depth") >= F.floor(F.length("word") / 2)).withColumnRenamed("head", "_head").join(edges, "node").where("head <> _head").drop("_head")
    started = path.join(edges, ["node", "head"]).unionByName(aside).withColumn("skipped", F.explode(F.array(F.lit(0), F.lit(1))))
    passed = F.length("label") + F.col("skipped")
    started = started.where((F.col("depth") + passed <= F.length("word")) & (F.levenshtein(_part("depth", passed), "label", 1) == 1))
    searches = materialize(started.select("word", (F.col("depth") + passed).alias("at"), F.col("child").alias("node")).distinct())
    levels = []
    at_end = F.col("at") == F.length("word")
    while True:
        levels.append(searches.where(at_end).select("word", F.col("node").alias("word_id")))
        on = searches.where(~at_end).withColumn("head", _part("at", F.lit(1))).join(edges, ["node", "head"]).where(_part("at", F.length("label")) == F.col("label"))
        searches = materialize(on.select("word", (F.col("at") + F.length("label")).alias("at"), F.col("child").alias("node")))
        if searches.isEmpty():
            break
    pairs = reduce(DataFrame.union, levels).join(named.withColumnRenamed("word", "other"), "word_id").select("word", "other")
    return pairs.where(F.levenshtein("word", "other", 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, other) of which one becomes the other by inserting, deleting or replacing one letter, each both ways round.

    Edits in the first half of a word are those in the second half of the word read
    backwards.  So searches start deep in the trie, where few ways lead on.
    """
    backwards = one_edit_later(words.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.reverse("other").alias("other"))
    pairs = one_edit_later(words).union(backwards)
    return pairs.union(pairs.select("other", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of (word, form): the word at the end of each chain of forms, which always get more frequent."""
    ahead = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("_root"))
        jumped = materialize(ahead.join(further, "root", "left").select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")))
        ahead = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return ahead


def spelling_variants(counts: DataFrame, more_frequent: float = MORE_FREQUENT) -> DataFrame:
    """The usual form of each word of (word, n): word, form, root, n, n_near and form_n.

    Words are near if one letter is inserted, deleted or replaced; n_near counts
    the near words.  A word's form is the most frequent of them, the first in code-point
    order among equals, if it occurs at least ``more_frequent`` times as often as the word.
    Its root is where the forms lead in the end, or the word itself.

    Words must be distinct; null words are left out.  An empty table gives an empty one.
    """
    counts = materialize(counts.where("word is not null").select("word", "n"))
    near = near_words(counts).join(counts.select(F.col("word").alias("other"), F.col("n").alias("_n")), "other")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("_n")).alias("less"), F.col("other").alias("form"))).alias("_b"))
    usual = -F.col("_b.less") >= more_frequent * F.col("n")
    out = materialize(counts.join(best, "word", "left").select("word", F.when(usual, F.col("_b.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                               F.when(usual, -F.col("_b.less")).alias("form_n")))
    roots = _roots(out.where("form is not null"))
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
