"""Remove runs of lines that an earlier place in the corpus already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.mixing import WORD
from churnlens.llm.tables import counted, read
from churnlens.session import materialize

#: A repeated run is removed if it has this many lines, or if one line or two neighbouring lines of it have LONG_LINE words.
RUN_LINES = 3
LONG_LINE = 50
#: Repeated lines that follow each other stay if they have fewer words of letters or digits, as closing braces and blank lines do.
RUN_WORDS = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _words(line: Column) -> Column:
    return F.regexp_count(line, F.lit(WORD))


def fingerprints(docs: DataFrame, run_lines: int = RUN_LINES, long_line: int = LONG_LINE) -> DataFrame:
    """Winnowing: the lines of each document by which its repeated runs are found.

    Each window of ``run_lines`` lines gives the line with the least hash, so two
    documents that share such a run share one of its fingerprints.  Lines of
    ``long_line`` words, and two neighbouring lines that have as many together, are
    fingerprints themselves.  Returns _row (a hash of id and text), doc_id, at (the
    line's number from 0), hash, alone (of how many lines the fingerprint is a run
    by itself, or 0), first (the number of the first line in around) and around
    (hashes of the lines up to ``run_lines`` - 1 before and after it; none for two
    lines).  Empty lines have a hash like any other.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"),
                       F.transform(_lines(F.col("text")), lambda x, i: F.struct(
                           F.xxhash64(x).alias("hash"), i.alias("at"), F.when(_words(x) >= long_line, 1).otherwise(0).alias("alone"), _words(x).alias("words"))).alias("_l"))
    count = F.size("_l")
    windows = F.when(count >= run_lines, F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), count - run_lines + 1)),
                                                     lambda i: F.array_min(F.slice("_l", i, run_lines))))
    neighbours = F.zip_with("_l", F.slice("_l", 2, F.greatest(F.lit(1), count)), lambda x, y: F.struct(
        F.xxhash64(x["hash"], y["hash"]).alias("hash"), x["at"].alias("at"), F.lit(2).alias("alone"), (x["words"] + y["words"]).alias("words")))
    chosen = F.array_distinct(F.concat(F.coalesce(windows, F.filter("_l", lambda x: F.lit(False))), F.filter("_l", lambda x: x["alone"] == 1),
                                       F.filter(neighbours, lambda x: x["words"] >= long_line)))
    first = F.greatest(F.lit(0), F.col("_f.at") - (run_lines - 1))
    return (rows.select("_row", "doc_id", "_l", F.explode(chosen).alias("_f"))
                .select("_row", "doc_id", "_f.at", "_f.hash", "_f.alone", first.alias("first"),
                        F.transform(F.slice("_l", first + 1, F.when(F.col("_f.alone") == 2, 0).otherwise(F.col("_f.at") - first + run_lines)),
                                    lambda x: x["hash"]).alias("around")))


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line: int = LONG_LINE) -> DataFrame:
    """Numbers of the lines to remove, one row per document that has any: _row, doc_id and lines (from 0).

    Fingerprints that occur once are dropped.  From each of the others the match
    is extended to both sides: every run of ``run_lines`` lines that holds it is
    compared with the same runs elsewhere.  A longer match is the union of such
    runs.  The first place of a run, by id and line number, keeps it; each removed line so has an
    equal one that stays.
    """
    marks = materialize(fingerprints(docs, run_lines, long_line))
    shared = counted(marks.groupBy("hash").count().where("count > 1").select("hash"), row_bytes=16)
    begins = F.sequence(F.lit(1), F.size("around") - run_lines + 1)
    runs = F.when(F.size("around") >= run_lines, F.transform(begins, lambda i: F.struct(
        F.xxhash64(F.slice("around", i, run_lines)).alias("run"), (F.col("first") + i - 1).alias("begin"), F.lit(run_lines).alias("lines"))))
    alone = F.when(F.col("alone") > 0, F.array(F.struct(F.xxhash64(F.array("hash")).alias("run"), F.col("at").alias("begin"), F.col("alone").alias("lines"))))
    none = F.array().cast("array<struct<run:bigint,begin:int,lines:int>>")
    found = materialize(marks.join(shared, "hash")
                        .select("_row", "doc_id", F.explode(F.concat(F.coalesce(runs, none), F.coalesce(alone, none))).alias("_r"))
                        .select("_row", "doc_id", "_r.*"))
    place = F.struct(F.col("doc_id"), F.col("_row"), F.col("begin"))
    firsts = counted(found.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("_last"))
                          .where(~F.col("kept").eqNullSafe(F.col("_last"))).select("run", "kept"), row_bytes=60)
    later = found.join(firsts, "run").where(~place.eqNullSafe(F.col("kept")))
    return (later.groupBy("_row", "doc_id")
                 .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("begin", F.col("begin") + F.col("lines") - 1)))).alias("lines")))


def stretches(repeated: DataFrame) -> DataFrame:
    """The lines of :func:`repeated_lines` as stretches of neighbours: _row and stretches (first and last line of each)."""
    document = ["_row", "doc_id"]
    before = F.row_number().over(Window.partitionBy(*document).orderBy("line"))
    return (repeated.select(*document, F.explode("lines").alias("line")).withColumn("_gap", F.col("line") - before)
                    .groupBy(*document, "_gap").agg(F.min("line").alias("first"), F.max("line").alias("last"))
                    .groupBy(*document).agg(F.collect_list(F.struct("first", "last")).alias("stretches")).drop("doc_id"))


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line: int = LONG_LINE,
                          run_words: int = RUN_WORDS) -> DataFrame:
    """The documents without the runs of lines that repeat earlier ones.

    Neighbouring lines with fewer than ``run_words`` words of letters or digits are left in,
    however often they repeat.

    Keeps all rows and columns of ``docs``; text has the lines that are left, and
    lines_removed tells how many went.  A text of which no line is left is empty.

    Null texts stay null.  Rows that repeat an id and its text count as one
    document and get the same result.  Null ids come first in the order of places.
    A column of the name lines_removed is replaced.
    """
    gone = counted(stretches(repeated_lines(docs, run_lines, long_line)).withColumnsRenamed({"_row": "_gone_row", "stretches": "_stretches"}),
                   row_bytes=40 + 32 * F.size("_stretches"))
    docs = docs.drop("lines_removed")
    rows = docs.join(gone, F.xxhash64(docs["doc_id"], docs["text"]) == gone["_gone_row"], "left")
    wordy = F.filter("_stretches", lambda s: F.regexp_count(
        F.array_join(F.slice("_split", s["first"] + 1, s["last"] - s["first"] + 1), "\n"), F.lit(r"[\p{L}\p{N}]+")) >= run_words)
    rows = (rows.withColumn("_split", F.when(F.col("_stretches").isNotNull(), _lines(F.col("text"))))
                .withColumn("_gone", F.flatten(F.transform(wordy, lambda s: F.sequence(s["first"], s["last"])))))
    left = F.array_except(F.sequence(F.lit(0), F.size("_split") - 1), F.col("_gone"))
    kept = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(F.col("_split"), i)), "\n"))
    return (rows.withColumn("text", kept)
                .select(*docs.columns, F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each without the runs of lines that an earlier one has."""
    return remove_repeated_lines(read(spark, data_dir, "documents"))
