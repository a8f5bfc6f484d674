"""Exact duplicates: one document of each group of equal texts stays."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import read

EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS s
  FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY s) AS keep_id, count(*) OVER (PARTITION BY s) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY s) AS kept, sha256(s) AS text_sha256
FROM t
"""


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, null as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For each document the id of the one that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input
    row.  ``keep`` names the id that stays: the "smallest" or the "largest".

    Texts are grouped by a 128-bit hash together with the text itself, so two
    texts with one hash stay apart.  Copies are counted before the shuffle: each
    task sends a text once, however many copies it has read.

    Null texts equal empty ones.  A null id stays only where all ids of the group
    are null.  Rows that repeat an id and its text share one decision.  Columns
    other than doc_id and text are not read.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("_text")).withColumn("_hash", F.unhex(F.md5("_text")))
    groups = (rows.groupBy("_hash", "_text").agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                  .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    marked = rows.select("doc_id", "_hash", F.sha2("_text", 256).alias("text_sha256"))
    return (marked.join(groups, ["_hash", "text_sha256"])
                  .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copies among all documents; of equal texts the latest one, with the largest id, stays."""
    return exact_duplicates(read(spark, data_dir, "documents"), keep="largest")
