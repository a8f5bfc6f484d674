"""From raw documents to a training mixture.

Each stage takes the documents that the one before it kept, and drops or changes
some; the last one says in which order, how often and how far each of the others is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm.benchmark_leaks import remove_leaks
from churnlens.llm.languages import keep_languages, learn_languages
from churnlens.llm.mixing import plan_mixture, training_order
from churnlens.llm.near_duplicates import remove_near_duplicates
from churnlens.llm.repeated_lines import remove_repeated_lines
from churnlens.llm.tables import read
from churnlens.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a known language; the languages are learned from the documents themselves."""
    return keep_languages(docs, learn_languages(docs))


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take runs of lines that an earlier document has out of the texts; documents of which nothing is left go."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.where("lines_removed = 0 or trim(text) <> ''").select(*docs.columns)


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return remove_near_duplicates(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return remove_leaks(docs, read(spark, data_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The order in which training reads the documents: doc_id, source, repeat, words and position."""
    return training_order(plan_mixture(docs))


STAGES = [
    ("language", known_language),
    ("repeated lines", new_lines),
    ("near copies", no_near_copies),
    ("benchmark", no_benchmark),
    ("mixture", mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result of each is written to the shared folder and read again."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
