"""Small helpers for plans: reading documents, intermediate tables, joins with a side of checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir, configure, materialize

#: Bytes of keys and values up to which a counted table is sent whole to every executor.
BROADCAST_BYTES = 32 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder, with the session settings and the shared work folder in place."""
    configure(spark)
    checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def counted(df: DataFrame, row_bytes: int | Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Write ``df`` once, and mark it for a broadcast if its rows fit in ``limit`` bytes.

    ``row_bytes`` is a column where rows hold lists of any length.  A larger table is
    joined by a shuffle; the result is the same.
    """
    df = materialize(df)
    return F.broadcast(df) if (df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= limit else df


def fold(number, text_id: str = "doc_id"):
    """crc32 of an id's decimal text modulo ``number``: a fixed split into folds; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(text_id).cast("string").cast("binary")) % number, F.lit(0))
