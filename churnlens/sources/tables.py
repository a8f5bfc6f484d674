"""Typed scans of the churn tables.

Each table is read with its declared schema (no inference), so a file with a
missing or retyped column fails at the boundary instead of deep in a job, and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of ``<name>.parquet`` files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read one table; with ``schema`` the read is typed, without it Parquet's own schema is used."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def read_player_months(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw monthly player activity."""
    return read_table(spark, table_path(data_dir, "player_months"), schemas.PLAYER_MONTHS, fmt)


def read_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored nightly churn scores."""
    return read_table(spark, table_path(data_dir, "churn_scores"), schemas.CHURN_SCORES)


def read_label_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn outcomes as they are decided."""
    return read_table(spark, table_path(data_dir, "label_feed"), schemas.LABEL_FEED)


def read_reference_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training values of the monitored features, the drift baseline."""
    return read_table(spark, table_path(data_dir, "reference_values"), schemas.REFERENCE_VALUES)


def read_segment_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training configuration per partner-state segment."""
    return read_table(spark, table_path(data_dir, "segment_configs"), schemas.SEGMENT_CONFIGS)


def validate_keys(df: DataFrame, columns: list[str], name: str = "table") -> DataFrame:
    """Fail the job when a key column holds a null.

    The check is one lazy aggregate over the named columns only; it raises on the
    driver with the offending counts instead of letting nulls flow into keys.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: counts[c] for c in columns if counts[c]}
    if bad:
        raise ValueError(f"{name}: null key values {bad}")
    return df
