"""Sinks: Parquet tables, the survival-curve CSV, text and JSON side files, the metrics log."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Snappy Parquet."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Rows are first clustered by the partition columns so each task writes few
    files; partitions not present in ``df`` are left untouched (dynamic overwrite).
    The explicit task count keeps adaptive execution from merging a write of
    many small partitions into one task.
    """
    (cluster_for_write(df, partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def cluster_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Order rows by the output partition columns over many tasks.

    Small partitions share a task, and one with many rows is split by a hash of its
    rows, so it gets several files from several tasks.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(tasks, *partition_by, F.xxhash64(*df.columns))


def write_survival_curve(curve: DataFrame, path: str) -> None:
    """One CSV file with header ``month,survival_prob`` ordered by month.

    The curve has one row per month of a fixed grid, so gathering it into one
    sorted file is bounded by the grid, not by the data.
    """
    (curve.select("month", "survival_prob")
          .coalesce(1)
          .sortWithinPartitions("month")
          .write.mode("overwrite").option("header", "true").csv(path))


def write_lines(df: DataFrame, column: str, path: str, order_by: str | None = None) -> None:
    """Write one text line per row of ``column`` (a small list such as feature names)."""
    out = df.select(column)
    if order_by is not None:
        out = df.coalesce(1).sortWithinPartitions(order_by).select(column)
    out.write.mode("overwrite").text(path)


def write_json_row(spark: SparkSession, record: dict, path: str) -> None:
    """Store one small record (parameters, metrics) as a JSON file."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def read_json_row(spark: SparkSession, path: str) -> dict:
    """Read back a record written by :func:`write_json_row`."""
    return json.loads(spark.read.text(path).first()["value"])


def append_metrics(df: DataFrame, path: str) -> None:
    """Append rows to a metrics log partitioned by snapshot, creating it when absent."""
    df.write.mode("append").partitionBy("snapshot").parquet(path)
