"""Session settings and the shared work folder.

Jobs that persist intermediate tables or outputs write them below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never loses a written table.
"""

from __future__ import annotations

import datetime
import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every churnlens job relies on: UTC calendar arithmetic, adaptive
# execution (coalescing, skew splitting, runtime broadcast), Arrow transfer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings churnlens expects to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session, where the one machine is the whole cluster, gets a fresh local
    folder when none is set.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; churnlens writes its tables below it")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-checkpoints-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def job(fn):
    """Mark a function of (spark, ...) as a job: apply the settings it relies on first."""
    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        configure(spark)
        checkpoint_dir(spark)
        return fn(spark, *args, **kwargs)
    return run


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location below the application's own checkpoint folder for one job output."""
    return "/".join([checkpoint_dir(spark), "churnlens", *parts])


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location for what later applications go on with: logs, models and stored scores.

    It lies below ``spark.churnlens.output.dir``.  Where that isn't set, it lies below the folder named for
    checkpoints, beside the folders that Spark makes in there for each application.
    """
    root = spark.conf.get("spark.churnlens.output.dir", None) or checkpoint_dir(spark).rpartition("/")[0]
    return "/".join([root.rstrip("/"), "churnlens", *parts])


def run_id() -> str:
    """A unique, time-ordered id for one run of a job (used to version outputs)."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:6]}"


def materialize(df):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Used where a plan branches into several jobs (a size check, then the main
    job): the upstream work runs once, and the lineage is cut at a table every
    executor can read, so a lost executor never forces a recomputation.
    """
    spark = df.sparkSession
    path = work_path(spark, "materialized", uuid.uuid4().hex)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
