"""A stored clean table that is kept up to date account by account.

The table is cut into buckets of accounts.  An update writes new versions of the
buckets it touches and then names them in a small table of versions beside it, which
makes all of them current at once.  So readers never see half an update, and a job that
stops in between leaves the table as it was.  Old versions stay until someone clears them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.cleaning import CLEAN_EXTRA, RAW_COLUMNS, clean_player_activity
from churnlens.plans import common
from churnlens.session import job, materialize, run_id, work_path

#: Buckets of a stored table; set once, when the table is built.
BUCKETS = 256
CUT = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
_VERSIONS = "bucket int, version string, buckets int"


def uncapped(raw: DataFrame) -> DataFrame:
    """Clean player-months with amounts as they are, so that no account's rows depend on those of another."""
    return clean_player_activity(raw, caps={})


def _versions(spark: SparkSession, table: str) -> DataFrame:
    """The current version of each bucket."""
    named = spark.read.schema(_VERSIONS).json(f"{table}_versions")
    return named.groupBy("bucket").agg(F.max("version").alias("version"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("account_id"), F.lit(buckets)).cast("int").alias("bucket")


def _publish(rows: DataFrame, table: str, touched: list[int], buckets: int) -> None:
    """Write ``rows`` as new versions of the buckets ``touched``, and then make those current."""
    spark, version = rows.sparkSession, run_id()
    (rows.select(*RAW_COLUMNS, *CLEAN_EXTRA, _bucket(buckets)).repartition(max(len(touched), 1), "bucket")
         .withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", "bucket").parquet(table))
    spark.createDataFrame([(b, version, buckets) for b in touched], _VERSIONS).coalesce(1).write.mode("append").json(f"{table}_versions")


def build_clean_table(raw: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Clean all rows and store them below ``table``."""
    _publish(uncapped(raw), table, list(range(buckets)), buckets)


def read_clean_table(spark: SparkSession, table: str, only: list[int] | None = None) -> DataFrame:
    """The stored rows, or those of some buckets."""
    current = _versions(spark, table)
    if only is not None:
        current = current.where(F.col("bucket").isin(only))
    stored = spark.read.parquet(table)
    return stored.join(F.broadcast(current), ["bucket", "version"], "left_semi").select(*RAW_COLUMNS, *CLEAN_EXTRA)


def update_clean_table(raw: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """Bring the stored table up to date with the rows ``new``, which ``raw`` holds too; report what changed.

    Only accounts with new rows are cleaned again, from all their rows; all others keep
    their stored ones.  A new row can take rows away: an account loses all of them when it
    has two different rows for one month.  The same update again changes nothing.

    One row per account with a new row: account_id, n_new (repeats counted), rows_before, rows_after,
    last_month_before and last_month_after.
    """
    spark = raw.sparkSession
    buckets = spark.read.schema(_VERSIONS).json(f"{table}_versions").agg(F.max("buckets")).first()[0]
    changed = materialize(new.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_new")))
    touched = [r.bucket for r in changed.select(_bucket(buckets)).distinct().collect()]
    stored = read_clean_table(spark, table, touched)  # files of a version never change, so they can be read twice
    fresh = materialize(uncapped(raw.join(changed, "account_id", "left_semi")))
    out = changed
    for rows, when in ((stored, "before"), (fresh, "after")):
        held = rows.groupBy("account_id").agg(F.count(F.lit(1)).alias(f"rows_{when}"), F.max("activity_month").alias(f"last_month_{when}"))
        out = out.join(held, "account_id", "left").withColumn(f"rows_{when}", F.coalesce(f"rows_{when}", F.lit(0)))
    report = materialize(out.select("account_id", "n_new", "rows_before", "rows_after", "last_month_before", "last_month_after"))
    if touched:
        _publish(stored.join(changed, "account_id", "left_anti").unionByName(fresh), table, touched, buckets)
    return report


@job
def clean_table_update(spark: SparkSession, data_dir: str, cut: dt.datetime = CUT, table: str | None = None) -> DataFrame:
    """Build the clean table from the rows loaded before ``cut``, then add the later ones; one row per account they change."""
    raw = common.raw_activity(spark, data_dir)
    late = F.col("loaded_at") >= F.lit(cut)
    table = table or work_path(spark, "clean_table", run_id())
    build_clean_table(raw.where(~late), table)
    return update_clean_table(raw, raw.where(late), table)
