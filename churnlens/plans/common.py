"""Shared inputs of the jobs: typed tables and the written clean table.

The cleaned activity table is the common input of most jobs.  Its rows are computed
once per session and data folder and stored below the shared checkpoint folder;
later jobs scan them, with the caps applied, instead of re-running the cleaning.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import cleaning, lifetimes as lt
from churnlens.operators.drift import reference_counts
from churnlens.sources import tables

_CLEAN: dict = {}


def _key(spark: SparkSession, data_dir: str) -> tuple:
    return spark.sparkContext.applicationId, data_dir.rstrip("/")


def raw_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_player_months(spark, data_dir)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_churn_scores(spark, data_dir)


def label_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_label_feed(spark, data_dir)


def reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_reference_values(spark, data_dir)


def deposit_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """(value, _c) of the monitored deposit feature in the reference sample."""
    return reference_counts(reference(spark, data_dir), "total_deposit_log")


def segment_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_segment_configs(spark, data_dir)


def data_tag(data_dir: str) -> str:
    """A short stable tag of a data folder, used to name derived tables."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned player-months, computed and stored once per session and data folder."""
    key = _key(spark, data_dir)
    if key not in _CLEAN:
        _CLEAN[key] = cleaning.clean_player_activity(raw_activity(spark, data_dir))
    return _CLEAN[key]


def account_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lt.account_lifetimes(clean_activity(spark, data_dir))


def first_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_activity(spark, data_dir)
    return lt.first_month_features(clean, lt.account_lifetimes(clean))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return lt.account_segments(clean_activity(spark, data_dir))


def active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_activity(spark, data_dir)
    distinct = cleaning.drop_exact_duplicates(raw)
    return cleaning.active_rows(cleaning.drop_conflicted_accounts(distinct))


def segments_with_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetimes with the segment of each account's first clean row; null segment parts dropped."""
    clean = clean_activity(spark, data_dir)
    life = lt.account_lifetimes(clean)
    return (life.join(lt.account_segments(clean), "account_id")
                .where(F.col("partner_id").isNotNull() & F.col("state").isNotNull()))
