"""Cleaning and profiling jobs over the raw activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import cleaning, lifetimes, profiling
from churnlens.operators.lifetimes import CATEGORICAL_FEATURES, account_lifetimes, account_segments
from churnlens.plans import common
from churnlens.schemas import REQUIRED
from churnlens.session import job, materialize, run_id, work_path
from churnlens.sources import tables, write_table

RAW_AMOUNTS = ["total_deposit", "total_handle", "total_ngr"]
CORRELATED = ["total_deposit", "total_handle", "total_ngr", "total_deposit_log", "total_handle_log",
              "total_ngr_log", "months_active", "activity_frequency", "average_time_to_activity"]
LOG_AMOUNTS = ["total_deposit_log", "total_handle_log", "total_ngr_log"]

# DuckDB statement of the key-conflict check over the raw table.
KEY_CONFLICTS_SQL = """
SELECT account_id, activity_month, count(*)::BIGINT AS n_rows, count(DISTINCT brand_id)::BIGINT AS n_brands
FROM (SELECT DISTINCT * FROM player_months)
GROUP BY account_id, activity_month
HAVING count(*) >= 2
"""

# DuckDB statement of the raw-table overview.
ACTIVITY_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(account_id)::BIGINT AS n_ids,
       count(DISTINCT account_id)::BIGINT AS n_accounts,
       min(activity_month) AS first_month, max(activity_month) AS last_month
FROM player_months
"""


@job
def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw player-month rows."""
    return cleaning.drop_exact_duplicates(common.raw_activity(spark, data_dir))


@job
def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-months with two or more distinct rows."""
    return cleaning.key_conflicts(drop_exact_duplicates(spark, data_dir))


@job
def drop_conflicted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of accounts without any key conflict."""
    return cleaning.drop_conflicted_accounts(drop_exact_duplicates(spark, data_dir))


@job
def active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where money moved, with missing deposit and handle set to 0."""
    return common.active_rows(spark, data_dir)


@job
def pre_registration_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts active before their registration month or without registration."""
    return cleaning.pre_registration_accounts(common.active_rows(spark, data_dir))


@job
def first_date_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deposit and bet dates filled from activity, with flags."""
    return cleaning.first_date_imputation(common.active_rows(spark, data_dir))


@job
def negative_tenure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose activity precedes the first deposit or bet."""
    imputed = cleaning.impute_first_dates(common.active_rows(spark, data_dir))
    return cleaning.negative_tenure_rows(imputed)


@job
def player_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player-month first-event months, running frequency and gap."""
    return cleaning.player_activity_features(common.active_rows(spark, data_dir))


@job
def winsorize_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit and handle caps at the 99th order statistic on the rows just before capping."""
    stages = cleaning.cleaning_stages(common.raw_activity(spark, data_dir), caps={})
    return cleaning.winsorize_caps(materialize(stages.uncapped.select("total_deposit", "total_handle")))


@job
def winsorized_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly money limited at both tails, on the rows just before capping."""
    stages = cleaning.cleaning_stages(common.raw_activity(spark, data_dir), caps={})
    return cleaning.winsorize(materialize(stages.uncapped.select("account_id", "activity_month", *RAW_AMOUNTS)))


@job
def missing_first_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rows without a first-deposit date, to tell lost dates from players who never deposited."""
    return cleaning.missing_first_deposit(cleaning.cleaning_stages(common.raw_activity(spark, data_dir), caps={}).inactive)


@job
def activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's runs of activity, split where it fell silent for three months or more."""
    return lifetimes.activity_spells(common.clean_activity(spark, data_dir))


@job
def cohort_value_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per acquired account, by cohort and months since."""
    return lifetimes.cohort_value_curves(common.clean_activity(spark, data_dir))


@job
def monthly_churn_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per account and active month, without knowledge of later months."""
    return lifetimes.monthly_churn_panel(common.clean_activity(spark, data_dir))


def clean_player_activity_job(spark: SparkSession, raw_path: str, output: str, fmt: str = "parquet") -> DataFrame:
    """The cleaning job: typed read, key validation, clean, write (overwrite) and stage counts.

    Writes the clean table to ``output`` and the row counts after each stage to
    ``output + '_funnel'``; returns the written clean table.
    """
    raw = tables.read_table(spark, raw_path, tables.schemas.PLAYER_MONTHS, fmt)
    tables.validate_keys(raw, REQUIRED["player_months"], "player_months")
    stages = cleaning.cleaning_stages(raw)
    write_table(stages.clean, output)
    write_table(cleaning.cleaning_funnel(stages).coalesce(1), output.rstrip("/") + "_funnel")
    return spark.read.parquet(output)


@job
def clean_player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table of ``data_dir`` into a fresh location below the checkpoint folder."""
    out = work_path(spark, "clean_player_activity", run_id())
    return clean_player_activity_job(spark, tables.table_path(data_dir, "player_months"), out)


@job
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accounts and null-revenue rows left after each cleaning stage."""
    # Caps change amounts, never the number of rows.
    stages = cleaning.cleaning_stages(common.raw_activity(spark, data_dir), caps={})
    return cleaning.cleaning_funnel(stages)


@job
def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of the raw money columns."""
    return profiling.describe(common.raw_activity(spark, data_dir), RAW_AMOUNTS)


@job
def activity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ids, accounts and months covered by the raw table."""
    return profiling.overview(common.raw_activity(spark, data_dir))


@job
def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column."""
    return profiling.null_counts(common.raw_activity(spark, data_dir))


@job
def active_months_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active months per account after inactive rows are removed."""
    return profiling.active_months(common.active_rows(spark, data_dir))


@job
def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per number of active months and their share."""
    return profiling.activity_distribution(active_months_per_account(spark, data_dir))


@job
def mean_time_to_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of tenure over sum of running frequency on clean rows."""
    return profiling.mean_time_to_activity(common.clean_activity(spark, data_dir))


@job
def amount_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of money, log and tenure columns."""
    return profiling.correlation_matrix(common.clean_activity(spark, data_dir), CORRELATED)


@job
def wagered_never_deposited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that wagered but never deposited."""
    return profiling.wagered_never_deposited(common.active_rows(spark, data_dir))


@job
def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin equal-width histograms of the log money columns."""
    return profiling.histograms(common.clean_activity(spark, data_dir), LOG_AMOUNTS, 50)


@job
def capped_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentiles of capped deposit and handle."""
    return profiling.quantiles(common.clean_activity(spark, data_dir), ["total_deposit", "total_handle"],
                               [0.5, 0.9, 0.99])


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles of raw deposit and handle (rank error within 0.1%)."""
    return profiling.approx_quantiles(common.raw_activity(spark, data_dir), ["total_deposit", "total_handle"],
                                      [0.5, 0.9, 0.99, 0.999], accuracy=10000)


@job
def approx_monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct accounts per activity month of the raw table."""
    return profiling.approx_monthly_active(common.raw_activity(spark, data_dir), rsd=0.01)


@job
def account_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime deposit, handle and revenue per account with churn labels."""
    clean = common.clean_activity(spark, data_dir)
    return profiling.account_value_summary(clean, account_lifetimes(clean))


@job
def monthly_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and last-seen accounts and money per month."""
    clean = common.clean_activity(spark, data_dir)
    return profiling.monthly_activity_summary(clean, account_lifetimes(clean))


@job
def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick-churn rate per value of each categorical model input."""
    return profiling.churn_rate_by_category(common.first_month_features(spark, data_dir), CATEGORICAL_FEATURES)


@job
def churn_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, churners and quick churners with rates per segment."""
    clean = common.clean_activity(spark, data_dir)
    return profiling.churn_rates_by_segment(account_lifetimes(clean), account_segments(clean))


@job
def raw_row_count(spark: SparkSession, data_dir: str) -> int:
    """Rows of the raw table (a convenience for reports)."""
    return common.raw_activity(spark, data_dir).select(F.lit(1)).count()


# DuckDB statement of the distinct raw rows.
DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM player_months"
