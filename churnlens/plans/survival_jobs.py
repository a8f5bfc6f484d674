"""Lifetime and survival jobs: lifetimes, Kaplan-Meier tables and curves, the survival baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import lifetimes as lt
from churnlens.operators import survival as sv
from churnlens.plans import common
from churnlens.session import job, run_id, work_path
from churnlens.sources import write_json_row, write_survival_curve

# DuckDB statement of the product-limit table over the lifetimes view.
KAPLAN_MEIER_TABLE_SQL = """
WITH c AS (
  SELECT duration, count(*) AS total, sum(churned) AS events, sum(1 - churned) AS censored
  FROM account_lifetimes GROUP BY duration
), r AS (
  SELECT *, sum(total) OVER (ORDER BY duration DESC ROWS UNBOUNDED PRECEDING) AS at_risk FROM c
)
SELECT duration::INT AS duration, at_risk::BIGINT AS at_risk, events::BIGINT AS events,
       censored::BIGINT AS censored,
       exp(sum(ln(1 - events / at_risk)) OVER (ORDER BY duration ROWS UNBOUNDED PRECEDING)) AS survival_prob
FROM r
"""


@job
def account_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, first and last month, churned and quick_churn per clean account."""
    return common.account_lifetimes(spark, data_dir)


@job
def first_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-warning features of each account's first clean month, with the quick-churn label."""
    f = common.first_month_features(spark, data_dir)
    return f.select("account_id", *lt.NUMERIC_FEATURES, *lt.CATEGORICAL_FEATURES, *lt.SEGMENT, "quick_churn")


@job
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 account split stratified on churned, seed 42."""
    life = common.account_lifetimes(spark, data_dir)
    return lt.stratified_split(life.select("account_id", "churned"), "churned", 0.2, 42)


@job
def kaplan_meier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit estimate at each observed duration of all accounts."""
    return sv.kaplan_meier(common.account_lifetimes(spark, data_dir))


@job
def account_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue of each remaining account over the next twelve months."""
    clean = common.clean_activity(spark, data_dir)
    life = lt.account_lifetimes(clean)
    ngr = clean.groupBy("account_id").agg(F.sum("total_ngr").alias("ngr"))
    return sv.value_forecast(life.join(ngr, "account_id"), sv.kaplan_meier(life))


@job
def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of all accounts on months 0..60 with counts and a 95% band."""
    return sv.retention_curve(common.account_lifetimes(spark, data_dir))


@job
def survival_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival at each account's own duration from the all-account curve."""
    life = common.account_lifetimes(spark, data_dir)
    km = sv.kaplan_meier(life)
    return sv.survival_lookup(life.select("account_id", "duration"), km) \
        .select("account_id", "duration", "survival_prob")


@job
def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harrell's C of minus the survival at the own duration (a score that knows the outcome, kept as the baseline defines it)."""
    life = common.account_lifetimes(spark, data_dir)
    km = sv.kaplan_meier(life)
    scored = sv.survival_lookup(life, km).withColumn("score", -F.col("survival_prob"))
    return sv.concordance_index(scored)


@job
def brier_at_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of the all-account curve at 1, 3, 6 and 12 months."""
    life = common.account_lifetimes(spark, data_dir)
    return sv.brier_at_horizons(life, sv.kaplan_meier(life), (1, 3, 6, 12))


@job
def segment_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve on months 0..60 for each partner-state segment."""
    seg = common.segments_with_lifetimes(spark, data_dir)
    km = sv.kaplan_meier(seg, by=["partner_id", "state"])
    return sv.survival_curve(km, 60, ["partner_id", "state"], with_counts=True) \
        .select("partner_id", "state", "month", "at_risk", "survival_prob")


@job
def cohort_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve on months 0..60 per first-activity year."""
    life = common.account_lifetimes(spark, data_dir).withColumn("cohort", F.year("first_month").cast("int"))
    km = sv.kaplan_meier(life, by=["cohort"])
    curve = sv.survival_curve(km, 60, ["cohort"], with_counts=True)
    sizes = life.groupBy("cohort").agg(F.count(F.lit(1)).cast("long").alias("accounts"))
    return curve.join(sizes, "cohort").select("cohort", "month", "accounts", "at_risk", "survival_prob")


@job
def median_lifetime_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median survival month and survival at 12 months per segment and overall."""
    seg_curves = segment_survival_curves(spark, data_dir)
    per_seg = sv.median_month(seg_curves, ["partner_id", "state"])
    overall = sv.median_month(sv.retention_curve(common.account_lifetimes(spark, data_dir))) \
        .select(F.lit(None).cast("string").alias("partner_id"), F.lit(None).cast("string").alias("state"),
                "median_month", "survival_12")
    return per_seg.select("partner_id", "state", "median_month", "survival_12").unionByName(overall)


def survival_baseline_job(spark: SparkSession, lifetimes: DataFrame, output: str, seed: int = 42,
                          test: float = 0.2, horizons=(1, 3, 6, 12)) -> dict:
    """Fit Kaplan-Meier on a stratified training fold, evaluate on the holdout, export the curve.

    Writes the curve as CSV to ``output + '/curve'`` and the holdout concordance
    and horizon Brier scores as JSON to ``output + '/metrics'``.  Returns the
    curve, the concordance row and the Brier rows as DataFrames.
    """
    folds = lt.stratified_split(lifetimes, "churned", test, seed)
    train = folds.where(F.col("fold") == "train")
    holdout = folds.where(F.col("fold") == "test")
    km = sv.kaplan_meier(train)
    curve = sv.survival_curve(km, 60)
    write_survival_curve(curve, output.rstrip("/") + "/curve")
    scored = sv.survival_lookup(holdout, km).withColumn("score", -F.col("survival_prob"))
    cidx = sv.concordance_index(scored)
    brier = sv.brier_at_horizons(holdout, km, horizons)
    record = {"c_index": cidx.first()["c_index"],
              "brier": {str(r["horizon"]): r["brier"] for r in brier.collect()}}
    write_json_row(spark, record, output.rstrip("/") + "/metrics")
    return {"curve": curve, "concordance": cidx, "brier": brier}


@job
def survival_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival baseline's monthly curve (months 0..60) fitted on the training fold."""
    out = work_path(spark, "survival_baseline", run_id())
    res = survival_baseline_job(spark, common.account_lifetimes(spark, data_dir), out)
    return res["curve"]
