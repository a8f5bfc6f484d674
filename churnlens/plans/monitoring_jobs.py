"""Score-monitoring jobs over stored churn scores, the label feed and the reference sample."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import metrics as mt
from churnlens.operators import monitoring as mon
from churnlens.operators.calibration import apply_calibration, fit_isotonic, isotonic_by
from churnlens.operators.drift import drift_by, in_cells, reference_cells
from churnlens.plans import common
from churnlens.session import job, materialize, output_path, run_id, work_path
from churnlens.sources import append_metrics, write_table
from churnlens.sources.sinks import cluster_for_write

#: Columns of a score store that the health check reads.
STORED_SCORES = "score_ts timestamp, score double, label int, feature_total_deposit_log double, score_date date"

# DuckDB statement of the Brier score of labelled stored scores.
BRIER_SCORE_SQL = """
SELECT avg(power(score - label, 2)) AS brier, count(*)::BIGINT AS n
FROM churn_scores WHERE label IS NOT NULL
"""

# DuckDB statement of the confusion matrix at threshold 0.5.
CONFUSION_MATRIX_SQL = """
SELECT count(*) FILTER (WHERE label = 0 AND score < 0.5)::BIGINT AS tn,
       count(*) FILTER (WHERE label = 0 AND score >= 0.5)::BIGINT AS fp,
       count(*) FILTER (WHERE label = 1 AND score < 0.5)::BIGINT AS fn,
       count(*) FILTER (WHERE label = 1 AND score >= 0.5)::BIGINT AS tp
FROM churn_scores WHERE label IS NOT NULL
"""

# DuckDB statement of the area under the ROC curve by pair counting over score cells.
AUC_ROC_SQL = """
WITH c AS (
  SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS n
  FROM churn_scores WHERE label IS NOT NULL GROUP BY score
), r AS (
  SELECT *, sum(p) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp FROM c
), t AS (SELECT sum(p) AS P, sum(n) AS N FROM c)
SELECT CASE WHEN t.P = 0 OR t.N = 0 THEN NULL
            ELSE sum(r.n * (r.tp - r.p / 2.0)) / (t.P * t.N) END AS auc_roc,
       t.P::BIGINT AS n_pos, t.N::BIGINT AS n_neg
FROM r, t GROUP BY t.P, t.N
"""

# DuckDB statement of the labelled 60-day window ending 2025-10-01.
LABELLED_WINDOW_SQL = """
SELECT * FROM churn_scores
WHERE label IS NOT NULL
  AND score_ts >= TIMESTAMP '2025-08-02 00:00:00' AND score_ts <= TIMESTAMP '2025-10-01 00:00:00'
"""

# DuckDB statement of the per-account label back-fill.
LABEL_BACKFILL_SQL = """
WITH d AS (
  SELECT account_id, max_by(label, (decided_at, label)) AS decision
  FROM label_feed WHERE label IS NOT NULL GROUP BY account_id
)
SELECT s.account_id, s.partner_id, s.state, s.score_ts, s.score,
       coalesce(d.decision, s.label)::INT AS label, s.feature_total_deposit_log, s.model_version
FROM churn_scores s LEFT JOIN d USING (account_id)
"""


def _scores(spark, data_dir):
    return common.scores(spark, data_dir)


@job
def labelled_window(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Labelled predictions of the 60-day window ending at the snapshot (default 2025-10-01)."""
    return mon.labelled_window(_scores(spark, data_dir), snapshot)


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of all labelled stored scores."""
    return mt.roc_curve(_scores(spark, data_dir))


@job
def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of all labelled stored scores."""
    return mt.ranking_metrics(_scores(spark, data_dir)).select("auc_roc", "n_pos", "n_neg")


@job
def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of all labelled stored scores."""
    return mt.ranking_metrics(_scores(spark, data_dir)).select(F.col("auc_pr").alias("average_precision"))


@job
def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of all labelled stored scores."""
    return mt.brier_score(_scores(spark, data_dir))


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix at threshold 0.5."""
    return mt.confusion_matrix(_scores(spark, data_dir), 0.5)


@job
def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 with accuracy and averages at threshold 0.5."""
    return mt.classification_report(mt.confusion_matrix(_scores(spark, data_dir), 0.5))


@job
def expected_calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration error over 10 quantile bins of all labelled stored scores."""
    return mt.expected_calibration_error(_scores(spark, data_dir), 10)


@job
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the stored deposit feature against the reference sample (all rows)."""
    cur = _scores(spark, data_dir).select("feature_total_deposit_log")
    return drift_by(cur, common.deposit_reference(spark, data_dir), "feature_total_deposit_log", (), 10)


@job
def reliability_curve(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Mean score against observed churn per quantile bin on the labelled window."""
    win = mon.labelled_window(_scores(spark, data_dir), snapshot)
    return mt.reliability_curve(win, 10)


@job
def segment_metrics(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Quality, error and calibration of each segment on the labelled window."""
    win = mon.labelled_window(_scores(spark, data_dir), snapshot) \
        .where(F.col("partner_id").isNotNull() & F.col("state").isNotNull())
    return mt.model_quality(win, ["partner_id", "state"], 10)


def model_health_check_job(spark: SparkSession, scores: DataFrame, ref_counts: DataFrame, log_path: str,
                           snapshot=None) -> DataFrame:
    """Weekly health check: the headline row, which is also appended to the metrics log.

    Raises ``ValueError`` when the window holds no labelled prediction.
    """
    headline = materialize(mon.model_health_check(scores, ref_counts, snapshot))
    append_metrics(headline, log_path)
    return headline


@job
def model_health_check(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """The headline health row for the snapshot (default 2025-10-01), added to the metrics log of the data folder."""
    log = output_path(spark, "metrics_log", common.data_tag(data_dir))
    return model_health_check_job(spark, _scores(spark, data_dir), common.deposit_reference(spark, data_dir), log, snapshot)


def score_store_health_check_job(spark: SparkSession, store: str, ref_counts: DataFrame, log_path: str, snapshot=None) -> DataFrame:
    """The health check of a score store partitioned by score_date; only the dates of its window are read.

    Adds n_nights, the scoring nights in the window, and appends the row to the metrics log.
    """
    start, end = mon.window_bounds(snapshot)
    nightly = spark.read.schema(STORED_SCORES).parquet(store).where(F.col("score_date").between(F.lit(start.date()), F.lit(end.date())))
    # A store has a small file for each night and partner, so its files are opened once and not for every metric.
    rows = materialize(mon.labelled_window(nightly, snapshot))
    headline = mon.model_health_check(rows, ref_counts, snapshot)
    nights = rows.agg(F.count_distinct("score_date")).first()[0]
    headline = materialize(headline.withColumn("n_nights", F.lit(nights).cast("long")))
    append_metrics(headline, log_path)
    return headline


@job
def score_store_health_check(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """The weekly health check on stored scores laid out by night and partner, as nightly scoring writes them."""
    store = work_path(spark, "scores_by_night", run_id())
    by_night = ["score_date", "partner_id"]
    # The store is new, so there are no partitions to replace, and files can be written where they stay.
    cluster_for_write(_scores(spark, data_dir).withColumn("score_date", F.to_date("score_ts")), by_night).write.partitionBy(*by_night).parquet(store)
    log = output_path(spark, "store_metrics_log", common.data_tag(data_dir))
    return score_store_health_check_job(spark, store, common.deposit_reference(spark, data_dir), log, snapshot)


@job
def segment_drift_report(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Drift of each segment's window values against the global reference."""
    return mon.segment_drift(_scores(spark, data_dir), common.deposit_reference(spark, data_dir), snapshot)


@job
def approx_segment_drift(spark: SparkSession, data_dir: str, snapshot=None, points: int = 1000) -> DataFrame:
    """Per-segment drift with both samples brought to at most ``points`` values of the reference.

    The compressed reference has a fixed size whatever the sample size, so every
    reference-side step of the drift is bounded for thousands of segments.
    """
    ref = common.deposit_reference(spark, data_dir)
    cells = reference_cells(ref, points)
    ref = in_cells(ref, "value", cells).groupBy("value").agg(F.sum("_c").alias("_c"))
    s = mon._as_date(snapshot)
    win = mon.labelled_window(_scores(spark, data_dir), s) \
        .where(F.col("partner_id").isNotNull() & F.col("state").isNotNull())
    win = in_cells(win.select("partner_id", "state", "feature_total_deposit_log"), "feature_total_deposit_log", cells)
    d = drift_by(win, ref,
                 "feature_total_deposit_log", ["partner_id", "state"], 10)
    return d.select(F.lit(s).alias("snapshot"), "partner_id", "state", "n_current",
                    F.col("kl").alias("psi_total_deposit_log"))


@job
def top_drift_segments(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """The five most drifted segments."""
    return mon.top_drift_segments(segment_drift_report(spark, data_dir, snapshot), 5)


def health_flags_job(spark: SparkSession, scores: DataFrame, ref_counts: DataFrame, output: str,
                     snapshot=None, train_auc: float = mon.TRAIN_AUC) -> DataFrame:
    """Retrain / recalibrate / per-segment retrain flags, written as a control table by snapshot."""
    headline = mon.model_health_check(scores, ref_counts, snapshot)
    flags = mon.health_flags(headline, mon.segment_drift(scores, ref_counts, snapshot), train_auc)
    flags.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("snapshot").parquet(output)
    return spark.read.parquet(output).where(F.col("snapshot") == F.lit(mon._as_date(snapshot)))


@job
def health_flags(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """The control table of health flags for the snapshot."""
    out = work_path(spark, "health_flags", run_id())
    f = health_flags_job(spark, _scores(spark, data_dir), common.deposit_reference(spark, data_dir), out, snapshot)
    return f.select(F.col("snapshot").cast("date"), "partner_id", "state", "psi_total_deposit_log",
                    "retrain_model", "recalibrate", "retrain_segment")


@job
def health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health check replayed on every Monday of 2025."""
    snaps = mon.monday_snapshots(dt.date(2025, 1, 6), dt.date(2025, 12, 29))
    return mon.health_trend(_scores(spark, data_dir), common.deposit_reference(spark, data_dir), snaps)


@job
def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each model version on all labelled predictions."""
    return mon.version_comparison(_scores(spark, data_dir))


def label_backfill_job(spark: SparkSession, scores: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Write the back-filled predictions to a separate labelled table; the score table is untouched."""
    write_table(mon.backfill_labels(scores, feed), output)
    return spark.read.parquet(output)


@job
def label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with decided outcomes back-filled."""
    out = work_path(spark, "labelled_scores", run_id())
    return label_backfill_job(spark, _scores(spark, data_dir), common.label_feed(spark, data_dir), out)


@job
def label_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision volume and delay per scoring month."""
    return mon.label_latency(_scores(spark, data_dir), common.label_feed(spark, data_dir))


@job
def top_risk_accounts(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Riskiest tenth of accounts per partner on the latest scoring day."""
    return mon.top_risk(_scores(spark, data_dir), day, 0.1)


def score_recalibration_job(spark: SparkSession, scores: DataFrame, output: str, snapshot=None) -> DataFrame:
    """Learn the isotonic correction on the labelled window and store it at ``output``."""
    win = mon.labelled_window(scores, snapshot)
    table = fit_isotonic(win)
    write_table(table.coalesce(1), output)
    return spark.read.parquet(output)


@job
def score_recalibration(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """The monotone correction per distinct window score."""
    out = work_path(spark, "calibration", run_id())
    return score_recalibration_job(spark, _scores(spark, data_dir), out, snapshot)


@job
def segment_calibration(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """A monotone correction for each segment whose calibration error is above the limit, stored in order of segments."""
    win = materialize(mon.labelled_window(_scores(spark, data_dir), snapshot).dropna(subset=mon.SEGMENT)
                         .select(*mon.SEGMENT, "score", "label"))
    errors = mt.expected_calibration_error(win, 10, mon.SEGMENT).select(*mon.SEGMENT, "ece").where(F.col("ece") > mon.ECE_LIMIT + 1e-9)
    errors = materialize(errors)
    table = isotonic_by(win.join(errors, mon.SEGMENT, "left_semi"), mon.SEGMENT).join(errors, mon.SEGMENT)
    out = work_path(spark, "segment_calibration", run_id())
    write_table(table.select(*mon.SEGMENT, "score", "ece", "n", "mean_label", "calibrated").sort(*mon.SEGMENT, "score"), out)
    return spark.read.parquet(out)


@job
def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score with its calibrated value from the default-snapshot correction."""
    scores = _scores(spark, data_dir)
    table = fit_isotonic(mon.labelled_window(scores))
    return apply_calibration(scores.select("account_id", "score_ts", "score"), table)


@job
def daily_score_summary_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring day and partner volumes, mean score and labelled share (batch form)."""
    return mon.daily_summary(_scores(spark, data_dir))


# DuckDB statement of the step-sum average precision of labelled stored scores.
AVERAGE_PRECISION_SQL = """
WITH c AS (
  SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS n
  FROM churn_scores WHERE label IS NOT NULL GROUP BY score
), r AS (
  SELECT *, sum(p) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
            sum(n) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM c
)
SELECT CASE WHEN sum(p) = 0 THEN NULL
            ELSE sum(CASE WHEN p > 0 THEN p * tp / (tp + fp) ELSE 0 END) / sum(p) END AS average_precision
FROM r
"""

# DuckDB statement of the riskiest tenth of accounts per partner on the latest scoring day.
TOP_RISK_ACCOUNTS_SQL = """
WITH d AS (SELECT max(CAST(score_ts AS DATE)) AS day FROM churn_scores),
b AS (
  SELECT partner_id, account_id, max(score) AS score
  FROM churn_scores, d
  WHERE CAST(score_ts AS DATE) = d.day AND partner_id IS NOT NULL
  GROUP BY partner_id, account_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY score DESC, account_id) AS risk_rank,
         count(*) OVER (PARTITION BY partner_id) AS n
  FROM b
)
SELECT partner_id, account_id, score, risk_rank::INT AS risk_rank FROM r WHERE risk_rank <= ceil(0.1 * n)
"""

# DuckDB statement of the per-day, per-partner summary of distinct score rows.
DAILY_SCORE_SUMMARY_SQL = """
SELECT CAST(score_ts AS DATE) AS score_date, partner_id, count(*)::BIGINT AS n_scores,
       count(DISTINCT account_id)::BIGINT AS n_accounts, avg(score) AS mean_score,
       count(label)::BIGINT AS n_labelled, avg(label) AS churn_rate
FROM (SELECT DISTINCT * FROM churn_scores)
GROUP BY 1, 2
"""

# DuckDB statement of decision latency per scoring month.
LABEL_LATENCY_SUMMARY_SQL = """
WITH d AS (
  SELECT account_id, max_by(label, (decided_at, label)) AS decision, max(decided_at) AS decided_at
  FROM label_feed WHERE label IS NOT NULL GROUP BY account_id
), s AS (SELECT DISTINCT * FROM churn_scores)
SELECT CAST(date_trunc('month', s.score_ts) AS DATE) AS score_month, count(*)::BIGINT AS n_scores,
       count(*) FILTER (WHERE d.decided_at >= s.score_ts)::BIGINT AS n_decided,
       avg((epoch_us(d.decided_at) - epoch_us(s.score_ts)) / 86400000000.0)
         FILTER (WHERE d.decided_at >= s.score_ts) AS mean_days,
       count(*) FILTER (WHERE d.decided_at >= s.score_ts AND s.label IS NOT NULL
                        AND s.label <> d.decision)::BIGINT AS label_mismatch
FROM s LEFT JOIN d USING (account_id)
GROUP BY 1
"""
