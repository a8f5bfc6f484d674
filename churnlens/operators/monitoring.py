"""Model health: the labelled evaluation window, health checks, flags, trends and label bookkeeping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.drift import drift_by
from churnlens.operators.metrics import model_quality
from churnlens.operators.ranking import row_ranks

DEFAULT_SNAPSHOT = dt.date(2025, 10, 1)
WINDOW_DAYS = 60
SEGMENT = ["partner_id", "state"]
# Limits of the health flags: AUC drop against training, calibration error, segment drift.
AUC_DROP_LIMIT = 0.05
ECE_LIMIT = 0.05
DRIFT_LIMIT = 0.2
TRAIN_AUC = 0.770


def _as_date(snapshot) -> dt.date:
    if snapshot is None:
        return DEFAULT_SNAPSHOT
    if isinstance(snapshot, str):
        return dt.date.fromisoformat(snapshot)
    return snapshot


def utc_midnight(day: dt.date) -> dt.datetime:
    """The start of a day in UTC.  A naive time would be read in the client's own time zone."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def window_bounds(snapshot=None, days: int = WINDOW_DAYS):
    """(start, end) timestamps of the window: (snapshot - days) 00:00 to snapshot 00:00 UTC, inclusive."""
    s = _as_date(snapshot)
    end = utc_midnight(s)
    return end - dt.timedelta(days=days), end


def labelled_window(scores: DataFrame, snapshot=None, days: int = WINDOW_DAYS) -> DataFrame:
    """Labelled predictions scored inside the rolling window ending at ``snapshot``.

    Bounds are literals, so the filter is pushed into the Parquet scan (and
    prunes date partitions of a partitioned score store).
    """
    start, end = window_bounds(snapshot, days)
    return scores.where(F.col("label").isNotNull()
                        & (F.col("score_ts") >= F.lit(start)) & (F.col("score_ts") <= F.lit(end)))


def health_rows(window_rows: DataFrame, ref_counts: DataFrame, by: list[str], bins: int = 10) -> DataFrame:
    """(by, auc_roc, auc_pr, brier, ece, psi_total_deposit_log, n_records) per group of window rows."""
    quality = model_quality(window_rows, by, bins)
    drift = drift_by(window_rows.select(*by, "feature_total_deposit_log"), ref_counts,
                     "feature_total_deposit_log", by, bins, few=True).select(*by, F.col("kl").alias("psi_total_deposit_log"))
    if by:
        rows = quality.join(drift, by, "left")
    else:  # a single number
        row = drift.first()
        rows = quality.withColumn("psi_total_deposit_log", F.lit(row and row[0]).cast("double"))
    return rows.select(
        *by, "auc_roc", "auc_pr", "brier", "ece", "psi_total_deposit_log", F.col("n").alias("n_records"))


def model_health_check(scores: DataFrame, ref_counts: DataFrame, snapshot=None, days: int = WINDOW_DAYS,
                       bins: int = 10) -> DataFrame:
    """One headline row of ranking quality, calibration and drift for the window; empty window raises."""
    s = _as_date(snapshot)
    win = labelled_window(scores, s, days)
    if win.limit(1).count() == 0:
        raise ValueError(f"no labelled predictions in the {days}-day window ending {s}")
    rows = health_rows(win, ref_counts, [], bins)
    return rows.select(F.lit(s).alias("snapshot"), F.lit(days).cast("int").alias("window_days"), "auc_roc", "auc_pr",
                       "brier", "ece", "psi_total_deposit_log", F.col("n_records").cast("long"))


def monday_snapshots(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every Monday from ``start`` to ``end`` inclusive."""
    first = start + dt.timedelta(days=(7 - start.weekday()) % 7)
    out, d = [], first
    while d <= end:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def health_trend(scores: DataFrame, ref_counts: DataFrame, snapshots: list[dt.date], days: int = WINDOW_DAYS,
                 bins: int = 10) -> DataFrame:
    """The health check replayed for many snapshots in one job.

    Each labelled row is repeated once per snapshot whose window contains it
    (at most days / spacing + 1 copies), then every metric is computed per
    snapshot group.  Copies are counted where they are made; only counts and the few
    values near the edges of the drift's bins are shuffled.  Snapshots with empty windows give no row.
    """
    snaps = sorted(snapshots)
    stamps = F.array(*[F.lit(utc_midnight(s)) for s in snaps])
    dates = F.array(*[F.lit(s) for s in snaps])
    ts = F.col("score_ts")
    lo, hi = window_bounds(snaps[0], days)[0], window_bounds(snaps[-1], days)[1]
    rows = scores.where(F.col("label").isNotNull() & (ts >= F.lit(lo)) & (ts <= F.lit(hi)))
    pairs = F.filter(F.arrays_zip(stamps.alias("e"), dates.alias("d")),
                     lambda p: (ts <= p["e"]) & (ts >= p["e"] - F.expr(f"INTERVAL {days} DAYS")))
    tagged = (rows.select("*", F.explode(pairs).alias("_s"))
                  .withColumn("snapshot", F.col("_s.d")).drop("_s"))
    out = health_rows(tagged, ref_counts, ["snapshot"], bins)
    return out.select("snapshot", F.lit(days).cast("int").alias("window_days"), "auc_roc", "auc_pr",
                      "brier", "ece", "psi_total_deposit_log", F.col("n_records").cast("long"))


def segment_drift(scores: DataFrame, ref_counts: DataFrame, snapshot=None, days: int = WINDOW_DAYS,
                  bins: int = 10) -> DataFrame:
    """Drift of each segment's window values against the one global reference sample."""
    s = _as_date(snapshot)
    win = labelled_window(scores, s, days).where(F.col("partner_id").isNotNull() & F.col("state").isNotNull())
    d = drift_by(win.select(*SEGMENT, "feature_total_deposit_log"), ref_counts, "feature_total_deposit_log",
                 SEGMENT, bins)
    return d.select(F.lit(s).alias("snapshot"), *SEGMENT, F.col("kl").alias("psi_total_deposit_log"))


def top_drift_segments(drift: DataFrame, k: int = 5) -> DataFrame:
    """The k segments with the highest drift; ties by partner, then state."""
    w = Window.orderBy(F.col("psi_total_deposit_log").desc(), "partner_id", "state")
    # A global top-k: Spark plans it as a per-partition limit followed by a k-row merge.
    top = drift.orderBy(F.col("psi_total_deposit_log").desc(), "partner_id", "state").limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *SEGMENT, "psi_total_deposit_log")


def health_flags(headline: DataFrame, drift: DataFrame, train_auc: float = TRAIN_AUC,
                 auc_drop: float = AUC_DROP_LIMIT, ece_limit: float = ECE_LIMIT,
                 drift_limit: float = DRIFT_LIMIT) -> DataFrame:
    """Control table: retrain the model, recalibrate it, retrain a segment (strict comparisons)."""
    h = headline.select("snapshot", "auc_roc", "ece")
    return drift.join(h, "snapshot").select(
        "snapshot", *SEGMENT, "psi_total_deposit_log",
        F.coalesce((F.lit(train_auc) - F.col("auc_roc")) > auc_drop, F.lit(False)).alias("retrain_model"),
        F.coalesce(F.col("ece") > ece_limit, F.lit(False)).alias("recalibrate"),
        F.coalesce(F.col("psi_total_deposit_log") > drift_limit, F.lit(False)).alias("retrain_segment"))


def label_decisions(feed: DataFrame) -> DataFrame:
    """Current outcome per account: the latest decided_at among non-null labels; ties take the larger label.

    A partial ``max_by`` aggregate keyed by account, so exact repeats change nothing.
    """
    key = F.struct(F.col("decided_at"), F.col("label"))
    return (feed.where(F.col("label").isNotNull())
                .groupBy("account_id")
                .agg(F.max(key).alias("_k"))
                .select("account_id", F.col("_k.label").alias("decision"), F.col("_k.decided_at").alias("decided_at")))


def backfill_labels(scores: DataFrame, feed: DataFrame) -> DataFrame:
    """Every score row with the account's decided outcome where one exists, else the stored label."""
    dec = label_decisions(feed).select("account_id", "decision")
    cols = [c for c in scores.columns]
    return (scores.join(dec, "account_id", "left")
                  .select(*[F.coalesce(F.col("decision"), F.col("label")).cast("int").alias("label")
                            if c == "label" else F.col(c) for c in cols]))


def label_latency(scores: DataFrame, feed: DataFrame) -> DataFrame:
    """Per scoring month: scores, decided scores, mean days to decision and label mismatches."""
    dec = label_decisions(feed)
    rows = scores.dropDuplicates().join(dec, "account_id", "left")
    decided = F.col("decided_at").isNotNull() & (F.col("decided_at") >= F.col("score_ts"))
    days = (F.unix_micros(F.col("decided_at")) - F.unix_micros(F.col("score_ts"))) / 86_400_000_000.0
    return rows.groupBy(F.trunc(F.to_date("score_ts"), "month").alias("score_month")).agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.count_if(decided).alias("n_decided"),
        F.avg(F.when(decided, days)).alias("mean_days"),
        F.count_if(decided & F.col("label").isNotNull() & (F.col("label") != F.col("decision"))).alias("label_mismatch"))


def version_comparison(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Quality of each model version on all predictions with a known outcome."""
    lab = scores.where(F.col("label").isNotNull())
    span = lab.groupBy("model_version").agg(F.min("score_ts").alias("first_scored"),
                                            F.max("score_ts").alias("last_scored"))
    q = model_quality(lab, ["model_version"], bins)
    return q.join(span, "model_version").select(
        "model_version", "n", "first_scored", "last_scored", "auc_roc", "auc_pr", "brier", "ece")


def top_risk(scores: DataFrame, day=None, fraction: float = 0.1) -> DataFrame:
    """The riskiest ceil(fraction * n) accounts per partner for one scoring day.

    Per (partner, account) the highest score counts; ranks break ties by the
    smaller account id.  Ranks come from the bucketed :func:`row_ranks`, so a
    hot partner is ranked across many tasks rather than in one window.
    """
    if day is None:
        day = scores.agg(F.max(F.to_date("score_ts"))).first()[0]
    day = _as_date(day)
    start = utc_midnight(day)
    rows = scores.where((F.col("score_ts") >= F.lit(start)) & (F.col("score_ts") < F.lit(start + dt.timedelta(days=1)))
                        & F.col("partner_id").isNotNull())
    best = rows.groupBy("partner_id", "account_id").agg(F.max("score").alias("score"))
    sizes = best.groupBy("partner_id").agg(F.count(F.lit(1)).alias("_n"))
    ranked = row_ranks(best.withColumn("_desc", -F.col("score")), "_desc", "account_id", by=["partner_id"])
    ranked = ranked.join(sizes, "partner_id").withColumn("risk_rank", F.col("_rank") + 1)
    keep = F.col("risk_rank") <= F.ceil(F.col("_n") * F.lit(fraction))
    return ranked.where(keep).select("partner_id", "account_id", "score", F.col("risk_rank").cast("int"))


def daily_summary(rows: DataFrame) -> DataFrame:
    """Per scoring day and partner: volumes, mean score and labelled share of distinct score rows."""
    d = rows.dropDuplicates()
    return d.groupBy(F.to_date("score_ts").alias("score_date"), "partner_id").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.countDistinct("account_id").alias("n_accounts"),
        F.avg("score").alias("mean_score"),
        F.count("label").alias("n_labelled"),
        F.avg(F.col("label").cast("double")).alias("churn_rate"))
