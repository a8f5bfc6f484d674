"""The health log, windows in other time zones, drift on cells, and models of segments."""

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlens.operators import monitoring as mon
from churnlens.operators.metrics import ranking_metrics
from churnlens.plans import model_jobs

UTC = dt.timezone.utc


def _scores(spark, rows):
    return spark.createDataFrame([(i, "P", "S", t, s, y, 1.0, "v1") for i, (t, s, y) in enumerate(rows)],
                                 "account_id long, partner_id string, state string, score_ts timestamp, score double, "
                                 "label int, feature_total_deposit_log double, model_version string")


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_window_is_in_utc_for_any_client(spark, monkeypatch, zone):
    edges = [dt.datetime(2025, 8, 1, 23, 59, 59), dt.datetime(2025, 8, 2), dt.datetime(2025, 10, 1), dt.datetime(2025, 10, 1, 0, 0, 1)]
    df = _scores(spark, [(t.replace(tzinfo=UTC), 0.5, 1) for t in edges])
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert sorted(r.account_id for r in mon.labelled_window(df, "2025-10-01").select("account_id").collect()) == [1, 2]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_ranking_metrics_of_counts_beyond_long_products(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)], "score double, label int")
    row = ranking_metrics(df).first()
    assert row.auc_roc == pytest.approx(0.75)
    assert row.auc_pr == pytest.approx((1 + 2 / 3) / 2)


def test_segment_models_and_their_states(spark, scratch_dir):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        dep, seg = float(rng.exponential(3)), ["A", "B", "C"][i % 3]
        churned = int(dep < 2) if seg != "B" else 1
        rows.append((i, seg, "S", dep, 1.0, 0.5, 1, 1, "BR", "web", "casino", churned, churned))
    feats = spark.createDataFrame(rows, "account_id long, partner_id string, state string, total_deposit_log double, total_handle_log double, abs_ngr_log double, "
                                        "has_deposit int, has_handle int, brand_id string, ben_login_id string, player_reg_product string, quick_churn int, churned int")
    configs = spark.createDataFrame([(p, "S", "quick_churn") for p in "ABCD"], "partner_id string, state string, target_col string")
    flags = spark.createDataFrame([(p, "S", p != "C") for p in "ABCD"], "partner_id string, state string, retrain_segment boolean")
    registry = scratch_dir + "/registry"
    out = model_jobs.segment_retraining_job(spark, feats, feats, configs, registry, flags)
    assert {r.partner_id: r.status for r in out.collect()} == {"A": "trained", "B": "single_class", "C": "not_flagged", "D": "no_rows"}
    again = model_jobs.segment_retraining_job(spark, feats, feats, configs, registry, None)
    assert {r.partner_id: r.status for r in again.collect()} == {"A": "trained", "B": "single_class", "C": "trained", "D": "no_rows"}
    scores = model_jobs.segment_batch_scoring_job(spark, feats, registry, dt.datetime(2025, 3, 1, 2), scratch_dir + "/scores")
    assert scores.groupBy("partner_id").count().orderBy("partner_id").collect() == [("A", 100), ("C", 100)]
    assert scores.where(F.col("score").between(0, 1)).count() == 200
