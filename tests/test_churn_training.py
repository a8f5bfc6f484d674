"""Training without later rows, and segment models that depend on their own rows only."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from churnlens.models.segment_models import RIDGE, fit_segments, with_segment_score

FEATURES = ("account_id long, partner_id string, state string, total_deposit_log double, total_handle_log double, abs_ngr_log double, has_deposit int, has_handle int, "
            "brand_id string, ben_login_id string, player_reg_product string, label int")


def accounts(segment, n, slope, seed, first=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=3)
        brand = [None, "A", "B"][rng.integers(3)]
        p = 1 / (1 + np.exp(-slope * x[0] - (1.5 if brand is None else 0)))
        rows.append((first + i, segment, "S", *map(float, x), 1, int(x[1] > 0), brand, "web", "casino", int(rng.random() < p)))
    return rows


def test_steps_of_the_fit_have_tasks_by_rows_not_by_partitions(spark):
    data = spark.createDataFrame(accounts("one", 200, 1.0, 4), FEATURES).repartition(40)
    spark.sparkContext.setJobGroup("segment-fit", "tasks of a fit")
    try:
        fit_segments(data, "label", 3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    last = status.getJobInfo(max(status.getJobIdsForGroup("segment-fit")))
    steps = [s for s in map(status.getStageInfo, last.stageIds) if "LossFunction" in s.name]
    assert [s.numTasks for s in steps] == [1]


def test_steps_of_the_fit_do_not_carry_names_of_all_weights(spark, monkeypatch):
    data = spark.createDataFrame(accounts("one", 60, 1.0, 5) + accounts("two", 60, 1.0, 6, 100), FEATURES)
    fit, sizes = LogisticRegression._fit, []

    def noted(self, dataset):
        sizes.append(len(dataset.schema.json()))
        return fit(self, dataset)

    monkeypatch.setattr(LogisticRegression, "_fit", noted)
    fit_segments(data, "label", 2)
    fit_segments(data.withColumn("partner_id", F.concat("partner_id", (F.col("account_id") % 10).cast("string"))), "label", 2)
    assert len(sizes) == 2 and sizes[0] == sizes[1]


def test_scores_are_the_chances_of_a_fit_by_newton_steps(spark):
    rows = accounts("one", 800, 1.0, 3)
    x = np.array([[r[3], r[4], r[5], r[6], r[7], r[8] is None, r[8] == "A", r[8] == "B", 1] for r in rows], dtype=float)
    y, w = np.array([r[-1] for r in rows]), np.zeros(9)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + RIDGE * np.eye(9), x.T @ (p - y) / len(x) + RIDGE * w)
    data = spark.createDataFrame(rows, FEATURES)
    got = {r.account_id: r.score for r in with_segment_score(data, fit_segments(data, "label")).collect()}
    assert np.abs(np.array([got[r[0]] for r in rows]) - 1 / (1 + np.exp(-x @ w))).max() < 0.02
