"""Survival estimators and score metrics on hand-worked cases and against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import metrics, survival


def lifetimes(spark, rows):
    return spark.createDataFrame(rows, "account_id long, duration int, churned int")


HAND = [(1, 0, 1), (2, 1, 0), (3, 1, 1), (4, 3, 1)]


def test_kaplan_meier_hand_case(spark):
    km = survival.kaplan_meier(lifetimes(spark, HAND))
    curve = {r.month: r.survival_prob for r in survival.survival_curve(km, 4).collect()}
    assert [curve[m] for m in range(5)] == pytest.approx([0.75, 0.5, 0.5, 0.0, 0.0])


def test_concordance_and_brier_hand_case(spark):
    life = lifetimes(spark, HAND)
    km = survival.kaplan_meier(life)
    scored = survival.survival_lookup(life, km).withColumn("score", -F.col("survival_prob"))
    c = survival.concordance_index(scored).first()
    assert (c.comparable, c.concordant, c.c_index) == (5, 4.5, pytest.approx(0.9))
    b = {r.horizon: r.brier for r in survival.brier_at_horizons(life, km, (1,)).collect()}
    assert b[1] == pytest.approx(0.25)


def test_concordance_matches_pair_count(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 6)), int(rng.integers(0, 2)), float(rng.integers(0, 4))) for i in range(60)]
    df = spark.createDataFrame(rows, "account_id long, duration int, churned int, score double")
    comp = conc = 0.0
    for (_, ti, ei, si), (_, tj, ej, sj) in itertools.permutations(rows, 2):
        if ei == 1 and (ti < tj or (ti == tj and ej == 0)):
            comp += 1
            conc += 1.0 if si < sj else 0.5 if si == sj else 0.0
    got = survival.concordance_index(df).first()
    assert got.comparable == comp and got.concordant == pytest.approx(conc)


def test_retention_band_brackets_curve(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(0, 15)), int(rng.integers(0, 2))) for i in range(300)]
    out = survival.retention_curve(lifetimes(spark, rows), months=20).orderBy("month").collect()
    probs = [r.survival_prob for r in out]
    assert all(a >= b for a, b in zip(probs, probs[1:]))
    for r in out:
        if r.lower is not None:
            assert r.lower <= r.survival_prob <= r.upper


SCORES = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


def test_auc_ap_brier_hand_case(spark):
    df = spark.createDataFrame(SCORES, "label int, score double")
    r = metrics.ranking_metrics(df).first()
    assert r.auc_roc == pytest.approx(0.75) and r.auc_pr == pytest.approx(0.833333, abs=1e-6)
    assert metrics.brier_score(df).first().brier == pytest.approx(0.158125)


def test_ece_hand_case(spark):
    df = spark.createDataFrame(SCORES, "label int, score double").withColumn("_g", F.lit(1))
    assert metrics.expected_calibration_error(df, 2, ["_g"]).first().ece == pytest.approx(0.1875)


def test_group_metrics_equal_single_table(spark):
    rng = np.random.default_rng(11)
    rows = [(int(rng.integers(0, 3)), int(rng.integers(0, 2)), float(np.round(rng.random(), 2))) for _ in range(600)]
    df = spark.createDataFrame(rows, "g int, label int, score double")
    per = {r.g: r for r in metrics.model_quality(df, ["g"], 10).collect()}
    for g in range(3):
        one = metrics.model_quality(df.where(F.col("g") == g), (), 10).first()
        assert per[g].auc_roc == pytest.approx(one.auc_roc) and per[g].ece == pytest.approx(one.ece)
        sub = [(lab, s) for gg, lab, s in rows if gg == g]
        pos = [s for lab, s in sub if lab == 1]
        neg = [s for lab, s in sub if lab == 0]
        pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert one.auc_roc == pytest.approx(pairs / (len(pos) * len(neg)))
