"""Metrics, corrections and writes that must not bring a large group to one task."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import calibration, metrics, survival
from churnlens.sources import write_partitioned


def test_a_correction_applies_from_its_score_up_to_the_next(spark):
    rng = np.random.default_rng(3)
    points = np.sort(rng.random(300))
    table = spark.createDataFrame([(float(p), i / 300) for i, p in enumerate(points)], "score double, calibrated double")
    asked = [0.0, 1.0, *map(float, points[:20]), *map(float, rng.random(500)), 0.5, 0.5]
    scores = spark.createDataFrame([(i, s) for i, s in enumerate([*asked, None, float("nan")])], "id long, score double")
    got = {r.id: r.calibrated for r in calibration.apply_calibration(scores, table).collect()}
    for i, s in enumerate(asked):
        assert got[i] == max(0, np.searchsorted(points, s, side="right") - 1) / 300
    assert len(got) == len(asked) + 2 and got[len(asked)] is None and got[len(asked) + 1] is None
    nothing = calibration.apply_calibration(scores, table.limit(0))
    assert nothing.count() == len(got) and nothing.where("calibrated IS NOT NULL").count() == 0


def test_a_correction_of_all_scores_rises_and_keeps_the_mean(spark):
    rng = np.random.default_rng(4)
    s = rng.random(2000)
    y = (rng.random(2000) < s ** 2).astype(int)
    fit = calibration.fit_isotonic(spark.createDataFrame(list(zip(s.tolist(), y.tolist())), "score double, label int")).toPandas()
    fit = fit.sort_values("score")
    assert len(fit) == 2000 and (np.diff(fit["calibrated"]) >= 0).all()
    assert (fit["calibrated"] * fit["n"]).sum() == pytest.approx(y.sum())
    # The least-squares fit at a point is the largest of the least means of stretches around it.
    sums = np.concatenate([[0], np.cumsum(y[np.argsort(s)])])
    for i in (0, 10, 700, 1500, 1999):
        means = (sums[i + 1:][None, :] - sums[:i + 1][:, None]) / (np.arange(i + 1, 2001)[None, :] - np.arange(i + 1)[:, None])
        assert fit["calibrated"].iloc[i] == pytest.approx(means.min(axis=1).max())


def test_concordance_where_all_scores_differ(spark):
    rng = np.random.default_rng(5)
    t, e, s = rng.integers(0, 6, 300), rng.integers(0, 2, 300), rng.random(300)
    df = spark.createDataFrame(list(zip(t.tolist(), e.tolist(), s.tolist())), "duration int, churned int, score double")
    got = survival.concordance_index(df).first()
    later = (e[:, None] == 1) & ((t[:, None] < t[None, :]) | ((t[:, None] == t[None, :]) & (e[None, :] == 0)))
    assert got.comparable == later.sum() and got.concordant == (later & (s[:, None] < s[None, :])).sum()


def test_a_day_with_most_of_the_rows_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 10 == 0, F.col("id") % 70).otherwise(7).alias("partner"))
    write_partitioned(rows, f"{scratch_dir}/store", ["partner"])
    stored = spark.read.parquet(f"{scratch_dir}/store")
    files = stored.select("partner", F.input_file_name().alias("file")).distinct().toPandas()["partner"].value_counts()
    assert stored.count() == 20000 and files[7] >= 5 and files.drop(7).max() <= 2


def test_no_labelled_rows_give_no_metrics(spark):
    df = spark.createDataFrame([(None, 0.5)], "label int, score double")
    assert metrics.expected_calibration_error(df).count() == 0
    assert metrics.reliability_curve(df).count() == 0
    assert metrics.model_quality(df).count() == 0


def test_small_groups_are_corrected_in_few_pieces(spark, monkeypatch):
    rng = np.random.default_rng(9)
    s, y = rng.random(3000), rng.integers(0, 2, 3000)
    rows = spark.createDataFrame([(int(i) % 3, float(a), int(b)) for i, (a, b) in enumerate(zip(s, y, strict=True))], "g int, score double, label int")
    stored = []
    monkeypatch.setattr(calibration, "materialize", lambda df: stored.append(df.persist()) or stored[-1])
    fit = calibration.isotonic_by(rows, ["g"]).toPandas().sort_values("score")
    assert stored[0].select("g", "part").distinct().count() <= 6
    for g, own in fit.groupby("g"):
        alone = calibration.fit_isotonic(rows.where(F.col("g") == g)).toPandas().sort_values("score")
        assert own["calibrated"].to_numpy() == pytest.approx(alone["calibrated"].to_numpy())
