"""Value forecasts, input checks, per-segment calibration and the check of stored scores on small hand-made rows."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators.calibration import isotonic_by
from churnlens.operators.inputs import model_input_check
from churnlens.operators.monitoring import model_health_check
from churnlens.operators.survival import kaplan_meier, value_forecast
from churnlens.plans.monitoring_jobs import score_store_health_check_job
from churnlens.sources import write_partitioned


def test_value_forecast_follows_the_curve(spark):
    rows = [(1, 0, 1, 5.0), (2, 1, 0, -4.0), (3, 2, 1, 1.0), (4, 3, 0, None)]
    accounts = spark.createDataFrame(rows, "account_id long, duration int, churned int, ngr double")
    got = {r.account_id: r for r in value_forecast(accounts, kaplan_meier(accounts)).collect()}
    assert set(got) == {2, 4}
    # survival is 3/4 at 0 and 1, and 3/8 from 2 on
    assert got[2].monthly_ngr == -2.0 and got[2].expected_months == pytest.approx(6.0) and got[2].value_12m == pytest.approx(-12.0)
    assert got[4].expected_months == pytest.approx(12.0) and got[4].value_12m is None


def test_value_forecast_when_every_longest_account_has_left(spark):
    accounts = spark.createDataFrame([(1, 2, 1, 5.0), (2, 1, 0, 4.0), (3, 2, 1, 1.0)], "account_id long, duration int, churned int, ngr double")
    row = value_forecast(accounts, kaplan_meier(accounts)).first()
    assert (row.account_id, row.expected_months, row.value_12m) == (2, 0.0, 0.0)


def test_inputs_are_counted_once(spark):
    old, new = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    rows = [(old, 1.0, "a"), (old, 3.0, None), (new, 2.0, "a"), (new, 4.0, "A"), (new, float("inf"), "b"), (new, float("nan"), None), (new, None, "a")]
    features = spark.createDataFrame(rows, "first_month date, x double, c string")
    got = {r.feature: tuple(r)[1:] for r in model_input_check(features, new, ["x"], ["c"]).collect()}
    assert got == {"x": (5, 2, 1, 1), "c": (5, 1, 0, 2)}
    fresh = {r.feature: tuple(r)[1:] for r in model_input_check(features.where("first_month > '2024-06-01'"), new, ["x"], ["c"]).collect()}
    assert fresh == {"x": (5, 2, 1, 2), "c": (5, 1, 0, 4)}
    with pytest.raises(ValueError, match="c"):
        model_input_check(features.drop("c"), new, ["x"], ["c"])


def test_isotonic_fit_of_groups(spark):
    rng = np.random.default_rng(5)
    rows = [(g, round(float(s), 3), int(rng.random() < s)) for g in ("a", "b") for s in rng.random(400)]
    got = isotonic_by(spark.createDataFrame(rows, "g string, score double, label int"), ["g"]).toPandas()
    for g, fit in got.sort_values("score").groupby("g"):
        y, n, c = (fit[k].to_numpy() for k in ("mean_label", "n", "calibrated"))
        assert n.sum() == 400 and (n * c).sum() == pytest.approx(sum(r[2] for r in rows if r[0] == g))
        # the fit at i is the largest, over starts up to i, of the least mean of any stretch from there past i
        total, count = np.concatenate([[0], np.cumsum(y * n)]), np.concatenate([[0], np.cumsum(n)])
        want = [max(min((total[k] - total[j]) / (count[k] - count[j]) for k in range(i + 1, len(total))) for j in range(i + 1)) for i in range(len(y))]
        assert c == pytest.approx(np.array(want))


def test_health_check_of_a_store_reads_only_its_window(spark, scratch_dir):
    at = [dt.datetime(2025, 9, d, 3, tzinfo=dt.timezone.utc) for d in (1, 2, 3)] + [dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)]
    rows = [(f"p{i % 3}" if i % 3 else None, at[i % 4], i / 40, i % 2, float(i % 7)) for i in range(40)]
    scores = spark.createDataFrame(rows, "partner_id string, score_ts timestamp, score double, label int, feature_total_deposit_log double")
    reference = spark.createDataFrame([(float(v), 3) for v in range(7)], "value double, _c long")
    write_partitioned(scores.withColumn("score_date", F.to_date("score_ts")), f"{scratch_dir}/store", ["score_date", "partner_id"])
    # a night outside the window that can't be read
    broken = f"{scratch_dir}/store/score_date=2025-01-01/partner_id=p1"
    os.makedirs(broken)
    with open(f"{broken}/part-0.parquet", "w") as f:
        f.write("made up for this test: not Parquet")
    for _ in range(2):
        got = score_store_health_check_job(spark, f"{scratch_dir}/store", reference, f"{scratch_dir}/log").first().asDict()
    assert got.pop("n_nights") == 4 and got["n_records"] == 40
    assert got == pytest.approx(model_health_check(scores, reference).first().asDict())
    assert spark.read.parquet(f"{scratch_dir}/log").count() == 2
    with pytest.raises(ValueError):
        score_store_health_check_job(spark, f"{scratch_dir}/store", reference, f"{scratch_dir}/log", "2024-01-01")
