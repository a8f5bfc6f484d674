"""Profiles of columns, the classification report, health flags and small written files."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from churnlens.operators import metrics, monitoring, profiling
from churnlens.sources import sinks

D = dt.date


@pytest.fixture
def amounts(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.lognormal(3, 1, 300), 2)
    table = pd.DataFrame({"a": a, "b": np.round(a * 2 + rng.normal(0, 20, 300), 2), "c": 7.0})
    table.loc[::9, "b"] = None
    rows = [tuple(None if pd.isna(v) else float(v) for v in r) for r in table.itertuples(index=False)]
    return table, spark.createDataFrame(rows, "a double, b double, c double")


def test_description_matches_pandas(amounts):
    table, df = amounts
    want = table.describe()
    for r in profiling.describe(df, ["a", "b", "c"]).collect():
        assert list(r)[1:] == pytest.approx(list(want[r.column_name])), r.column_name


def test_correlations_match_pandas_and_a_constant_has_none(amounts):
    table, df = amounts
    got = {(r.col_a, r.col_b): r for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9 and got["a", "c"].corr is None and got["c", "c"].corr is None
    assert got["a", "b"].corr == got["b", "a"].corr == pytest.approx(table["a"].corr(table["b"]))
    assert got["a", "b"].n == table["b"].notna().sum()


def test_histograms_match_numpy_and_keep_empty_bins(amounts):
    table, df = amounts
    rows = profiling.histograms(df, ["a", "c"], 20).orderBy("column_name", "bin").collect()
    counts, edges = np.histogram(table["a"], 20)
    assert [r.n for r in rows if r.column_name == "a"] == counts.tolist()
    assert [r.lower for r in rows if r.column_name == "a"] == pytest.approx(edges[:-1])
    assert [(r.bin, r.lower, r.upper, r.n) for r in rows if r.column_name == "c"] == [(1, 7.0, 7.0, 300)]


def test_missing_values_count_nan(spark):
    df = spark.createDataFrame([(1, float("nan"), "x"), (2, None, None), (None, 1.0, "")], "i long, d double, s string")
    assert {r.column_name: r.n_missing for r in profiling.null_counts(df).collect()} == {"i": 1, "d": 2, "s": 1}
    assert {r.share for r in profiling.null_counts(df.limit(0)).collect()} == {None}


def test_activity_counts_distinct_months(spark):
    active = spark.createDataFrame(
        [(1, D(2024, 1, 1), 0.0, 5.0), (1, D(2024, 1, 1), 0.0, 2.0), (1, D(2024, 3, 1), 0.0, 0.0), (2, D(2024, 1, 1), 1.0, 9.0), (3, D(2024, 1, 1), 0.0, 0.0)],
        "account_id long, activity_month date, total_deposit double, total_handle double")
    months = profiling.active_months(active)
    assert {r.account_id: r.active_months for r in months.collect()} == {1: 2, 2: 1, 3: 1}
    assert {(r.active_months, r.accounts, round(r.share, 6)) for r in profiling.activity_distribution(months).collect()} == {(1, 2, 0.666667), (2, 1, 0.333333)}
    assert [tuple(r) for r in profiling.wagered_never_deposited(active).collect()] == [(1, 7.0, 3)]


def test_mean_time_to_activity_is_a_ratio_of_sums(spark):
    clean = spark.createDataFrame([(0, 1), (4, 2), (5, 1)], "months_active int, activity_frequency int")
    assert profiling.mean_time_to_activity(clean).first().value == pytest.approx(9 / 4)
    assert profiling.mean_time_to_activity(clean.limit(0)).first().value is None


def test_classification_report_by_hand(spark):
    table = spark.createDataFrame([(50, 10, 5, 35)], "tn long, fp long, fn long, tp long")
    got = {r.row_name: tuple(r)[1:] for r in metrics.classification_report(table).collect()}
    p0, r0, p1, r1 = 50 / 55, 50 / 60, 35 / 45, 35 / 40
    f0, f1 = 2 * p0 * r0 / (p0 + r0), 2 * p1 * r1 / (p1 + r1)
    assert got["0"] == pytest.approx((p0, r0, f0, 60)) and got["1"] == pytest.approx((p1, r1, f1, 40))
    assert got["accuracy"] == (None, None, pytest.approx(0.85), 100)
    assert got["macro avg"] == pytest.approx(((p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, 100))
    assert got["weighted avg"] == pytest.approx((0.6 * p0 + 0.4 * p1, 0.6 * r0 + 0.4 * r1, 0.6 * f0 + 0.4 * f1, 100))
    never = spark.createDataFrame([(9, 0, 1, 0)], "tn long, fp long, fn long, tp long")
    assert {r.row_name: r.precision for r in metrics.classification_report(never).collect()}["1"] == 0.0


def test_flags_are_raised_only_beyond_their_limits(spark):
    day = D(2025, 6, 1)
    drift = spark.createDataFrame([(day, "P1", "S1", 0.25), (day, "P1", "S2", 0.26), (day, "P2", "S1", None)],
                                  "snapshot date, partner_id string, state string, psi_total_deposit_log double")

    def flags(auc, ece):
        headline = spark.createDataFrame([(day, auc, ece)], "snapshot date, auc_roc double, ece double")
        out = monitoring.health_flags(headline, drift, train_auc=0.75, auc_drop=0.25, ece_limit=0.125, drift_limit=0.25)
        return [tuple(r)[4:] for r in out.orderBy("partner_id", "state").collect()]

    assert flags(0.5, 0.125) == [(False, False, False), (False, False, True), (False, False, False)]
    assert flags(0.49, 0.126) == [(True, True, False), (True, True, True), (True, True, False)]
    assert flags(None, None) == [(False, False, False), (False, False, True), (False, False, False)]


def test_most_drifted_segments_break_ties_by_name(spark):
    drift = spark.createDataFrame([("P2", "S1", 0.5), ("P1", "S2", 0.5), ("P1", "S1", 0.1), ("P3", "S1", 0.9)],
                                  "partner_id string, state string, psi_total_deposit_log double")
    assert [tuple(r)[:3] for r in monitoring.top_drift_segments(drift, 3).orderBy("rank").collect()] == [(1, "P3", "S1"), (2, "P1", "S2"), (3, "P2", "S1")]


def test_survival_curve_is_one_sorted_csv_file(spark, scratch_dir):
    curve = spark.createDataFrame([(m, 1 / (m + 1), "x") for m in reversed(range(30))], "month int, survival_prob double, other string")
    sinks.write_survival_curve(curve.repartition(4), f"{scratch_dir}/curve")
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/curve").collect()]
    assert lines[0] == "month,survival_prob" and [int(x.split(",")[0]) for x in lines[1:]] == list(range(30))
    assert [float(x.split(",")[1]) for x in lines[1:]] == [1 / (m + 1) for m in range(30)]
