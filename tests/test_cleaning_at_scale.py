"""Cleaning must deal its rows out once, and find caps without ordering whole columns."""

import numpy as np
import pytest

from churnlens.operators import cleaning, profiling
from churnlens.operators.ranking import column_order_statistics
from churnlens.schemas import PLAYER_MONTHS


def test_all_cleaning_steps_share_one_shuffle(spark, scratch_dir):
    spark.createDataFrame([], PLAYER_MONTHS).write.parquet(f"{scratch_dir}/raw")
    raw = spark.read.schema(PLAYER_MONTHS).parquet(f"{scratch_dir}/raw")
    plan = cleaning.cleaning_stages(raw, caps={}).clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(account_id") == 1 and plan.count("Exchange") == 1


@pytest.mark.parametrize("values", ["spread", "tied", "few"])
def test_order_statistics_of_columns_are_exact(spark, values):
    rng = np.random.default_rng(8)
    a = {"spread": rng.lognormal(3, 2, 30_000), "tied": rng.integers(0, 5, 30_000).astype(float), "few": rng.random(7)}[values]
    b = np.append(-a[:-1], np.inf)
    df = spark.createDataFrame([*zip(a.tolist(), b.tolist(), strict=True), (None, None)], "a double, b double").repartition(5)
    n = len(a)
    ranks = [0, n // 3, n * 99 // 100, n - 1]
    found = {(c, r): (v, upto) for c, r, v, upto in column_order_statistics(df, {"a": ranks, "b": ranks}, {"a": n, "b": n})}
    for c, x in (("a", np.sort(a)), ("b", np.sort(b))):
        assert {r: found[c, r] for r in ranks} == {r: (x[r], np.searchsorted(x, x[r], side="right")) for r in ranks}


def test_quantiles_of_columns_order_no_whole_column(spark, monkeypatch):
    def whole(*args, **kwargs):
        raise AssertionError("ordered a whole column")

    monkeypatch.setattr(profiling, "interpolated_quantiles", whole)
    x = np.random.default_rng(10).lognormal(3, 2, 5000)
    df = spark.createDataFrame([(float(v), None) for v in x] + [(float("nan"), None)], "x double, none double")
    got = {(r.column_name, r.p): r.value for r in profiling.quantiles(df, ["x", "none"], [0.0, 0.5, 0.9, 0.99, 1.0]).collect()}
    assert got == {("x", p): pytest.approx(np.quantile(x, p), rel=1e-12) for p in (0.0, 0.5, 0.9, 0.99, 1.0)}
