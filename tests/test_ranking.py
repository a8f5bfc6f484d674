"""Exact ranks and quantiles against NumPy, with few and with many ranges of values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import ranking


@pytest.fixture(params=["few_ranges", "many_ranges"])
def path(request, spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    if request.param == "many_ranges":
        for k, v in settings.items():
            spark.conf.set(k, v)
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


def _sample():
    rng = np.random.default_rng(7)
    g = rng.integers(0, 3, 1200)
    v = np.round(rng.exponential(3, 1200), 1)
    v[:400] = 0.0          # a hot value
    g[:500] = 0            # a hot group
    return g, v


def test_quantiles_match_numpy(spark, path):
    g, v = _sample()
    rows = [(int(a), float(b)) for a, b in zip(g, v)] + [(1, None)]   # a null is skipped
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0, 0.1, 0.25, 0.5, 0.9, 0.99, 1]
    got = ranking.interpolated_quantiles(df, "v", probs, by=["g"]).collect()
    assert len(got) == 3 * len(probs)
    for r in got:
        assert r.quantile == pytest.approx(np.quantile(v[g == r.g], r.p), abs=1e-9)
    for r in ranking.interpolated_quantiles(df, "v", probs).collect():
        assert r.quantile == pytest.approx(np.quantile(v, r.p), abs=1e-9)


def test_row_ranks_are_a_permutation_in_order(spark, path):
    g, v = _sample()
    df = spark.createDataFrame([(int(a), float(b), i) for i, (a, b) in enumerate(zip(g, v))],
                               "g int, v double, id long")
    pdf = ranking.row_ranks(df, "v", "id", by=["g"]).toPandas()
    for _, sub in pdf.groupby("g"):
        ordered = sub.sort_values(["v", "id"])
        assert list(ordered["_rank"]) == list(range(len(sub)))


def test_order_statistic_ranks(spark, path):
    df = spark.createDataFrame([(float(i),) for i in range(1, 201)], "v double")
    r = ranking.order_statistic(df, "v", lambda n: n - 3).first()
    assert r.n == 200 and r.v == 198.0


def test_a_value_that_all_rows_share_is_ranked_in_many_ranges(spark, path):
    df = spark.range(2000).select(F.lit(1.5).alias("v"), "id")
    ranked = ranking.row_ranks(df, "v", "id")
    assert ranked.where("_rank != id").count() == 0 and ranked.count() == 2000
    if path == "many_ranges":
        sizes = df.repartitionByRange("v", "id").groupBy(F.spark_partition_id()).count().toPandas()["count"]
        assert len(sizes) > 20 and sizes.max() < 200
