"""Clusters of segments, and their reference samples as JSON."""

import glob
import json

import numpy as np
import pytest

from churnlens.models.segment_clusters import PROFILE, cluster_segments, segment_profiles
from churnlens.sources.reference_samples import read_reference_samples, write_reference_samples


def profiles(spark, rows):
    return spark.createDataFrame([(f"P{i}", "S", i + 1, *map(float, r)) for i, r in enumerate(rows)], f"partner_id string, state string, n_accounts long, {', '.join(f'{c} double' for c in PROFILE)}")


def test_segments_are_nearest_to_the_mean_of_their_own_cluster(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(150, 4)) * [1, 5, 20, 0]  # the last column is constant
    x[140:] = x[0]
    got = cluster_segments(profiles(spark, x)).toPandas().set_index("partner_id").loc[[f"P{i}" for i in range(150)]]
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    own = got["cluster"].to_numpy()
    names = np.unique(own)
    away = np.stack([((z - z[own == c].mean(axis=0)) ** 2).sum(axis=1) for c in names], axis=1)
    mine = away[np.arange(150), np.searchsorted(names, own)]
    assert (mine <= away.min(axis=1) + 1e-9).all()
    assert len(set(own[140:]) | {own[0]}) == 1
    assert mine.sum() <= (z**2).sum() / 2 and len(names) <= 8
    assert (got["cluster_accounts"] == got.groupby("cluster")["n_accounts"].transform("sum")).all()


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_segments_than_clusters(spark, n):
    rows = cluster_segments(profiles(spark, np.eye(4)[:n])).collect()
    assert len(rows) == n and len({r.cluster for r in rows}) == n


def test_profiles_of_exact_segments(spark):
    feats = spark.createDataFrame([(1, "P", "S", 1.0, 2.0), (2, "P", "S", 3.0, 4.0), (3, "P", "S ", 9.0, 9.0), (4, None, "S", 9.0, 9.0)],
                                  "account_id long, partner_id string, state string, total_deposit_log double, total_handle_log double")
    life = spark.createDataFrame([(i, i, i % 2) for i in range(1, 5)], "account_id long, duration int, quick_churn int")
    configs = spark.createDataFrame([("P", "S"), ("P", "S"), ("Q", "S"), (None, "S")], "partner_id string, state string")
    assert [tuple(r) for r in segment_profiles(feats, life, configs).collect()] == [("P", "S", 2, 2.0, 3.0, 1.5, 0.5)]


def test_reference_samples_come_back_to_the_last_digit(spark, scratch_dir):
    rng = np.random.default_rng(2)
    odd = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, float("nan"), float("inf"), None]
    segments = [("P/1", " nj"), ("P/1", "nj"), ("", "é\n"), ("none", "nj"), ("blank", "nj"), (None, "nj")]
    rows = [(i, *segments[i % 6], odd[i] if i < 7 else float(rng.normal() * 10.0 ** rng.integers(-20, 20)), float(i), None) for i in range(600)]
    feats = spark.createDataFrame(rows, "account_id long, partner_id string, state string, total_deposit_log double, total_handle_log double, abs_ngr_log double")
    places = ["s3://shared/ref", "s3://shared/ref", "s3://shared/ref?", None, " \n"]  # locations made up for the test
    configs = spark.createDataFrame([(*s, b) for s, b in zip(segments, places)] + [(*segments[0], places[0]), ("empty", "nj", "x")], "partner_id string, state string, ref_bucket string")
    root = f"{scratch_dir}/references"
    for kept in (feats.where("account_id < 300"), feats):  # the second run replaces the first
        write_reference_samples(kept, configs, root, object_rows=40)
        want = sorted((p, s, c, repr(v)) for _, p, s, a, b, _ in kept.collect() if (p, s) in segments[:3]
                      for c, v in (("total_deposit_log", a), ("total_handle_log", b)) if v is not None and np.isfinite(v))
        assert sorted((r.partner_id, r.state, r.feature, repr(r.value)) for r in read_reference_samples(spark, configs, root).collect()) == want
    files = glob.glob(f"{root}/*/place=*/*.json")
    assert len({f.split("place=")[1].split("/")[0] for f in files}) == 3
    assert isinstance(json.loads(open(files[0]).readline())["total_handle_log"], list)
