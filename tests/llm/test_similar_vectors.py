"""Near copies of vectors against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm.similar_vectors import linked_to_least, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, row string, copies int"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "n", "r", 1) for i, v, label in rows], SCHEMA)


def all_pairs(rows, cosine=0.93):
    """(n_links, component_id) of each row, from all pairs of one label."""
    out = {}
    for label in {r[2] for r in rows}:
        some = sorted((r for r in rows if r[2] == label), key=lambda r: r[0])
        x = np.array([r[1] for r in some], dtype=np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, True)
        out |= {r[0]: (int(n) - 1, some[c][0]) for r, n, c in zip(some, linked.sum(axis=1), linked_to_least(linked))}
    return out


def test_links_and_components_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [rng.normal(size=24) for _ in range(900)]
    centre = rng.normal(size=24)
    rows += [centre + rng.normal(size=24) * s for s in np.repeat([0.05, 0.2, 0.3], 250)]  # dense and loose groups around one centre
    turn = [np.r_[math.cos(a), math.sin(a), np.zeros(22)] for a in np.arange(0, 2, 0.2)]  # a chain whose ends aren't linked
    rows += turn + [3 * turn[0], turn[4], turn[4]]
    rows = [(i, v, int(i % 7 == 0)) for i, v in zip(rng.permutation(10_000), rows)]
    rows = [(int(i), v, label) for i, v, label in rows]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table(spark, rows)).collect()}
    assert got == all_pairs(rows)


def test_odd_vectors(spark):
    a, b = [1, 2, 3], [1, 2, 3.01]
    rows = [(1, None, 1), (2, [], 1), (3, [0, 0, 0], 1), (4, [1, None, 3], 1), (5, [1, float("nan"), 3], 1), (6, [float("inf"), 1, 1], 1), (7, a, None), (8, a, None),
            (13, a, 2), (12, b, 2), (11, [1, 2, 3, 0], 2), (13, a, 2), (None, a, 2), (14, [1e-30, 2e-30, 3e-30], 2), (15, [3e38, 0, 0], 3)]
    found = similar_vectors(table(spark, rows))
    assert found.count() == len(rows)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert all(got[i] == (0, i, True) for i in (1, 2, 3, 4, 5, 6, 7, 8, 11, 15))
    assert all(got[i] == (4, 12, i == 12) for i in (12, 13, 14, None))
    assert similar_vectors(table(spark, rows).where(F.lit(False))).count() == 0
