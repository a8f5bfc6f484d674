"""Runs of repeated words against a comparison of all distances."""

import numpy as np

from churnlens.llm.periodic_runs import collapse_runs, run_summary, zero_mismatches


def all_distances(x):
    """[(start, length, smallest period)] of all runs of a list, by start and period."""
    found = {}
    for d in range(1, len(x) // 4 + 1):
        i = 0
        while i + d < len(x):
            j = i
            while j + d < len(x) and x[j] == x[j + d]:
                j += 1
            if j + d - i >= max(6, 4 * d):
                found.setdefault((i, j + d - i), d)
            i = j + 1
    return sorted(((s, n, d) for (s, n), d in found.items()), key=lambda r: (r[0], r[2]))


def without(x, runs):
    gone = {i for s, n, d in runs for i in range(s + d, s + n)}
    return " ".join(w for i, w in enumerate(x) if i not in gone)


def test_runs_equal_those_of_all_distances(spark):
    rng = np.random.default_rng(3)
    texts = []
    for size in [12] * 150 + [300] * 8:  # texts made up for the test: a few words, repeated in nested ways
        words = ["a", "A", "é", "<b>", "xyz"][: rng.integers(1, 6)]
        text = []
        for _ in range(rng.integers(1, 6)):
            text += [str(w) for w in rng.choice(words, rng.integers(1, size))] * int(rng.integers(1, 7))
        texts.append(text)
    docs = spark.createDataFrame([(i, "\t".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        want = all_distances(text)
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].text == without(text, want)


def test_blocks_are_found_wherever_they_occur():
    rng = np.random.default_rng(1)
    blocks, following = rng.integers(0, 2, (50, 4)).astype(np.uint64), rng.integers(0, 2, (50, 7)).astype(np.uint64)
    want = [[(b == f[t : t + 4]).all() for t in range(4)] for b, f in zip(blocks, following)]
    assert (zero_mismatches(blocks, following) == want).all()


def test_odd_texts(spark):
    long = " ".join(["to be"] * 60_000)
    rows = [(1, None), (2, ""), (3, " \n\t"), (None, "a a a a a a"), (5, "a a a a a"), (5, "b b b b b b"), (7, long), (8, "no break no break"), (9, "a a a a a a c c c c c c")]
    docs = spark.createDataFrame([(*r, "r", 1) for r in rows], "doc_id long, text string, runs string, start int")
    found = collapse_runs(docs)
    assert sorted((r.doc_id or 0, len(r.runs), r.text) for r in found.collect()) == [
        (0, 1, "a"), (1, 0, ""), (2, 0, ""), (3, 0, ""), (5, 0, "a a a a a"), (5, 1, "b"), (7, 1, "to be"), (8, 0, "no break no break"), (9, 2, "a c")]
    summary = {r.doc_id: r for r in run_summary(found).collect()}
    assert (summary[7].length, summary[7].period, summary[7].exponent_milli) == (120_000, 2, 60_000_000)
    assert (summary[1].n_runs, summary[1].start, summary[1].exponent_milli) == (0, None, None)
    assert (summary[9].n_runs, summary[9].start) == (2, 0)
    assert run_summary(collapse_runs(docs.limit(0))).count() == 0
