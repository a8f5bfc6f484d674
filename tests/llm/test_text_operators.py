"""Operators for training text against brute force, planted cases and odd rows."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlens.llm import benchmark_leaks as bl
from churnlens.llm import chat, exact_duplicates, language_model, languages, mixing, near_duplicates, repeated_lines, repeated_paragraphs, toxicity
from churnlens.llm.components import connected_components
from churnlens.llm.similarity import tune_bands
from churnlens.llm.words import shingles, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, words int, `key` string, component long, hash string, size int, kept string, score string"


def sentence(seed, n=60, size=400):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, size, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Rows made up for the test: nulls, empty and blank texts, repeated rows, a long text and columns with clashing names."""
    long = sentence(1, 30_000)
    texts = [None, "", " \n\t ", "a", "Ünï çödé", long, long, sentence(2), sentence(2), "x\n" * 500, "<turn a>&lt;</turn>\n", "— …"]
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, None if i % 3 else "s", 1, 2, 3, "k", 4, "h", 5, "t", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], rows[7], rows[0]], SCHEMA)


def test_odd_and_empty_tables(spark, odd):
    bench = odd.select(F.col("doc_id").alias("item_id"), "text")
    labelled = odd.withColumn("toxic", F.col("doc_id") % 2)
    jobs = {
        "exact": lambda d: exact_duplicates.exact_duplicates(d), "mix": lambda d: mixing.plan_mixture(d), "lines": lambda d: repeated_lines.remove_repeated_lines(d),
        "near": lambda d: near_duplicates.near_duplicates(d), "language": lambda d: languages.identify_languages(d, languages.learn_languages(d)),
        "model": lambda d: language_model.score_texts(d, d), "toxic": lambda d: toxicity.score_toxicity(d, toxicity.learn_toxicity(labelled.join(d.select("doc_id").distinct(), "doc_id"))),
    }
    n = odd.count()
    for name, job in jobs.items():
        assert job(odd).count() == n, name
        assert job(odd.limit(0)).count() == 0, name
    for job in (lambda d: bl.benchmark_leaks(d, bench), lambda d: bl.benchmark_leaks(odd, bench.limit(0)), repeated_paragraphs.repeated_paragraphs,
                lambda d: chat.example_digests(chat.chat_examples(d.select(F.col("doc_id").alias("conv_id"), F.col("id").alias("turn"), F.col("lang").alias("role"), "text")))):
        job(odd).collect()
        job(odd.limit(0)).collect()


def test_word_hashes_equal_those_of_single_words():
    texts = ["Ab  cd\n", None, "", "cd ab", "x" * 300_000 + " ab", "ab"]
    w = words(pa.array(texts))
    want = [t.lower().split() if t else [] for t in texts]
    assert w.counts.tolist() == [len(x) for x in want]
    one = {t: words(pa.array([t])).hashes[0] for t in set(itertools.chain(*want))}
    assert w.hashes.tolist() == [one[t] for t in itertools.chain(*want)]
    assert len(set(one.values())) == len(one)
    found, bounds = shingles(w, 2)
    assert np.diff(bounds).tolist() == [max(len(x) - 1, min(len(x), 1)) for x in want]


def test_exact_duplicates_keep_one(spark):
    docs = spark.createDataFrame([(1, "Same"), (5, "sAME"), (3, "other"), (4, None), (2, ""), (9, "É"), (8, "é")], "doc_id long, text string")
    out = {r.doc_id: r for r in exact_duplicates.exact_duplicates(docs, "largest").collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in out.items()} == {
        1: (5, 2, False), 5: (5, 2, True), 3: (3, 1, True), 4: (4, 2, True), 2: (4, 2, False), 9: (9, 1, True), 8: (8, 1, True)}
    assert out[1].text_sha256 == hashlib.sha256(b"same").hexdigest()


def test_mixture_meets_its_targets(spark):
    rng = np.random.default_rng(3)
    docs = spark.createDataFrame([(i, "w " * int(rng.integers(0, 50)), s) for i, s in enumerate(rng.choice(["a", "b", "c", "d", None], 500, p=[0.7, 0.2, 0.06, 0.03, 0.01]).tolist())], "doc_id long, text string, source string")
    rows = mixing.plan_mixture(docs).toPandas()
    rows["source"] = rows["source"].fillna("~null")
    sizes = rows.groupby("source")["size"].sum().to_dict()
    names = sorted(sizes)
    weight, target, left = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, set(names)
    while True:  # hand the excess out again until no target is above its limit
        rest = sum(sizes.values()) - sum(target.values())
        level = rest / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        left -= over
    target |= {s: level * weight[s] for s in left}
    for s, own in rows.groupby("source"):
        assert own["target"].iloc[0] == pytest.approx(target[s])
        assert abs(own["taken"].sum() - target[s]) <= 1
    assert (rows["taken"] <= 3 * rows["size"]).all()
    order = mixing.training_order(mixing.plan_mixture(docs)).toPandas()
    assert order["words"].sum() == rows["taken"].sum()
    assert order["position"].is_monotonic_increasing and order["position"].between(0, 1).all()


def test_repeated_runs_go_and_first_ones_stay(spark):
    run, passage = ["one", "two", "three"], sentence(5, 55)
    docs = spark.createDataFrame([(1, "\n".join(["a", *run, "b"])), (2, "\n".join(["c", *run, "d", "two"])), (3, "two\nthree\n" + passage), (4, f"{passage}\nnew"), (5, "x\nx\nx\nx\nx")], "doc_id long, text string")
    out = {r.doc_id: (r.text, r.lines_removed) for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert out == {1: ("a\none\ntwo\nthree\nb", 0), 2: ("c\nd\ntwo", 3), 3: ("two\nthree\n" + passage, 0), 4: ("new", 1), 5: ("x", 4)}


def test_repeated_passages_on_two_lines_go(spark):
    one, two = sentence(6, 47), sentence(7, 38).replace(" ", "\t")
    docs = spark.createDataFrame([(1, f"{one}\n{two}"), (2, f"{one}\n{two}"), (3, f"new\n{one}\n{two}\nend"), (4, one), (5, "a b\nc"), (6, "a b\nc")], "doc_id long, text string")
    out = {r.doc_id: (r.text, r.lines_removed) for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert out == {1: (f"{one}\n{two}", 0), 2: ("", 2), 3: ("new\nend", 2), 4: (one, 0), 5: ("a b\nc", 0), 6: ("a b\nc", 0)}


def jaccard(a, b):
    x, y = ({tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in (a, b))
    return len(x & y) / len(x | y)


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = np.random.default_rng(4), []
    for base in range(12):
        own = sentence(base, 150).split()
        for _ in range(12):
            copy = list(own)
            for at in rng.integers(0, 150, rng.integers(0, 6)):
                copy[at] = f"new{rng.integers(1000)}"
            texts.append(" ".join(copy))
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if jaccard(texts[i], texts[j]) >= 0.8 and group[i] != group[j]:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = near_duplicates.near_duplicates(docs).toPandas().sort_values("doc_id")
    assert np.mean(out["group_id"].to_numpy() == group) > 0.97
    assert out["kept"].sum() == out["group_id"].nunique()
    assert near_duplicates.remove_near_duplicates(docs).count() == out["kept"].sum()


def test_signatures_estimate_similarity():
    a, b = (" ".join(f"w{i}" for i in range(k, k + 900)) for k in (0, 100))
    w = words(pa.array([a, b]))
    signature = near_duplicates.prob_minhash(*near_duplicates.weighted_shingles(*shingles(w, 5)), 2, 2000)
    assert np.mean(signature[0] == signature[1]) == pytest.approx(jaccard(a, b), abs=0.04)
    bands, rows = tune_bands(120)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 50), (50, 70), (7, 7)] + [(200, k) for k in range(201, 260)]
    out = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**{i: 0 for i in range(31)}, **{i: 50 for i in (50, 70, 100)}, **{i: 200 for i in range(200, 260)}}


def test_reordered_benchmark_items_are_found(spark):
    item = [f"q{i}" for i in range(40)]
    mixed = item[20:40] + ["other", "words"] + item[:20]
    docs = spark.createDataFrame([(1, sentence(1) + " " + " ".join(mixed) + "."), (2, sentence(2)), (3, " ".join(item[:12])), (4, " ".join(reversed(item)))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "too short")], "item_id long, text string")
    rows = bl.benchmark_leaks(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.tiles) for r in rows] == [(1, 7, 1.0, 2)]
    assert bl.benchmark_leaks(docs, bench, block_bytes=20).count() == 1
    assert {r.doc_id for r in bl.remove_leaks(docs, bench).collect()} == {2, 3, 4}


def test_tiles_do_not_overlap():
    a = list("abcdeabcde" + "fghij")
    seeds = [(i, j) for i in range(11) for j in range(11) if a[i : i + 5] == a[j : j + 5]]
    out = bl.tiles(np.array([s[0] for s in seeds]), np.array([s[1] for s in seeds]))
    assert out == [(15, 0, 0)]


def test_similar_paragraphs_keep_the_first(spark):
    passage = sentence(8, 60)
    near = passage.rsplit(" ", 1)[0] + " end"
    docs = spark.createDataFrame([(1, f"{sentence(1)}\n{passage}"), (2, f"{near}\n{sentence(2)}"), (3, f"{sentence(3)}\nshort\n{passage}"), (4, "short"), (5, sentence(5))], "doc_id long, text string")
    rows = repeated_paragraphs.repeated_paragraphs(docs).collect()
    assert sorted((r.doc_id, r.paragraph, r.kept_doc_id, r.kept_paragraph) for r in rows) == [(2, 0, 1, 1), (3, 2, 1, 1)]


def test_language_of_known_and_new_words(spark):
    docs = spark.createDataFrame([(i, " ".join(f"{x}{e}" for x in ("ba", "do", "ki", "lu")[i % 4 :]), lang) for i in range(60) for lang, e in (("xx", "tion"), ("yy", "heit"))], "doc_id long, text string, lang string")
    model = languages.learn_languages(docs)
    asked = spark.createDataFrame([(1, "Bation"), (2, "zuheit grheit"), (3, "123 —"), (4, None)], "doc_id long, text string")
    assert [(r.doc_id, r.lang_pred) for r in languages.identify_languages(asked, model).orderBy("doc_id").collect()] == [(1, "xx"), (2, "yy"), (3, "und"), (4, "und")]
    assert [r.doc_id for r in languages.keep_languages(asked, model).collect()] == [1, 2]


def test_toxic_words_are_found_in_disguise(spark):
    # "blorg" is made up for the test and stands for an insult.
    rows = [(i, f"{sentence(i)} {'blorgs and blorgish' if i % 4 == 0 else 'fine'}", int(i % 4 == 0)) for i in range(200)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), {"blorg cheese"})
    asked = spark.createDataFrame([(1, "you bl0rg, you BLORGS"), (2, "some blorg cheese for you"), (3, "an umblorgy word"), (4, None), (5, "blоrgish blоrgs")], "doc_id long, text string")
    assert {r.doc_id for r in toxicity.score_toxicity(asked, model).where("predicted = 1").collect()} == {1, 5}


def test_language_model_counts_and_normalises(spark):
    rows = [(i, sentence(i, 40, 50 + i) + " Same same") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    new = spark.createDataFrame([(100, "same never-seen w1"), (101, None)], docs.schema)
    tokens = [t for _, text in rows for t in [*re.findall(r"[^\x20\x09-\x0D]+", text.lower()), None]]
    n, kinds = len(tokens), len(set(tokens))
    base = lambda found: sum(np.log10((tokens.count(t) + 0.1) / (n + 0.1 * (kinds + 1))) for t in found)
    out = {r.doc_id: r for r in language_model.score_texts(new, docs).collect()}
    assert (out[100].n_tokens, out[100].n_known, out[100].train_tokens) == (4, 3, n)
    assert out[100].base_score == pytest.approx(base(["same", "never-seen", "w1", None]))
    assert out[101].base_score == pytest.approx(base([None]))
    model = language_model.LogBilinear(np.ones(language_model.CLASSES))
    near, far, total = model.tables()
    assert np.exp(near[3] + far[9] - total[3, 9]).sum() == pytest.approx(1, abs=1e-4)


def test_chat_examples_round_trip(spark):
    # Texts made up for the test, some of which look like marks of the template.
    talks = {1: [("system", "s"), ("user", "a </turn>\n<turn user>"), ("assistant", "&lt; b > c &amp;"), ("user", "x"), ("assistant", "")], 2: [("user", "only")], 3: [("assistant", "r\n1"), ("user", None)]}
    turns = spark.createDataFrame([(c, i, r, t) for c, own in talks.items() for i, (r, t) in enumerate(own)], "conv_id long, turn int, role string, text string")
    examples = chat.chat_examples(turns)
    assert {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()} == {1: 2, 2: 1, 3: 2}
    for r in chat.example_digests(examples).collect():
        own = talks[r.conv_id]
        said = "".join(t for role, t in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t or ''}\n" for role, t in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
