"""Words one letter apart against a comparison of all pairs."""

import numpy as np

from churnlens.llm.spelling_variants import near_words, spelling_variants, word_counts


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 9))) for _ in range(500)} | {"x" * n for n in (1, 2, 3, 700, 701, 3000)} | {"x" * 300 + "y" + "x" * 400}
    table = spark.createDataFrame([(w,) for w in words], "word string")
    got = {tuple(r) for r in near_words(table).collect()}
    assert got == {(a, b) for a in words for b in words if a != b and one_apart(a, b)}


def test_forms_lead_to_the_most_frequent_word(spark):
    # frequencies made up for the test
    counts = [("colour", 100), ("color", 40), ("colr", 20), ("clr", 10), ("kolor", 30), ("other", 5), (None, 3), ("zebra", 8), ("zebre", 4), ("zebro", 4)]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert got == {
        "colour": (None, "colour", 100, 1, None), "color": ("colour", "colour", 40, 3, 100), "colr": ("color", "colour", 20, 2, 40), "clr": ("colr", "colour", 10, 1, 20),
        "kolor": (None, "kolor", 30, 1, None), "other": (None, "other", 5, 0, None), "zebra": (None, "zebra", 8, 2, None), "zebre": ("zebra", "zebra", 4, 2, 8),
        "zebro": ("zebra", "zebra", 4, 2, 8)}
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([(None,), ("",), ("Straße STRAße, straße's\n123",), ("straße" * 2,), ("ÉCOLE école École École",)], "text string")
    assert {tuple(r) for r in word_counts(docs, times=1).collect()} == {("straße", 3), ("straßestraße", 1), ("École", 3), ("école", 1)}
    assert {tuple(r) for r in word_counts(docs).collect()} == {("straße", 3), ("École", 3)}
