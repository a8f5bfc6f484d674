"""Repeated passages inside long lines, long unknown words and rare languages."""

import numpy as np
import pytest

from churnlens.llm import languages
from churnlens.llm.repeated_paragraphs import repeated_paragraphs, repeated_places


def prose(rng, n):
    return [f"w{x}" for x in rng.integers(0, 100_000, n)]


def test_passages_anywhere_in_long_lines_are_found(spark):
    rng = np.random.default_rng(4)
    shared, texts, want = [prose(rng, n) for n in (50, 60, 60, 90)], [], {}
    for i in range(40):
        line = prose(rng, 700)
        if i < 32:
            at, passage = int(rng.integers(0, 600)), shared[i % 4]
            line[at : at + len(passage)] = passage
            if i >= 4:
                want[i] = (i % 4, at, at + len(passage))
        texts.append((i, "title\n" + " ".join(line)))
    found = repeated_paragraphs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept_doc_id for r in found} == {i: first for i, (first, _, _) in want.items()}
    for r in found:
        _, start, end = want[r.doc_id]
        assert r.paragraph == 1 and start <= r.first_word and r.last_word < end and r.last_word - r.first_word >= 24


def test_passages_across_line_ends_are_found_with_their_first_place(spark):
    rng = np.random.default_rng(5)
    passage, texts, want = prose(rng, 60), [], {}
    passage[30] = "\n" + passage[30]
    for i in range(12):
        before = prose(rng, 40 + i)
        texts.append((i, " ".join(before + (passage if i % 3 else prose(rng, 60)) + prose(rng, 50))))
        want |= {i: len(before)} if i % 3 else {}
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    places = repeated_places(docs).collect()
    assert {r.doc_id: (r.kept_doc_id, r.first_place) for r in places} == {i: (1, i == 1) for i in want}
    for r in places:
        start, end = (want[r.doc_id], want[r.doc_id] + 30) if r.paragraph == 0 else (0, 30)
        assert start <= r.first_word <= r.last_word < end
    assert {r.doc_id for r in repeated_paragraphs(docs).collect()} == set(want) - {1}


def test_all_letters_of_a_long_word_count(spark):
    docs = spark.createDataFrame([(i, t, x) for i in range(40) for t, x in (("abababab", "xx"), ("cdcdcdcd", "yy"))], "doc_id long, text string, lang string")
    model = languages.learn_languages(docs)
    asked = spark.createDataFrame([(1, "ab" * 40 + "cd" * 4000), (2, "cd" * 40 + "ab" * 4000)], "doc_id long, text string")
    assert [r.lang_pred for r in languages.identify_languages(asked, model).orderBy("doc_id").collect()] == ["yy", "xx"]


@pytest.mark.parametrize("sample", [500, 10_000])
def test_a_rare_language_is_learned_from_all_its_documents(spark, sample):
    rows = [(i, "common words here", "xx") for i in range(3000)] + [(5000, "selten gesagt", "yy"), (5001, "ganz selten", "yy")]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample)
    asked = spark.createDataFrame([(1, "selten gesagt ganz"), (2, "common words")], "doc_id long, text string")
    assert [r.lang_pred for r in languages.identify_languages(asked, model).orderBy("doc_id").collect()] == ["yy", "xx"]
