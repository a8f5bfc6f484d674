"""Similar texts of very different lengths."""

import numpy as np

from churnlens.llm import near_duplicates, repeated_paragraphs


def sentence(seed, n=150):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 400, n))


def test_a_text_and_its_doubled_copy_are_similar(spark):
    text = sentence(1)
    docs = spark.createDataFrame([(1, text), (2, f"{text} {text}"), (3, sentence(2))], "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert [(r.doc_id, r.kept_doc_id) for r in repeated_paragraphs.repeated_paragraphs(docs).collect()] == [(2, 1)]


def test_copies_with_a_section_repeated_many_times_are_similar(spark):
    rows = []
    for i in range(30):
        text = sentence(100 + i, 300)
        section = " ".join(text.split()[100:160])
        rows += [(2 * i, text), (2 * i + 1, " ".join([text] + [section] * 50))]
    groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i - i % 2 for i in range(60)}
