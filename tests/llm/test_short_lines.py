"""Repeated passages that are written in short lines."""

from churnlens.llm import repeated_paragraphs


def lines(name, n, words=9):
    return ["\t".join(f"{name}{i}x{k}" for k in range(words)) for i in range(n)]


def test_passages_in_short_lines_are_found(spark):
    poem, long = lines("a", 6), " ".join(lines("b", 1, 40))
    texts = {1: poem, 2: poem, 3: [*lines("c", 8), *poem, "", *lines("d", 8)], 4: ["title", long, "close"], 5: ["other", long, "close"], 6: poem[:2], 7: [], 8: ["a"]}
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): r.kept_doc_id for r in repeated_paragraphs.repeated_paragraphs(docs).collect()}
    assert found == {**{(2, i): 1 for i in range(6)}, **{(3, i): 1 for i in range(8, 14)}, (5, 1): 4, (5, 2): 4}
    assert repeated_paragraphs.repeated_paragraphs(docs.where("doc_id > 6")).count() == 0
