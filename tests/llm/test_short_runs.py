"""Lines with hardly any words repeat in clean texts and must stay there."""

from churnlens.llm.repeated_lines import remove_repeated_lines

# Made-up texts.
CODE = "int {0}(int {0}_a) {{\n  for (;;) {{\n    if ({0}_a) {{\n      {0}_a--;\n    }}\n  }}\n}}"
SPACED = "First words of {0}.\n\n\n\n\nLast words of {0}."
LIST = "\n".join(f"item{i}" for i in range(60))


def test_braces_and_blank_lines_stay_and_lists_of_single_words_go(spark):
    texts = [CODE.format("add"), CODE.format("drop"), SPACED.format("one"), SPACED.format("two"), "a\n" + LIST, LIST + "\nb", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert [got[i].text for i in (0, 1, 2, 3, 4, 6, 7)] == [texts[i] for i in (0, 1, 2, 3, 4, 6, 7)]
    assert got[5].text == "b" and got[5].lines_removed == 60 and got[1].lines_removed == 0
