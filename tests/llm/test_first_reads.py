"""When training first reads each document of a mixture."""

from churnlens.llm import mixing


def test_each_document_has_its_first_position(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 5), "ab"[i % 2]) for i in range(60)], "doc_id long, text string, source string")
    flat, late = (spark.createDataFrame([("a", 1.0, 1.0), ("b", *b)], "source string, start_weight double, end_weight double") for b in ((1.0, 1.0), (0.1, 1.9)))
    plans = [mixing.plan_mixture(docs, x) for x in (flat, late)]
    even, shifted = (mixing.first_reads(p).toPandas() for p in plans)
    assert sorted(even["doc_id"]) == list(range(60))
    assert (even["position"].isna() == (even["taken"] == 0)).all()
    assert shifted["position"].dropna().is_monotonic_increasing
    assert shifted[shifted["source"] == "b"]["position"].mean() > even[even["source"] == "b"]["position"].mean()
    order = mixing.training_order(plans[1]).toPandas().groupby("doc_id")["position"].min()
    assert shifted.dropna(subset="position").set_index("doc_id")["position"].sort_index().equals(order.sort_index())
