"""Documents without a doc_id of their own are told apart by their texts."""

from __future__ import annotations

from keyedflow.llm import simhash


def test_unlike_documents_stay_though_their_ids_are_missing_or_equal(spark):
    texts = ["a first text about rivers", "quite another one on bread", "the third tells of ships", "and a fourth of old clocks"]
    docs = spark.createDataFrame(list(zip([None, None, 7, 7, None], [*texts, texts[0]])), "doc_id long, text string")
    assert sorted(r.text for r in simhash.one_per_class(docs).collect()) == sorted(texts)
