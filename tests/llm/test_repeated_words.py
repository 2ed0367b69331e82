"""Fingerprints of texts whose words repeat, on made-up texts."""

import itertools

from pyspark.sql import functions as F

from keyedflow.llm.syncmers import edit_report, likeness, syncmer_fingerprint


def test_texts_of_one_repeated_word_differ_from_each_other_only(spark):
    texts = ["no " * 40, "yes " * 40, "well well well"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in edit_report(docs).collect()}
    assert rows[0]["near_next"] == 0 and rows[0]["near_edited"] > 0
    assert all(r["fingerprint"] for r in rows.values())


def test_only_empty_texts_have_no_anchors(spark):
    texts = [" ".join(words) for words in itertools.permutations(["one", "two", "six", "ten"], 3)] + ["a", " \t"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = docs.select("text", syncmer_fingerprint("text").alias("print"))
    assert [r["text"] for r in found.where("size(print.hashes) = 0").collect()] == [" \t"]
    pairs = found.alias("x").crossJoin(found.alias("y")).where("x.text != y.text")
    assert pairs.where(likeness(F.col("x.print"), F.col("y.print")) == 1).count() == 0
