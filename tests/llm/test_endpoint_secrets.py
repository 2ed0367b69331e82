"""Secrets that belong to a service address."""

from __future__ import annotations

from keyedflow.llm import credentials


def test_keys_beside_an_endpoint_are_reported(spark):
    # Made-up keys, for this test only.
    keys = ["aB3dE6gH9k" * 4, "Zx8Cv7Bn6M" * 8 + "aB3dE6"]
    address = "https://store.example.com"
    texts = [f"{address} {key}" for key in keys] + [keys[0], address]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in credentials.credential_report(docs).collect()}
    at = len(address)
    both = [f"endpoint:0:{at},blob:{at + 1}:{at + 1 + len(key)}" for key in keys]
    assert got == {0: both[0], 1: both[1], 2: "", 3: ""}
