"""Rules that leave good documents and balanced shards alone. Credentials and account numbers are made up for the test."""

from __future__ import annotations

import random

import pytest

from keyedflow.llm import credentials, personal_data, resharding, template_leaks

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "text,account",
    [
        ("Account Number: 12345678", "12345678"),
        ("ACCOUNT NO 12345678", "12345678"),
        ("iban DE89 3704 0044 0532 0130 00 BIC TESTDEFF", "DE89 3704 0044 0532 0130 00"),
        ("IBAN: GB82WEST12345698765432.", "GB82WEST12345698765432"),
        ("iban DE89 3704 0044 0532 0130 01 BIC", None),
        ("account 12345", None),
        ("on my account", None),
    ],
)
def test_account_numbers_after_their_cue(text, account):
    found = [text[start:end] for kind, start, end in personal_data.find_spans(text) if kind == "account"]
    assert found == ([account] if account else [])


def test_a_token_in_an_address_is_no_credential_of_it(spark):
    token = "HowToDoSomething1234567890InJavaOrScala"
    texts = [f"See https://example.com/{token}", f"https://example.com/api {token}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in credentials.credential_report(docs).collect()}
    assert spans[0] == "" and {s.split(":")[0] for s in spans[1].split(",")} == {"endpoint", "blob"}


def test_an_item_of_one_word_removes_no_document(spark):
    item = "which of these rivers flows through four capitals"
    texts = ["We met in Paris.", "Paris is far from here.", f"Quiz: {item} of Europe?", None]
    docs = spark.createDataFrame([(i, t, "en", "web", 9) for i, t in enumerate(texts)], DOCUMENT)
    benchmark = spark.createDataFrame([(1, "Paris"), (2, item)], "item_id long, text string")
    assert {r["doc_id"] for r in template_leaks.find_leaks(docs, benchmark).collect()} == {0, 1, 2}
    assert {r["doc_id"] for r in template_leaks.without_leaks(docs, benchmark).collect()} == {0, 1, 3}


def test_a_written_layout_moves_only_for_new_documents(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, "x" * rng.randrange(1, 300), "en", "web", 9) for i in range(6000)]
    spark.createDataFrame(rows, DOCUMENT).repartition(3).write.parquet(str(tmp_path / "docs"))
    first = resharding.reshard(spark.read.parquet(str(tmp_path / "docs")), 8)
    layout = str(tmp_path / "layout")
    first.drop("slot").write.partitionBy("shard").parquet(layout)

    def shards(docs):
        return {r["doc_id"]: (r["shard"], len(r["text"]) + 1) for r in docs.collect()}

    before = shards(spark.read.parquet(layout))
    assert shards(resharding.reshard(spark.read.parquet(layout), 8)) == before
    new = [(10_000 + i, "x" * rng.randrange(1, 300), "en", "web", 9) for i in range(600)]
    spark.createDataFrame(new, DOCUMENT).write.parquet(f"{layout}/shard=8")
    after = shards(resharding.reshard(spark.read.parquet(layout), 8))
    assert len(after) == 6600
    total = sum(size for _, size in after.values())
    moved = sum(size for doc, (shard, size) in after.items() if doc not in before or before[doc][0] != shard)
    assert moved < 0.12 * total
    sizes = [sum(size for shard, size in after.values() if shard == i) for i in range(8)]
    assert max(sizes) - min(sizes) < 0.01 * total / 8 + 600
