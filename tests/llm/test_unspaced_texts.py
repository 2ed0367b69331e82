"""Fingerprints of texts without white space."""

from __future__ import annotations

import random

from keyedflow.llm import syncmers


def test_edits_of_texts_without_blanks_are_near(spark):
    rng = random.Random(1)
    alphabets = [range(0x4E00, 0x5E00), range(0x3041, 0x3097), range(0x0E01, 0x0E2F), range(97, 123)]
    texts = ["".join(chr(rng.choice(a)) for _ in range(400)) for a in alphabets] + ["shortbutunbroken"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = syncmers.edit_report(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.near_edited > 0.3 > row.near_next, row.doc_id
