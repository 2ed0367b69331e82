"""The corpus pipeline over a small made-up corpus with planted copies, leaks and unreadable text."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the house and river with green water near old town where people walk through market every morning".split(),
    "de": "das haus und der fluss mit gruenem wasser bei einer alten stadt wo leute jeden morgen ueber den markt gehen".split(),
}


def test_every_stage_removes_what_it_should_and_nothing_else(spark, tmp_path):
    rng = random.Random(4)
    text = lambda lang, n=60: " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "en", "ing"]) for _ in range(n))
    rows = [(i, text("en" if i % 3 else "de"), "en" if i % 3 else "de", "abc"[i % 2]) for i in range(240)]
    item = "how many litres of paint does a wall of twelve square metres need for two thick coats"
    copies = [(300 + i, rows[5][1], "en", "a") for i in range(20)]
    leaks = [(400, f"{text('en', 30)} {item} {text('en', 30)}", "en", "a")]
    unreadable = [(500, "ЖщЫ " * 60, None, "b")]
    docs = [(*row, len(row[1])) for row in rows + copies + leaks + unreadable]
    spark.createDataFrame(docs, DOCUMENT).write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, item), (2, "House")], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    current = spark.read.parquet(str(tmp_path / "documents.parquet"))
    ids, lost = {d[0] for d in docs}, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        result = stage(spark, current, str(tmp_path))
        assert result.columns == current.columns
        current = corpus_pipeline.staged(result, "tested-stage")
        left = [r["doc_id"] for r in current.collect()]
        assert len(left) == len(set(left))
        lost.append(ids - set(left))
        ids = set(left)
    assert lost[0] == {500}
    same = {5, *range(300, 320)}
    assert lost[1] < same and len(lost[1]) == len(same) - 1
    assert lost[2] == {400}

    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    times = Counter(r["doc_id"] for r in final)
    assert set(times) <= ids and max(times.values()) <= 2
    assert {r["source"] for r in final} == {"a", "b"}
    slots = Counter(r["shard"] for r in final)
    assert {(r["shard"], r["slot"]) for r in final} == {(s, i) for s, n in slots.items() for i in range(n)}
