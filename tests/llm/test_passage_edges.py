"""Repeated passages whose first or last word also stands beside them."""

from __future__ import annotations

import numpy as np

from keyedflow.llm import repeated_passages


def test_symbols_inside_a_passage_do_not_depend_on_its_neighbours():
    rng = np.random.default_rng(6)
    for _ in range(200):
        passage = rng.integers(1, 1 << 60, 35, dtype=np.uint64)
        around = rng.integers(1, 1 << 60, 4, dtype=np.uint64)
        inside = []
        for before, after in ((around[0], around[1]), (passage[0], around[2]), (around[3], passage[-1])):
            names, low, high = repeated_passages.recompress(np.concatenate([[before], passage, [after]]))
            whole = (low >= 1) & (high <= 36)
            inside.append(list(zip(names[whole], low[whole], high[whole])))
        assert inside[0] == inside[1] == inside[2]


def test_a_passage_preceded_by_its_own_first_word_is_removed(spark):
    texts = []
    for i in range(300):
        passage = [f"p{i}x{j}" for j in range(35)]
        texts += [" ".join([f"a{i}", *passage, f"b{i}"]), " ".join([f"c{i}", passage[0], *passage, f"d{i}"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.n_removed for r in repeated_passages.repeated_passages(docs).collect()} == {35}
