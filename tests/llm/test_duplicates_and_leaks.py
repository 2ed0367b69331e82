"""Near copies, repeated passages, leaks and fingerprints against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from keyedflow.llm import repeated_passages, simhash, syncmers, template_leaks
from keyedflow.llm.components import connected_components

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in zip(ids, texts)], DOCUMENT)


def words_of(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_classes(fingerprints, distance):
    """Smallest index reachable over links, by comparing all pairs."""
    label = list(range(len(fingerprints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fingerprints):
            for j, b in enumerate(fingerprints):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicate_classes_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \t ", "One two", "one TWO"]
    for _ in range(12):
        base = words_of(rng, 300)
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(4):
            edited = list(base)
            edited[rng.randrange(300)] = "changed"
            texts.append(" ".join(edited))
    got = {r.doc_id: r for r in simhash.fingerprint_report(frame(spark, texts)).collect()}
    expected = [slow_simhash(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == expected
    assert [got[i].component_id for i in range(len(texts))] == slow_classes(expected, 2)


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("crowd", [2, 64])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(distance)
    values = set()
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(rng.choice([1, 2, 3])):
                value ^= 1 << rng.randrange(64)
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), distance)
    component = {r.node: r.component for r in connected_components(links).collect()}
    got = [component.get(v, v) for v in signed]
    expected = slow_classes(values, distance)
    assert len(set(zip(got, expected))) == len(set(got)) == len(set(expected))


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_one_document_of_each_class_stays(spark):
    texts = ["a b c d", "A b c d", "a b c d", "other words stand here", None, ""]
    docs = frame(spark, texts, [5, 2, 5, None, 7, 8]).selectExpr("*", "1 AS own_hash", "2 AS component_id")
    kept = simhash.one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.own_hash) for r in kept.collect()) == [(0, 1), (2, 1), (7, 1)]
    assert simhash.one_per_class(docs.limit(0)).count() == 0


def slow_passages(texts, size=35):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if seen[tuple(words[i : i + size])] > 1:
                gone.update(range(i, i + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_match_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BATCH_BYTES", 4000)
    rng = random.Random(2)
    shared = [words_of(rng, n) for n in (34, 35, 36, 60, 200)] + [["same"] * 90, ["to", "and", "fro"] * 30]
    texts = [None, "", "short text", " ".join(["same"] * 36)]
    for i in range(60):
        parts = words_of(rng, rng.randrange(80))
        for _ in range(rng.randrange(3)):
            parts += rng.choice(shared) + words_of(rng, rng.randrange(50))
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += [texts[10], texts[10], " ".join(shared[3] + ["between"] + shared[3])]
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.repeated_passages(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == slow_passages(texts)


def test_recompression_names_equal_passages_alike():
    rng = np.random.default_rng(4)
    passage = rng.integers(1, 1 << 60, 200, dtype=np.uint64)
    symbols = []
    for _ in range(2):
        around = [rng.integers(1, 1 << 60, n, dtype=np.uint64) for n in rng.integers(5, 90, 2)]
        names, low, high = repeated_passages.recompress(np.concatenate([around[0], passage, around[1]]))
        at = len(around[0])
        inside = (low >= at) & (high <= at + 200)
        symbols.append(list(zip(names[inside], low[inside] - at, high[inside] - at)))
    assert symbols[0] == symbols[1] and len(symbols[0]) > 10


def test_passages_of_an_empty_table(spark):
    assert repeated_passages.repeated_passages(frame(spark, ["x"]).limit(0)).count() == 0


QUESTION = "Alice Miller buys 12 apples for 3 dollars each at the market and then gives 12 apples to her brother, how much money did Alice Miller spend?"


def test_leaks_are_found_with_other_names_and_numbers(spark):
    # Made-up questions.
    filler = "Some plain words stand around the question here. "
    renamed = QUESTION.replace("Alice", "Clara").replace("12", "40").replace("3 ", "7 ")
    mixed_up = QUESTION.replace("gives 12", "gives 9").replace("buys 12", "buys 40")
    texts = [filler + QUESTION + filler, filler + renamed, filler * 5, None, "", QUESTION[:40], mixed_up]
    benchmark = spark.createDataFrame([(7, QUESTION), (8, "too short"), (9, None)], "item_id long, text string")
    docs = frame(spark, texts)
    got = {r.doc_id: (r.item_id, r.verbatim) for r in template_leaks.find_leaks(docs, benchmark).collect()}
    assert got[0] == (7, True) and got[1] == (7, False)
    assert set(got) == {0, 1}
    assert {r.doc_id for r in template_leaks.without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5, 6}
    assert template_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def slow_anchors(text):
    words = (text or "").split()
    return [tuple(words[i : i + 3]) for i in range(len(words) - 2)]


def test_fingerprints_of_documents_and_their_edits(spark):
    rng = random.Random(5)
    texts = [" ".join(words_of(rng, rng.randrange(1, 400), 5000)) for _ in range(40)] + [None, "", "é😀 x", "one"]
    ids = [i * i for i in range(len(texts))]
    rows = {r.doc_id: r for r in syncmers.edit_report(frame(spark, texts, ids)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        row = rows[ids[i]]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if len(slow_anchors(text)) > 60:
            assert row.near_edited > 0.3 > row.near_next
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_fingerprints_of_odd_rows(spark):
    docs = frame(spark, ["same text of words", "same text of words", "x", None], [1, 1, None, None])
    rows = syncmers.edit_report(docs).collect()
    assert len(rows) == 4
    assert len({r.fingerprint for r in rows if r.doc_id == 1}) == 1
    assert syncmers.edit_report(docs.limit(0)).count() == 0
