"""Collocations against a plain count of every phrase, on made-up lines."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from keyedflow.llm import collocations as module
from keyedflow.llm.collocations import collocations, phrase_counts
from keyedflow.llm.double_array import build

FOLD = {chr(c): chr(c + 32) for c in range(65, 91)}


def counted_plainly(rows, longest=4):
    phrases, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(FOLD.get(c, c) for c in text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    phrases[lang, " ".join(words[i : i + size])] += 1
    return phrases, totals


def ranked_plainly(rows, least, best, percent=80):
    phrases, totals = counted_plainly(rows)
    candidates = {k: a for k, a in phrases.items() if a >= least and " " in k[1]}
    out = {}
    for (lang, phrase), a in candidates.items():
        if any(
            other == lang and len(longer) > len(phrase) and f" {phrase} " in f" {longer} " and 100 * n >= percent * a
            for (other, longer), n in candidates.items()
        ):
            continue
        words = phrase.split(" ")
        cuts = []
        for k in range(1, len(words)):
            left, right = phrases[lang, " ".join(words[:k])], phrases[lang, " ".join(words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, phrase.encode(), left, right))
    return {
        (lang, rank, p.decode(), -a, left, right, totals[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1)
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "old", "new", "york", "city", "of", "é", "ÉTÉ", "a", "x y", "\U0001f600"]
    made = []
    for lang in ("en", "fr", None, "und"):
        for _ in range(40):
            line = [rng.choice(words[: rng.randint(2, len(words))]) for _ in range(rng.randint(0, 60))]
            made.append((rng.choice([" ", "  ", "\t"]).join(w + rng.choice(["", "", "", "", ", ", ".\n"]) for w in line), lang))
    return made + [(None, "en"), ("", None), ("  \t\n ", "de"), ("new york " * 300, "en"), ("new york " * 300, "en")]


def test_collocations_equal_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "text string, lang string, n long, phrase string")
    found = collocations(docs, min_count=6, per_language=25)
    assert {tuple(r) for r in found.collect()} == ranked_plainly(rows, 6, 25)


def test_counts_do_not_depend_on_the_number_of_tries_or_held_sums(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "PHRASES_PER_TRIE", 100)
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = {(r["lang"], r["phrase"]): r["a"] for r in phrase_counts(docs, min_count=6).collect()}
    assert found == {k: a for k, a in counted_plainly(rows)[0].items() if a >= 6}


def test_no_documents_give_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_every_phrase_has_its_own_state_and_no_other_phrase_has_one():
    rng = np.random.default_rng(1)
    phrases = np.minimum(rng.zipf(1.3, (20_000, 3)) - 1, 4999)
    phrases[np.arange(3) >= rng.integers(1, 4, len(phrases))[:, None]] = -1
    phrases = np.unique(phrases, axis=0)
    trie, states = build(phrases, 5000)
    assert len(np.unique(states)) == len(phrases)
    state = np.zeros(len(phrases), np.int64)
    for word in phrases.T:
        state[word >= 0] = trie.step_word(state[word >= 0], word[word >= 0])
    assert (state == states).all()
    pairs = {tuple(p[:2]) for p in phrases.tolist()}
    asked = rng.integers(0, 5000, (20_000, 2))
    first = trie.step_word(np.zeros(len(asked), np.int64), asked[:, 0])
    asked, first = asked[first > 0], first[first > 0]
    assert [tuple(p) in pairs for p in asked.tolist()] == (trie.step_word(first, asked[:, 1]) > 0).tolist()
