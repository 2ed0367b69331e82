"""The toxicity classifier: held-out accuracy on made-up insults, and odd rows."""

import random
import zlib

import numpy as np

from keyedflow.llm import toxicity
from keyedflow.llm.toxicity import letter_sequences, toxicity_scores

DOCUMENT = "doc_id long, text string, lang string, score string"
LABEL = "doc_id long, quality int, toxic int"


def made_up_texts(n):
    """Texts of invented words; the toxic ones hold one or two invented insults, also inflected."""
    rng = random.Random(2)
    plain = ["".join(rng.choice(["ba", "lo", "ti", "re", "nu", "ke", "so"]) for _ in range(3)) for _ in range(300)]
    rows, labels = [], []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(5, 80))
        toxic = i % 5 == 0
        for _ in range(rng.randint(1, 2) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["zworx", "Zworxes", "grumpf", "ungrumpfed"]))
        rows.append((i, " ".join(words), "en", "x"))
        labels.append((i, 1, int(toxic)))
    return rows, labels


def test_held_out_texts_are_judged_right_and_odd_ones_have_a_score(spark):
    rows, labels = made_up_texts(900)
    odd = [(1000, None, None, None), (1001, "", "en", "x"), (1002, "?! 12", "en", "x"), (None, "zworx grumpf zworx", "en", "x")]
    odd += [(5, rows[5][1], "en", "x"), (1003, "balo tire " * 60_000 + "grumpf", "en", "x")]
    marked = [*labels, labels[0], (2000, 0, 1), (3, 0, None), (None, 0, 1)]
    found = toxicity_scores(spark.createDataFrame(rows + odd, DOCUMENT), spark.createDataFrame(marked, LABEL)).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    held = [r for r in found if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i, *_ in rows + odd if i is not None and zlib.crc32(str(i).encode()) % 4 == 2}
    right = [r["predicted"] == (r["doc_id"] % 5 == 0) for r in held if r["doc_id"] < 900]
    assert np.mean(right) > 0.97
    by_id = {r["doc_id"]: r["predicted"] for r in found}
    assert (by_id[1000], by_id[1001], by_id[1002], by_id[None], by_id[1003]) == (0, 0, 0, 1, 1)


def test_one_class_or_no_documents_need_no_model(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "x")], DOCUMENT)
    none, clean = spark.createDataFrame([], LABEL), spark.createDataFrame([(1, 0, 0)], LABEL)
    assert [toxicity_scores(docs, labels).first()["predicted"] for labels in (none, clean)] == [0, 0]
    assert toxicity_scores(docs.where("false"), clean).count() == 0


def test_chunks_of_a_long_text_hold_the_same_sequences(monkeypatch):
    rng = random.Random(4)
    text = "".join(rng.choice("abcdeÉ \n.,") for _ in range(5000))
    whole = np.unique(np.concatenate([*letter_sequences(text)]))
    for size in (7, 64, 1000):
        monkeypatch.setattr(toxicity, "CHUNK_CHARS", size)
        assert (np.unique(np.concatenate([*letter_sequences(text)])) == whole).all()
