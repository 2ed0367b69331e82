"""Personal data, credentials and languages: brute-force patterns, planted cases and odd rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyedflow.llm import credentials, language_models, personal_data

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def listing(spans):
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def reference_personal_data(text):
    """The base kinds by plain patterns over the whole text."""
    digits = lambda m: sum(c.isdigit() for c in m)
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (
            "card",
            r"[0-9](?:[ -]?[0-9])+",
            lambda m: 14 <= digits(m) <= 19 and personal_data.passes_luhn("".join(c for c in m if c.isdigit())),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= digits(m) <= 15),
    )
    found = [
        (m.start(), i, k, m.end()) for i, (k, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0])
    ]
    return [(k, s, e) for s, _, k, e in sorted(found)]


PIECES = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "255", "256", "0", "(", ")", "4111 1111 1111 1111", "é", "😀", "x@y.z", "1.2.3.4", "+1 (555) 010-0000"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_personal_data_matches_plain_patterns(text):
    spans = [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS]
    assert spans == reference_personal_data(text)


def test_personal_data_finds_accounts_and_addresses():
    # Invented names and numbers.
    text = "IBAN DE89370400440532013000, account no. 12345678 at https://bob:pw@example.com/x, accounting 12"
    assert [(k, text[s:e]) for k, s, e in personal_data.find_spans(text) if k in ("address", "account")] == [
        ("account", "DE89370400440532013000"),
        ("account", "12345678"),
        ("address", "https://bob:pw@example.com"),
    ]
    assert personal_data.find_spans("see https://example.com/page and our account of it") == []


def test_personal_data_report_handles_odd_rows(spark):
    rows = [(1, "mail a@b.cd", None, None, 1), (1, "mail a@b.cd", None, None, 1), (None, None, "en", "s", None), (3, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, DOCUMENT).selectExpr("*", "1 AS spans", "2 AS n_email")
    got = sorted(personal_data.personal_data_report(docs).collect(), key=str)
    assert [r.spans for r in got] == ["email:5:11", "email:5:11", "", ""]
    assert got[0].base_sha256 == hashlib.sha256(b"email:5:11").hexdigest()
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0


def reference_credentials(text):
    assign = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?((?-i:[A-Za-z0-9+/_.=-]+))"
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(credentials.KINDS[r], s, e) for s, r, e in sorted(found)]


def test_credentials_match_plain_patterns(spark):
    # Made-up secrets, whole and broken ones, in every order.
    parts = ["token = token:abcdefg", "Secret: ab", 'api_key="x1y2z3/=="', "é😀 ", "AKIA" + "Q7" * 8, "AKIAQ", "0a" * 12, "0a" * 11, "password==abc", " "]
    texts = [f"{a}{b}{c}" for a in parts for b in parts for c in parts[::3]]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], DOCUMENT)
    for row in credentials.credential_report(docs).collect():
        expected = reference_credentials(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(listing(expected).encode()).hexdigest(), texts[row.doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[0] == k for s in expected) for k in credentials.STRONG)


def test_weak_parts_need_a_complement_in_scope(spark):
    # Made-up credentials.
    texts = [
        "login: bob99 token=abcdef123",
        "login: bob99 " + "word " * 100 + "token=abcdef123",
        "see http://example.com/x for more",
        "at db://host/x with secret: abcdef123",
        None,
    ]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENT)
    spans = {r.doc_id: r.spans for r in credentials.credential_report(docs).collect()}
    assert spans == {0: "login:0:12,assign:13:28", 1: "assign:513:528", 2: "", 3: "endpoint:3:14,assign:20:37", 4: ""}
    assert credentials.credential_report(docs.limit(0)).count() == 0


SENTENCES = {
    "en": "the cat sat on the mat and looked at the other cat while it was raining in the garden",
    "de": "die katze sitzt auf der matte und schaut die andere katze an während es im garten regnet",
    "es": "el gato se sienta en la alfombra y mira al otro gato mientras llueve en el jardín",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for lang, sentence in SENTENCES.items():
        words = sentence.split()
        for i in range(60):
            text = " ".join(words[(i * j + j) % len(words)] for j in range(1, 30))
            rows.append((len(rows), text, lang, "s", len(text)))
    return spark.createDataFrame(rows, DOCUMENT)


def test_languages_of_held_out_texts(labelled):
    truth = {r.doc_id: r.lang for r in labelled.collect()}
    got = [r for r in language_models.document_languages(labelled).collect() if r.held_out]
    assert len(got) > 20
    assert sum(truth[r.doc_id] == r.lang_pred for r in got) >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_language_of_odd_rows(spark, labelled):
    model = language_models.train(labelled)
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "the cat and the mat"), (5, "xqzj kkvw " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.language for r in language_models.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert got[5].rejected and not got[4].rejected
    assert language_models.document_languages(labelled.limit(0)).count() == 0


def test_kneser_ney_probabilities_sum_to_one(labelled):
    model = language_models.train(labelled)
    letters = model.levels[0].keys
    for context in model.levels[3].contexts[:20]:
        grams = (context << language_models.np.uint64(16)) | letters
        total = language_models.np.exp(model.log_probabilities(grams)).sum(0)
        assert total == pytest.approx([1.0] * len(model.languages), abs=1e-3)
