"""Find personal data in texts: anchors first, then a small parser at each anchor.

An Aho-Corasick automaton runs over the whole text once and stops at the few
places where personal data can begin or has its centre: at-signs, plus signs,
digits, URL schemes and identifier cues such as "account". A deterministic
parser then expands that place to its boundaries and validates what it found,
so no pattern is ever tried on ordinary prose.

``email``, ``ip``, ``card`` and ``phone`` spans are leftmost and do not overlap
within their kind; a span that fails validation is dropped and its text is not
tried again. ``address`` is a URL that carries a user name before its host;
``account`` is an account number or IBAN after a cue.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")
CUES = ("account", "acct", "iban", "passport", "konto", "compte", "cuenta")

SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_AND_HOST = re.compile(r"[^\s/?#@<>\"']+@[A-Za-z0-9.-]+(?::[0-9]+)?")
_AFTER_CUE = re.compile(r"(?: ?(?i:no|nr|number|id)\b\.?)? ?[:=#]? ?")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ACCOUNT = re.compile(r"[A-Z]{0,2}[0-9][0-9-]{4,18}[0-9](?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", *"0123456789", "://"):
        automaton.add_word(anchor, anchor)
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(form, "cue")
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _is_iban(value: str) -> bool:
    """The modulo-97 rule of international account numbers."""
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _account_end(text: str, start: int) -> tuple[int, bool]:
    """Where the account number at ``start`` ends, and whether there is a valid one.

    Words in capitals may follow an IBAN, so it ends at the last word end at which its check
    digits are right. Another number needs six digits.
    """
    if m := _IBAN.match(text, start):
        for end in range(m.end(), start + 14, -1):
            if text[end - 1] != " " and not text[end : end + 1].isalnum() and _is_iban(text[start:end]):
                return end, True
    if m := _ACCOUNT.match(text, start):
        return m.end(), sum(c.isdigit() for c in m[0]) >= 6
    return start, False


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every piece of personal data, in code points, end exclusive."""
    found: list[tuple[str, int, int]] = []
    past = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        past[kind] = end
        if valid:
            found.append((kind, start, end))

    for at, anchor in _anchors().iter(text or ""):
        if anchor == "@":
            start = at
            while start > past["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if at >= past["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "://":
            start = at - 2
            while start > past["address"] and text[start - 1].isalpha():
                start -= 1
            if start < at - 2 and (m := _USER_AND_HOST.match(text, at + 1)):
                take("address", start, m.end(), True)
        elif anchor == "cue":
            if at >= past["account"]:
                start = _AFTER_CUE.match(text, at + 1).end()
                take("account", start, *_account_end(text, start))
        else:
            if at >= past["ip"]:
                if m := _IP.match(text, at):
                    take("ip", at, m.end(), all(map(_is_byte, m[0].split("."))))
                else:
                    past["ip"] = _DIGITS.match(text, at).end()
            if at >= past["card"]:
                m = _CARD.match(text, at)
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data_spans(text: str | Column) -> Column:
    """Column of all personal-data spans of a text, ordered by start, then kind.

    A null or empty text has none.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)])

    return spans(text)


def _listing(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each base kind, a digest of the base spans and all spans as text.

    One row per input row, repeated and null rows included; other columns of
    ``docs`` are not read. A null text counts as empty.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_spans(text)
            base = [s for s in spans if s[0] in BASE_KINDS]
            counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
            rows.append((*counts, hashlib.sha256(_listing(base).encode()).hexdigest(), _listing(spans)))
        names = [*(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]
        return pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", report("text").alias("r")).select("doc_id", "r.*")
