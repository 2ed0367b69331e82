"""Find secrets in texts and link the parts of multipart credentials.

Strong candidates stand on their own: ``assign`` (a secret given to a telling
name), ``access`` (an access key identifier) and ``hex`` (a long hexadecimal
token). Weak candidates are common in harmless text: ``login`` names, ``blob``
tokens of mixed characters and ``endpoint`` addresses. A weak candidate is
reported only when a complementary part lies within its scope, the
``scope_chars`` code points around it: a login needs a secret, a blob needs an
identifier or an endpoint, an endpoint needs a secret. Parts that overlap, such as an
address and a token in its own path, are one thing and do not complement each other. Parts are matched by an interval join on
scope-sized blocks of the text, so one part meets only its neighbours.

Everything runs as Spark SQL expressions and joins; only spans are shuffled, never texts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.corpus import staged

ASSIGN = (
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)

#: Kind, pattern and role of every part, in the order in which equal starts are listed.
PARTS = (
    ("assign", ASSIGN, "secret"),
    ("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    ("hex", r"[0-9a-f]{24,}", "secret"),
    ("login", r"(?i:user(?:_?name)?|login|client_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]{3,}", "identifier"),
    ("blob", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}", "secret"),
    ("endpoint", r"[a-z][a-z0-9+]{1,15}://[^\x20\x09-\x0D\"'<>]+", "endpoint"),
)
KINDS = tuple(kind for kind, _, _ in PARTS)
STRONG = KINDS[:3]
#: Characters without one of which a kind cannot occur; they are cheaper to look for than its pattern.
MARKS = {"assign": (":", "="), "access": ("AKIA",), "login": (":", "="), "endpoint": ("://",)}

_SPAN = "struct<start:int,rank:int,end:int>"


def _is_valid(kind: str, found: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(found, ASSIGN, 2)) >= 6
    if kind == "blob":
        return found.rlike("[A-Z]") & found.rlike("[a-z]") & found.rlike("[0-9]")
    return F.lit(True)


def _located(text: Column, rank: int) -> Column:
    """Spans of one kind: leftmost matches without overlap, in code points, end exclusive.

    The text between matches and the matches themselves alternate, so their lengths
    add up to every match's position.
    """
    kind, pattern, _ = PARTS[rank]
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        kept = part["found"].isNotNull() & _is_valid(kind, part["found"])
        spans = F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    spans = F.aggregate(parts, none, add, lambda state: state["spans"])
    possible = text.rlike(pattern)
    if kind in MARKS:
        possible = reduce(or_, (F.contains(text, F.lit(mark)) for mark in MARKS[kind])) & possible
    return F.when(possible, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _linked(parts: DataFrame, scope_chars: int) -> DataFrame:
    """(row, linked spans) of the weak parts that have a complementary part in scope."""
    strong = len(STRONG)
    role = F.element_at(F.array(*(F.lit(role) for _, _, role in PARTS)), F.col("span.rank") + 1)
    rows = parts.select("row", F.explode("spans").alias("span")).withColumn("role", role)
    wanted = F.when(F.col("role") == "secret", F.array(F.lit("identifier"), F.lit("endpoint"))).otherwise(F.array(F.lit("secret")))
    block = F.floor(F.col("span.start") / scope_chars)
    weak = rows.where(F.col("span.rank") >= strong).select("row", "span", F.explode(wanted).alias("role")).select(
        "row", "span", "role", F.explode(F.array(block - 1, block, block + 1)).alias("block")
    )
    near = rows.select("row", "role", block.alias("block"), F.col("span.start").alias("at"), F.col("span.end").alias("until"))
    apart = (F.col("until") <= F.col("span.start")) | (F.col("at") >= F.col("span.end"))
    in_scope = F.abs(F.col("span.start") - F.col("at")) <= scope_chars
    found = weak.join(near, ["row", "role", "block"]).where(in_scope & apart)
    return found.groupBy("row").agg(F.collect_set("span").alias("linked"))


def credential_spans(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), scope_chars: int = 300) -> DataFrame:
    """Per document: the columns ``keep``, ``base`` (strong spans) and ``spans`` (with linked weak ones).

    Spans are structs of start, rank (index into ``KINDS``) and end, in order.
    One row per input row, repeated and null rows included; a null text has no
    spans. Columns of ``docs`` outside ``keep`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = F.struct(*keep).alias("kept")
    located = docs.select(kept, F.concat(*(_located(text, rank) for rank in range(len(KINDS)))).alias("spans"))
    # The row number is written with the spans, so every later reader sees the same one.
    parts = staged(located.withColumn("row", F.monotonically_increasing_id()), "credential-parts")
    linked = _linked(parts.where(F.exists("spans", lambda s: s["rank"] >= len(STRONG))), scope_chars)
    strong = F.filter("spans", lambda s: s["rank"] < len(STRONG))
    return parts.join(linked, "row", "left").select(
        "kept.*",
        F.array_sort(strong).alias("base"),
        F.array_sort(F.concat(strong, F.coalesce("linked", F.array().cast(f"array<{_SPAN}>")))).alias("spans"),
    )


def _listing(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])))


def credential_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each strong kind, a digest of the strong spans and all spans as text."""
    found = credential_spans(docs)
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(STRONG)
    ]
    return found.select("doc_id", *counts, F.sha2(_listing("base"), 256).alias("base_sha256"), _listing("spans").alias("spans"))
