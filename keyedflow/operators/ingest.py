"""Ingest jobs: turn raw delimited text into typed records, with a quarantine.

Each parser annotates every input row once with its parsed fields and a reject
reason, then splits into an accepted and a rejected frame, so every input row
lands in exactly one of them. All work is in built-in expressions; nothing is
validated at the source, so nothing is assumed about the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.text import (
    PIPE,
    WHITESPACE,
    counted_fields,
    millis_to_timestamp,
    split_dropping_trailing,
    strict_int,
    strict_long,
)

REASON = "reason"


# The first two fields of a split on non-word runs, read with one anchored match:
# an optional leading word run (field 0), a delimiter run, a word run (field 1).
_EVENT_FIELDS = "^([A-Za-z0-9_]*)[^A-Za-z0-9_]+([A-Za-z0-9_]+)"


def annotate_event_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``code``, ``event_ms``, ``event_time`` and ``reason`` to raw event lines.

    A line is split at every run of characters that are not ASCII letters,
    digits or underscore, keeping a leading empty field and dropping trailing
    ones. Field 0 is the code, kept exactly (leading zeros, case, possibly
    empty); field 1 must be ASCII digits no larger than 2^63 - 1 and is the event
    time in epoch milliseconds. A minus sign is a delimiter, so ``a,-5`` reads as
    ``(a, 5)``. ``reason`` is null for accepted lines, else ``missing_time`` (fewer
    than two fields) or ``bad_time``.

    Only the first two fields matter, so they are read with one anchored regular
    expression instead of splitting the whole line: the work per line stops
    after the second field, however long the line is.
    """
    col = F.col(line)
    # Field 1 is never empty when the line has two fields, and the extract
    # gives '' when it has not, so one extract answers both questions.
    second = F.regexp_extract(col, _EVENT_FIELDS, 2)
    has_two = col.isNotNull() & (second != F.lit(""))
    event_ms = F.when(has_two, strict_long(second))
    parsed = F.struct(
        F.when(has_two, F.regexp_extract(col, _EVENT_FIELDS, 1)).alias("code"),
        event_ms.alias("event_ms"),
        F.when(~has_two, F.lit("missing_time"))
        .when(event_ms.isNull(), F.lit("bad_time"))
        .alias(REASON),
    )
    annotated = evaluate_once(df, parsed)
    return annotated.withColumn("event_time", millis_to_timestamp(F.col("event_ms")))


def evaluate_once(df: DataFrame, fields) -> DataFrame:
    """Add the fields of the struct ``fields`` as columns, computed once per row.

    The optimizer substitutes a projected expression into every filter and
    projection that uses it, so a parse referenced by a filter, a window and
    an output column would run several times per row. Expanding the struct
    through ``inline`` of a one-element array makes its fields generator
    outputs, which later filters cannot be pushed beneath.
    """
    return df.select("*", F.inline(F.array(fields)))


def parse_event_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Accepted event lines: the input's other columns plus code, event_ms, event_time."""
    keep = [c for c in df.columns if c != line]
    return (
        annotate_event_lines(df, line)
        .where(F.col(REASON).isNull())
        .select(*keep, "code", "event_ms", "event_time")
    )


def event_line_rejects(df: DataFrame, line: str = "line", id_col: str = "line_no") -> DataFrame:
    """Lines ``parse_event_lines`` leaves out, unchanged, with the reason."""
    return (
        annotate_event_lines(df, line)
        .where(F.col(REASON).isNotNull())
        .select(id_col, line, REASON)
    )


# Exactly three pipe-separated fields once trailing empty fields are dropped:
# two fields, then a non-empty third, then nothing but pipes.
_THREE_FIELDS = "^([^|]*)[|]([^|]*)[|]([^|]+)[|]*\\z"


def filter_field_count(df: DataFrame, value: str = "value", n: int = 3) -> DataFrame:
    """Records whose value has exactly ``n`` pipe-separated fields.

    Trailing empty fields are not counted, empty fields before a non-empty one
    are; a value made only of pipes has no fields; null values are dropped.
    """
    if n == 3:
        return df.where(F.col(value).rlike(_THREE_FIELDS))
    return df.where(F.col(value).isNotNull() & (counted_fields(F.col(value), PIPE) == n))


def annotate_sales_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``key``, ``amount`` and ``reason`` to raw ``KEY|FIELD|AMOUNT`` records.

    The key is field 0 exactly; field 1 is ignored; the amount is an optionally
    signed run of ASCII digits within the 32-bit range (leading zeros allowed,
    no blanks, decimals or exponents). ``reason`` is the first that applies of
    ``null_value``, ``field_count`` and ``bad_amount``, or null when accepted.
    The three fields are read with one anchored regular expression.
    """
    col = F.col(value)
    three = col.rlike(_THREE_FIELDS)
    amount = F.when(three, strict_int(F.regexp_extract(col, _THREE_FIELDS, 3)))
    parsed = F.struct(
        F.when(three, F.regexp_extract(col, _THREE_FIELDS, 1)).alias("key"),
        amount.alias("amount"),
        F.when(col.isNull(), F.lit("null_value"))
        .when(~three, F.lit("field_count"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .alias(REASON),
    )
    return evaluate_once(df, parsed)


def parse_sales_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Accepted sales records: the input's other columns plus key and amount."""
    keep = [c for c in df.columns if c != value]
    return (
        annotate_sales_lines(df, value)
        .where(F.col(REASON).isNull())
        .select(*keep, "key", "amount")
    )


def sales_line_rejects(df: DataFrame, value: str = "value") -> DataFrame:
    """Records ``parse_sales_lines`` does not accept, unchanged, with the reason."""
    keep = [c for c in df.columns]
    return annotate_sales_lines(df, value).where(F.col(REASON).isNotNull()).select(*keep, REASON)


def tokenize(
    df: DataFrame, text: str = "text", keep_empty: bool = False, token: str = "token"
) -> DataFrame:
    """One row per white-space separated token, with its 0-based position ``pos``.

    White space is space, tab, line feed, vertical tab, form feed and carriage
    return; other Unicode spaces belong to tokens. Case and punctuation are kept.
    By default empty tokens are dropped. ``keep_empty=True`` splits as the JVM
    does: a leading empty token when the line starts with white space, one empty
    token for an empty line, nothing for a blank-only line.
    """
    if keep_empty:
        pieces = split_dropping_trailing(F.col(text), WHITESPACE)
    else:
        pieces = F.filter(F.split(F.col(text), WHITESPACE, -1), lambda t: t != F.lit(""))
    keep = [c for c in df.columns if c != text]
    return df.select(*keep, F.posexplode(pieces).alias("pos", token))
