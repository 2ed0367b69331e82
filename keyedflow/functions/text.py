"""Column expressions for splitting and validating delimited text.

The line formats this package ingests were produced by programs that split with
the JVM's ``String.split(regex)``: a leading empty field is kept, trailing empty
fields are dropped, and an empty input gives one empty field. Spark's ``split``
keeps trailing empty fields, so these helpers strip them first. Every helper is
a built-in expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not ASCII word characters: the JVM's default \W.
NON_WORD = "[^A-Za-z0-9_]+"
# ASCII white space as the JVM's default \s: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE = WHITESPACE_CLASS + "+"
PIPE = "[|]"
# A whole string of ASCII digits with an optional sign; \z so a final line feed fails.
SIGNED_DIGITS = "^[+-]?[0-9]+\\z"
DIGITS = "^[0-9]+\\z"


def split_dropping_trailing(text: Column, delimiter: str) -> Column:
    """Split like the JVM: keep a leading empty piece, drop trailing empty pieces.

    ``delimiter`` is a regular expression matching one run of delimiters (it
    must end with ``+`` or match a single character). A text made only of
    delimiters gives no pieces; an empty text gives one empty piece.
    """
    run = delimiter if delimiter.endswith("+") else f"(?:{delimiter})+"
    stripped = F.regexp_replace(text, f"(?:{run})\\z", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter, -1))
    )


def counted_fields(text: Column, delimiter: str) -> Column:
    """Number of fields ``split_dropping_trailing`` yields."""
    return F.size(split_dropping_trailing(text, delimiter))


def strict_long(text: Column) -> Column:
    """ASCII digits as a bigint; null for anything else or beyond 2^63 - 1."""
    return F.when(text.rlike(DIGITS), _try_cast(text, "bigint"))


def strict_int(text: Column) -> Column:
    """An optionally signed run of ASCII digits as an int; null otherwise or out of range."""
    return F.when(text.rlike(SIGNED_DIGITS), _try_cast(text, "int"))


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


# Largest epoch millisecond count a microsecond timestamp can hold.
MAX_TIMESTAMP_MS = 9223372036854775


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp; null beyond the timestamp range."""
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


# Text form of times in every summary: UTC, millisecond precision.
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def time_text(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss.SSS' in the session zone (UTC)."""
    return F.date_format(ts, TIME_TEXT_FORMAT)
