"""Event time, watermarks and late data on tables.

A table has no arrival process, so the watermark a row meets is defined from
the arrival ``order`` column: the largest event time among earlier rows, minus
the allowed delay. It is global across keys. That is a running maximum over the
whole table; ``prefix`` computes it in two levels (per order block, then over
the block maxima, broadcast back), so it never runs in a single task.

On a stream, ``with_event_time`` attaches Spark's own watermark instead
(``withWatermark``), which Spark advances between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.text import millis_to_timestamp
from keyedflow.operators.prefix import Blocks, Running, prefix


def earlier_max(
    df: DataFrame, order: str, time_ms: str, out: str = "earlier_max_ms", blocks: Blocks | None = None
) -> DataFrame:
    """The largest ``time_ms`` among rows with a smaller ``order`` (null for the first row)."""
    return prefix(df, [], order, [Running(out, "max", F.col(time_ms))], inclusive=False, blocks=blocks)


def watermark_audit(
    df: DataFrame,
    order: str,
    time_ms: str,
    delay_ms: int,
    window_ms: int,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Per row: running maximum, watermark in force, and whether the row is late.

    ``max_ms`` is the largest of 0 and the event times up to and including the
    row; ``watermark_ms`` the largest of 0 and the earlier rows' event times,
    minus ``delay_ms``, so it never decreases. ``behind_watermark`` marks a row
    older than the watermark; ``window_closed`` marks a row whose tumbling
    window of ``window_ms`` has closed (its end minus 1 ms is at or below the
    watermark). The window's end is never computed: it may lie beyond the largest
    integer. Only rows whose window has closed are dropped as late.
    """
    res = earlier_max(df, order, time_ms, "__earlier", blocks)
    seen = F.greatest(F.lit(0).cast("long"), F.col("__earlier"))
    window_start = F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(window_ms))
    return (
        res.withColumn("max_ms", F.greatest(seen, F.col(time_ms)))
        .withColumn("watermark_ms", seen - F.lit(delay_ms))
        .withColumn("behind_watermark", F.col(time_ms) < F.col("watermark_ms"))
        .withColumn("window_closed", window_start <= F.col("watermark_ms") - F.lit(window_ms - 1))
        .drop("__earlier")
    )


def drop_late_events(
    df: DataFrame, order: str, time_ms: str, delay_ms: int, window_ms: int, blocks: Blocks | None = None
) -> DataFrame:
    """Rows whose window was still open under the watermark in force when they arrived."""
    audited = watermark_audit(df, order, time_ms, delay_ms, window_ms, blocks)
    return audited.where(~F.col("window_closed")).drop(
        "max_ms", "watermark_ms", "behind_watermark", "window_closed"
    )


def late_drop_counts(
    df: DataFrame,
    keys: list[str],
    order: str,
    time_ms: str,
    delay_ms: int,
    window_ms: int,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Per key: rows kept and rows dropped as late."""
    audited = watermark_audit(df, order, time_ms, delay_ms, window_ms, blocks)
    return audited.groupBy(*keys).agg(
        F.count_if(~F.col("window_closed")).alias("kept"),
        F.count_if(F.col("window_closed")).alias("dropped"),
    )


def stamp_watermark(
    df: DataFrame, order: str, time_ms: str, delay_ms: int, blocks: Blocks | None = None
) -> DataFrame:
    """Add ``event_time`` and ``watermark`` (timestamps) to a table in arrival ``order``.

    The watermark is the largest event time among earlier rows, or 0 when there
    is none, minus ``delay_ms``; the first row's is ``1970-01-01 00:00:00`` minus the delay.
    """
    res = earlier_max(df, order, time_ms, "__earlier", blocks)
    wm = F.coalesce(F.col("__earlier"), F.lit(0).cast("long")) - F.lit(delay_ms)
    return (
        res.withColumn("event_time", millis_to_timestamp(F.col(time_ms)))
        .withColumn("watermark", millis_to_timestamp(wm))
        .drop("__earlier")
    )


def with_event_time(df: DataFrame, time: str, delay: str) -> DataFrame:
    """Declare ``time`` as the event time of a stream with the given delay.

    Spark's watermark is the largest event time seen in earlier micro-batches
    minus ``delay``; windowed aggregations and joins use it to close windows and
    free state. On a table this only records the intent.
    """
    return df.withWatermark(time, delay)
