"""Joining two keyed streams within the same tumbling window.

This is a same-bucket join, not an interval join: rows 1 ms apart across a
window boundary do not match. Every pair of matching rows is emitted, so a key
with ``a`` rows on one side and ``b`` on the other in a window yields ``a*b``
rows. Spark plans a sort-merge (or, when a side is small at run time, broadcast)
join on ``(key, window_start)``; adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.windows import WINDOW_END, WINDOW_START, with_window


def _keys(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys,
    left_time: str,
    right_time: str,
    size: str,
) -> DataFrame:
    """Inner join on ``keys`` and the tumbling window of ``size`` each row falls in.

    Returns the keys, ``window_start``, ``window_end`` and every other column of
    both sides; other column names must differ between the sides. Keys match
    exactly (no trimming or case folding). Works on streams too; without a
    watermark the stream join keeps all rows as state, so no pair is ever lost
    to lateness.
    """
    keys = _keys(keys)
    lw = with_window(left, left_time, size)
    rw = with_window(right, right_time, size).withColumnRenamed(WINDOW_END, "__r_end")
    joined = lw.join(rw, on=[*keys, WINDOW_START], how="inner")
    return joined.drop("__r_end")


def window_join_pair_stats(
    left: DataFrame,
    right: DataFrame,
    keys,
    left_time: str,
    right_time: str,
    size: str,
    group: str,
    value: str,
) -> DataFrame:
    """Per window and ``group`` value of the right side: the number of joined pairs
    and the mean of the left side's ``value`` over them, without building the pairs.

    Each side is first reduced to one row per key and window (and group): a key
    with ``a`` left rows and ``b`` right rows of a group contributes ``a*b``
    pairs and ``b`` times its left values. Only those aggregates are shuffled
    and joined, so a hot key costs one row per window instead of ``a*b``.
    ``group`` is kept exactly; null is its own group.
    """
    keys = _keys(keys)
    lagg = (
        with_window(left, left_time, size)
        .groupBy(*keys, WINDOW_START, WINDOW_END)
        .agg(
            F.count(F.lit(1)).alias("__a"),
            F.sum(value).cast("long").alias("__sum"),
            F.count(value).alias("__nv"),
        )
    )
    ragg = (
        with_window(right, right_time, size)
        .groupBy(*keys, WINDOW_START, group)
        .agg(F.count(F.lit(1)).alias("__b"))
    )
    joined = lagg.join(ragg, on=[*keys, WINDOW_START], how="inner")
    return (
        joined.groupBy(WINDOW_START, WINDOW_END, group)
        .agg(
            F.sum(F.col("__a") * F.col("__b")).alias("pairs"),
            F.sum(F.col("__sum") * F.col("__b")).alias("__vsum"),
            F.sum(F.col("__nv") * F.col("__b")).alias("__vn"),
        )
        .select(
            WINDOW_START,
            WINDOW_END,
            group,
            "pairs",
            (F.col("__vsum").cast("double") / F.nullif(F.col("__vn"), F.lit(0))).alias(f"avg_{value}"),
        )
    )
