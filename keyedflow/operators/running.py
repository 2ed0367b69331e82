"""Running per-key state on tables: totals, minima and state that expires.

Each function emits one row per input row, as a keyed stateful map would when
the rows arrive in ``order``. They are built on ``prefix``'s two-level scan, so
a hot key does not serialise the job. The streaming forms live in
``keyedflow.streaming.stateful``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.prefix import Blocks, Running, plan_blocks, prefix


def _keys(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def running_total(
    df: DataFrame, keys, order: str, value: str, out: str = "total", blocks: Blocks | None = None
) -> DataFrame:
    """Total of the key's non-null values up to and including each row; 0 while none."""
    res = prefix(df, _keys(keys), order, [Running(out, "sum", F.col(value))], blocks=blocks)
    return res.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))


def prior_total(
    df: DataFrame,
    keys,
    order: str,
    value: str,
    out: str = "prior_total",
    blocks: Blocks | None = None,
) -> DataFrame:
    """Total of the key's non-null values strictly before each row; 0 for the first."""
    res = prefix(
        df, _keys(keys), order, [Running(out, "sum", F.col(value))], inclusive=False, blocks=blocks
    )
    return res.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))


def running_min(
    df: DataFrame,
    keys,
    order: str,
    value: str,
    out: str = "least",
    initial: int | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Least non-null value of the key so far, this row included.

    ``initial=None`` is the true minimum (null until a value is seen).
    ``initial=0`` treats absent state as 0, so the result is never positive, as a
    stateful map that unboxes an empty state to 0 does.
    """
    res = prefix(df, _keys(keys), order, [Running(out, "min", F.col(value))], blocks=blocks)
    if initial is not None:
        res = res.withColumn(out, F.least(F.lit(initial).cast("long"), F.col(out)))
    return res


def running_stats(
    df: DataFrame,
    keys,
    order: str,
    value: str,
    least: str = "least_so_far",
    prior: str = "prior_total",
    blocks: Blocks | None = None,
) -> DataFrame:
    """Running minimum (inclusive) and prior total (exclusive) in one pass.

    The prior total is the inclusive running sum minus the row's own value, so
    both come out of a single two-level scan.
    """
    res = prefix(
        df,
        _keys(keys),
        order,
        [Running(least, "min", F.col(value)), Running("__incl", "sum", F.col(value))],
        blocks=blocks,
    )
    return res.withColumn(
        prior, (F.coalesce(F.col("__incl"), F.lit(0)) - F.coalesce(F.col(value), F.lit(0))).cast("long")
    ).drop("__incl")


def expiring_total(
    df: DataFrame,
    keys,
    order: str,
    value: str,
    time_ms: str,
    ttl_ms: int,
    out: str = "total",
    inclusive: bool = True,
    now: str | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Running total whose state expires ``ttl_ms`` after the key's last write.

    Every row writes the state. A row whose time is at least ``ttl_ms`` after the
    key's previous row finds the state expired and starts a new total; smaller or
    negative gaps keep it. ``inclusive=False`` gives the total before the row.
    ``now`` names a column with the time at which a row finds the state, if that
    is not the row's own time. Times must not be null.

    Rows are scanned once, per key and block of ``order``. A block sums itself up as its
    first and last time, whether its total started anew inside, and the total since; what
    a block's first rows inherit follows from the summaries before it.
    """
    keys = _keys(keys)
    blocks = blocks or plan_blocks(df, order)
    now = now or time_ms
    within = Window.partitionBy(*keys, "__block").orderBy(order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.coalesce(F.col(value).cast("long"), F.lit(0))
    # The join below asks for the same; said here, both its sides are one shuffle, read twice.
    rows = df.withColumn("__block", blocks.of(order)).where(F.col("__block").isNotNull())
    rows = rows.withColumns(
        {"__gap": F.col(now) - F.lag(time_ms).over(within), "__sum": F.sum(own).over(so_far)}
    )
    anew = F.when(F.col("__gap") >= ttl_ms, F.col("__sum") - own)
    rows = rows.withColumn("__base", F.last(anew, ignorenulls=True).over(so_far))
    since = F.col("__sum") - F.coalesce("__base", F.lit(0))

    summaries = rows.groupBy(*keys, "__block").agg(
        F.min_by(now, order).alias("first"),
        F.max_by(time_ms, order).alias("last"),
        F.max_by(since, order).alias("since"),
        F.max(F.col("__base").isNotNull()).alias("anew"),
    )
    in_order = Window.partitionBy(*keys).orderBy("__block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inherits = F.coalesce(F.col("first") - F.lag("last").over(in_order) < ttl_ms, F.lit(False))
    summaries = summaries.withColumns({"inherits": inherits, "sum": F.sum("since").over(earlier)})
    started = F.when(F.col("anew") | ~F.col("inherits"), F.col("sum") - F.col("since"))
    summaries = summaries.withColumn("alive", F.col("sum") - F.last(started, ignorenulls=True).over(earlier))
    inherited = F.when(F.col("inherits"), F.lag("alive").over(in_order)).otherwise(0).alias("__inherited")

    rows = rows.join(summaries.select(*keys, "__block", inherited), [*keys, "__block"])
    total = since + F.when(F.col("__base").isNull(), F.col("__inherited")).otherwise(0)
    return rows.withColumn(out, total if inclusive else total - own).select(*df.columns, out)
