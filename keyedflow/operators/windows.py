"""Keyed window aggregation on tables and streams.

Windows are half-open and aligned to 1970-01-01 UTC (Spark's ``window``).
Aggregates are built-in and mergeable, so Spark combines them map-side before
the shuffle and a hot key costs no more than its partial aggregates. Functions
that need arrival order take an ``order`` column, since a DataFrame has none.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.packing import pack_int_long, unpack_hi, unpack_lo
from keyedflow.functions.windows import duration_ms
from keyedflow.operators.prefix import Blocks, Running, plan_blocks, prefix

WINDOW_START = "window_start"
WINDOW_END = "window_end"


def _keys(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_window(df: DataFrame, time: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for each window holding the row.

    Tumbling when ``slide`` is omitted (one row out per row); sliding otherwise,
    one row per window, ``size / slide`` of them. Rows with a null time get null
    bounds and fall in no window. On tables a tumbling window is plain integer
    arithmetic on the time's microseconds; streams use Spark's ``window`` so a
    watermark can be tied to it.
    """
    if slide is None and not df.isStreaming:
        start, end = _tumbling_bounds(F.col(time), size)
        return df.withColumn(WINDOW_START, start).withColumn(WINDOW_END, end)
    w = F.window(time, size) if slide is None else F.window(time, size, slide)
    return (
        df.withColumn("__w", w)
        .withColumn(WINDOW_START, F.col("__w.start"))
        .withColumn(WINDOW_END, F.col("__w.end"))
        .drop("__w")
    )


def _tumbling_bounds(ts: Column, size: str):
    size_us = duration_ms(size) * 1000
    us = F.unix_micros(ts)
    start = us - F.pmod(us, F.lit(size_us))
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(size_us))


def grouped_by_window(df: DataFrame, keys: list[str], time: str, size: str, slide: str | None = None):
    """``groupBy(keys, window)`` with the window as Spark's struct column.

    Grouping by the ``window(...)`` expression itself (not its flattened bounds)
    lets Spark tie a stream's watermark to the window, so closed windows are
    emitted and their state is freed. ``flatten_window`` turns the struct into
    ``window_start`` and ``window_end`` after the aggregation.
    """
    if slide is None and not df.isStreaming:
        start, end = _tumbling_bounds(F.col(time), size)
        w = F.struct(start.alias("start"), end.alias("end"))
        return df.where(F.col(time).isNotNull()).groupBy(*keys, w.alias("window"))
    w = F.window(time, size) if slide is None else F.window(time, size, slide)
    return df.groupBy(*keys, w.alias("window"))


def flatten_window(df: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` after the keys."""
    rest = [c for c in df.columns if c != "window" and c not in keys]
    return df.select(
        *keys,
        F.col("window.start").alias(WINDOW_START),
        F.col("window.end").alias(WINDOW_END),
        *rest,
    )


def window_stats(
    df: DataFrame, keys, time: str, size: str, value: str, order: str | None = None
) -> DataFrame:
    """Per key and window: total, n (non-null count), mean, min, max, integer average.

    With ``order``, also ``min_order``: the least ``order`` among rows whose value
    equals the minimum (the earlier arrival wins a tie). Nulls are ignored; when
    every value of a window is null the aggregates are null and ``n`` is 0.
    The arg-min is a packed ``min`` so the plan keeps a hash aggregate.
    """
    keys = _keys(keys)
    aggs = [
        F.sum(value).cast("long").alias("total"),
        F.count(value).alias("n"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
    if order is not None:
        aggs.append(F.min(pack_int_long(F.col(value), F.col(order))).alias("__argmin"))
    out = flatten_window(grouped_by_window(df, keys, time, size).agg(*aggs), keys)
    out = out.withColumn("mean", F.col("total").cast("double") / F.col("n")).withColumn(
        "int_avg", F.expr("total div nullif(n, 0)")
    )
    if order is not None:
        out = out.withColumn("min_order", unpack_lo(F.col("__argmin"))).drop("__argmin")
    return out


def window_sum(df: DataFrame, keys, time: str, size: str, value: str, slide: str | None = None) -> DataFrame:
    """Sum of non-null values per key and (tumbling or sliding) window; null if all null."""
    keys = _keys(keys)
    return flatten_window(
        grouped_by_window(df, keys, time, size, slide).agg(F.sum(value).cast("long").alias("total")), keys
    )


def window_count(df: DataFrame, keys, time: str, size: str, slide: str | None = None) -> DataFrame:
    """Rows per key and (tumbling or sliding) window."""
    keys = _keys(keys)
    return flatten_window(grouped_by_window(df, keys, time, size, slide).agg(F.count(F.lit(1)).alias("n")), keys)


def window_min_record(df: DataFrame, keys, time: str, size: str, value: str, order: str) -> DataFrame:
    """The record with the least value per key and window; the earlier ``order`` wins a tie.

    Rows with a null value are ignored. Returns keys, window bounds, ``value``
    (the minimum) and ``order`` (its earliest arrival).
    """
    keys = _keys(keys)
    packed = pack_int_long(F.col(value), F.col(order))
    return (
        flatten_window(
            grouped_by_window(df.where(F.col(value).isNotNull()), keys, time, size).agg(
                F.min(packed).alias("__argmin")
            ),
            keys,
        )
        .select(
            *keys,
            WINDOW_START,
            WINDOW_END,
            unpack_hi(F.col("__argmin")).alias(value),
            unpack_lo(F.col("__argmin")).alias(order),
        )
    )


def last_n_product(
    df: DataFrame, keys, time: str, size: str, value: str, order: str, n: int = 3
) -> DataFrame:
    """Product (bigint) of the values of the last ``n`` arrivals per key and window.

    Rows with a null value are ignored; with fewer than ``n`` rows all are used
    (``n_used``). The ``row_number() <= n`` filter is planned as a window group
    limit, which trims each partition to ``n`` rows per group before the shuffle,
    so a hot key's window shuffles at most ``n`` rows per input partition.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys, WINDOW_START, WINDOW_END).orderBy(F.col(order).desc())
    last = (
        with_window(df.where(F.col(value).isNotNull()), time, size)
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= n)
    )
    return last.groupBy(*keys, WINDOW_START, WINDOW_END).agg(
        F.aggregate(
            F.collect_list(F.col(value).cast("long")), F.lit(1).cast("long"), lambda acc, x: acc * x
        ).alias("product"),
        F.count(F.lit(1)).cast("int").alias("n_used"),
    )


def count_window(
    df: DataFrame, keys, order: str, value: str, n: int = 5, blocks: Blocks | None = None
) -> DataFrame:
    """Sum over consecutive groups of ``n`` arrivals per key; a short last group emits nothing.

    Rows are numbered per key from 0 in ``order`` (null values included) with the
    two-level running count, so a hot key is numbered in parallel; group ``g``
    holds numbers ``g*n`` to ``g*n + n - 1``. Returns keys, ``group_no``,
    ``first_<order>``, ``last_<order>`` and ``total`` (null if all values are null).
    """
    keys = _keys(keys)
    numbered = prefix(
        df, keys, order, [Running("__rank", "count", F.lit(1))], inclusive=False, blocks=blocks
    )
    return (
        numbered.withColumn("group_no", F.expr(f"__rank div {int(n)}"))
        .groupBy(*keys, "group_no")
        .agg(
            F.count(F.lit(1)).alias("__size"),
            F.min(order).alias(f"first_{order}"),
            F.max(order).alias(f"last_{order}"),
            F.sum(value).cast("long").alias("total"),
        )
        .where(F.col("__size") == n)
        .drop("__size")
    )


def early_firing_sum(df: DataFrame, keys, time: str, size: str, every: str, value: str) -> DataFrame:
    """Cumulative sums of each open window, fired every ``every`` up to the window end.

    For each key and window, the firing times are the multiples of ``every``
    after the key's first row in the window and not after the window end; the
    sum at time ``t`` covers the rows with time before ``t``, and nothing is
    purged between firings. Each row contributes to the firings from the end of
    its own ``every``-pane to the window end, so rows are expanded by at most
    ``size / every`` and then aggregated with one (map-side combined) shuffle.
    """
    keys = _keys(keys)
    size_us = duration_ms(size) * 1000
    every_us = duration_ms(every) * 1000
    if size_us % every_us:
        raise ValueError("the window size must be a multiple of the firing interval")
    us = F.unix_micros(F.col(time))
    pane_end = us - F.pmod(us, F.lit(every_us)) + F.lit(every_us)
    window_start = us - F.pmod(us, F.lit(size_us))
    window_end = window_start + F.lit(size_us)
    fired = df.select(
        *keys,
        F.timestamp_micros(window_start).alias(WINDOW_START),
        F.timestamp_micros(window_end).alias(WINDOW_END),
        F.explode(F.sequence(pane_end, window_end, F.lit(every_us))).alias("__t"),
        F.col(value),
    )
    return fired.groupBy(*keys, WINDOW_START, WINDOW_END, "__t").agg(
        F.sum(value).cast("long").alias("total")
    ).select(*keys, WINDOW_START, WINDOW_END, F.timestamp_micros("__t").alias("fire_time"), "total")


def window_aggregate(
    df: DataFrame,
    keys,
    time: str,
    size: str,
    accumulators: dict[str, Column],
    finish: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each key's window through mergeable accumulators, then finish.

    ``accumulators`` maps names to built-in aggregate expressions (so Spark can
    create, add and merge them across partitions); ``finish`` maps output names
    to expressions over the accumulator columns. Works on streams too.
    """
    keys = _keys(keys)
    out = flatten_window(
        grouped_by_window(df, keys, time, size).agg(
            *[expr.alias(name) for name, expr in accumulators.items()]
        ),
        keys,
    )
    for name, expr in (finish or {}).items():
        out = out.withColumn(name, expr)
    return out


def fold(items: Column, reducer: Callable[[Column, Column], Column]) -> Column:
    """An array's elements joined by a pairwise ``reducer``, from the first to the last."""
    return F.aggregate(F.slice(items, 2, F.size(items)), F.element_at(items, 1), reducer)


def window_reduce(
    df: DataFrame,
    keys,
    time: str,
    size: str,
    order: str,
    fields: list[str],
    reducer: Callable[[Column, Column], Column],
    blocks: Blocks | None = None,
) -> DataFrame:
    """Fold each key's window with an associative pairwise ``reducer``, in ``order``.

    ``reducer(earlier, later)`` takes and returns structs of ``order`` and
    ``fields``. The fold runs in two levels so no group holds a whole hot window:
    first over each block of consecutive orders (blocks as ``prefix`` sizes them),
    then over the per-block results in block order. That equals one sequential
    fold because the reducer is associative. Returns keys, window bounds and the
    folded fields.
    """
    keys = _keys(keys)
    if blocks is None:
        blocks = plan_blocks(df, order)
    item = F.struct(F.col(order).alias(order), *[F.col(f) for f in fields])
    level1 = (
        with_window(df, time, size)
        .withColumn("__block", blocks.of(order))
        .groupBy(*keys, WINDOW_START, WINDOW_END, "__block")
        .agg(fold(F.array_sort(F.collect_list(item)), reducer).alias("__part"))
    )
    by_block = F.array_sort(F.collect_list(F.struct(F.col("__block"), F.col("__part"))))
    level2 = level1.groupBy(*keys, WINDOW_START, WINDOW_END).agg(
        fold(F.transform(by_block, lambda x: x["__part"]), reducer).alias("__folded")
    )
    return level2.select(
        *keys, WINDOW_START, WINDOW_END, *[F.col(f"__folded.{f}").alias(f) for f in [order, *fields]]
    )


def window_apply(
    df: DataFrame,
    keys,
    time: str,
    size: str,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    many_windows: bool = False,
) -> DataFrame:
    """Run ``func`` over each key's whole window contents (0..n rows out per window).

    ``func`` receives one pandas DataFrame per key and window, with the
    ``window_start`` and ``window_end`` columns added, and returns rows matching
    ``schema``: a pandas DataFrame, or a list of tuples in schema order (cheaper
    when a window yields a row or two). Rows are shuffled once by key and window and sorted within each
    partition, so a window's rows are contiguous; each Python worker then walks
    its partition's Arrow batches and calls ``func`` per window, carrying a
    window that spans two batches over to the next. That avoids a Python round
    trip per window. A window is held in memory whole, so prefer
    ``window_aggregate`` when built-in aggregates can express the result.

    With ``many_windows=True``, ``func`` instead receives a frame of several
    complete windows at once (each window whole, never split between calls)
    and returns the rows for all of them, so it can work vectorised.
    """
    keys = _keys(keys)
    group_cols = [*keys, WINDOW_START]
    windowed = with_window(df, time, size).where(F.col(WINDOW_START).isNotNull())
    ordered = windowed.repartition(*group_cols).sortWithinPartitions(*group_cols)
    return ordered.mapInPandas(_per_window(func, group_cols, many_windows), schema)


def _per_window(func: Callable[[pd.DataFrame], object], group_cols: list[str], many: bool = False):
    def run(batches):
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            last = batch[group_cols].iloc[-1]
            tail = (batch[group_cols] == last).all(axis=1)
            carry = batch[tail]
            done = batch[~tail]
            if not done.empty:
                if many:
                    out = _collect([func(done)])
                else:
                    out = _collect(func(g) for _, g in done.groupby(group_cols, sort=False, dropna=False))
                if out is not None:
                    yield out
        if carry is not None and not carry.empty:
            out = _collect([func(carry)])
            if out is not None:
                yield out

    return run


def _collect(results) -> pd.DataFrame | None:
    """One frame from per-window results given as frames or as lists of row tuples."""
    frames, rows = [], []
    for res in results:
        if isinstance(res, pd.DataFrame):
            frames.append(res)
        else:
            rows.extend(res)
    if rows:
        frames.append(pd.DataFrame.from_records(rows))
    if not frames:
        return None
    if len(frames) == 1:
        return frames[0]
    return pd.concat(frames, ignore_index=True)
