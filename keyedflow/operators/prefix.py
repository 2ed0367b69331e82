"""Skew-safe running (prefix) aggregates over ordered rows.

A cumulative window ``Window.partitionBy(key).orderBy(order)`` sends every row
of a key to one task, so one hot key (or a global, key-less scan) serialises the
job. ``prefix`` computes the same columns in two levels instead:

1. Rows are cut into *blocks*: contiguous ranges of the order column, sized from
   the table so a block holds about ``rows_per_block`` rows whatever the keys.
2. Each ``(key, block)`` gets a running aggregate over its own rows (a window
   partitioned by key *and* block, so a hot key is spread over many tasks) and a
   block total, aggregated from the same shuffled rows.
3. The block totals, one row per ``(key, block)``, get an exclusive running
   aggregate over earlier blocks of the key; a hot key has at most one row per
   block there.
4. The two are combined per row. Without keys the block table has one row
   per block and is broadcast while that is few; otherwise it is joined on
   ``(key, block)``, which the row side is already partitioned by.

Supported operations are the associative ones: ``sum``, ``count``, ``min``,
``max`` and ``last`` (the value of the latest earlier row with a non-null
order, as ``max_by``). Null values are skipped as SQL aggregates skip them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 1_000_000
# Block totals of a scan without keys are broadcast up to this many, a few MB.
MAX_BROADCAST_BLOCKS = 100_000


@dataclass(frozen=True)
class Blocks:
    """Equal-width ranges of an integer order column: block = (order - low) div width."""

    low: int
    width: int
    count: int

    def of(self, order: str) -> Column:
        """The block of each row, by exact integer division of the order column."""
        return F.expr(f"(`{order}` - ({self.low})) div {self.width}")


def plan_blocks(
    df: DataFrame,
    order: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> Blocks:
    """Size the blocks from the order column's range and the row count (one small job)."""
    stats = df.agg(
        F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if stats is None or stats["lo"] is None:
        return Blocks(0, 1, 1)
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    # Enough blocks to keep every core busy even when the table is small.
    floor_count = 4 * df.sparkSession.sparkContext.defaultParallelism
    count = max(1, min(n, max(floor_count, math.ceil(n / max(1, rows_per_block)))))
    width = max(1, math.ceil((hi - lo + 1) / count))
    return Blocks(lo, width, math.ceil((hi - lo + 1) / width))


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name`` = ``op`` over ``value``."""

    name: str
    op: str
    value: Column


_BLOCK = "__block"


def _val(spec_index: int) -> str:
    return f"__v{spec_index}"


def _ord(spec_index: int) -> str:
    return f"__o{spec_index}"


def _window_agg(op: str, value: str, order_col: str) -> Column:
    if op == "sum":
        return F.sum(value)
    if op == "count":
        return F.count(value)
    if op == "min":
        return F.min(value)
    if op == "max":
        return F.max(value)
    if op == "last":
        return F.max_by(value, order_col)
    raise ValueError(f"unsupported running operation: {op}")


def _combine(op: str, earlier: Column, within: Column, within_order: Column | None) -> Column:
    if op == "sum":
        return F.when(earlier.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(earlier, F.lit(0)) + F.coalesce(within, F.lit(0))
        )
    if op == "count":
        return F.coalesce(earlier, F.lit(0)) + F.coalesce(within, F.lit(0))
    if op == "min":
        return F.least(earlier, within)
    if op == "max":
        return F.greatest(earlier, within)
    if op == "last":
        return F.when(within_order.isNotNull(), within).otherwise(earlier)
    raise ValueError(f"unsupported running operation: {op}")


def prefix(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    specs: list[Running],
    *,
    inclusive: bool = True,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add one running-aggregate column per spec, per key in ``order``.

    ``inclusive`` counts the current row; otherwise only strictly earlier rows.
    ``order`` is one column or a list compared left to right; the first must be
    an integer or a timestamp, and blocks are ranges of it. ``order`` must be unique within a key and keys must not be null. ``count``
    counts rows whose value is not null (pass ``F.lit(1)`` to count rows).
    """
    cols = list(df.columns)
    order_cols = [order] if isinstance(order, str) else list(order)
    # Blocks are ranges of the leading order column (as microseconds for times).
    lead = order_cols[0]
    if dict(df.dtypes)[lead] in ("timestamp", "timestamp_ntz"):
        df = df.withColumn("__lead", F.unix_micros(F.col(lead).cast("timestamp")))
        lead = "__lead"
    if blocks is None:
        blocks = plan_blocks(df, lead)
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    order = "__sort"
    df = df.withColumn(order, sort_key)
    rows = df.withColumn(_BLOCK, blocks.of(lead))
    for i, spec in enumerate(specs):
        rows = rows.withColumn(_val(i), spec.value)
        if spec.op == "last":
            rows = rows.withColumn(_ord(i), F.when(spec.value.isNotNull(), F.col(order)))

    # Level 1a: running aggregate inside each (key, block).
    frame_end = 0 if inclusive else -1
    w_block = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    for i, spec in enumerate(specs):
        rows = rows.withColumn(f"__w{i}", _window_agg(spec.op, _val(i), _ord(i)).over(w_block))
        if spec.op == "last":
            rows = rows.withColumn(f"__wo{i}", F.max(_ord(i)).over(w_block))

    # Level 1b: one total per (key, block), summed up before its shuffle. The input
    # is read a second time for it.
    block_aggs = []
    for i, spec in enumerate(specs):
        if spec.op == "last":
            block_aggs.append(F.max_by(_val(i), _ord(i)).alias(f"__b{i}"))
            block_aggs.append(F.max(_ord(i)).alias(f"__bo{i}"))
        else:
            block_aggs.append(_window_agg(spec.op, _val(i), order).alias(f"__b{i}"))
    totals = rows.groupBy(*keys, _BLOCK).agg(*block_aggs)

    # Level 2: exclusive running aggregate over the key's earlier blocks.
    w_earlier = Window.orderBy(_BLOCK) if not keys else Window.partitionBy(*keys).orderBy(_BLOCK)
    w_earlier = w_earlier.rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals
    for i, spec in enumerate(specs):
        if spec.op == "last":
            earlier = earlier.withColumn(f"__e{i}", F.max_by(f"__b{i}", f"__bo{i}").over(w_earlier))
        elif spec.op in ("sum", "count"):
            earlier = earlier.withColumn(f"__e{i}", F.sum(f"__b{i}").over(w_earlier))
        else:
            earlier = earlier.withColumn(
                f"__e{i}", _window_agg(spec.op, f"__b{i}", order).over(w_earlier)
            )
    renamed = {k: f"__k{j}" for j, k in enumerate(keys)}
    earlier = earlier.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        F.col(_BLOCK).alias("__eb"),
        *[f"__e{i}" for i in range(len(specs))],
    )
    if not keys and blocks.count <= MAX_BROADCAST_BLOCKS:
        earlier = F.broadcast(earlier)

    cond = [F.col(_BLOCK) == F.col("__eb")] + [F.col(k) == F.col(renamed[k]) for k in keys]
    joined = rows.join(earlier, on=cond, how="left")
    out = [F.col(c) for c in cols]
    for i, spec in enumerate(specs):
        within_order = F.col(f"__wo{i}") if spec.op == "last" else None
        out.append(
            _combine(spec.op, F.col(f"__e{i}"), F.col(f"__w{i}"), within_order).alias(spec.name)
        )
    return joined.select(*out)
