"""Grouped release and coordination-free ids, per shard, on tables.

Both number each shard's records in order. A shard (a topic partition, say)
can hold a large share of all records, so the numbering is the two-level
running count of ``prefix`` rather than one window per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.prefix import Blocks, Running, prefix


def buffered_batches(
    df: DataFrame, shard: str, order: str, n: int, blocks: Blocks | None = None
) -> DataFrame:
    """Assign each record to a release group of ``n`` within its shard.

    Records are numbered per shard from 0 in ``order``; ``flush_id`` is that
    number divided by ``n``. A shard's last group with fewer than ``n`` records
    is ``pending``: it is held back, never released, not even when input ends.
    """
    if n < 1:
        raise ValueError("the group size must be at least 1")
    numbered = prefix(
        df, [shard], order, [Running("__rank", "count", F.lit(1))], inclusive=False, blocks=blocks
    )
    sizes = df.groupBy(shard).agg(F.count(F.lit(1)).alias("__shard_rows"))
    out = numbered.join(sizes, on=shard, how="inner")
    flush_id = F.expr(f"__rank div {int(n)}")
    # Pending when the group cannot fill up: fewer than n records from its start.
    pending = (flush_id * n + n) > F.col("__shard_rows")
    return (
        out.withColumn("flush_id", flush_id)
        .withColumn("pending", pending)
        .drop("__rank", "__shard_rows")
    )


def shard_ranks(df: DataFrame, shard: str) -> DataFrame:
    """Distinct shard values ranked 0..P-1 by value, with ``P`` (one row per shard)."""
    shards = df.select(shard).distinct()
    w = Window.orderBy(shard)
    return shards.select(
        shard,
        (F.row_number().over(w) - 1).cast("long").alias("shard_index"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("shard_count"),
    )


def assign_ids(
    df: DataFrame, shard: str, order: str, out: str = "id", blocks: Blocks | None = None
) -> DataFrame:
    """Unique positive ids without coordination: shard ``i`` of ``P`` numbers its
    ``n``-th record (from 1, in ``order``) ``i + n * P``.

    The shard table has one row per shard, so ranking it is a small job.
    """
    numbered = prefix(df, [shard], order, [Running("__n", "count", F.lit(1))], blocks=blocks)
    ranks = shard_ranks(df, shard)
    return (
        numbered.join(ranks, on=shard, how="inner")
        .withColumn(out, F.col("shard_index") + F.col("__n") * F.col("shard_count"))
        .drop("__n", "shard_index", "shard_count")
    )
