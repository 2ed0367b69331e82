"""Replays of tables with uneven order columns, and file order over partitioned tables."""

from __future__ import annotations

import os

from keyedflow.session import work_dir
from keyedflow.sources.replay import Replay, file_order


def test_arrivals_are_even_over_a_long_gap(spark):
    rows = spark.range(1000).selectExpr("if(id = 0, -1000000000, if(id < 990, id, id * 1000000)) as n")
    base = work_dir(spark, "gap")
    replay = Replay(rows, "n", os.path.join(base, "in"), chunks=4)
    sizes = []
    for index in range(replay.chunks):
        replay.deliver(index)
        sizes.append(spark.read.parquet(replay.landing).count() - sum(sizes))
    assert sum(sizes) == 1000 and max(sizes) <= 260


def test_equal_order_values_arrive_together_and_once(spark):
    rows = spark.range(100).selectExpr("if(id < 90, 5, id) as n")
    replay = Replay(rows, "n", os.path.join(work_dir(spark, "ties"), "in"), chunks=5)
    for index in range(replay.chunks):
        replay.deliver(index)
    assert spark.read.parquet(replay.landing).count() == 100


def test_file_order_of_a_partitioned_table(spark):
    folder = os.path.join(work_dir(spark, "days é"), "t")
    days = spark.range(60).selectExpr("id", "concat('day %', id div 20) as day").repartition(3, "id")
    days.write.partitionBy("day").parquet(folder)
    table = spark.read.parquet(folder)
    rows = file_order(table).orderBy("arrival").collect()
    assert len({r["arrival"] for r in rows}) == 60
    assert [r["day"] for r in rows] == sorted(r["day"] for r in rows)
    assert file_order(table).columns == [*table.columns, "arrival"]
