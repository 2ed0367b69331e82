"""Values at the edge of their types, malformed bytes, and rows in the order of their file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyedflow.operators.lateness import watermark_audit
from keyedflow.operators.prefix import Running, prefix
from keyedflow.plans import sales, ticks
from keyedflow.sources.replay import file_order
from keyedflow.sources.tables import read_table
from keyedflow.sources.topic import decode_topic_records
from keyedflow.streaming.stateful import stream_running

LARGEST = 9223372036854775807


def test_lateness_takes_the_largest_event_time(spark):
    rows = spark.createDataFrame([(1, LARGEST), (2, 5), (3, LARGEST - 1)], "n long, ms long")
    got = {r.n: r.window_closed for r in watermark_audit(rows, "n", "ms", 10_000, 3_000).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_running_count_leaves_out_nulls(spark):
    rows = spark.createDataFrame([(1, 1, 5), (1, 2, None), (1, 3, 7)], "k long, n long, v long")
    got = prefix(rows, ["k"], "n", [Running(name="c", op="count", value=F.col("v"))]).orderBy("n").collect()
    assert [r.c for r in got] == [1, 1, 2]


def test_stream_totals_keep_large_integers_beside_nulls(spark, tmp_path):
    large = 9007199254740993  # the first integer that a double cannot hold
    schema = "k long, n long, v long"
    spark.createDataFrame([(1, 1, large), (1, 2, None), (1, 3, 1)], schema).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    out = f"{schema}, prior_total long, total long, least long, ttl_prior long, ttl_total long"
    query = (
        stream_running(stream, ["k"], ["n"], "v", ["k", "n", "v"], out)
        .writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "state"))
        .trigger(availableNow=True)
        .start(str(tmp_path / "out"))
    )
    query.awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out")).orderBy("n").collect()
    assert [(r.v, r.total) for r in rows] == [(large, large), (None, large), (1, large + 1)]


def test_malformed_bytes_do_not_stop_the_topic_reader(spark):
    record = "value binary, partition int, offset long, timestamp timestamp"
    # A made-up record with a broken UTF-8 sequence.
    rows = spark.createDataFrame([(bytearray(b"a\xff"), 0, 0, None), (None, 0, 1, None)], record)
    got = decode_topic_records(rows).orderBy("offset").collect()
    assert got[0].value.startswith("a") and got[1].value is None


def test_file_order_is_the_order_of_the_file(spark, sf_small):
    import pyarrow.parquet as pq

    names = pq.read_table(os.path.join(sf_small, "person_ages.parquet"))["name"].to_pylist()
    rows = file_order(read_table(spark, sf_small, "person_ages")).orderBy("arrival").collect()
    assert [r.name for r in rows] == names


def test_rejects_are_written_to_a_quarantine_table(spark, sf_small):
    for rejects in (ticks.tick_rejects(spark, sf_small), sales.sales_rejects(spark, sf_small)):
        assert rejects.count() > 0
        assert all("/quarantine/" in path for path in rejects.inputFiles())
