"""Jobs fed from a message topic: binary records in, restarts with work pending, exact results."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyedflow.plans import sales, streams
from keyedflow.session import configure, work_dir
from keyedflow.sources.replay import Replay
from keyedflow.sources.tables import read_table
from keyedflow.streaming.buffers import pending_rows, stream_buffered_batches
from keyedflow.streaming.runner import run_replay
from keyedflow.streaming.stateful import stateful_map, stream_count_window
from oracle_check import rows_of


def broker_records(spark, data_dir):
    """The sales table in the layout in which a broker delivers it."""
    return read_table(spark, data_dir, "sales_log").select(
        "partition", "offset", F.col("published_at").alias("timestamp"), F.encode("value", "UTF-8").alias("value")
    )


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "stream_job,table_job",
    [(streams.buffered_sales, sales.sales_release_groups), (streams.checkpointed_totals, sales.sale_running_totals)],
)
def test_topic_job_equals_the_table_form(spark, data_root, which, stream_job, table_job):
    data_dir = os.path.join(data_root, which)
    got = stream_job(spark, broker_records(spark, data_dir)).toPandas()
    assert rows_of(got) == rows_of(table_job(spark, data_dir).toPandas()[got.columns])


def _run(spark, rows, schema, build, bounds, name):
    configure(spark)
    base = work_dir(spark, name)
    replay = Replay(spark.createDataFrame(rows, schema), "n", os.path.join(base, "in"), bounds=bounds)

    def start(arrivals, ckpt):
        sink = build(arrivals[0]).writeStream.format("parquet").option("path", os.path.join(base, "out"))
        return sink.option("checkpointLocation", os.path.join(ckpt, "q"))

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    return spark.read.parquet(os.path.join(base, "out")), os.path.join(base, "ckpt", "q")


def test_short_groups_wait_in_state_and_keep_their_values(spark):
    big, now = 2**53 + 1, datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [("a", i, big + i if i % 2 else None, now + timedelta(seconds=i)) for i in range(8)] + [("b", 1, None, None)]
    released, checkpoint = _run(
        spark, rows, "shard string, n long, amount long, at timestamp",
        lambda s: stream_buffered_batches(s, "shard", "n", 3, ["amount", "at"]), [(0, 2), (2, 3), (3, 4), (4, 8)], "short_groups",
    )
    found = [tuple(r) for r in released.select("shard", "n", "amount", "flush_id").orderBy("n").collect()]
    assert found == [("a", i, big + i if i % 2 else None, i // 3) for i in range(6)]
    waiting = pending_rows(spark, checkpoint).select("shard", "n", "amount", "flush_id").orderBy("shard", "n")
    assert [tuple(r) for r in waiting.collect()] == [("a", 6, None, 2), ("a", 7, big + 7, 2), ("b", 1, None, 0)]
    times = released.join(spark.createDataFrame(rows, "shard string, n long, amount long, want timestamp"), ["shard", "n"])
    assert times.where("at = want").count() == 6


def test_user_steps_see_exact_integers_beside_nulls(spark):
    def copy(key, rows: pd.DataFrame, state):
        return rows[["k", "n", "amount"]], (0,)

    rows = [("a", 0, 9007199254740993), ("a", 1, None), ("a", 2, -(2**63)), ("a", 3, 2**63 - 1)]
    copied, _ = _run(
        spark, rows, "k string, n long, amount long",
        lambda s: stateful_map(s, ["k"], ["n"], copy, "k string, n long, amount long", "x long"), [(0, 4)], "exact",
    )
    assert sorted(tuple(r) for r in copied.collect()) == rows


def test_count_windows_of_one_hot_key_over_uneven_arrivals(spark):
    rng = np.random.default_rng(3)
    values = [None if rng.random() < 0.3 else int(rng.integers(-(2**56), 2**56)) for _ in range(200)] + [None] * 10
    rows = [("hot", i, v) for i, v in enumerate(values)]
    bounds = [(0, 1), (1, 3), (3, 4), (4, 14), (14, 17), (17, 150), (150, 210)]
    found, _ = _run(
        spark, rows, "k string, n long, v long", lambda s: stream_count_window(s, ["k"], "n", "v", 5), bounds, "hot_count"
    )
    expected = []
    for i in range(0, 210, 5):
        known = [v for v in values[i : i + 5] if v is not None]
        expected.append(("hot", i // 5, i, i + 4, sum(known) if known else None))
    assert [tuple(r) for r in found.orderBy("group_no").collect()] == expected
