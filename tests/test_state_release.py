"""Expired keyed state is released on a stream, without changing any total.

The rows are made up for the test: key 1 writes once and goes idle, key 2 keeps
writing for 16 minutes, so the watermark (largest event time minus 10 minutes)
passes key 1's last write plus the 10-second expiry.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyedflow.functions.text import millis_to_timestamp
from keyedflow.operators.lateness import with_event_time
from keyedflow.operators.running import expiring_total
from keyedflow.session import configure, work_dir
from keyedflow.sources.replay import Replay
from keyedflow.streaming.runner import run_replay
from keyedflow.streaming.stateful import stream_running

MINUTE = 60_000
T0 = 1_772_443_800_000  # 2026-03-02 09:30 UTC
ROWS = [
    (0, 1, 5, T0),
    (1, 2, 7, T0),
    (2, 2, 1, T0 + 5_000),
    (3, 2, 2, T0 + 15 * MINUTE),
    (4, 2, 3, T0 + 16 * MINUTE),
]
OUT = (
    "seq long, key_id long, value long, event_ms long, "
    "prior_total long, total long, least long, ttl_prior long, ttl_total long"
)


def test_idle_key_state_is_released(spark):
    configure(spark)
    df = spark.createDataFrame(ROWS, "seq long, key_id long, value long, event_ms long")
    base = work_dir(spark, "state_release")
    replay = Replay(df, "seq", os.path.join(base, "in"), bounds=[(0, 3), (3, 4), (4, 5)])
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")

    def build(streams, checkpoint):
        timed = with_event_time(
            streams[0].withColumn("event_time", millis_to_timestamp(F.col("event_ms"))), "event_time", "10 minutes"
        )
        res = stream_running(
            timed, ["key_id"], ["seq"], "value", ["seq", "key_id", "value", "event_ms"], OUT,
            time_ms="event_ms", ttl_ms=10_000, release_expired=True,
        )
        return res.writeStream.format("parquet").option("path", out).option(
            "checkpointLocation", os.path.join(checkpoint, "q")
        )

    run_replay(spark, replay, build, ckpt)
    got = {r.seq: r.ttl_total for r in spark.read.schema(OUT).parquet(out).collect()}
    expected = {r.seq: r.total for r in expiring_total(df, "key_id", "seq", "value", "event_ms", 10_000).collect()}
    assert got == expected == {0: 5, 1: 7, 2: 8, 3: 2, 4: 3}
    held = spark.read.format("statestore").load(os.path.join(ckpt, "q"))
    assert sorted(r.key.key_id for r in held.collect()) == [2]
