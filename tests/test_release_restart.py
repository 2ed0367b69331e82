"""Grouped release on a stream across a restart, on hand-built sales records.

The records are made up for the test. The first arrival releases one group of
three and leaves two records pending in state; the query stops; the second
arrival's record completes the pending group after the restart.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from keyedflow.operators import ingest
from keyedflow.session import configure, work_dir
from keyedflow.sources.replay import Replay
from keyedflow.streaming.buffers import pending_rows, stream_buffered_batches
from keyedflow.streaming.runner import run_replay

LINES = ["s1|x|10", "s2|x|5", "s1||-3", "s1|x|4|", "s1|x|", "s1|x|1|y", "s2|x|abc", "s2|x| 7", "|x|2", "s2|x|1"]


def test_pending_records_survive_a_restart(spark):
    configure(spark)
    start = datetime(2026, 3, 2, 9, 30, tzinfo=timezone.utc)
    rows = [(0, i, start + timedelta(seconds=i), v) for i, v in enumerate(LINES)]
    df = spark.createDataFrame(rows, "partition int, offset long, published_at timestamp, value string")
    base = work_dir(spark, "release_restart")
    # Two arrivals: the first nine lines, then the last one.
    replay = Replay(df, "offset", os.path.join(base, "in"), bounds=[(0, 9), (9, 10)])
    out, checkpoint = os.path.join(base, "out"), os.path.join(base, "ckpt")
    starts, pending = [], []

    def build(streams, ckpt):
        if starts:
            # The second run is about to start: see what the first one left in its checkpoint.
            pending.extend(pending_rows(spark, os.path.join(ckpt, "q")).orderBy("offset").collect())
        starts.append(ckpt)
        sales = ingest.parse_sales_lines(streams[0]).select("partition", "offset", "key", "amount")
        res = stream_buffered_batches(sales, "partition", "offset", 3, ["key", "amount"])
        return res.writeStream.format("parquet").option("path", out).option(
            "checkpointLocation", os.path.join(ckpt, "q")
        )

    progress = run_replay(spark, replay, build, checkpoint)
    assert [(r.key, r.amount) for r in pending] == [("s1", 4), ("", 2)]
    final = spark.read.parquet(out).orderBy("offset").collect()
    assert [(r.key, r.amount, r.flush_id) for r in final] == [
        ("s1", 10, 0), ("s2", 5, 0), ("s1", -3, 0), ("s1", 4, 1), ("", 2, 1), ("s2", 1, 1),
    ]
    assert pending_rows(spark, os.path.join(checkpoint, "q")).count() == 0
    assert len(progress) >= 2
