"""Steps that handle a block of keys per call give what a call per key would, over restarts and for null keys."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from keyedflow.session import configure, work_dir
from keyedflow.sources.replay import Replay
from keyedflow.streaming import stateful, windows
from keyedflow.streaming.runner import run_replay

KEYS = 600


def _run(spark, rows, build, mode="append"):
    """Replay ``rows`` in order of ``n`` in two arrivals; returns the collected output and the checkpoint."""
    configure(spark)
    base = work_dir(spark, "blocks")
    out, half = [], rows.count() // 2
    replay = Replay(rows, "n", os.path.join(base, "in"), bounds=[(0, half), (half, 2 * half)])

    def start(streams, ckpt):
        sink = build(streams[0]).writeStream.foreachBatch(lambda batch, _: out.extend(batch.collect()))
        return sink.outputMode(mode).option("checkpointLocation", os.path.join(ckpt, "q"))

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    return out, os.path.join(base, "ckpt", "q")


def _numbers(spark):
    """Made-up rows: each key, one of them null, has the value n at n = key, key + KEYS and so on, one in each second."""
    key = F.nullif(F.col("id") % KEYS, F.lit(0)).alias("k")
    at = F.timestamp_seconds(F.col("id") % KEYS).alias("at")
    return spark.range(4 * KEYS).select(key, F.col("id").alias("n"), F.col("id").alias("v"), at)


def test_one_call_handles_many_whole_windows(spark):
    def most_windows(rows: pd.DataFrame) -> pd.DataFrame:
        groups = rows.groupby(["k", "window_start"], dropna=False)["v"].agg(n="size", total="sum").reset_index()
        return groups.assign(together=len(groups))

    for many in (False, True):
        found, _ = _run(
            spark, _numbers(spark),
            lambda s: windows.stream_window_apply(
                s, ["k"], "at", "3 seconds", ["v"], most_windows,
                "k long, window_start timestamp, n long, total long, together long", many_windows=many,
            ),
        )
        assert max(r.together for r in found) > 1 if many else {r.together for r in found} == {1}
        last = {r.k: (r.n, r.total) for r in sorted(found, key=lambda r: r.report_no)}
        assert last == {k or None: (4, 4 * k + 6 * KEYS) for k in range(KEYS)}


def test_last_values_of_many_windows_share_a_state(spark):
    found, checkpoint = _run(
        spark, _numbers(spark).withColumn("v", F.when(F.col("n") < KEYS, 7).otherwise(F.col("n"))),
        lambda s: stateful.stream_last_n_product(s, ["k"], "at", "10 seconds", "n", "v", 3), "update",
    )
    products = {r.k: (r.product, r.n_used) for r in found}
    assert products == {k or None: ((k + KEYS) * (k + 2 * KEYS) * (k + 3 * KEYS), 3) for k in range(KEYS)}
    assert spark.read.format("statestore").load(checkpoint).count() < KEYS


def test_one_call_of_a_user_step_handles_many_keys(spark):
    def count(codes, rows: pd.DataFrame, states: list) -> pd.DataFrame:
        seen = []
        for code in codes.tolist():
            states[code] = (1 if states[code] is None else states[code][0] + 1,)
            seen.append(states[code][0])
        return rows[["k", "n"]].assign(seen=seen, together=len(states))

    found, _ = _run(
        spark, _numbers(spark),
        lambda s: stateful.stateful_map(s, ["k"], ["n"], count, "k long, n long, seen long, together long", "seen long", many_keys=True),
    )
    assert sorted((r.n, r.k, r.seen) for r in found) == [(n, n % KEYS or None, n // KEYS + 1) for n in range(4 * KEYS)]
    assert max(r.together for r in found) > 1


def test_running_totals_of_many_keys_share_a_state(spark):
    schema = "k long, n long, prior_total long, total long, least long, ttl_prior long, ttl_total long"
    # Half of the keys have no value at first.
    rows = _numbers(spark).withColumn("v", F.when((F.col("n") >= KEYS) | (F.col("n") % 2 == 0), F.col("n") - 3 * KEYS))
    found, checkpoint = _run(spark, rows, lambda s: stateful.stream_running(s, ["k"], ["n"], "v", ["k", "n"], schema))
    expected = []
    for k in range(KEYS):
        total, least = 0, None
        for n in range(k, 4 * KEYS, KEYS):
            value = n - 3 * KEYS if n >= KEYS or n % 2 == 0 else None
            before, total = total, total + (value or 0)
            least = value if least is None else min(least, value)
            expected.append((n, k or None, before, total, least))
    assert sorted((r.n, r.k, r.prior_total, r.total, r.least) for r in found) == sorted(expected)
    assert spark.read.format("statestore").load(checkpoint).count() < KEYS
