"""Running per-key state on tables, checked against small hand-worked cases and a
row-by-row brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.prefix import Blocks, Running, prefix
from keyedflow.operators.running import (
    expiring_total,
    prior_total,
    running_min,
    running_stats,
    running_total,
)


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_running_min_small_pairs(spark):
    df = spark.createDataFrame(
        [(0, 3, -2), (1, 3, 4), (2, 5, 2)], "seq long, key int, value long"
    )
    true_min = running_min(df, "key", "seq", "value")
    assert _rows(true_min, ["key", "value", "least"]) == [(3, -2, -2), (3, 4, -2), (5, 2, 2)]
    zero_seed = running_min(df, "key", "seq", "value", initial=0)
    assert _rows(zero_seed, ["key", "value", "least"]) == [(3, -2, -2), (3, 4, -2), (5, 2, 0)]


def test_prior_total_small_pairs(spark):
    df = spark.createDataFrame(
        list(enumerate([(2, 21), (2, 1), (5, 4), (2, 7), (2, -10), (2, 0)])), "seq long, kv struct<key:int,value:long>"
    ).select("seq", "kv.key", "kv.value")
    res = prior_total(df, "key", "seq", "value")
    assert [r[1] for r in _rows(res, ["key", "prior_total"])] == [0, 21, 0, 22, 29, 19]


def test_expiring_total_gap_of_exactly_ttl_expires(spark):
    df = spark.createDataFrame(
        [(0, "a", 1, 0), (1, "a", 2, 9999), (2, "a", 4, 19998), (3, "a", 8, 29998)],
        "seq long, key string, value long, ms long",
    )
    res = expiring_total(df, "key", "seq", "value", "ms", 10_000)
    assert [r[0] for r in _rows(res, ["total"])] == [1, 3, 7, 8]
    before = expiring_total(df, "key", "seq", "value", "ms", 10_000, out="prior", inclusive=False)
    assert [r[0] for r in _rows(before, ["prior"])] == [0, 1, 3, 0]


def _brute(rows, ttl):
    """Row-at-a-time brute force: state per key = (total, min, last_ms)."""
    state = {}
    out = {}
    for seq, key, value, ms in sorted(rows):
        total, least, last_ms, ttl_total = state.get(key, (0, None, None, 0))
        prior = total
        if value is not None:
            total += value
            least = value if least is None else min(least, value)
        expired = last_ms is None or ms - last_ms >= ttl
        ttl_prior = 0 if expired else ttl_total
        ttl_total = ttl_prior + (value or 0)
        state[key] = (total, least, ms, ttl_total)
        out[seq] = (prior, total, least, ttl_prior, ttl_total)
    return out


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_two_level_scan_matches_brute_force(spark, width):
    rnd = random.Random(width)
    rows = []
    for seq in range(0, 400, 1):
        key = rnd.choice([1, 1, 1, 1, 2, 3, 4])  # key 1 is hot
        value = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        ms = seq * 1000 + rnd.randint(-15000, 15000)
        rows.append((seq * 3, key, value, ms))
    df = spark.createDataFrame(rows, "seq long, key long, value long, ms long")
    blocks = Blocks(0, width, 1200 // width + 1)
    expect = _brute(rows, 10_000)
    res = running_stats(df, "key", "seq", "value", blocks=blocks)
    res = running_total(res, "key", "seq", "value", blocks=blocks)
    got = {r["seq"]: (r["prior_total"], r["total"], r["least_so_far"]) for r in res.collect()}
    assert got == {k: v[:3] for k, v in expect.items()}
    ttl = expiring_total(df, "key", "seq", "value", "ms", 10_000)
    ttl = expiring_total(ttl, "key", "seq", "value", "ms", 10_000, out="prior", inclusive=False)
    got_ttl = {r["seq"]: (r["prior"], r["total"]) for r in ttl.collect()}
    assert got_ttl == {k: (v[3], v[4]) for k, v in expect.items()}


def test_global_prefix_without_keys(spark):
    rows = [(i, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, v long")
    res = prefix(df, [], "seq", [Running("mx", "max", F.col("v"))], inclusive=False, blocks=Blocks(0, 16, 19))
    got = {r["seq"]: r["mx"] for r in res.collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)
