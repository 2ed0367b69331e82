"""Price patterns and feed watchers on small made-up messages, checked by plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keyedflow.plans import trades
from keyedflow.streaming.feed import ResentFilter, SilenceAlarms
from oracle_check import assert_matches

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "msg_no long, received_at timestamp, trade_id long, version int, code string, event_ms long, price long, quantity long"


def _messages(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/trades.parquet")
    return str(folder)


def _trades(prices, code="a", first=0, every_ms=1000):
    return [(first + i, START, first + i, 1, code, i * every_ms, p, 1) for i, p in enumerate(prices)]


def test_a_repeated_price_parts_a_fall_from_the_rise_after_it(spark, tmp_path):
    found = trades.price_recoveries(spark, _messages(spark, tmp_path, _trades([5, 3, 4, 6, 2, 2, 7]))).collect()
    assert [(r.start_price, r.low_price, r.end_price) for r in found] == [(5, 3, 6)]


@pytest.mark.parametrize("seed,prices", [(1, 3), (2, 6), (3, 1000)])
def test_recoveries_across_blocks(spark, tmp_path, seed, prices):
    # One code has long runs over many blocks, the others are noise; some trades share a time.
    rng = random.Random(seed)
    rows = _trades([abs(i % 80 - 40) for i in range(400)], "runs")
    for n, code in enumerate("bcd", 1):
        rows += _trades([rng.randrange(prices) for _ in range(300)], code, 1000 * n, rng.choice([0, 700, 5000]))
    data_dir = _messages(spark, tmp_path, rows)
    assert_matches(trades.price_recoveries(spark, data_dir), trades.PRICE_RECOVERIES_SQL, data_dir)


def _batches(spark, watch, rows, cuts):
    """Hand ``rows`` to a watcher in micro-batches, each of them twice, as after a failure."""
    schema = "n long, at timestamp, key string"
    for batch_id, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        for _ in range(2):
            watch(spark.createDataFrame(rows[low:high], schema), batch_id)


def _at(hours):
    return START + dt.timedelta(hours=hours)


@pytest.mark.parametrize("cuts", [[], [1, 2, 3], [2]])
def test_copies_pass_again_after_a_day(spark, tmp_path, cuts):
    rows = [(i, _at(h), "k") for i, h in enumerate([0, 23, 25, 48])]
    watch = ResentFilter(str(tmp_path), ["key"], "n", "at", 24)
    _batches(spark, watch, rows, cuts)
    assert sorted(r.n for r in watch.passed(spark).collect()) == [0, 2]


@pytest.mark.parametrize("cuts", [[], [1, 2, 3, 4], [3]])
def test_alarms_are_raised_in_silence_and_completed_once(spark, tmp_path, cuts):
    # "b" is silent for exactly 72 hours, then for good; "a" keeps the clock going.
    rows = [(i, _at(h), key) for i, (h, key) in enumerate([(0, "b"), (40, "a"), (72, "b"), (100, "a"), (144, "a")])]
    watch = SilenceAlarms(str(tmp_path), "key", "n", "at", 72)
    _batches(spark, watch, rows, cuts)
    got = {(r.key, r.last_seen, r.resumed_at) for r in watch.alarms(spark).collect()}
    utc = lambda hours: _at(hours).replace(tzinfo=None)
    assert got == {("b", utc(0), utc(72)), ("b", utc(72), None)}
