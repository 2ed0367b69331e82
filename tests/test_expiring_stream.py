"""Expiring totals on a stream keep late rows, release idle keys and survive replays."""

from __future__ import annotations

import pytest

from keyedflow.plans import streams
from keyedflow.session import work_dir
from keyedflow.sources.sinks import batch_path, read_batches, read_results
from keyedflow.streaming.expiring import ExpiringTotals
from oracle_check import assert_matches

COLUMNS = "seq long, key_id long, value long, event_ms long"
# Made up for the test: key 1 is written late again and again while key 2 moves the clock on.
ROWS = [
    (0, 1, 5, 100_000),
    (1, 2, 7, 100_000),
    (2, 1, 1, 105_000),
    (3, 2, None, 124_999),
    (4, 1, 2, 106_000),
    (5, 2, 1, 1_000_000),
    (6, 1, 4, 106_500),
    (7, 1, 8, 990_000),
    (8, 1, 16, 991_000),
]
TOTALS = {0: 5, 1: 7, 2: 6, 3: 0, 4: 8, 5: 1, 6: 4, 7: 8, 8: 24}


@pytest.mark.parametrize("cuts", [[9], [3, 6, 9], list(range(1, 10))])
def test_totals_do_not_depend_on_batches(spark, cuts):
    step = ExpiringTotals(work_dir(spark, "ttl"), "key_id", "seq", "value", "event_ms", 10_000, 10_000)
    for batch_id, (low, high) in enumerate(zip([0, *cuts], cuts)):
        batch = spark.createDataFrame(ROWS[low:high], COLUMNS)
        step(batch, batch_id)
        if batch_id == 1:
            step(batch, batch_id)
    got = read_batches(spark, step.rows).collect()
    assert {row.seq: row.total for row in got} == TOTALS
    assert len(got) == len(ROWS)


def test_idle_key_is_released(spark):
    step = ExpiringTotals(work_dir(spark, "ttl"), "key_id", "seq", "value", "event_ms", 10_000, 10_000)
    step(spark.createDataFrame(ROWS[:5], COLUMNS), 0)
    assert {row.key_id for row in read_results(spark, batch_path(step.keys, 0)).collect()} == {1, 2}
    step(spark.createDataFrame(ROWS[5:6], COLUMNS), 1)
    assert {row.key_id for row in read_results(spark, batch_path(step.keys, 1)).collect()} == {2}


def test_job_matches_its_statement(spark, sf_small):
    assert_matches(streams.stream_expiring_totals(spark, sf_small), streams.STREAM_EXPIRING_TOTALS_SQL, sf_small)


def test_job_matches_its_statement_on_odd_rows(spark, odd_dir):
    assert_matches(streams.stream_expiring_totals(spark, odd_dir), streams.STREAM_EXPIRING_TOTALS_SQL, odd_dir)
