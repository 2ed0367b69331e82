"""Tick-line jobs against their DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import ticks
from oracle_check import assert_matches

CASES = [
    (ticks.parsed_ticks, ticks.PARSED_TICKS_SQL),
    (ticks.tick_rejects, ticks.TICK_REJECTS_SQL),
    (ticks.tick_reject_counts, ticks.TICK_REJECT_COUNTS_SQL),
    (ticks.tick_windows, ticks.TICK_WINDOWS_SQL),
    (ticks.tick_window_summary, ticks.TICK_WINDOW_SUMMARY_SQL),
    (ticks.tick_watermark_audit, ticks.TICK_WATERMARK_AUDIT_SQL),
    (ticks.ticks_on_time, ticks.TICKS_ON_TIME_SQL),
    (ticks.tick_late_counts, ticks.TICK_LATE_COUNTS_SQL),
    (ticks.event_time_summary_job, ticks.EVENT_TIME_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_tick_job_matches_statement(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_delays_are_found_for_millions_of_ticks(spark, tmp_path):
    # Made-up ticks, one a millisecond and none late; a thousand times their number is beyond 32 bits.
    times = (F.col("id") + 1_772_443_800_000).cast("string")
    ticks_in = spark.range(2_400_000).select(
        F.col("id").alias("line_no"), F.timestamp_millis("id").alias("received_at"), F.concat(F.lit("A,"), times).alias("line")
    )
    ticks_in.write.parquet(str(tmp_path / "tick_lines.parquet"))
    found = ticks.delays_needed(spark, str(tmp_path)).collect()
    assert sorted(tuple(row) for row in found) == [(share, 0, 0) for share in (900, 950, 980, 990)]
