"""Stream jobs over replayed tables equal their batch forms: same rows, whatever
the micro-batch boundaries and restarts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import keyed, persons, sales, streams, ticks, words
from keyedflow.sources.tables import read_table
from oracle_check import rows_of


def _same(a, b):
    ca, cb = rows_of(a.toPandas()), rows_of(b.select(*a.columns).toPandas())
    assert ca == cb, (sum(ca.values()), sum(cb.values()), list((ca - cb).items())[:3], list((cb - ca).items())[:3])


PAIRS = [
    (streams.replayed_values, lambda s, d: read_table(s, d, "key_values")),
    (streams.stream_prior_totals, keyed.prior_totals),
    (streams.stream_minima, keyed.minima),
    (streams.resumed_totals, keyed.totals),
    (streams.stream_count_windows, words.count_window_sums),
    (streams.stream_last_products, words.last_three_products),
    (streams.stream_score_stats, words.word_aggregates_job),
    (streams.stream_word_counts, words.word_counts),
    (streams.stream_joined_pairs, persons.joined_pairs),
    (streams.restarted_release_groups, sales.sales_release_groups),
    (streams.stream_record_ids, sales.record_ids),
]


@pytest.mark.parametrize("stream_job,batch_job", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, sf_small, stream_job, batch_job):
    _same(stream_job(spark, sf_small), batch_job(spark, sf_small))


@pytest.mark.parametrize("stream_job,batch_job", PAIRS[1:4] + PAIRS[9:11], ids=[p[0].__name__ for p in PAIRS[1:4] + PAIRS[9:11]])
def test_stream_equals_batch_on_odd_rows(spark, odd_dir, stream_job, batch_job):
    _same(stream_job(spark, odd_dir), batch_job(spark, odd_dir))


def test_sales_state_totals_match_accepted_sales(spark, sf_small):
    accepted = sales.accepted_sales(spark, sf_small)
    expected = accepted.groupBy("key").agg(
        F.sum("amount").cast("long").alias("total"), F.count(F.lit(1)).alias("n")
    )
    _same(streams.stream_sales_totals(spark, sf_small), expected)
    merged = accepted.groupBy("key").agg(
        F.sum("amount").cast("long").alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.max("published_at").alias("last_published_at"),
    )
    _same(streams.merged_sales_totals(spark, sf_small), merged)


@pytest.mark.parametrize("job", [streams.stream_window_summaries, streams.restarted_window_summaries])
def test_stream_summary_within_allowed_error(spark, sf_small, job):
    """Each emitted window's count lies between the exact late-dropping summary
    and the summary that drops nothing; windows closed by the final watermark appear."""
    got = job(spark, sf_small).toPandas()
    exact = ticks.event_time_summary_job(spark, sf_small).toPandas()
    loose = ticks.tick_window_summary(spark, sf_small).toPandas()
    key = ["code", "window_start"]
    assert not got.duplicated(key).any()
    low = dict(zip(map(tuple, exact[key].values), exact["n"]))
    high = dict(zip(map(tuple, loose[key].values), loose["n"]))
    for k, n in zip(map(tuple, got[key].values), got["n"]):
        assert k in high and low.get(k, 0) <= n <= high[k]
    max_event = ticks.parsed_ticks(spark, sf_small).agg(F.max("event_ms")).first()[0]
    ends = exact["window_end"]
    must = exact[ends.map(lambda t: _ms(t)) <= max_event - 10_000]
    assert set(map(tuple, must[key].values)) <= set(map(tuple, got[key].values))


def _ms(text: str) -> int:
    import datetime as dt

    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def test_watermark_audit_follows_previous_batches(spark, sf_small):
    audit = streams.live_watermark_audit(spark, sf_small).toPandas()
    parsed = ticks.parsed_ticks(spark, sf_small).toPandas()
    assert Counter(audit["line_no"]) == Counter(parsed["line_no"])
    per_batch = audit.groupby("batch_id").agg(wm=("watermark_ms", "first"), mx=("event_ms", "max")).sort_index()
    assert len(per_batch) > 1
    # The stream's watermark starts at 0 and trails the greatest time of earlier micro-batches.
    running = 0
    for _, row in per_batch.iterrows():
        assert row["wm"] == max(0, running - 10_000)
        running = max(running, row["mx"])
    assert (audit["behind_watermark"] == (audit["event_ms"] < audit["watermark_ms"])).all()
    assert audit["behind_watermark"].any()
