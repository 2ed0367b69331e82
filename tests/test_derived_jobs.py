"""Sessions, trends, nearest reports, summary corrections and user functions on streams."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyedflow.sources.tables import read_table
from keyedflow.plans import keyed, persons, sales, streams, ticks, trades, words
from oracle_check import assert_matches, rows_of

CASES = [
    (keyed.key_sessions, keyed.KEY_SESSIONS_SQL),
    (words.trending_words, words.TRENDING_WORDS_SQL),
    (persons.nearest_sexes, persons.NEAREST_SEXES_SQL),
    (ticks.delays_needed, ticks.DELAYS_NEEDED_SQL),
    (ticks.summary_corrections, ticks.SUMMARY_CORRECTIONS_SQL),
    (ticks.feed_delays, ticks.FEED_DELAYS_SQL),
    (trades.current_trades, trades.CURRENT_TRADES_SQL),
    (trades.trade_book, trades.CURRENT_TRADES_SQL),
    (trades.volume_alerts, trades.VOLUME_ALERTS_SQL),
    (trades.trade_bars, trades.TRADE_BARS_SQL),
    (trades.price_recoveries, trades.PRICE_RECOVERIES_SQL),
    (trades.silence_alarms, trades.SILENCE_ALARMS_SQL),
    (trades.messages_once, trades.MESSAGES_ONCE_SQL),
    (streams.expiring_state_size, streams.EXPIRING_STATE_SIZE_SQL),
    (streams.stream_reduced_windows, streams.STREAM_REDUCED_WINDOWS_SQL),
    (streams.stream_name_windows, streams.STREAM_NAME_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_statement(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_merged_corrections_give_the_complete_summary(spark, sf_small):
    published = ticks.event_time_summary_job(spark, sf_small)
    corrections = ticks.summary_corrections(spark, sf_small)
    once = ticks.merge_corrections(published, corrections)
    complete = rows_of(ticks.tick_window_summary(spark, sf_small).toPandas())
    assert rows_of(once.toPandas()) == complete
    assert rows_of(ticks.merge_corrections(once, corrections).toPandas()) == complete


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_refunds_are_approved_while_the_balance_covers_them(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    balances, expected = defaultdict(int), []
    accepted = sales.accepted_sales(spark, data_dir).orderBy("published_at", "partition", "offset")
    for row in accepted.collect():
        approved = balances[row["key"]] + row["amount"] >= 0
        balances[row["key"]] += row["amount"] if approved else 0
        expected.append((row["partition"], row["offset"], row["key"], row["amount"], approved, balances[row["key"]]))
    got = [tuple(row) for row in streams.approved_refunds(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_every_live_window_fires_until_it_closes(spark, sf_small):
    fired = streams.live_early_firings(spark, sf_small)
    windows = fired.groupBy("word", "window_start", "window_end").agg(
        F.collect_list("fire_time").alias("times"), F.max_by("total", "fire_time").alias("total")
    )
    rows = windows.collect()
    for row in rows:
        middle = row["window_start"] + (row["window_end"] - row["window_start"]) / 2
        assert sorted(row["times"]) in ([middle, row["window_end"]], [row["window_end"]])
    scores = read_table(spark, sf_small, "word_scores").agg(F.sum("score")).first()[0]
    assert sum(row["total"] or 0 for row in rows) == scores
