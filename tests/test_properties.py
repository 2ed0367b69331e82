"""Laws the jobs satisfy on the small and the odd tables, independent of any
statement of their exact output."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.running import running_total
from keyedflow.plans import keyed, sales, ticks, words
from keyedflow.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_prior_plus_value_is_running_total(spark, data_dir):
    prior = keyed.prior_totals(spark, data_dir)
    total = keyed.totals(spark, data_dir).select("seq", "total")
    bad = prior.join(total, "seq").where(F.col("prior_total") + F.coalesce("value", F.lit(0)) != F.col("total"))
    assert bad.count() == 0


def test_least_never_increases_along_a_key(spark, data_dir):
    rows = keyed.minima(spark, data_dir).toPandas().sort_values("seq")
    for _, g in rows.groupby("key_id"):
        seen = g["least"].dropna()
        assert seen.is_monotonic_decreasing


def test_running_total_ignores_partitioning(spark, data_dir):
    df = read_table(spark, data_dir, "key_values")
    a = running_total(df, "key_id", "seq", "value").select("seq", "total")
    b = running_total(df.repartition(3, "value"), "key_id", "seq", "value").select("seq", "total")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sliding_windows_count_each_score_three_times(spark, data_dir):
    scores = read_table(spark, data_dir, "word_scores").agg(F.sum("score")).first()[0]
    sliding = words.sliding_sums(spark, data_dir).agg(F.sum("total")).first()[0]
    assert sliding == 3 * scores


def test_last_early_firing_equals_window_sum(spark, data_dir):
    fired = words.early_firings(spark, data_dir).where(F.col("fire_time") == F.col("window_end"))
    sums = words.score_sums(spark, data_dir)
    a = fired.select("word", "window_start", "total")
    b = sums.select("word", "window_start", "total")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_word_counts_add_up_to_tokens(spark, data_dir):
    tokens = words.line_tokens(spark, data_dir).count()
    assert words.word_counts(spark, data_dir).agg(F.sum("n")).first()[0] == tokens
    assert words.sliding_word_counts(spark, data_dir).agg(F.sum("n")).first()[0] == 3 * tokens


def test_tokens_rebuild_the_line_without_white_space(spark, data_dir):
    lines = {r.line_no: r.text for r in read_table(spark, data_dir, "word_lines").collect()}
    rebuilt = {}
    for r in words.line_tokens(spark, data_dir).collect():
        rebuilt.setdefault(r.line_no, []).append((r.pos, r.token))
    for line_no, text in lines.items():
        joined = "".join(t for _, t in sorted(rebuilt.get(line_no, [])))
        assert joined == re.sub("[ \t\n\x0b\f\r]", "", text)


def test_released_plus_pending_is_every_record(spark, data_dir):
    groups = sales.raw_release_groups(spark, data_dir)
    assert groups.count() == read_table(spark, data_dir, "sales_log").count()
    sizes = groups.where(~F.col("pending")).groupBy("partition", "flush_id").count()
    assert sizes.where(F.col("count") != 3).count() == 0
    pending = groups.where("pending").groupBy("partition").count()
    assert pending.where(F.col("count") >= 3).count() == 0


def test_ids_are_unique_and_positive(spark, data_dir):
    ids = sales.record_ids(spark, data_dir)
    assert ids.where(F.col("id") <= 0).count() == 0
    assert ids.select("id").distinct().count() == ids.count()


def test_every_line_is_accepted_or_rejected_once(spark, data_dir):
    total = read_table(spark, data_dir, "tick_lines").count()
    assert ticks.parsed_ticks(spark, data_dir).count() + ticks.tick_rejects(spark, data_dir).count() == total
    records = read_table(spark, data_dir, "sales_log").count()
    assert sales.accepted_sales(spark, data_dir).count() + sales.sales_rejects(spark, data_dir).count() == records


def test_kept_plus_dropped_is_accepted(spark, data_dir):
    counts = ticks.tick_late_counts(spark, data_dir)
    accepted = ticks.parsed_ticks(spark, data_dir).groupBy("code").agg(F.count(F.lit(1)).alias("all"))
    bad = counts.join(accepted, "code").where(F.col("kept") + F.col("dropped") != F.col("all"))
    assert bad.count() == 0
    assert counts.count() == accepted.count()
