"""Physical plans of the table jobs: no Python in the built-in operators, and no
single-partition step over raw rows (only over the small per-block tables)."""

from __future__ import annotations

import contextlib
import io

import pytest

from keyedflow.plans import keyed, persons, sales, ticks, words

PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    ticks.parsed_ticks, ticks.tick_rejects, ticks.tick_windows, ticks.tick_window_summary,
    ticks.tick_watermark_audit, ticks.ticks_on_time, ticks.tick_late_counts,
    words.arrival_windows, words.score_sums, words.score_means, words.score_stats, words.score_min_records,
    words.sliding_sums, words.count_window_sums, words.early_firings, words.last_three_products,
    words.line_tokens, words.line_pieces, words.word_counts, words.sliding_word_counts,
    persons.joined_pairs, persons.age_by_sex,
    keyed.totals, keyed.prior_totals, keyed.minima, keyed.zero_seeded_minima, keyed.expiring_totals,
    keyed.expiring_prior_totals, keyed.watermarked_values, keyed.reduced_windows, keyed.mean_windows,
    sales.three_field_records, sales.accepted_sales, sales.sales_rejects, sales.sales_windows,
    sales.prior_sale_totals, sales.raw_release_groups, sales.record_ids,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_table_job_plan_stays_in_the_jvm_and_spreads_rows(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(op in plan for op in PYTHON_OPERATORS)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            # Only an aggregated table (one row per block or per shard) is gathered.
            assert "HashAggregate" in below or "Project" in below and "HashAggregate" in lines[i + 2], plan


def test_window_apply_runs_python_once_per_partition(spark, sf_small):
    plan = _plan(persons.name_window_contents(spark, sf_small))
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan
