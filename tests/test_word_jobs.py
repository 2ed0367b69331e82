"""Word jobs against their DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from keyedflow.plans import words
from oracle_check import assert_matches

CASES = [
    (words.arrival_windows, words.ARRIVAL_WINDOWS_SQL),
    (words.score_sums, words.SCORE_SUMS_SQL),
    (words.write_results_job, words.SCORE_SUMS_SQL),
    (words.score_means, words.SCORE_MEANS_SQL),
    (words.score_stats, words.SCORE_STATS_SQL),
    (words.score_min_records, words.SCORE_MIN_RECORDS_SQL),
    (words.word_aggregates_job, words.WORD_AGGREGATES_SQL),
    (words.sliding_sums, words.SLIDING_SUMS_SQL),
    (words.count_window_sums, words.COUNT_WINDOW_SUMS_SQL),
    (words.early_firings, words.EARLY_FIRINGS_SQL),
    (words.last_three_products, words.LAST_THREE_PRODUCTS_SQL),
    (words.word_triggers_job, words.LAST_THREE_PRODUCTS_SQL),
    (words.line_tokens, words.LINE_TOKENS_SQL),
    (words.line_pieces, words.LINE_PIECES_SQL),
    (words.word_counts, words.WORD_COUNTS_SQL),
    (words.sliding_word_counts, words.SLIDING_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_word_job_matches_statement(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_matches(job(spark, data_dir), sql, data_dir)
