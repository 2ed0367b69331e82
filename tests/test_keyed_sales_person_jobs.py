"""Join, running-state and sales jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from keyedflow.plans import keyed, persons, sales
from oracle_check import assert_matches

CASES = [
    (persons.person_join_job, persons.JOINED_PAIRS_SQL),
    (persons.joined_names, persons.JOINED_NAMES_SQL),
    (persons.age_by_sex, persons.AGE_BY_SEX_SQL),
    (persons.name_window_contents, persons.NAME_WINDOW_CONTENTS_SQL),
    (keyed.totals, keyed.TOTALS_SQL),
    (keyed.prior_totals, keyed.PRIOR_TOTALS_SQL),
    (keyed.minima, keyed.MINIMA_SQL),
    (keyed.zero_seeded_minima, keyed.ZERO_SEEDED_MINIMA_SQL),
    (keyed.running_stats_job, keyed.RUNNING_STATS_SQL),
    (keyed.expiring_totals, keyed.EXPIRING_TOTALS_SQL),
    (keyed.expiring_prior_totals, keyed.EXPIRING_PRIOR_TOTALS_SQL),
    (keyed.watermarked_values, keyed.WATERMARKED_VALUES_SQL),
    (keyed.reduced_windows, keyed.REDUCED_WINDOWS_SQL),
    (keyed.mean_windows, keyed.MEAN_WINDOWS_SQL),
    (sales.three_field_records, sales.THREE_FIELD_RECORDS_SQL),
    (sales.accepted_sales, sales.ACCEPTED_SALES_SQL),
    (sales.sales_rejects, sales.SALES_REJECTS_SQL),
    (sales.sales_reject_counts, sales.SALES_REJECT_COUNTS_SQL),
    (sales.sales_windows, sales.SALES_WINDOWS_SQL),
    (sales.prior_sale_totals, sales.PRIOR_SALE_TOTALS_SQL),
    (sales.sale_running_totals, sales.SALE_RUNNING_TOTALS_SQL),
    (sales.raw_release_groups, sales.RAW_RELEASE_GROUPS_SQL),
    (sales.sales_release_groups, sales.SALES_RELEASE_GROUPS_SQL),
    (sales.record_ids, sales.RECORD_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_statement(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_matches(job(spark, data_dir), sql, data_dir)
