"""Expiring totals against a plain walk over made-up rows, with blocks of every size."""

from __future__ import annotations

import random

import pytest

from keyedflow.operators.prefix import Blocks
from keyedflow.operators.running import expiring_total


def walked(rows, ttl):
    state, out = {}, {}
    for n, key, value, ms in sorted(rows):
        last, total = state.get(key, (None, 0))
        before = 0 if last is None or ms - last >= ttl else total
        state[key] = (ms, before + (value or 0))
        out[n] = (before, before + (value or 0))
    return out


@pytest.mark.parametrize("width", [1, 3, 10, 1000])
def test_totals_do_not_depend_on_blocks(spark, width):
    rng = random.Random(width)
    rows, ms = [], 0
    for n in range(400):
        ms += rng.choice([0, 1, 5, 9, 10, 11, -4, 60])
        rows.append((n, rng.choice(["hot", "hot", "a", "b"]), rng.choice([None, 1, -7, 10**15]), ms))
    df = spark.createDataFrame(rows, "n long, k string, v long, ms long")
    expected = walked(rows, 10)
    for inclusive in (False, True):
        found = expiring_total(df, "k", "n", "v", "ms", 10, inclusive=inclusive, blocks=Blocks(0, width, 400 // width + 1))
        assert {r["n"]: r["total"] for r in found.collect()} == {n: t[inclusive] for n, t in expected.items()}


def test_the_table_is_read_once(spark, sf_small):
    from keyedflow.plans import keyed

    totals = keyed.expiring_totals(spark, sf_small)
    totals.collect()
    plan = totals._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
