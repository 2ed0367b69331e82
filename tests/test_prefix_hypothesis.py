"""Random inputs for the two-level running scan, against a row-at-a-time brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyedflow.operators.prefix import Blocks
from keyedflow.operators.running import expiring_total, running_stats

ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3]),  # key 1 is hot
        st.one_of(st.none(), st.integers(-10**12, 10**12)),
        st.integers(-20_000, 20_000),  # time step, possibly backwards
    ),
    min_size=1,
    max_size=60,
)


def _expected(rows, ttl):
    state, out = {}, {}
    for seq, key, value, ms in rows:
        total, least, last_ms, ttl_total = state.get(key, (0, None, None, 0))
        prior = total
        if value is not None:
            total += value
            least = value if least is None else min(least, value)
        ttl_prior = 0 if last_ms is None or ms - last_ms >= ttl else ttl_total
        ttl_total = ttl_prior + (value or 0)
        state[key] = (total, least, ms, ttl_total)
        out[seq] = (prior, least, ttl_total)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(1, 20), gap=st.integers(1, 5))
def test_running_scan_matches_brute_force(spark, rows, width, gap):
    data, ms = [], 0
    for i, (key, value, step) in enumerate(rows):
        ms += step
        data.append((i * gap, key, value, ms))
    df = spark.createDataFrame(data, "seq long, key long, value long, ms long")
    blocks = Blocks(0, width, len(data) * gap // width + 1)
    stats = running_stats(df, "key", "seq", "value", blocks=blocks)
    ttl = expiring_total(stats, "key", "seq", "value", "ms", 10_000)
    got = {r.seq: (r.prior_total, r.least_so_far, r.total) for r in ttl.collect()}
    assert got == _expected(data, 10_000)
