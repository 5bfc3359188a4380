"""Latency reports compared with DuckDB SQL; the approximate one against an error bound."""

import math

import pytest

from tessera.plans import api_logs
from tests.compare import assert_same

CASES = [
    (api_logs.api_latency_summary, api_logs.API_LATENCY_SUMMARY_SQL, True),
    (api_logs.slowest_requests, api_logs.SLOWEST_REQUESTS_SQL, True),
    (api_logs.api_latency_histogram, api_logs.API_LATENCY_HISTOGRAM_SQL, False),
    (api_logs.api_silence_alerts, api_logs.API_SILENCE_ALERTS_SQL, False),
    (api_logs.api_latency_range_buckets, api_logs.API_LATENCY_RANGE_BUCKETS_SQL, False),
    (api_logs.api_latency_percentiles, api_logs.API_LATENCY_PERCENTILES_SQL, False),
    (api_logs.api_nested_buckets, api_logs.API_NESTED_BUCKETS_SQL, False),
    (api_logs.api_latency_moving_average, api_logs.API_LATENCY_MOVING_AVERAGE_SQL, False),
    (api_logs.api_latency_interpolated, api_logs.API_LATENCY_INTERPOLATED_SQL, False),
    (api_logs.api_usage_vs_quota, api_logs.API_USAGE_VS_QUOTA_SQL, False),
    (api_logs.api_latency_percent_rank, api_logs.API_LATENCY_PERCENT_RANK_SQL, False),
    (api_logs.api_unusual_days, api_logs.API_UNUSUAL_DAYS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql, ordered):
    assert_same(fn(spark, sf_dir), duck, sql, ordered=ordered)


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, fn, sql, ordered):
    assert_same(fn(spark, odd_dir), duck_odd, sql, ordered=ordered)


def test_approx_percentiles_rank_error(spark, sf_dir, duck):
    got = api_logs.api_latency_approx_percentiles(spark, sf_dir).collect()
    for r in got:
        cond = "app_id IS NULL" if r["app_id"] is None else f"app_id = '{r['app_id']}'"
        vals = [v[0] for v in duck.execute(
            f"SELECT elapsed_time FROM api_logs WHERE elapsed_time IS NOT NULL AND {cond} ORDER BY 1").fetchall()]
        n = len(vals)
        assert r["n"] == n
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            exact = math.ceil(p * n)
            lo, hi = vals.index(r[name]) + 1, n - vals[::-1].index(r[name])
            assert min(abs(lo - exact), abs(hi - exact)) <= 0.01 * n or lo <= exact <= hi
