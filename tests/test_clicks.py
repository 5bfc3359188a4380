"""Click jobs compared with DuckDB SQL, plus checks of the written layouts."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import clicks
from tests.compare import assert_same

CASES = [
    (clicks.click_daily_active_users, clicks.CLICK_DAILY_ACTIVE_USERS_SQL, False),
    (clicks.click_cohort_activity, clicks.CLICK_COHORT_ACTIVITY_SQL, False),
    (clicks.click_conversion_rate, clicks.CLICK_CONVERSION_RATE_SQL, False),
    (clicks.click_campaign_revenue_pivot, clicks.CLICK_CAMPAIGN_REVENUE_PIVOT_SQL, False),
    (clicks.click_top_users, clicks.CLICK_TOP_USERS_SQL, True),
    (clicks.click_latest_per_user, clicks.CLICK_LATEST_PER_USER_SQL, False),
    (clicks.click_time_since_previous, clicks.CLICK_TIME_SINCE_PREVIOUS_SQL, False),
    (clicks.click_user_day_facts, clicks.CLICK_USER_DAY_FACTS_SQL, False),
    (clicks.click_date_dimension, clicks.CLICK_DATE_DIMENSION_SQL, False),
    (clicks.click_revenue_by_device_rollup, clicks.CLICK_REVENUE_BY_DEVICE_ROLLUP_SQL, False),
    (clicks.click_purchase_amount_stats, clicks.CLICK_PURCHASE_AMOUNT_STATS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql, ordered):
    assert_same(fn(spark, sf_dir), duck, sql, ordered=ordered)


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, fn, sql, ordered):
    assert_same(fn(spark, odd_dir), duck_odd, sql, ordered=ordered)


def test_time_since_previous_takes_one_shuffle_by_user(spark, sf_dir, odd_dir):
    """After replays are removed; users with many clicks are split, with equal rows."""
    whole = clicks.click_time_since_previous(spark, sf_dir)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    for data_dir in (sf_dir, odd_dir):
        rows = [sorted(map(str, clicks.click_time_since_previous(spark, data_dir, rows_per_task=n).collect())) for n in (20, 10**9)]
        assert rows[0] == rows[1] != []


CURATED_SQL = "WITH " + clicks.PARSED_CLICKS_CTE + """
SELECT event_id, ts, dt, user_id, action, amount, country, device, metadata.campaign, metadata.ip, received_at
FROM parsed"""


def test_curate_rerun_is_stable(spark, sf_dir, duck, tmp_path):
    target = str(tmp_path / "curated")
    first = clicks.curate_click_events(spark, sf_dir, target=target)
    assert_same(first, duck, CURATED_SQL)
    again = clicks.curate_click_events(spark, sf_dir, target=target)
    assert_same(again, duck, CURATED_SQL)


def test_curate_without_shuffle_keeps_rows(spark, sf_dir, duck, tmp_path):
    out = clicks.curate_click_events(spark, sf_dir, target=str(tmp_path / "c"), spread=False)
    assert_same(out, duck, CURATED_SQL)


def test_reprocess_replaces_only_range(spark, sf_dir, duck, tmp_path):
    target = str(tmp_path / "curated")
    clicks.curate_click_events(spark, sf_dir, target=target)
    out = clicks.reprocess_click_days(spark, sf_dir, target=target)
    assert_same(out, duck, CURATED_SQL + " WHERE dt BETWEEN DATE '2026-02-07' AND DATE '2026-02-12'")
    assert_same(clicks.read_curated(spark, target), duck, CURATED_SQL)


def test_compaction_and_clustering_keep_rows(spark, sf_dir, duck):
    assert_same(clicks.compact_curated_clicks(spark, sf_dir), duck, CURATED_SQL)
    clustered = clicks.cluster_clicks_by_user(spark, sf_dir)
    assert_same(clustered, duck, CURATED_SQL)
    one = clustered.where(F.col("user_id") == "U000000001")
    want = duck.execute("WITH " + clicks.PARSED_CLICKS_CTE +
                        " SELECT COUNT(*) FROM parsed WHERE user_id = 'U000000001'").fetchone()[0]
    assert one.count() == want
    report = clicks.click_file_layout_report(spark, sf_dir)
    assert report.agg(F.sum("rows")).first()[0] == clustered.count()


def test_load_new_files_once(spark, sf_dir, duck, tmp_path):
    target = str(tmp_path / "raw")
    everything = spark.read.parquet(f"{sf_dir}/click_events.parquet")
    old = everything.where("source_file < 'ingest/clicks/2026-02-15'")
    got = clicks.load_new_click_files(spark, sf_dir, loaded=old, target=target)
    assert_same(got, duck, "SELECT * FROM click_events WHERE source_file >= 'ingest/clicks/2026-02-15'")
    files = [r[0] for r in got.select("source_file").distinct().collect()]
    again = clicks.load_new_click_files(spark, sf_dir, loaded=files, target=str(tmp_path / "raw2"))
    assert again.count() == everything.count() - got.count()
    rerun = clicks.load_new_click_files(spark, sf_dir, loaded=old, target=target)
    assert rerun.count() == 0
    assert spark.read.parquet(f"{target}/rows").count() == got.count()
    rest = clicks.load_new_click_files(spark, sf_dir, target=target)
    assert rest.count() == old.count()
    assert clicks.load_new_click_files(spark, sf_dir, target=target).count() == 0
    forced = clicks.load_new_click_files(spark, sf_dir, force=True, target=str(tmp_path / "raw3"))
    assert forced.count() == spark.read.parquet(f"{sf_dir}/click_events.parquet").count()


def test_approx_users_within_error(spark, sf_dir, duck):
    got = {r["dt"]: (r["approx_users"], r["rows"]) for r in clicks.click_approx_daily_users(spark, sf_dir).collect()}
    want = duck.execute("WITH " + clicks.PARSED_CLICKS_CTE +
                        " SELECT dt, COUNT(DISTINCT user_id), COUNT(*) FROM parsed GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for dt, users, rows in want:
        approx, n = got[dt]
        assert n == rows
        assert abs(approx - users) <= max(5 if users < 100 else 0, 0.05 * users)


def test_flag_keys_match_combinations(spark, sf_dir):
    facts = clicks.click_flag_dimension(spark, sf_dir)
    parsed = clicks.parsed_clicks(spark, sf_dir).withColumn("is_paid", F.coalesce(F.col("amount") > 0, F.lit(False)))
    combos = parsed.select("device", "country", "is_paid").distinct().count()
    assert facts.select("flag_key").distinct().count() == combos
    assert facts.count() == parsed.count()
