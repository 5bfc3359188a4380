"""Profiles, visits and exports of users."""

import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import click_users
from tessera.plans.clicks import read_raw_clicks
from tessera.sources.files import write_for_lookups
from tests.compare import assert_same

CASES = [(click_users.click_user_profiles, click_users.CLICK_USER_PROFILES_SQL), (click_users.click_sessions, click_users.CLICK_SESSIONS_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)
    assert_same(fn(spark, odd_dir), duck_odd, sql)


def test_visits_take_one_shuffle_by_user(spark, sf_dir, odd_dir):
    """After replays are removed; users with many clicks are split, with equal visits."""
    whole = click_users.click_sessions(spark, sf_dir)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    for data_dir in (sf_dir, odd_dir):
        rows = [sorted(map(str, click_users.click_sessions(spark, data_dir, rows_per_task=n).collect())) for n in (20, 10**9)]
        assert rows[0] == rows[1] != []


def test_folded_profiles_equal_a_replay(spark):
    """Made-up updates out of order, with an empty text, unset values and a user who never sets anything."""
    log = [("u", 3, "x", None), ("u", 1, "w", "1"), ("u", 2, None, ""), ("v", 1, None, None), ("u", 3, "x", None)]
    state = {}
    for user, at, a, b in sorted(log, key=lambda r: r[1]):
        state.setdefault(user, {}).update({name: (value, at) for name, value in (("a", a), ("b", b)) if value is not None})
    df = spark.createDataFrame(log, "user string, at int, a string, b string")
    got = click_users.fold_updates(df, "user", {"b": F.col("b"), "a": F.col("a")}, ["at"]).collect()
    assert {r.user: [tuple(x) for x in r.attributes] for r in got} == {
        u: [(name, *values[name]) for name in sorted(values)] for u, values in state.items()}


def test_export_holds_exactly_the_records_of_its_users(spark, sf_dir):
    users = ["U000000002", "U000000003"]
    expected = [("click_events", str(r.event_id), r.user_id, r.event_time, r.amount, r.metadata and r.metadata.campaign, r.metadata and r.metadata.ip)
                for r in read_raw_clicks(spark, sf_dir).collect() if r.user_id in users]
    text = lambda v: v if isinstance(v, str) else None
    for r in spark.read.parquet(f"{sf_dir}/click_requests.parquet").where("http_method = 'POST' and length(body) > 0").collect():
        try:
            body = json.loads(bytes(r.body).decode())
        except ValueError:
            continue
        if isinstance(body, dict) and body.get("user_id") in users:
            inner = body.get("metadata") if isinstance(body.get("metadata"), dict) else {}
            amount = body.get("amount") if type(body.get("amount")) is int else None
            expected.append(("click_requests", r.request_id, body["user_id"], text(body.get("event_time")), amount,
                             text(inner.get("campaign")), text(inner.get("ip"))))
    got = click_users.user_data_export(spark, sf_dir, users).select("source", "record_id", "user_id", "event_time", "amount", "campaign", "ip")
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in got.collect())
    assert {r[0] for r in expected} == {"click_events", "click_requests"}


def test_a_lookup_reads_few_of_the_stored_rows(spark, tmp_path):
    users = spark.range(200_000).select(F.format_string("u%07d", F.expr("id % 50000")).alias("user"), "id")
    stored = write_for_lookups(users, str(tmp_path / "by_user"), "user")
    found = stored.where("user = 'u0012345'")
    assert "PushedFilters: [IsNotNull(user), EqualTo(user,u0012345)]" in found._jdf.queryExecution().executedPlan().toString()
    files = stored.groupBy(F.col("_metadata.file_name")).agg(F.min("user").alias("low"), F.max("user").alias("high")).collect()
    assert found.count() == 4 and sum(f.low <= "u0012345" <= f.high for f in files) <= 2 < len(files)
