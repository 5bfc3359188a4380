"""Click reports per user: profiles folded from partial updates, visits, and the export of all records about a user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strict_json
from tessera.operators.windows import lag_lead, running_sum_bucketed, split_hot_keys
from tessera.plans.clicks import PARSED_CLICKS_CTE, USER_ROWS, first_copies, parsed_clicks, read_raw_clicks
from tessera.session import new_run_path
from tessera.sources.files import write_for_lookups
from tessera.sources.steps import write_step
from tessera.sources.tables import read_table
from tessera.streaming.clicks import parse_requests

# Minutes without a click after which the next one starts a new visit.
SESSION_GAP = 30


def fold_updates(log: DataFrame, key: str, attributes: dict[str, Column], order: Sequence[str]) -> DataFrame:
    """One row per ``key`` with the last value of every attribute, folded from rows that each set only some of them.

    ``attributes`` is an array of ``name, value, seen_at``, sorted by name;
    ``seen_at`` is the first ``order`` column of the row that set the value.  A
    NULL value sets nothing.  Each attribute is a running maximum, so a key
    with very many updates is reduced in every task before the shuffle.
    """
    last = {name: F.max(F.when(value.isNotNull(), F.struct(*order, value.alias("value")))).alias(name)
            for name, value in attributes.items()}
    entry = lambda name: F.when(F.col(name).isNotNull(), F.struct(
        F.lit(name).alias("name"), F.col(f"{name}.value").alias("value"), F.col(f"{name}.{order[0]}").alias("seen_at")))
    return log.groupBy(key).agg(*last.values()).select(
        key, F.array_compact(F.array(*[entry(name) for name in sorted(attributes)])).alias("attributes"))


def click_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last known country, device, campaign and address of every user, with the time it was seen."""
    clicks = parsed_clicks(spark, data_dir).where("user_id is not null")
    return fold_updates(clicks, "user_id", {
        "country": F.col("country"), "device": F.col("device"), "campaign": F.col("metadata.campaign"), "ip": F.col("metadata.ip"),
    }, ["event_ts", "received_at", "event_id"])


CLICK_USER_PROFILES_SQL = "WITH " + PARSED_CLICKS_CTE + """,
a AS (SELECT user_id, ts, received_at, event_id, unnest(['campaign', 'country', 'device', 'ip']) AS name,
             unnest([metadata.campaign, country, device, metadata.ip]) AS value FROM parsed WHERE user_id IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, name ORDER BY ts DESC, received_at DESC, event_id DESC,
                                                  value DESC) AS rn FROM a WHERE value IS NOT NULL) WHERE rn = 1)
SELECT u.user_id, COALESCE(list({'name': name, 'value': value, 'seen_at': timezone('UTC', ts)} ORDER BY name)
                           FILTER (WHERE name IS NOT NULL), []) AS attributes
FROM (SELECT DISTINCT user_id FROM parsed WHERE user_id IS NOT NULL) u LEFT JOIN l USING (user_id) GROUP BY 1
"""


def number_visits(clicks: DataFrame, bucket: Column | None, gap_minutes: int) -> DataFrame:
    """One row per visit of each user; with ``bucket`` a user's clicks are windowed bucket by bucket and linked."""
    order = ["event_ts", "event_id"]
    linked = lag_lead(clicks, "user_id", bucket, order, "action", "before", "after", prev_order_name="prev_ts")
    gap = F.unix_micros("event_ts") - F.unix_micros("prev_ts")
    starts = linked.withColumn("starts", F.when(gap <= gap_minutes * 60_000_000, 0).otherwise(1))
    bought = F.col("action") == "purchase"
    return (running_sum_bucketed(starts, "user_id", bucket, "event_ts", "starts", "visit", rows_order=order)
            .groupBy("user_id", "visit")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("clicks"),
                 F.count_if(bought).alias("purchases"), F.coalesce(F.sum(F.when(bought, F.col("amount"))), F.lit(0)).cast("bigint").alias("purchase_amount"))
            .drop("visit"))


def click_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP, rows_per_task: int = USER_ROWS) -> DataFrame:
    """Visits of each user: clicks that follow each other within ``gap_minutes``, with their length and purchases.

    Replays are removed first.  The visits of a user with more than
    ``rows_per_task`` clicks are numbered hour by hour and the hours linked,
    so a very active user is split over many tasks.
    """
    rows = (parsed_clicks(spark, data_dir).where("user_id is not null")
            .select("event_id", "received_at", "user_id", "event_ts", "action", "amount"))
    # Written once, as the clicks are read to count the users and again for each part.
    clicks, busy = split_hot_keys(write_step(first_copies(rows).drop("received_at"), "clicks"), "user_id", rows_per_task)
    visits = number_visits(clicks, None, gap_minutes)
    return visits if busy is None else visits.unionByName(number_visits(busy, F.date_trunc("hour", "event_ts"), gap_minutes))


CLICK_SESSIONS_SQL = "WITH " + PARSED_CLICKS_CTE + """,
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
                     FROM parsed WHERE user_id IS NOT NULL) WHERE rn = 1),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, timezone('UTC', min(ts)) AS session_start, timezone('UTC', max(ts)) AS session_end, COUNT(*) AS clicks,
       COUNT(*) FILTER (WHERE action = 'purchase') AS purchases,
       COALESCE(SUM(amount) FILTER (WHERE action = 'purchase'), 0)::BIGINT AS purchase_amount
FROM s GROUP BY user_id, visit
"""


def export_users(clicks: DataFrame, requests: DataFrame, users: Sequence[str]) -> DataFrame:
    """Every stored click and every accepted click request of ``users``, unchanged, repeated rows included."""
    named = lambda df, source, record: df.where(F.col("user_id").isin(*users)).select(
        F.lit(source).alias("source"), F.col(record).cast("string").alias("record_id"), "user_id", "received_at", "event_time",
        "action", F.col("amount").cast("bigint").alias("amount"), "country", "device", "campaign", "ip")
    stored = named(clicks.withColumn("campaign", F.col("metadata.campaign")).withColumn("ip", F.col("metadata.ip")),
                   "click_events", "event_id")
    body = strict_json(F.col("body").cast("string"))

    def text(path: str) -> Column:
        found = F.try_variant_get(body, path, "variant")
        return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(body, path, "string"))

    sent = (parse_requests(requests, keep=["body"]).where("status = 'accepted'")
            .withColumn("country", text("$.country")).withColumn("ip", text("$.metadata.ip")))
    return stored.unionByName(named(sent, "click_requests", "request_id"))


def user_data_export(spark: SparkSession, data_dir: str, users: Sequence[str] = ("U000000002", "U000000003"),
                     target: str | None = None) -> DataFrame:
    """Answer a privacy request: all records about ``users`` in the click table and among the click requests.

    The clicks are stored so that a lookup by user reads few of their stripes.
    """
    clicks = write_for_lookups(read_raw_clicks(spark, data_dir), target or new_run_path(spark, "clicks_for_lookups"), "user_id")
    return export_users(clicks, read_table(spark, data_dir, "click_requests"), users)
