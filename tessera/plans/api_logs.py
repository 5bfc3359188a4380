"""Application performance reports over ``api_logs`` documents.

Latency is ``elapsed_time`` in seconds.  Documents can be shipped twice
(identical rows sharing a log_id); most reports count them as stored, as the
search-engine aggregations they replace do.  One application may hold a large
share of all documents, so distributions and ranks use the range-partitioned
numbering of ``tessera.operators.aggregates`` instead of per-group windows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.timeparse import utc_midnight
from tessera.operators.aggregates import exact_percentiles, range_bucket, rank_and_cume
from tessera.operators.joins import join_time_range
from tessera.operators.vectors import distance_to_centroid
from tessera.operators.windows import interpolate_linear, latest_per_key
from tessera.plans.clicks import PARSED_CLICKS_CTE, read_raw_clicks, with_event_time
from tessera.session import output_path
from tessera.sources.tables import read_table

# Applications watched by the silence alert and the hourly reports.
WATCHED_APPS = ["MOBILE_SG", "MOBILE_IN", "WEB_SG", "WEB_IN", "PARTNER_API", "BACKOFFICE"]
# Monthly request quotas per application.
DEFAULT_QUOTAS = [("MOBILE_SG", 50000), ("MOBILE_IN", 150000), ("WEB_SG", 100000), ("WEB_IN", 100000),
                  ("PARTNER_API", 50000), ("BACKOFFICE", 20000)]
# Elapsed-time ranges in seconds, half-open [from, to); the last is open-ended.
LATENCY_EDGES = [0.0, 0.1, 0.5, 1.0, 3.0]
LATENCY_LABELS = ["0-0.1", "0.1-0.5", "0.5-1", "1-3", "3-"]
# Consecutive silent hours from which an alert is critical.
CRITICAL_SILENT_HOURS = 3


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_logs")


def api_latency_summary(spark: SparkSession, data_dir: str, app: str = "MOBILE_SG",
                        report: str | None = None, run_id: str | None = None) -> DataFrame:
    """Per event type of one app: min, max and mean latency (2 decimals, half up) and document count.

    Busiest type first.  The rows are appended to a report table under a run
    id, one set per run, and the run's rows are returned.
    """
    logs = read_logs(spark, data_dir).where((F.col("app_id") == app) & F.col("event_type").isNotNull())
    summary = (logs.groupBy("event_type")
               .agg(F.round(F.min("elapsed_time"), 2).alias("min_elapsed"),
                    F.round(F.max("elapsed_time"), 2).alias("max_elapsed"),
                    F.round(F.avg("elapsed_time"), 2).alias("mean_elapsed"),
                    F.count(F.lit(1)).alias("total_count")))
    report = report or output_path(spark, "api_latency_report")
    run_id = run_id or uuid.uuid4().hex
    summary.withColumn("app_id", F.lit(app)).withColumn("run_id", F.lit(run_id)) \
        .write.mode("append").parquet(report)
    stored = spark.read.parquet(report).where(F.col("run_id") == run_id)
    return (stored.select("event_type", "min_elapsed", "max_elapsed", "mean_elapsed", "total_count")
            .orderBy(F.desc("total_count"), F.asc("event_type")))


API_LATENCY_SUMMARY_SQL = """
SELECT event_type, round(min(elapsed_time), 2) AS min_elapsed, round(max(elapsed_time), 2) AS max_elapsed,
       round(avg(elapsed_time), 2) AS mean_elapsed, COUNT(*)::BIGINT AS total_count
FROM api_logs WHERE app_id = 'MOBILE_SG' AND event_type IS NOT NULL
GROUP BY 1 ORDER BY total_count DESC, event_type
"""


def slowest_requests(spark: SparkSession, data_dir: str, min_seconds: float = 3.0, k: int = 10) -> DataFrame:
    """The k slowest distinct requests whose latency rounds (2 decimals) to at least ``min_seconds``."""
    logs = read_logs(spark, data_dir).select("log_id", "logged_at", "app_id", "event_type", "elapsed_time")
    slow = (logs.where(F.round("elapsed_time", 2) >= min_seconds)
            .dropDuplicates(["log_id"])
            .orderBy(F.desc("elapsed_time"), F.asc("log_id")).limit(k))
    w = Window.orderBy(F.desc("elapsed_time"), F.asc("log_id"))
    return slow.select(F.row_number().over(w).cast("int").alias("rank"), "log_id", "logged_at", "app_id",
                       "event_type", F.round("elapsed_time", 2).alias("elapsed_s"))


SLOWEST_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT log_id, logged_at, app_id, event_type, elapsed_time FROM api_logs
           WHERE round(elapsed_time, 2) >= 3)
SELECT CAST(row_number() OVER (ORDER BY elapsed_time DESC, log_id) AS INTEGER) AS rank, log_id, logged_at, app_id,
       event_type, round(elapsed_time, 2) AS elapsed_s
FROM d ORDER BY elapsed_time DESC, log_id LIMIT 10
"""


def hour_spine(logs: DataFrame, apps: list[str]) -> DataFrame:
    """Every (app_id, hour_start) from the hour of the earliest to the hour of the latest document.

    The bounds are scalar subqueries; each app row is exploded to the hour
    sequence, so the spine grows with the time span, not with the data.
    """
    lo = logs.agg(F.min(F.date_trunc("hour", "logged_at"))).scalar()
    hi = logs.agg(F.max(F.date_trunc("hour", "logged_at"))).scalar()
    spark = logs.sparkSession
    apps_df = spark.createDataFrame([(a,) for a in apps], "app_id string")
    return apps_df.select("app_id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))


def api_latency_histogram(spark: SparkSession, data_dir: str, apps: list[str] | None = None) -> DataFrame:
    """Hourly documents and mean latency per watched app, empty hours included (date histogram)."""
    apps = apps or WATCHED_APPS
    logs = read_logs(spark, data_dir)
    per_hour = (logs.where(F.col("app_id").isin(*apps))
                .groupBy("app_id", F.date_trunc("hour", "logged_at").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("docs"), F.avg("elapsed_time").alias("mean_elapsed")))
    return (hour_spine(logs, apps).join(per_hour, ["app_id", "hour_start"], "left")
            .select("app_id", "hour_start", F.coalesce("docs", F.lit(0)).alias("docs"), "mean_elapsed"))


HOUR_SPINE_CTE = """
b AS (SELECT min(date_trunc('hour', logged_at)) AS lo, max(date_trunc('hour', logged_at)) AS hi FROM api_logs),
apps AS (SELECT unnest(['MOBILE_SG', 'MOBILE_IN', 'WEB_SG', 'WEB_IN', 'PARTNER_API', 'BACKOFFICE']) AS app_id),
spine AS (SELECT app_id, h AS hour_start FROM apps, b, generate_series(b.lo, b.hi, INTERVAL 1 HOUR) t(h)),
hist AS (SELECT s.app_id, s.hour_start, COUNT(l.log_id)::BIGINT AS docs, avg(l.elapsed_time) AS mean_elapsed
         FROM spine s LEFT JOIN api_logs l ON l.app_id = s.app_id AND date_trunc('hour', l.logged_at) = s.hour_start
         GROUP BY 1, 2)
"""

API_LATENCY_HISTOGRAM_SQL = "WITH " + HOUR_SPINE_CTE + "SELECT * FROM hist"


def silent_hours(spark: SparkSession, data_dir: str, apps: list[str]) -> DataFrame:
    """Hours in which a watched app logged nothing; ``run`` is equal for consecutive ones."""
    hist = api_latency_histogram(spark, data_dir, apps)
    silent = hist.where(F.col("docs") == 0).select("app_id", "hour_start")
    idx = F.unix_seconds("hour_start") / 3600 - F.row_number().over(Window.partitionBy("app_id").orderBy("hour_start"))
    return silent.withColumn("run", idx)


def api_silence_alerts(spark: SparkSession, data_dir: str, apps: list[str] | None = None) -> DataFrame:
    """Hours in which a watched app logged nothing, with the length of the silent run and a severity."""
    run_len = F.count(F.lit(1)).over(Window.partitionBy("app_id", "run"))
    return (silent_hours(spark, data_dir, apps or WATCHED_APPS).withColumn("run_hours", run_len.cast("int"))
            .select("app_id", "hour_start", "run_hours",
                    F.when(F.col("run_hours") >= CRITICAL_SILENT_HOURS, "critical").otherwise("warning")
                    .alias("severity")))


API_SILENCE_ALERTS_SQL = "WITH " + HOUR_SPINE_CTE + """,
s AS (SELECT app_id, hour_start, epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY app_id ORDER BY hour_start)
             AS isl FROM hist WHERE docs = 0)
SELECT app_id, hour_start, CAST(COUNT(*) OVER (PARTITION BY app_id, isl) AS INTEGER) AS run_hours,
       CASE WHEN COUNT(*) OVER (PARTITION BY app_id, isl) >= 3 THEN 'critical' ELSE 'warning' END AS severity
FROM s
"""


def api_latency_range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and mean latency per app and elapsed-time range (range aggregation)."""
    logs = read_logs(spark, data_dir).where(F.col("elapsed_time") >= 0)
    return (logs.groupBy("app_id", range_bucket(F.col("elapsed_time"), LATENCY_EDGES, LATENCY_LABELS).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("requests"), F.avg("elapsed_time").alias("mean_elapsed")))


API_LATENCY_RANGE_BUCKETS_SQL = """
SELECT app_id, CASE WHEN elapsed_time < 0.1 THEN '0-0.1' WHEN elapsed_time < 0.5 THEN '0.1-0.5'
                    WHEN elapsed_time < 1 THEN '0.5-1' WHEN elapsed_time < 3 THEN '1-3' ELSE '3-' END AS bucket,
       COUNT(*)::BIGINT AS requests, avg(elapsed_time) AS mean_elapsed
FROM api_logs WHERE elapsed_time >= 0 GROUP BY 1, 2
"""


def api_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, median, p95 and p99 of latency per app and event type.

    The mean comes from the same per-partition table as the positions, so the
    logs are scanned and shuffled once.
    """
    logs = read_logs(spark, data_dir).where(F.col("elapsed_time").isNotNull())
    pct = exact_percentiles(logs, ["app_id", "event_type"], "elapsed_time",
                            {"median": 0.5, "p95": 0.95, "p99": 0.99}, with_mean=True)
    return pct.select("app_id", "event_type", "n", "mean", "median", "p95", "p99")


API_LATENCY_PERCENTILES_SQL = """
SELECT app_id, event_type, COUNT(*)::BIGINT AS n, avg(elapsed_time) AS mean,
       quantile_cont(elapsed_time, 0.5) AS median, quantile_cont(elapsed_time, 0.95) AS p95,
       quantile_cont(elapsed_time, 0.99) AS p99
FROM api_logs WHERE elapsed_time IS NOT NULL GROUP BY 1, 2
"""


def api_latency_approx_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 per app (Greenwald-Khanna sketch, rank error about n / accuracy)."""
    logs = read_logs(spark, data_dir).where(F.col("elapsed_time").isNotNull())
    q = F.percentile_approx("elapsed_time", [0.5, 0.95, 0.99], accuracy)
    return (logs.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("app_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def api_nested_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (app, event type): documents and mean latency beside the app's total and the type's share."""
    per = (read_logs(spark, data_dir).groupBy("app_id", "event_type")
           .agg(F.count(F.lit(1)).alias("docs"), F.avg("elapsed_time").alias("mean_elapsed")))
    app_docs = F.sum("docs").over(Window.partitionBy("app_id"))
    return (per.withColumn("app_docs", app_docs.cast("bigint"))
            .withColumn("share", (F.col("docs") / F.col("app_docs")).cast("double")))


API_NESTED_BUCKETS_SQL = """
WITH p AS (SELECT app_id, event_type, COUNT(*) AS docs, avg(elapsed_time) AS mean_elapsed FROM api_logs GROUP BY 1, 2)
SELECT app_id, event_type, docs::BIGINT AS docs, mean_elapsed,
       (SUM(docs) OVER (PARTITION BY app_id))::BIGINT AS app_docs, docs / SUM(docs) OVER (PARTITION BY app_id) AS share
FROM p
"""


def api_latency_moving_average(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Hourly mean latency per watched app and its ``hours``-bucket moving average (each hour weighs the same)."""
    hist = api_latency_histogram(spark, data_dir)
    w = Window.partitionBy("app_id").orderBy("hour_start").rowsBetween(-(hours - 1), 0)
    return hist.select("app_id", "hour_start", "mean_elapsed", F.avg("mean_elapsed").over(w).alias("moving_avg"))


API_LATENCY_MOVING_AVERAGE_SQL = "WITH " + HOUR_SPINE_CTE + """
SELECT app_id, hour_start, mean_elapsed,
       avg(mean_elapsed) OVER (PARTITION BY app_id ORDER BY hour_start ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
         AS moving_avg
FROM hist
"""


def api_latency_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean latency per watched app with silent hours filled by linear interpolation."""
    hist = api_latency_histogram(spark, data_dir).withColumn("_pos", F.unix_seconds("hour_start") / 3600)
    return (interpolate_linear(hist, "app_id", "_pos", "mean_elapsed", "filled")
            .select("app_id", "hour_start", "mean_elapsed", "filled"))


API_LATENCY_INTERPOLATED_SQL = "WITH " + HOUR_SPINE_CTE + """,
k AS (SELECT *, epoch(hour_start) / 3600 AS pos, CASE WHEN mean_elapsed IS NOT NULL THEN epoch(hour_start) / 3600 END AS kp
      FROM hist),
n AS (SELECT *, last_value(mean_elapsed IGNORE NULLS) OVER (PARTITION BY app_id ORDER BY hour_start
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
              last_value(kp IGNORE NULLS) OVER (PARTITION BY app_id ORDER BY hour_start
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
              first_value(mean_elapsed IGNORE NULLS) OVER (PARTITION BY app_id ORDER BY hour_start
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
              first_value(kp IGNORE NULLS) OVER (PARTITION BY app_id ORDER BY hour_start
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
       FROM k)
SELECT app_id, hour_start, mean_elapsed,
       CASE WHEN mean_elapsed IS NOT NULL THEN mean_elapsed WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
            ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS filled
FROM n
"""


def api_usage_vs_quota(spark: SparkSession, data_dir: str, as_of: str = "2026-02-20",
                       quotas: list | None = None) -> DataFrame:
    """Month-to-date documents per app against its quota, flagged at 50, 90 and 100 percent."""
    d = _dt.date.fromisoformat(as_of)
    start, end = utc_midnight(d.replace(day=1)), utc_midnight(d, 1)
    quota = spark.createDataFrame(quotas or DEFAULT_QUOTAS, "app_id string, quota bigint")
    logs = read_logs(spark, data_dir).where((F.col("logged_at") >= start) & (F.col("logged_at") < end))
    usage = logs.groupBy("app_id").agg(F.count(F.lit(1)).alias("usage"))
    pct = F.col("usage") * 100.0 / F.col("quota")
    level = (F.when(pct >= 100, "over").when(pct >= 90, "critical").when(pct >= 50, "warning").otherwise("ok"))
    return (quota.join(usage, "app_id", "left")
            .select("app_id", "quota", F.coalesce("usage", F.lit(0)).cast("bigint").alias("usage"))
            .select("app_id", "quota", "usage", pct.cast("double").alias("pct"), level.alias("level")))


API_USAGE_VS_QUOTA_SQL = """
WITH q AS (SELECT * FROM (VALUES ('MOBILE_SG', 50000), ('MOBILE_IN', 150000), ('WEB_SG', 100000),
             ('WEB_IN', 100000), ('PARTNER_API', 50000), ('BACKOFFICE', 20000)) t(app_id, quota)),
u AS (SELECT app_id, COUNT(*) AS usage FROM api_logs
      WHERE logged_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND logged_at < TIMESTAMPTZ '2026-02-21 00:00:00+00'
      GROUP BY 1)
SELECT q.app_id, q.quota::BIGINT AS quota, COALESCE(u.usage, 0)::BIGINT AS usage,
       COALESCE(u.usage, 0) * 100.0 / q.quota AS pct,
       CASE WHEN COALESCE(u.usage, 0) * 100.0 / q.quota >= 100 THEN 'over'
            WHEN COALESCE(u.usage, 0) * 100.0 / q.quota >= 90 THEN 'critical'
            WHEN COALESCE(u.usage, 0) * 100.0 / q.quota >= 50 THEN 'warning' ELSE 'ok' END AS level
FROM q LEFT JOIN u ON q.app_id = u.app_id
"""


def api_latency_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """percent_rank and cume_dist of each request's latency within its app and event type."""
    logs = (read_logs(spark, data_dir).where(F.col("elapsed_time").isNotNull())
            .select("log_id", "app_id", "event_type", "elapsed_time"))
    return (rank_and_cume(logs, ["app_id", "event_type"], "elapsed_time")
            .select("log_id", "app_id", "event_type", "elapsed_time", "pct_rank", "cume"))


API_LATENCY_PERCENT_RANK_SQL = """
SELECT log_id, app_id, event_type, elapsed_time,
       percent_rank() OVER (PARTITION BY app_id, event_type ORDER BY elapsed_time) AS pct_rank,
       cume_dist() OVER (PARTITION BY app_id, event_type ORDER BY elapsed_time) AS cume
FROM api_logs WHERE elapsed_time IS NOT NULL
"""


def outage_click_impact(spark: SparkSession, data_dir: str, apps: list[str] | None = None) -> DataFrame:
    """Clicks, users and purchase amount that fell into each outage (a run of silent hours of one app).

    Of replayed clicks the first delivery counts.  Clicks meet outages by the
    hour, so the join is an equality on hours and never pairs all clicks with
    all outages.
    """
    outages = (silent_hours(spark, data_dir, apps or WATCHED_APPS).groupBy("app_id", "run")
               .agg(F.min("hour_start").alias("outage_start"),
                    (F.max("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("outage_end")).drop("run"))
    first = latest_per_key(read_raw_clicks(spark, data_dir), ["event_id"], ["received_at"],
                           ["event_time", "user_id", "action", "amount"], newest=False)
    hit = join_time_range(with_event_time(first), outages, "event_ts", "outage_start", "outage_end", bucket="hour")
    impact = hit.groupBy("app_id", "outage_start").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"),
        F.sum(F.when(F.col("action") == "purchase", F.col("amount"))).alias("purchase_amount"))
    return (outages.join(impact, ["app_id", "outage_start"], "left")
            .select("app_id", "outage_start", "outage_end",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["clicks", "users", "purchase_amount"]]))


OUTAGE_CLICK_IMPACT_SQL = "WITH " + HOUR_SPINE_CTE + "," + PARSED_CLICKS_CTE + """,
s AS (SELECT app_id, hour_start, epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY app_id ORDER BY hour_start)
             AS isl FROM hist WHERE docs = 0),
o AS (SELECT app_id, min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end
      FROM s GROUP BY app_id, isl),
d AS (SELECT event_id, min(received_at) AS received_at FROM click_events GROUP BY 1),
c AS (SELECT DISTINCT p.event_id, timezone('UTC', p.ts) AS at, p.user_id, p.action, p.amount
      FROM parsed p JOIN d ON p.event_id = d.event_id AND p.received_at = d.received_at)
SELECT app_id, outage_start, outage_end, COUNT(c.event_id)::BIGINT AS clicks, COUNT(DISTINCT c.user_id)::BIGINT AS users,
       COALESCE(SUM(c.amount) FILTER (WHERE c.action = 'purchase'), 0)::BIGINT AS purchase_amount
FROM o LEFT JOIN c ON c.at >= o.outage_start AND c.at < o.outage_end
GROUP BY 1, 2, 3
"""


def api_unusual_days(spark: SparkSession, data_dir: str, apps: list[str] | None = None) -> DataFrame:
    """How far each day's requests per hour depart from the application's usual day, for every app and day.

    Documents that were shipped twice count once.
    """
    logs = read_logs(spark, data_dir)
    app = F.explode(F.array(*[F.lit(a) for a in apps or WATCHED_APPS]))
    days = logs.agg(F.to_date(F.min("logged_at")).alias("first"), F.to_date(F.max("logged_at")).alias("last")).where("first is not null")
    every = days.select(F.explode(F.sequence("first", "last")).alias("dt")).select(app.alias("app_id"), "dt")
    hourly = (logs.where(F.col("app_id").isin(*apps or WATCHED_APPS)).select("log_id", "app_id", "logged_at").dropDuplicates(["log_id"])
              .groupBy("app_id", F.to_date("logged_at").alias("dt"), F.hour("logged_at").alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    # A day has at most 24 hours with requests.
    counted = hourly.groupBy("app_id", "dt").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("hours"))
    profile = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.try_element_at("hours", h), F.lit(0)).cast("double"))
    profiles = every.join(counted, ["app_id", "dt"], "left").withColumn("profile", profile)
    return (distance_to_centroid(profiles, "app_id", "profile", 24)
            .select("app_id", "dt", F.aggregate("profile", F.lit(0.0), lambda total, n: total + n).cast("bigint").alias("requests"), "distance"))


API_UNUSUAL_DAYS_SQL = f"""
WITH l AS (SELECT DISTINCT log_id, app_id, timezone('UTC', logged_at) AS t FROM api_logs),
s AS (SELECT app_id, CAST(d AS DATE) AS dt, h FROM (SELECT unnest({WATCHED_APPS}) AS app_id),
      (SELECT unnest(generate_series(date_trunc('day', min(t)), date_trunc('day', max(t)), INTERVAL 1 DAY)) AS d FROM l),
      (SELECT unnest(range(24)) AS h)),
n AS (SELECT app_id, CAST(t AS DATE) AS dt, hour(t) AS h, COUNT(*) AS n FROM l GROUP BY ALL),
p AS (SELECT s.*, COALESCE(n, 0) AS n, AVG(COALESCE(n, 0)) OVER (PARTITION BY s.app_id, s.h) AS usual
      FROM s LEFT JOIN n USING (app_id, dt, h))
SELECT app_id, dt, SUM(n)::BIGINT AS requests, sqrt(SUM((n - usual) * (n - usual))) AS distance FROM p GROUP BY 1, 2
"""
