"""Clickstream jobs: curation, daily metrics, cohorts, dimensions and layout.

Raw clicks arrive as delivered by the intake stream: event_time is text, rows
may be replays, and one automated user can hold a large share of all rows.
Every metric that groups by user relies on partial aggregation or bucketed
windows (``tessera.operators.windows``) so that user never lands in one task.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.keys import stable_key
from tessera.functions.numeric import ratio
from tessera.functions.timeparse import parse_seconds
from tessera.operators.aggregates import distribution_stats
from tessera.operators.changes import update_where
from tessera.operators.modelling import build_dim_date
from tessera.operators.windows import lag_lead, latest_per_key, split_hot_keys
from tessera.session import dataset_path, new_run_path, use_utc
from tessera.sources.steps import write_step
from tessera.sources.tables import table_path
from tessera.sources.writers import write_clustered, write_compacted, write_partitioned

# Declared schema of raw click rows (no inference pass over the files).
RAW_CLICK_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("metadata", T.StructType([T.StructField("ip", T.StringType()),
                                            T.StructField("campaign", T.StringType())])),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

CURATED_COLUMNS = ["event_id", "event_ts", "dt", "user_id", "action", "amount", "country", "device",
                   "campaign", "ip", "received_at"]

CURATED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("dt", T.DateType()),
])

# Campaigns that get their own revenue column; anything else is 'other'.
PIVOT_CAMPAIGNS = ["spring_promo", "brand", "sale", "push", "organic", "referral"]

# Clicks of one user that a single task may sort (about 10 MB); users with more are split over many tasks.
USER_ROWS = 100_000


def read_raw_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw click rows read with the declared schema."""
    use_utc(spark)
    return spark.read.schema(RAW_CLICK_SCHEMA).parquet(table_path(data_dir, "click_events"))


def with_event_time(raw: DataFrame) -> DataFrame:
    """Rows whose event_time parses, with ``event_ts`` and its UTC date ``dt``."""
    return (raw.withColumn("event_ts", parse_seconds("event_time"))
            .where(F.col("event_ts").isNotNull())
            .withColumn("dt", F.to_date("event_ts")))


def curate(raw: DataFrame) -> DataFrame:
    """Typed curated rows: parsed time, its day and the campaign and ip lifted out of metadata."""
    return (with_event_time(raw)
            .select("event_id", "event_ts", "dt", "user_id", "action", "amount", "country", "device",
                    F.col("metadata.campaign").alias("campaign"), F.col("metadata.ip").alias("ip"),
                    "received_at"))


def parsed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(read_raw_clicks(spark, data_dir))


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_COLUMNS)


def curate_click_events(spark: SparkSession, data_dir: str, target: str | None = None,
                        spread: bool = True) -> DataFrame:
    """Curate raw clicks into day-partitioned Parquet and return the written rows.

    Only the ``dt`` partitions present in the input are replaced (dynamic
    overwrite), so a rerun leaves the data set unchanged instead of appending.
    ``spread=False`` skips the pre-write shuffle for landing files that arrive
    in time order (see ``write_partitioned``).
    """
    target = target or dataset_path(spark, "curated_clicks", data_dir)
    write_partitioned(curate(read_raw_clicks(spark, data_dir)), target, ["dt"], spread=spread)
    return read_curated(spark, target)


def reprocess_click_days(spark: SparkSession, data_dir: str, start: str = "2026-02-10",
                         end: str = "2026-02-12", lookback_days: int = 3,
                         target: str | None = None) -> DataFrame:
    """Recompute curated days ``start - lookback`` .. ``end`` and replace only those partitions.

    A day in the range whose recomputed rows are none is overwritten with an
    empty partition, so no stale rows survive.  Returns the range's rows.
    """
    lo = _dt.date.fromisoformat(start) - _dt.timedelta(days=lookback_days)
    hi = _dt.date.fromisoformat(end)
    target = target or dataset_path(spark, "curated_clicks", data_dir)
    rows = curate(read_raw_clicks(spark, data_dir)).where(F.col("dt").between(F.lit(lo), F.lit(hi)))
    write_partitioned(rows, target, ["dt"])
    present = {r[0] for r in rows.select("dt").distinct().collect()}
    empty = spark.createDataFrame([], CURATED_SCHEMA).drop("dt")
    day = lo
    while day <= hi:
        if day not in present:
            empty.write.mode("overwrite").parquet(f"{target}/dt={day.isoformat()}")
        day += _dt.timedelta(days=1)
    return read_curated(spark, target).where(F.col("dt").between(F.lit(lo), F.lit(hi)))


def load_new_click_files(spark: SparkSession, data_dir: str, loaded: list[str] | DataFrame | None = None,
                         force: bool = False, target: str | None = None) -> DataFrame:
    """Rows of landing files not loaded yet; they are appended to the raw table and the file log.

    Files already loaded are those named in ``loaded`` (names, or a frame with
    a column ``source_file``) and those recorded in the target's own file log
    from earlier runs.  With ``force`` all rows are returned.  The log is appended
    with the new names, so a second run with the same input returns and
    appends nothing.
    """
    raw = read_raw_clicks(spark, data_dir)
    target = target or dataset_path(spark, "raw_clicks", data_dir)
    new = raw
    if not force:
        logs = [loaded.select("source_file") if isinstance(loaded, DataFrame)
                else spark.createDataFrame([(f,) for f in loaded or []], "source_file string")]
        try:
            logs.append(spark.read.schema("source_file string").parquet(f"{target}/loaded_files"))
        except AnalysisException:
            pass
        done = logs[0]
        for extra in logs[1:]:
            done = done.unionByName(extra)
        new = new.join(done.distinct(), "source_file", "left_anti")
    new = new.select(*RAW_CLICK_SCHEMA.fieldNames()).cache()
    load_id = uuid.uuid4().hex
    new.write.mode("append").parquet(f"{target}/rows/load_id={load_id}")
    new.select("source_file").distinct().write.mode("append").parquet(f"{target}/loaded_files")
    new.unpersist()
    return spark.read.schema(RAW_CLICK_SCHEMA).parquet(f"{target}/rows/load_id={load_id}")


def click_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and rows per day and action (action as stored)."""
    return (parsed_clicks(spark, data_dir).groupBy("dt", "action")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")))


PARSED_CLICKS_CTE = """
parsed AS (
  SELECT *, CAST(ts AS DATE) AS dt FROM (
    SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM click_events) WHERE ts IS NOT NULL)
"""

CURATE_CLICK_EVENTS_SQL = "WITH " + PARSED_CLICKS_CTE + """
SELECT event_id, timezone('UTC', ts) AS event_ts, dt, user_id, action, amount, country, device,
       metadata.campaign AS campaign,
       metadata.ip AS ip, received_at
FROM parsed
"""

REPROCESS_CLICK_DAYS_SQL = CURATE_CLICK_EVENTS_SQL + " WHERE dt BETWEEN DATE '2026-02-07' AND DATE '2026-02-12'"
COMPACT_CURATED_CLICKS_SQL = CURATE_CLICK_EVENTS_SQL
CLUSTER_CLICKS_BY_USER_SQL = CURATE_CLICK_EVENTS_SQL
LOAD_NEW_CLICK_FILES_SQL = "SELECT * FROM click_events WHERE source_file >= 'ingest/clicks/2026-02-15'"

CLICK_DAILY_ACTIVE_USERS_SQL = "WITH " + PARSED_CLICKS_CTE + """
SELECT dt, action, COUNT(DISTINCT user_id)::BIGINT AS users, COUNT(*)::BIGINT AS events
FROM parsed GROUP BY 1, 2
"""


def click_approx_daily_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per day (HyperLogLog++, relative error ``rsd``) and exact rows."""
    return (parsed_clicks(spark, data_dir).groupBy("dt")
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"),
                 F.count(F.lit(1)).alias("rows")))


def click_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users by first-seen ISO week and weeks since then.

    Rows are first reduced to distinct (user, week) pairs, so the join to each
    user's first-seen week carries a few rows per user, whatever its volume.
    """
    rows = (parsed_clicks(spark, data_dir).where(F.col("user_id").isNotNull())
            .select("user_id", "event_ts", F.to_date(F.date_trunc("week", "event_ts")).alias("week")))
    user_weeks = rows.groupBy("user_id", "week").agg(F.min("event_ts").alias("first_ts"))
    cohorts = (user_weeks.groupBy("user_id").agg(F.min("first_ts").alias("first_ts"))
               .select("user_id", F.to_date(F.date_trunc("week", "first_ts")).alias("cohort_week")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (user_weeks.join(cohorts, "user_id")
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


CLICK_COHORT_ACTIVITY_SQL = "WITH " + PARSED_CLICKS_CTE + """,
u AS (SELECT user_id, CAST(date_trunc('week', ts) AS DATE) AS wk FROM parsed WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(wk) AS cohort_week FROM u GROUP BY 1),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((u.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       COUNT(DISTINCT u.user_id)::BIGINT AS active_users, max(s.cohort_size)::BIGINT AS cohort_size
FROM u JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""


def click_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, purchases and purchases / views per day and country (a ratio of sums)."""
    agg = (parsed_clicks(spark, data_dir).groupBy("dt", "country")
           .agg(F.count_if(F.col("action") == "view").alias("views"),
                F.count_if(F.col("action") == "purchase").alias("purchases")))
    return agg.withColumn("conversion", ratio("purchases", "views"))


CLICK_CONVERSION_RATE_SQL = "WITH " + PARSED_CLICKS_CTE + """
SELECT dt, country, COUNT(*) FILTER (WHERE action = 'view')::BIGINT AS views,
       COUNT(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchases,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE action = 'purchase')::DOUBLE / COUNT(*) FILTER (WHERE action = 'view') END
         AS conversion
FROM parsed GROUP BY 1, 2
"""


def click_campaign_revenue_pivot(spark: SparkSession, data_dir: str,
                                 campaigns: list[str] | None = None) -> DataFrame:
    """Purchase revenue per day with one column per campaign and 'other'; absent combinations are 0."""
    campaigns = campaigns or PIVOT_CAMPAIGNS
    buys = (parsed_clicks(spark, data_dir).where(F.col("action") == "purchase")
            .select("dt", F.col("metadata.campaign").alias("campaign"),
                    F.coalesce(F.col("amount").cast("bigint"), F.lit(0)).alias("amount")))
    known = F.col("campaign").isin(*campaigns)
    aggs = [F.sum(F.when(F.col("campaign") == c, F.col("amount")).otherwise(0)).alias(c) for c in campaigns]
    aggs.append(F.sum(F.when(known, 0).otherwise(F.col("amount"))).alias("other"))
    return buys.groupBy("dt").agg(*aggs)


CLICK_CAMPAIGN_REVENUE_PIVOT_SQL = "WITH " + PARSED_CLICKS_CTE + """,
b AS (SELECT dt, metadata.campaign AS campaign, COALESCE(amount, 0) AS amount FROM parsed WHERE action = 'purchase')
SELECT dt,
  SUM(CASE WHEN campaign = 'spring_promo' THEN amount ELSE 0 END)::BIGINT AS spring_promo,
  SUM(CASE WHEN campaign = 'brand' THEN amount ELSE 0 END)::BIGINT AS brand,
  SUM(CASE WHEN campaign = 'sale' THEN amount ELSE 0 END)::BIGINT AS sale,
  SUM(CASE WHEN campaign = 'push' THEN amount ELSE 0 END)::BIGINT AS push,
  SUM(CASE WHEN campaign = 'organic' THEN amount ELSE 0 END)::BIGINT AS organic,
  SUM(CASE WHEN campaign = 'referral' THEN amount ELSE 0 END)::BIGINT AS referral,
  SUM(CASE WHEN campaign IN ('spring_promo','brand','sale','push','organic','referral') THEN 0 ELSE amount END)::BIGINT
    AS other
FROM b GROUP BY 1
"""


def click_top_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k users with most rows and their share of all rows (the skew check before a user join)."""
    per_user = read_raw_clicks(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    total = per_user.agg(F.sum("rows")).scalar()
    top = (per_user.where(F.col("user_id").isNotNull())
           .orderBy(F.desc("rows"), F.asc("user_id")).limit(k))
    w = Window.orderBy(F.desc("rows"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "rows",
                      (F.col("rows") / total.cast("double")).alias("share"))


CLICK_TOP_USERS_SQL = """
WITH u AS (SELECT user_id, COUNT(*) AS rows FROM click_events GROUP BY 1),
t AS (SELECT SUM(rows) AS total FROM u)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS rank, user_id, rows::BIGINT AS rows,
       rows::DOUBLE / total AS share
FROM u, t WHERE user_id IS NOT NULL ORDER BY rows DESC, user_id LIMIT 20
"""


def click_latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest click per user by event time, then ingestion time, then event id."""
    rows = parsed_clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    latest = latest_per_key(rows, ["user_id"], ["event_ts", "received_at", "event_id"], ["action", "amount"])
    return latest.select("user_id", "event_id", "event_ts", "action", "amount", "received_at")


CLICK_LATEST_PER_USER_SQL = "WITH " + PARSED_CLICKS_CTE + """
SELECT user_id, event_id, timezone('UTC', ts) AS event_ts, action, amount, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, received_at DESC, event_id DESC,
                                action DESC, amount DESC) AS rn
  FROM parsed WHERE user_id IS NOT NULL) WHERE rn = 1
"""


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest received_at (replays removed)."""
    packed = F.struct("received_at", *[c for c in rows.columns if c not in ("event_id", "received_at")])
    return (rows.groupBy("event_id").agg(F.min(packed).alias("w"))
            .select("event_id", "w.*"))


def click_time_since_previous(spark: SparkSession, data_dir: str, rows_per_task: int = USER_ROWS) -> DataFrame:
    """Previous and next action and seconds since the previous click, per user in event-time order.

    Replays are removed first.  For a user with more than ``rows_per_task``
    clicks the lag/lead runs hour by hour and is stitched across hours, so a
    very active user is split over many tasks.
    """
    rows = (parsed_clicks(spark, data_dir).where(F.col("user_id").isNotNull())
            .select("event_id", "received_at", "user_id", "event_ts", "action"))
    dedup = first_copies(rows).select("event_id", "user_id", "event_ts", "action")
    link = lambda clicks, bucket: lag_lead(clicks, "user_id", bucket, ["event_ts", "event_id"],
                                           "action", "prev_action", "next_action", prev_order_name="prev_ts")
    # Written once, as the clicks are read to count the users and again for each part.
    clicks, busy = split_hot_keys(write_step(dedup, "clicks"), "user_id", rows_per_task)
    out = link(clicks, None)
    if busy is not None:
        out = out.unionByName(link(busy, F.date_trunc("hour", "event_ts")))
    gap = (F.unix_micros("event_ts") - F.unix_micros("prev_ts"))
    return out.select("event_id", "user_id", "event_ts", "action", "prev_action",
                      F.when(F.col("prev_ts").isNotNull(), F.floor(gap / 1000000)).cast("bigint")
                      .alias("gap_seconds"),
                      "next_action")


CLICK_TIME_SINCE_PREVIOUS_SQL = "WITH " + PARSED_CLICKS_CTE + """,
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
                     FROM parsed WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT event_id, user_id, timezone('UTC', ts) AS event_ts, action,
       lag(action) OVER w AS prev_action,
       CAST(date_diff('second', lag(ts) OVER w, ts) AS BIGINT) AS gap_seconds,
       lead(action) OVER w AS next_action
FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
"""


def click_user_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factless fact: which (user, day, action, device) combinations occurred."""
    return parsed_clicks(spark, data_dir).select("user_id", "dt", "action", "device").distinct()


CLICK_USER_DAY_FACTS_SQL = "WITH " + PARSED_CLICKS_CTE + """
SELECT DISTINCT user_id, dt, action, device FROM parsed
"""


def click_flag_dimension(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fact rows with a junk-dimension key for (device, country, is_paid); the dimension is written too.

    The key is a hash of the combination, so it is stable across runs and
    data sizes and needs no shuffle to assign.
    """
    rows = (parsed_clicks(spark, data_dir)
            .withColumn("is_paid", F.coalesce(F.col("amount") > 0, F.lit(False)))
            .withColumn("flag_key", stable_key("device", "country", "is_paid")))
    target = target or dataset_path(spark, "click_flag_dimension", data_dir)
    (rows.select("flag_key", "device", "country", "is_paid").distinct()
     .write.mode("overwrite").parquet(target))
    return rows.select("event_id", "dt", "amount", "flag_key")


CLICK_FLAG_DIMENSION_SQL = "WITH " + PARSED_CLICKS_CTE + """
SELECT event_id, dt, amount,
       ('0x' || substr(md5(concat_ws(chr(31), COALESCE('V' || device, 'N'), COALESCE('V' || country, 'N'),
         'V' || CAST(COALESCE(amount > 0, false) AS VARCHAR))), 1, 15))::BIGINT AS flag_key
FROM parsed
"""


def click_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar from the first to the last parsed click day, days without clicks included."""
    bounds = parsed_clicks(spark, data_dir).agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return build_dim_date(days)


CLICK_DATE_DIMENSION_SQL = "WITH " + PARSED_CLICKS_CTE + """,
b AS (SELECT min(dt) AS lo, max(dt) AS hi FROM parsed),
d AS (SELECT CAST(g AS DATE) AS full_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(g))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%B') AS month_name, CAST(year(full_date) AS INTEGER) AS year,
       strftime(full_date, '%A') AS weekday
FROM d
"""


def click_revenue_by_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue and buyers per day and device, with the day's total beside each row."""
    buys = parsed_clicks(spark, data_dir).where(F.col("action") == "purchase")
    per = (buys.groupBy("dt", "device")
           .agg(F.sum(F.coalesce(F.col("amount").cast("bigint"), F.lit(0))).alias("revenue"),
                F.count_distinct("user_id").alias("buyers")))
    day = F.sum("revenue").over(Window.partitionBy("dt"))
    return (per.withColumn("day_revenue", day)
            .withColumn("share", ratio("revenue", "day_revenue")))


CLICK_REVENUE_BY_DEVICE_ROLLUP_SQL = "WITH " + PARSED_CLICKS_CTE + """,
p AS (SELECT dt, device, SUM(COALESCE(amount, 0))::BIGINT AS revenue, COUNT(DISTINCT user_id)::BIGINT AS buyers
      FROM parsed WHERE action = 'purchase' GROUP BY 1, 2)
SELECT dt, device, revenue, buyers, (SUM(revenue) OVER (PARTITION BY dt))::BIGINT AS day_revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY dt) = 0 THEN NULL
            ELSE revenue::DOUBLE / SUM(revenue) OVER (PARTITION BY dt) END AS share
FROM p
"""


def click_purchase_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase amount distribution per country: n, mean, median, p95, p99 and mode (smallest on ties)."""
    buys = (parsed_clicks(spark, data_dir)
            .where((F.col("action") == "purchase") & F.col("amount").isNotNull())
            .select("country", "amount"))
    stats = distribution_stats(buys, ["country"], "amount")
    return stats.select("country", "n", "mean", "median", "p95", "p99", F.col("mode").cast("int"))


CLICK_PURCHASE_AMOUNT_STATS_SQL = "WITH " + PARSED_CLICKS_CTE + """,
b AS (SELECT country, amount FROM parsed WHERE action = 'purchase' AND amount IS NOT NULL),
m AS (SELECT country, amount, COUNT(*) AS c FROM b GROUP BY 1, 2),
mm AS (SELECT country, arg_min(amount, (-c, amount)) AS mode FROM m GROUP BY 1)
SELECT b.country, COUNT(*)::BIGINT AS n, AVG(amount) AS mean, quantile_cont(amount, 0.5) AS median,
       quantile_cont(amount, 0.95) AS p95, quantile_cont(amount, 0.99) AS p99, CAST(max(mm.mode) AS INTEGER) AS mode
FROM b JOIN mm ON b.country IS NOT DISTINCT FROM mm.country GROUP BY 1
"""


def clicks_vs_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click purchases and order requests compared per UTC date (drill-across through the date)."""
    from tessera.plans.orders import order_requests
    clicks = (parsed_clicks(spark, data_dir).where(F.col("action") == "purchase")
              .groupBy("dt").agg(F.count(F.lit(1)).alias("click_purchases"),
                                 F.sum(F.coalesce(F.col("amount").cast("bigint"), F.lit(0))).alias("click_revenue")))
    orders = (order_requests(spark, data_dir)
              .groupBy(F.to_date("updated_at").alias("dt"))
              .agg(F.count(F.lit(1)).alias("orders_created"),
                   F.sum(F.coalesce("amount", F.lit(0).cast("decimal(12,2)"))).alias("order_amount")))
    j = clicks.join(orders, "dt", "full_outer")
    return j.select("dt", F.coalesce("click_purchases", F.lit(0)).cast("bigint").alias("click_purchases"),
                    F.coalesce("click_revenue", F.lit(0)).cast("bigint").alias("click_revenue"),
                    F.coalesce("orders_created", F.lit(0)).cast("bigint").alias("orders_created"),
                    F.coalesce("order_amount", F.lit(0)).cast("decimal(18,2)").alias("order_amount"))


def compact_curated_clicks(spark: SparkSession, data_dir: str, source: str | None = None,
                           target_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Rewrite the curated click data set into fewer, larger files per ``dt`` partition.

    The compacted copy is written to a new version folder and returned once
    complete, so readers of the current version never see a half-rewritten
    partition.  File counts come from the on-disk bytes per row.
    """
    if source is None:
        source = new_run_path(spark, "curated_clicks_staging")
        write_partitioned(curate(read_raw_clicks(spark, data_dir)), source, ["dt"])
    cur = read_curated(spark, source)
    stats = (spark.read.schema(CURATED_SCHEMA).parquet(source)
             .select("_metadata.file_path", "_metadata.file_size").distinct()
             .agg(F.sum("file_size").alias("b")))
    total_bytes = stats.collect()[0]["b"] or 0
    rows = cur.count()
    bytes_per_row = (total_bytes / rows) if rows else 1.0
    target = new_run_path(spark, "curated_clicks_compacted")
    write_compacted(cur, target, "dt", bytes_per_row, target_bytes)
    return read_curated(spark, target)


def cluster_clicks_by_user(spark: SparkSession, data_dir: str, num_files: int | None = None,
                           target: str | None = None) -> DataFrame:
    """Rewrite curated clicks so each file holds a narrow range of user_id, sorted by user and time."""
    target = target or new_run_path(spark, "clicks_by_user")
    write_clustered(curate(read_raw_clicks(spark, data_dir)), target, ["user_id", "event_ts"], num_files)
    return spark.read.parquet(target).select(*CURATED_COLUMNS)


def click_file_layout_report(spark: SparkSession, data_dir: str, column: str = "user_id") -> DataFrame:
    """Per written file of the user-clustered layout: row count, min and max of ``column``,
    and how many other files' ranges overlap it (0 means reads of one value touch one file)."""
    clustered = cluster_clicks_by_user(spark, data_dir)
    return layout_report(clustered, column)


def layout_report(df: DataFrame, column: str) -> DataFrame:
    """Range of ``column`` per file of ``df`` and the number of other files overlapping that range.

    Overlaps are counted with sorted running counts over the per-file summary
    (one row per file), never by pairing files: files overlapping [lo, hi]
    = files with min <= hi minus files with max < lo, minus the file itself.
    """
    files = (df.select(F.col("_metadata.file_name").alias("file"), F.col(column).alias("v"))
             .groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.min("v").alias("min_value"),
                                  F.max("v").alias("max_value")))
    ranged = files.where(F.col("min_value").isNotNull())
    # Count files by comparing each file's bounds with the sorted lists of all mins and maxes.
    mins = ranged.select(F.col("min_value").alias("x"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("file"))
    maxs = ranged.select(F.col("max_value").alias("x"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("file"))
    q_hi = ranged.select(F.col("max_value").alias("x"), F.lit(1).alias("kind"), "file")
    q_lo = ranged.select(F.col("min_value").alias("x"), F.lit(-1).alias("kind"), "file")
    w = Window.orderBy("x", "kind").rowsBetween(Window.unboundedPreceding, 0)
    le_hi = (mins.unionByName(q_hi).withColumn("c", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(w))
             .where(F.col("kind") == 1).select("file", F.col("c").alias("mins_le_hi")))
    lt_lo = (maxs.unionByName(q_lo).withColumn("c", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(w))
             .where(F.col("kind") == -1).select("file", F.col("c").alias("maxs_lt_lo")))
    return (files.join(le_hi, "file", "left").join(lt_lo, "file", "left")
            .select("file", "rows", "min_value", "max_value",
                    (F.col("mins_le_hi") - F.col("maxs_lt_lo") - 1).cast("bigint").alias("overlapping_files")))


def _clicks_vs_orders_sql() -> str:
    from tessera.plans.orders import ORDER_REQUESTS_CTE
    return "WITH " + PARSED_CLICKS_CTE + "," + ORDER_REQUESTS_CTE + """,
c AS (SELECT dt, COUNT(*) AS n, SUM(COALESCE(amount, 0)) AS rev FROM parsed WHERE action = 'purchase' GROUP BY 1),
o AS (SELECT CAST(timezone('UTC', updated_at) AS DATE) AS dt, COUNT(*) AS n, SUM(COALESCE(amount, 0)) AS amt
      FROM req GROUP BY 1)
SELECT COALESCE(c.dt, o.dt) AS dt, COALESCE(c.n, 0)::BIGINT AS click_purchases,
       COALESCE(c.rev, 0)::BIGINT AS click_revenue, COALESCE(o.n, 0)::BIGINT AS orders_created,
       CAST(COALESCE(o.amt, 0) AS DECIMAL(18,2)) AS order_amount
FROM c FULL OUTER JOIN o ON c.dt = o.dt
"""


CLICKS_VS_ORDERS_BY_DAY_SQL = _clicks_vs_orders_sql()


def standardise_click_codes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stored clicks with one spelling of action, country and campaign, written as a new table version.

    White space around a code is removed; actions and campaigns become lower
    case and countries upper case.  ``changed`` marks the corrected rows.
    """
    def code(c: str) -> Column:
        return F.btrim(F.col(c), F.lit(" \t\r\n"))

    raw = read_raw_clicks(spark, data_dir)
    fixed = {"action": F.lower(code("action")), "country": F.upper(code("country")),
             "metadata.campaign": F.lower(code("metadata.campaign"))}
    changed = F.lit(False)
    for c, value in fixed.items():
        changed = changed | ~value.eqNullSafe(F.col(c))
    rows = update_where(raw.withColumn("changed", changed), F.col("changed"), {
        "action": fixed["action"], "country": fixed["country"],
        "metadata": F.col("metadata").withField("campaign", fixed["metadata.campaign"])})
    target = target or new_run_path(spark, "standardised_clicks")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


STANDARDISE_CLICK_CODES_SQL = r"""
WITH c AS (SELECT *, lower(trim(action, E' \t\r\n')) AS a, upper(trim(country, E' \t\r\n')) AS co,
                  lower(trim(metadata.campaign, E' \t\r\n')) AS ca FROM click_events)
SELECT event_id, event_time, user_id, a AS action, amount, co AS country, device,
       CASE WHEN metadata IS NOT NULL THEN {'ip': metadata.ip, 'campaign': ca} END AS metadata, received_at, source_file,
       a IS DISTINCT FROM action OR co IS DISTINCT FROM country OR ca IS DISTINCT FROM metadata.campaign AS changed
FROM c
"""
