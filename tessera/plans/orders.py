"""Order-update jobs: request outcomes, merges, layered loads, quality gate and marts.

``order_updates`` holds status changes landed from hourly files: rows can be
loaded twice, arrive days late, or carry NULL or non-positive values.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import row_hash
from tessera.functions.timeparse import date_key, utc_midnight
from tessera.operators.windows import lag_lead, latest_per_key
from tessera.session import dataset_path, new_run_path, output_path
from tessera.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "item_id", "customer_id", "qty", "amount", "status", "updated_at",
                 "ingested_at", "source_file"]
STATUSES = ["CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED"]
# Largest quantity that is served from stock.
STOCK_LIMIT = 5


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_updates")


def order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's request: its CREATED row with the earliest ingested_at.

    Rows tied there are told apart by the earliest updated_at, then the
    smallest item_id, qty and amount, with NULL after every value.
    """
    created = read_orders(spark, data_dir).where(F.col("status") == "CREATED")
    ranked = ["ingested_at", "updated_at"]
    for c in ["item_id", "qty", "amount"]:
        created = created.withColumn(f"_no_{c}", F.col(c).isNull())
        ranked += [f"_no_{c}", c]
    first = latest_per_key(created, ["order_id"], ranked, ["customer_id"], newest=False)
    return first.drop("_no_item_id", "_no_qty", "_no_amount")


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each order request: invalid, out_of_stock, or paid with a payment id.

    Only decides the outcome; no payment or notification is sent.
    """
    req = order_requests(spark, data_dir)
    invalid = (F.col("item_id").isNull() | F.col("qty").isNull() | F.col("amount").isNull()
               | (F.col("qty") <= 0) | (F.col("amount") <= 0))
    outcome = F.when(invalid, "invalid").when(F.col("qty") > STOCK_LIMIT, "out_of_stock").otherwise("paid")
    return req.select("order_id", "item_id", "qty", "amount", outcome.alias("outcome"),
                      F.when(~invalid, F.col("qty") <= STOCK_LIMIT).alias("in_stock"),
                      F.when(outcome == "paid", F.concat(F.lit("PAY-"), F.col("order_id"))).alias("payment_id"))


ORDER_REQUESTS_CTE = """
req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at,
          updated_at, item_id NULLS LAST, qty NULLS LAST, amount NULLS LAST, customer_id NULLS FIRST) AS rn
        FROM order_updates WHERE status = 'CREATED')
        WHERE rn = 1)
"""

ORDER_OUTCOMES_SQL = "WITH " + ORDER_REQUESTS_CTE + """
SELECT order_id, item_id, qty, amount,
  CASE WHEN item_id IS NULL OR qty IS NULL OR amount IS NULL OR qty <= 0 OR amount <= 0 THEN 'invalid'
       WHEN qty > 5 THEN 'out_of_stock' ELSE 'paid' END AS outcome,
  CASE WHEN item_id IS NULL OR qty IS NULL OR amount IS NULL OR qty <= 0 OR amount <= 0 THEN NULL
       ELSE qty <= 5 END AS in_stock,
  CASE WHEN item_id IS NULL OR qty IS NULL OR amount IS NULL OR qty <= 0 OR amount <= 0 OR qty > 5 THEN NULL
       ELSE 'PAY-' || order_id END AS payment_id
FROM req
"""


def delete_where(df: DataFrame, predicate) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def purge_invalid_order_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Delete rows with qty <= 0 or amount <= 0 (three-valued) and write the rest as a new table version."""
    rows = delete_where(read_orders(spark, data_dir), (F.col("qty") <= 0) | (F.col("amount") <= 0))
    target = target or new_run_path(spark, "order_updates_purged")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*ORDER_COLUMNS)


PURGE_INVALID_ORDER_ROWS_SQL = """
SELECT * FROM order_updates WHERE NOT COALESCE(qty <= 0 OR amount <= 0, false)
"""


def current_orders(rows: DataFrame) -> DataFrame:
    """Per order its latest row by updated_at then ingested_at, with created_at = earliest updated_at."""
    cur = latest_per_key(rows, ["order_id"], ["updated_at", "ingested_at"],
                         ["item_id", "customer_id", "qty", "amount", "status", "source_file"])
    created = rows.groupBy("order_id").agg(F.min("updated_at").alias("created_at"))
    return cur.join(created, "order_id")


def quality_checks(df: DataFrame, key: str, not_null: list[str]) -> DataFrame:
    """Audit rows (check, value, passed) for row count, NULL keys and duplicate keys of ``df``."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"),
                 *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null])
    checks = [F.struct(F.lit("row_count").alias("check"), F.col("rows").cast("double").alias("value"),
                       (F.col("rows") > 0).alias("passed")),
              F.struct(F.lit("duplicate_keys").alias("check"), (F.col("rows") - F.col("keys")).cast("double")
                       .alias("value"), (F.col("rows") == F.col("keys")).alias("passed"))]
    checks += [F.struct(F.lit(f"null_{c}").alias("check"), F.col(f"null_{c}").cast("double").alias("value"),
                        (F.col(f"null_{c}") == 0).alias("passed")) for c in not_null]
    return agg.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


def layered_orders(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                   target: str | None = None) -> DataFrame:
    """Layered load: raw with lineage, current state, order fact and daily revenue mart.

    Quality checks on the current state are recorded before the mart is
    published; a failing check stops publication.  Layers are written below
    ``target`` and rebuilt whole, so a rerun gives the same tables.
    """
    batch_id = batch_id or "batch-0"
    target = target or dataset_path(spark, "layered_orders", data_dir)
    rows = read_orders(spark, data_dir)
    raw = rows.select(*ORDER_COLUMNS, F.lit(batch_id).alias("batch_id"),
                      row_hash(*ORDER_COLUMNS).alias("row_checksum"))
    raw.write.mode("overwrite").parquet(f"{target}/raw")
    raw = spark.read.parquet(f"{target}/raw")
    current = current_orders(raw)
    current.write.mode("overwrite").parquet(f"{target}/current")
    current = spark.read.parquet(f"{target}/current")
    checks = quality_checks(current, "order_id", ["order_id", "status"]).withColumn("batch_id", F.lit(batch_id))
    # A rerun of a batch replaces its audit rows.
    (checks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(f"{target}/audit"))
    if checks.where(~F.col("passed")).limit(1).count() > 0:
        raise RuntimeError("quality checks failed; the order mart was not published")
    fact = current.select("order_id", "item_id", "customer_id", "qty", "amount", "status",
                          F.to_date("created_at").alias("dt"), date_key("created_at").alias("created_date_key"))
    fact.write.mode("overwrite").parquet(f"{target}/fact")
    fact = spark.read.parquet(f"{target}/fact")
    mart = (fact.where((F.col("status") != "CANCELLED") & (F.col("amount") > 0))
            .groupBy("dt").agg(F.count(F.lit(1)).alias("orders"),
                               F.sum("amount").cast("decimal(18,2)").alias("revenue")))
    mart.write.mode("overwrite").parquet(f"{target}/mart_daily_revenue")
    return spark.read.parquet(f"{target}/mart_daily_revenue")


LAYERED_ORDERS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
             ingested_at DESC) AS rn, min(updated_at) OVER (PARTITION BY order_id) AS created_at
           FROM order_updates) WHERE rn = 1)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS dt, COUNT(*)::BIGINT AS orders,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM c WHERE status <> 'CANCELLED' AND amount > 0 GROUP BY 1
"""


def incremental_merge(target: DataFrame, source: DataFrame, key: str, ts: str, tie: str,
                      update_cols: list[str]) -> DataFrame:
    """Upsert the source rows newer than the target's high-water mark.

    mark = the target's largest ``ts`` (1900-01-01 when empty); source rows
    strictly after it are reduced to the newest per key (``ts`` then ``tie``).
    Winners for existing keys replace ``update_cols``; new keys are inserted
    whole.  The mark is a one-row aggregate used as a scalar subquery.
    """
    mark = F.coalesce(target.agg(F.max(ts)).scalar(), F.lit(_dt.datetime(1900, 1, 1)).cast("timestamp"))
    cols = target.columns
    newer = source.where(F.col(ts) > mark)
    winners = latest_per_key(newer, [key], [ts, tie], [c for c in cols if c not in (key, ts, tie)])
    t = target.alias("t")
    w = winners.alias("w")
    j = t.join(w, F.col(f"t.{key}") == F.col(f"w.{key}"), "full_outer")
    out = []
    for c in cols:
        if c == key:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"w.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(F.col(f"w.{key}").isNotNull(), F.col(f"w.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col(f"t.{key}").isNotNull(), F.col(f"t.{c}")).otherwise(F.col(f"w.{c}")).alias(c))
    return j.select(*out)


MERGE_COLUMNS = ["order_id", "item_id", "customer_id", "qty", "amount", "status", "updated_at", "ingested_at"]


def incremental_order_merge(spark: SparkSession, data_dir: str, cutoff: str = "2026-02-15T00:00:00",
                            target: str | None = None) -> DataFrame:
    """Merge order rows newer than the target's high-water mark into the target (upsert on order_id).

    The target is each order's latest row before ``cutoff``; the merged
    target is written to a new location, never over the table being read.
    """
    rows = read_orders(spark, data_dir).select(*MERGE_COLUMNS)
    cut = F.lit(cutoff).cast("timestamp")
    current = latest_per_key(rows.where(F.col("updated_at") < cut), ["order_id"], ["updated_at", "ingested_at"],
                             ["item_id", "customer_id", "qty", "amount", "status"]).select(*MERGE_COLUMNS)
    base = new_run_path(spark, "orders_target")
    current.write.mode("overwrite").parquet(f"{base}/v0")
    before = spark.read.parquet(f"{base}/v0")
    merged = incremental_merge(before, rows, "order_id", "updated_at", "ingested_at", ["amount", "updated_at"])
    out = target or f"{base}/v1"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("order_id", "item_id", "customer_id", "qty", "amount", "status",
                                          "updated_at")


INCREMENTAL_ORDER_MERGE_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
             ingested_at DESC, item_id DESC, customer_id DESC, qty DESC, amount DESC, status DESC) AS rn
           FROM order_updates WHERE updated_at < TIMESTAMPTZ '2026-02-15 00:00:00+00') WHERE rn = 1),
m AS (SELECT COALESCE(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark FROM t),
s AS (SELECT * FROM (SELECT o.*, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
             ingested_at DESC, item_id DESC, customer_id DESC, qty DESC, amount DESC, status DESC) AS rn
           FROM order_updates o, m WHERE o.updated_at > m.mark) WHERE rn = 1)
SELECT COALESCE(t.order_id, s.order_id) AS order_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.item_id ELSE s.item_id END AS item_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.customer_id ELSE s.customer_id END AS customer_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.qty ELSE s.qty END AS qty,
       CASE WHEN s.order_id IS NOT NULL THEN s.amount ELSE t.amount END AS amount,
       CASE WHEN t.order_id IS NOT NULL THEN t.status ELSE s.status END AS status,
       CASE WHEN s.order_id IS NOT NULL THEN s.updated_at ELSE t.updated_at END AS updated_at
FROM t FULL OUTER JOIN s ON t.order_id = s.order_id
"""


def order_quality_gate(spark: SparkSession, data_dir: str, day: str = "2026-02-20",
                       run_id: str | None = None, audit: str | None = None,
                       publish_to: str | None = None) -> DataFrame:
    """Checks on one day's order batch (by ingested_at) as audit rows; any failure blocks publishing.

    Checks: row-count change against the previous day (|x| <= 0.5), NULL
    amount share (<= 0.02), duplicate share (<= 0.02) and hours from the
    batch's latest updated_at to the end of the day (<= 6).  The audit rows
    are appended under a run id first; the batch is written to ``publish_to``
    only when every check passed.
    """
    d = _dt.date.fromisoformat(day)
    rows = read_orders(spark, data_dir)
    day_col = F.to_date("ingested_at")
    batch = rows.where(day_col == F.lit(d))
    prev = rows.where(day_col == F.lit(d - _dt.timedelta(days=1)))
    end_of_day = utc_midnight(d, 1)
    stats = (batch.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("amount").isNull()).alias("nulls"),
                       F.max("updated_at").alias("latest"))
             .join(batch.distinct().agg(F.count(F.lit(1)).alias("distinct_n")))
             .join(prev.agg(F.count(F.lit(1)).alias("prev_n"))))
    fresh = (F.unix_micros(end_of_day) - F.unix_micros("latest")) / 3.6e9
    checks = [
        ("row_count_change", F.try_divide(F.col("n").cast("double"), F.col("prev_n").cast("double")) - 1, 0.5, True),
        ("null_amount_share", F.try_divide(F.col("nulls").cast("double"), F.col("n").cast("double")), 0.02, False),
        ("duplicate_share", F.try_divide((F.col("n") - F.col("distinct_n")).cast("double"),
                                         F.col("n").cast("double")), 0.02, False),
        ("freshness_hours", fresh.cast("double"), 6.0, False),
    ]
    structs = []
    for name, value, thr, absolute in checks:
        v = value
        ok = (F.abs(v) <= thr) if absolute else (v <= thr)
        structs.append(F.struct(F.lit(name).alias("check"), v.alias("value"), F.lit(thr).alias("threshold"),
                                F.coalesce(ok, F.lit(False)).alias("passed")))
    result = stats.select(F.explode(F.array(*structs)).alias("c")).select("c.*")
    audit = audit or output_path(spark, "order_quality_audit")
    run_id = run_id or uuid.uuid4().hex
    result.withColumn("run_id", F.lit(run_id)).withColumn("day", F.lit(d)).write.mode("append").parquet(audit)
    recorded = spark.read.parquet(audit).where(F.col("run_id") == run_id).select("check", "value", "threshold",
                                                                                  "passed")
    if publish_to is not None and publish_allowed(recorded):
        batch.write.mode("overwrite").parquet(publish_to)
    return recorded


def publish_allowed(gate: DataFrame) -> bool:
    """True when every audit row of a gate run passed; callers publish only then."""
    return gate.where(~F.col("passed")).limit(1).count() == 0


ORDER_QUALITY_GATE_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS d FROM order_updates),
b AS (SELECT * FROM r WHERE d = DATE '2026-02-20'),
s AS (SELECT (SELECT COUNT(*) FROM b) AS n, (SELECT COUNT(*) FROM r WHERE d = DATE '2026-02-19') AS prev_n,
             (SELECT COUNT(*) FROM b WHERE amount IS NULL) AS nulls,
             (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM b)) AS dn,
             (SELECT max(updated_at) FROM b) AS latest),
v AS (SELECT 'row_count_change' AS "check", CASE WHEN prev_n = 0 THEN NULL ELSE n::DOUBLE / prev_n - 1 END AS value,
             0.5::DOUBLE AS threshold FROM s
      UNION ALL SELECT 'null_amount_share', CASE WHEN n = 0 THEN NULL ELSE nulls::DOUBLE / n END, 0.02 FROM s
      UNION ALL SELECT 'duplicate_share', CASE WHEN n = 0 THEN NULL ELSE (n - dn)::DOUBLE / n END, 0.02 FROM s
      UNION ALL SELECT 'freshness_hours',
             epoch(TIMESTAMPTZ '2026-02-21 00:00:00+00' - latest) / 3600.0, 6.0 FROM s)
SELECT "check", value, threshold,
       COALESCE(CASE WHEN "check" = 'row_count_change' THEN abs(value) <= threshold ELSE value <= threshold END,
                false) AS passed
FROM v
"""


def order_status_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One calendar in several roles: per order the date key of its first row in each status."""
    rows = read_orders(spark, data_dir)
    aggs = [date_key(F.min(F.when(F.col("status") == s, F.col("updated_at")))).alias(f"{s.lower()}_date_key")
            for s in STATUSES]
    return rows.groupBy("order_id").agg(*aggs)


ORDER_STATUS_DATES_SQL = """
SELECT order_id,
""" + ",\n".join(
    f"  CAST(strftime(timezone('UTC', min(updated_at) FILTER (WHERE status = '{s}')), '%Y%m%d') AS INTEGER)"
    f" AS {s.lower()}_date_key" for s in STATUSES) + """
FROM order_updates GROUP BY 1
"""


def order_daily_aggregates(spark: SparkSession, data_dir: str, target: str | None = None,
                           months: tuple[str, str] | None = None) -> DataFrame:
    """Stored daily and monthly paid-order counts and amounts.

    A payment is an order's earliest PAID row.  A refresh recomputes the days
    of the ``months`` from the first to the last one given (``yyyy-MM-01``), or
    of all months, and replaces only those.  Monthly rows are rolled up from
    the daily rows, so they always equal their sums.
    """
    paid = read_orders(spark, data_dir).where(F.col("status") == "PAID")
    payments = latest_per_key(paid, ["order_id"], ["updated_at", "ingested_at"], ["amount"], newest=False)
    daily = (payments.groupBy(F.to_date("updated_at").alias("period_start"))
             .agg(F.count(F.lit(1)).alias("paid_orders"),
                  F.sum(F.coalesce("amount", F.lit(0).cast("decimal(12,2)"))).cast("decimal(18,2)").alias("paid_amount"))
             .withColumn("month", F.trunc("period_start", "month")))
    by_month = daily.select("month", "paid_orders", "paid_amount")
    if months:
        first, last = (F.lit(m).cast("date") for m in months)
        daily = daily.where(F.col("month").between(first, last))
        # Every month of the range is written, so that one whose payments were all corrected away is emptied.
        every = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
        by_month = by_month.where(F.col("month").between(first, last)).unionByName(
            every.select("month", F.lit(0).cast("bigint").alias("paid_orders"), F.lit(0).cast("decimal(18,2)").alias("paid_amount")))
    monthly = by_month.groupBy("month").agg(F.sum("paid_orders").alias("paid_orders"),
                                            F.sum("paid_amount").cast("decimal(18,2)").alias("paid_amount"))
    both = daily.withColumn("grain", F.lit("day")).unionByName(
        monthly.withColumn("period_start", F.col("month")).withColumn("grain", F.lit("month")))
    target = target or dataset_path(spark, "order_paid_aggregates", data_dir)
    (both.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if months else "static")
     .partitionBy("month").parquet(target))
    stored = spark.read.schema("grain string, period_start date, paid_orders bigint, paid_amount decimal(18,2), month date").parquet(target)
    return stored.where("paid_orders > 0").drop("month")


ORDER_DAILY_AGGREGATES_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at, ingested_at,
             amount NULLS FIRST) AS rn FROM order_updates WHERE status = 'PAID') WHERE rn = 1),
d AS (SELECT CAST(timezone('UTC', updated_at) AS DATE) AS period_start, COUNT(*) AS paid_orders,
             SUM(COALESCE(amount, 0)) AS paid_amount FROM p GROUP BY 1)
SELECT 'day' AS grain, period_start, paid_orders::BIGINT AS paid_orders, CAST(paid_amount AS DECIMAL(18,2)) AS paid_amount
FROM d
UNION ALL
SELECT 'month', CAST(date_trunc('month', period_start) AS DATE), SUM(paid_orders)::BIGINT,
       CAST(SUM(paid_amount) AS DECIMAL(18,2)) FROM d GROUP BY 2
"""


def order_amount_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of an order's amount as a flagged delta row (history is never rewritten).

    Rows are ordered per order by updated_at, ingested_at (amount breaks
    remaining ties); the previous amount comes from a bucketed lag.
    """
    rows = (read_orders(spark, data_dir).where(F.col("amount").isNotNull()).distinct()
            .select("order_id", "updated_at", "ingested_at", "amount"))
    linked = lag_lead(rows, "order_id", F.date_trunc("day", "updated_at"), ["updated_at", "ingested_at", "amount"],
                      "amount", "previous_amount", "_next_amount")
    changed = linked.where(F.col("previous_amount").isNotNull() & (F.col("amount") != F.col("previous_amount")))
    return changed.select("order_id", F.col("updated_at").alias("adjusted_at"),
                          F.col("previous_amount").cast("decimal(12,2)"),
                          F.col("amount").cast("decimal(12,2)").alias("new_amount"),
                          (F.col("amount") - F.col("previous_amount")).cast("decimal(13,2)").alias("delta"),
                          F.lit(True).alias("is_adjustment"))


ORDER_AMOUNT_ADJUSTMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_updates WHERE amount IS NOT NULL),
l AS (SELECT order_id, updated_at, amount, lag(amount) OVER (PARTITION BY order_id ORDER BY updated_at,
             ingested_at, amount NULLS FIRST) AS prev FROM d)
SELECT order_id, updated_at AS adjusted_at, CAST(prev AS DECIMAL(12,2)) AS previous_amount,
       CAST(amount AS DECIMAL(12,2)) AS new_amount, CAST(amount - prev AS DECIMAL(13,2)) AS delta,
       true AS is_adjustment
FROM l WHERE prev IS NOT NULL AND amount <> prev
"""


def order_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order request with the product version valid when it was created (as-of join)."""
    from tessera.operators.joins import join_as_of
    from tessera.plans.products import product_scd2
    req = order_requests(spark, data_dir).select("order_id", "item_id", F.col("updated_at").alias("ordered_at"))
    versions = product_scd2(spark, data_dir).select("product_id", "version", "product_name", "category",
                                                        "price", "valid_from", "valid_to")
    out = join_as_of(req, versions, "item_id", "product_id", "ordered_at", "valid_from", "valid_to")
    return out.select("order_id", "item_id", "ordered_at", "version", "product_name", "category", "price")


def _order_price_as_of_sql() -> str:
    from tessera.plans.products import SCD2_SQL
    return "WITH " + ORDER_REQUESTS_CTE + ", v AS (" + SCD2_SQL + """)
SELECT r.order_id, r.item_id, r.updated_at AS ordered_at, v.version, v.product_name, v.category, v.price
FROM req r LEFT JOIN v ON v.product_id = r.item_id AND v.valid_from <= r.updated_at
  AND (v.valid_to IS NULL OR r.updated_at < v.valid_to)
"""


ORDER_PRICE_AS_OF_SQL = _order_price_as_of_sql()


def daily_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day, revenue as reported at the day's close beside the revenue known now.

    An order belongs to the UTC day of its earliest update.  Its state is its
    latest row (by updated_at, ingested_at, status, amount) among those
    ingested before the closing midnight, or among all rows; it counts unless
    cancelled or without a positive amount.  Rows are first reduced to one per
    order and ingestion day, so the window per order holds days and not rows.
    """
    per_day = (read_orders(spark, data_dir)
               .groupBy("order_id", F.to_date("ingested_at").alias("loaded_on"))
               .agg(F.max(F.struct("updated_at", "ingested_at", "status", "amount")).alias("state"),
                    F.min("updated_at").alias("first_update")))
    days = per_day.withColumn("dt", F.to_date(F.min("first_update").over(Window.partitionBy("order_id"))))
    states = days.groupBy("order_id", "dt").agg(
        F.max(F.when(F.col("loaded_on") <= F.col("dt"), F.col("state"))).alias("reported"),
        F.max("state").alias("final"))

    def counted(state: str) -> Column:
        return F.coalesce((F.col(f"{state}.status") != "CANCELLED") & (F.col(f"{state}.amount") > 0), F.lit(False))

    def revenue(state: str) -> Column:
        return F.sum(F.when(counted(state), F.col(f"{state}.amount")).otherwise(0)).cast("decimal(18,2)")

    return (states.groupBy("dt")
            .agg(F.count_if(counted("reported")).alias("reported_orders"),
                 revenue("reported").alias("reported_revenue"),
                 F.count_if(counted("final")).alias("final_orders"), revenue("final").alias("final_revenue"))
            .withColumn("restated", (F.col("final_revenue") - F.col("reported_revenue")).cast("decimal(18,2)")))


DAILY_REVENUE_RESTATEMENT_SQL = """
WITH o AS (SELECT *, CAST(min(updated_at) OVER (PARTITION BY order_id) AT TIME ZONE 'UTC' AS DATE) AS dt
           FROM order_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, late ORDER BY updated_at DESC, ingested_at DESC, status DESC,
               amount DESC NULLS LAST) AS rn_reported,
             row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC, status DESC,
               amount DESC NULLS LAST) AS rn_final
      FROM (SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) > dt AS late FROM o)),
c AS (SELECT dt, amount, status <> 'CANCELLED' AND COALESCE(amount > 0, false) AS counts,
             NOT late AND rn_reported = 1 AS reported, rn_final = 1 AS final FROM r)
SELECT dt, COUNT(*) FILTER (WHERE counts AND reported)::BIGINT AS reported_orders,
       COALESCE(SUM(amount) FILTER (WHERE counts AND reported), 0)::DECIMAL(18,2) AS reported_revenue,
       COUNT(*) FILTER (WHERE counts AND final)::BIGINT AS final_orders,
       COALESCE(SUM(amount) FILTER (WHERE counts AND final), 0)::DECIMAL(18,2) AS final_revenue,
       (COALESCE(SUM(amount) FILTER (WHERE counts AND final), 0)
        - COALESCE(SUM(amount) FILTER (WHERE counts AND reported), 0))::DECIMAL(18,2) AS restated
FROM c GROUP BY dt
"""
