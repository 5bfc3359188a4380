"""Order jobs along the calendar: days published as complete versions, and shipments that are late by working days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.orders import read_orders
from tessera.session import dataset_path
from tessera.sources.versions import publish_days, read_versions

ORDER_ROW_SCHEMA = """order_id string, item_id bigint, customer_id string, qty int, amount decimal(12,2), status string,
    updated_at timestamp, ingested_at timestamp, source_file string, arrived date, published_on date"""
# Working days within which an order should ship, and the days off besides weekends.
SHIPPING_LIMIT, HOLIDAYS = 2, ("2026-02-16", "2026-02-17")


def order_day_versions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the order updates by day and return every version with its rows, new rows and orders.

    A late row republishes only its own day.  Rows that were published by an
    earlier run are not published again.
    """
    rows = read_orders(spark, data_dir).distinct()
    target = target or dataset_path(spark, "order_days", data_dir)
    log = publish_days(rows.withColumn("dt", F.to_date("updated_at")).withColumn("arrived", F.to_date("ingested_at")), target)
    orders = (read_versions(spark, target, ORDER_ROW_SCHEMA, log).groupBy("dt", "version")
              .agg(F.count_distinct("order_id").alias("orders")))
    return log.join(orders, ["dt", "version"]).select("dt", "version", "published_on", "row_count", "new_rows", "orders")


ORDER_DAY_VERSIONS_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS dt, CAST(timezone('UTC', ingested_at) AS DATE) AS arrived
           FROM (SELECT DISTINCT * FROM order_updates)),
v AS (SELECT dt, arrived AS published_on, CAST(row_number() OVER (PARTITION BY dt ORDER BY arrived) AS INTEGER) AS version
      FROM (SELECT DISTINCT dt, arrived FROM r))
SELECT v.dt, version, published_on, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE arrived = published_on) AS new_rows,
       COUNT(DISTINCT order_id) AS orders
FROM v JOIN r ON r.dt = v.dt AND r.arrived <= v.published_on GROUP BY 1, 2, 3
"""


def working_days(spark: SparkSession, first, last, holidays: Sequence[str] = ()) -> DataFrame:
    """A calendar from ``first`` to ``last`` (date columns without rows of their own) that numbers its working days.

    ``number`` counts the working days up to and including ``day``, so "n
    working days later" is an equality of numbers.  ``is_working`` is false on
    Saturdays, Sundays and ``holidays``.
    """
    free = F.weekday("day").isin(5, 6) | F.col("day").isin(*[F.lit(h).cast("date") for h in holidays]) if holidays else F.weekday("day").isin(5, 6)
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day")).withColumn("is_working", ~free)
    # The window runs over one row for each day of the calendar.
    return days.withColumn("number", F.sum(F.col("is_working").cast("int")).over(Window.orderBy("day")).cast("int"))


def overdue_shipments(spark: SparkSession, data_dir: str, limit: int = SHIPPING_LIMIT, holidays: Sequence[str] = HOLIDAYS) -> DataFrame:
    """Orders that shipped, or still wait to ship, more than ``limit`` working days after their creation.

    Cancelled orders are left out.  An order that has not shipped is judged by
    the last day of the table.
    """
    rows = read_orders(spark, data_dir)
    first = lambda status, name: F.to_date(F.min(F.when(F.col("status") == status, F.col("updated_at")))).alias(name)
    orders = (rows.groupBy("order_id").agg(first("CREATED", "created_date"), first("SHIPPED", "shipped_date"), first("CANCELLED", "cancelled"))
              .where("created_date is not null and cancelled is null").drop("cancelled"))
    start, end = rows.agg(F.to_date(F.min("updated_at")), F.to_date(F.max("updated_at"))).first()
    if start is None:
        start = end = "2000-01-01"
    # The last due date lies beyond the table; each week has working days unless all of them are holidays.
    ahead = 7 * (limit + len(holidays) + 1)
    calendar = working_days(spark, F.lit(start).cast("date"), F.date_add(F.lit(end).cast("date"), ahead), holidays)
    day = lambda date, number: F.broadcast(calendar.select(F.col("day").alias(date), F.col("number").alias(number)))
    due = F.broadcast(calendar.where("is_working").select(F.col("day").alias("due_date"), (F.col("number") - limit).alias("from_number")))
    return (orders.withColumn("end_date", F.coalesce("shipped_date", F.lit(end).cast("date")))
            .join(day("created_date", "from_number"), "created_date").join(day("end_date", "to_number"), "end_date")
            .withColumn("working_days", F.col("to_number") - F.col("from_number")).where(F.col("working_days") > limit)
            .join(due, "from_number").select("order_id", "created_date", "due_date", "shipped_date", "working_days"))


OVERDUE_SHIPMENTS_SQL = """
WITH o AS (SELECT order_id, CAST(timezone('UTC', min(updated_at) FILTER (WHERE status = 'CREATED')) AS DATE) AS created_date,
                  CAST(timezone('UTC', min(updated_at) FILTER (WHERE status = 'SHIPPED')) AS DATE) AS shipped_date,
                  CAST(timezone('UTC', min(updated_at) FILTER (WHERE status = 'CANCELLED')) AS DATE) AS cancelled
           FROM order_updates GROUP BY 1),
l AS (SELECT CAST(timezone('UTC', max(updated_at)) AS DATE) AS last_date FROM order_updates),
w AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-12-01', DATE '2026-12-31', INTERVAL 1 DAY) t(g)
      WHERE isodow(g) < 6 AND CAST(g AS DATE) NOT IN (DATE '2026-02-16', DATE '2026-02-17')),
n AS (SELECT order_id, created_date, shipped_date, (SELECT COUNT(*) FROM w WHERE day > created_date
             AND day <= COALESCE(shipped_date, last_date)) AS working_days
      FROM o, l WHERE created_date IS NOT NULL AND cancelled IS NULL)
SELECT order_id, created_date, (SELECT day FROM w WHERE day > created_date ORDER BY day LIMIT 1 OFFSET 1) AS due_date,
       shipped_date, CAST(working_days AS INTEGER) AS working_days
FROM n WHERE working_days > 2
"""
