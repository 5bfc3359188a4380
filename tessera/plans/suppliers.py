"""Supplier reports from order tables that are stored for repeated joins.

Orders and their lines are stored once, hashed into buckets by order key.
Every later join on that key, and every grouping by it, then reads matching
buckets side by side and shuffles nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import scaled_half_up
from tessera.plans.star import to_revenue_decimal
from tessera.session import new_run_path
from tessera.sources.files import write_bucketed
from tessera.sources.tables import read_table

# Lines that one bucket should have, since one task sorts and groups a bucket, and the fewest buckets.
BUCKET_LINES, MIN_BUCKETS = 1_000_000, 8
# Days from order to shipment after which a line counts as late.
LATE_DAYS = 30


def store_order_tables(spark: SparkSession, data_dir: str, bucket_lines: int = BUCKET_LINES) -> tuple[DataFrame, DataFrame]:
    """Orders and lines as tables in equally many buckets by order key, with the columns that supplier reports use."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    lines = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_suppkey", "l_extendedprice", "l_discount", "l_returnflag", "l_shipdate")
    buckets = max(MIN_BUCKETS, -(-lines.count() // bucket_lines))
    path = new_run_path(spark, "orders_by_key")
    name = f"by_key_{hashlib.sha1(path.encode()).hexdigest()[:12]}"
    return (write_bucketed(orders, f"orders_{name}", "o_orderkey", buckets, f"{path}/orders"),
            write_bucketed(lines, f"lines_{name}", "l_orderkey", buckets, f"{path}/lines"))


def line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order and supplier: lines, exact revenue, returned lines, and late ones among those with both dates."""
    revenue = scaled_half_up("l_extendedprice", 2) * (F.lit(100) - scaled_half_up("l_discount", 2))
    days = F.date_diff(F.to_date("l_shipdate"), F.to_date("o_orderdate"))
    return (lines.join(orders.hint("merge"), F.col("l_orderkey") == F.col("o_orderkey"))
            .groupBy("l_orderkey", "l_suppkey")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.when(F.col("o_orderdate").isNotNull(), revenue)).alias("revenue"),
                 F.count_if(F.col("l_returnflag") == "R").alias("returned"), F.count(days).alias("dated"),
                 F.count_if(days > LATE_DAYS).alias("late")))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, revenue and the shares of returned and late lines of every supplier, also of those without lines."""
    per_order = line_totals(*store_order_tables(spark, data_dir))
    totals = per_order.groupBy(F.col("l_suppkey").alias("s_suppkey")).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("revenue").cast("decimal(28,0)")).alias("revenue"),
        *[F.sum(c).alias(c) for c in ("returned", "dated", "late")])
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return (read_table(spark, data_dir, "supplier").select("s_suppkey", "s_name").join(totals, "s_suppkey", "left")
            .select("s_suppkey", "s_name", none("lines"), none("orders"),
                    to_revenue_decimal(F.coalesce("revenue", F.lit(0))).alias("revenue"),
                    share("returned", "lines").alias("return_share"), share("late", "dated").alias("late_share")))


SUPPLIER_SCORECARD_SQL = """
WITH l AS (SELECT *, date_diff('day', CAST(o_orderdate AS DATE), CAST(l_shipdate AS DATE)) AS days
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
SELECT s.s_suppkey, s.s_name, COUNT(l_orderkey) AS lines, COUNT(DISTINCT l_orderkey) AS orders,
       CAST(COALESCE(SUM(CASE WHEN o_orderdate IS NOT NULL THEN CAST(round(l_extendedprice, 2) AS DECIMAL(12,2))
                              * (1 - CAST(round(l_discount, 2) AS DECIMAL(4,2))) END), 0) AS DECIMAL(38,4)) AS revenue,
       COUNT(*) FILTER (WHERE l_returnflag = 'R') / NULLIF(COUNT(l_orderkey), 0)::DOUBLE AS return_share,
       COUNT(*) FILTER (WHERE days > 30) / NULLIF(COUNT(days), 0)::DOUBLE AS late_share
FROM supplier s LEFT JOIN l ON l.l_suppkey = s.s_suppkey GROUP BY 1, 2
"""
