"""Customer reports over the order tables: who to win back, who has open orders, which orders stand out.

Orders are reduced to one row per customer before they meet the customer
table, so a customer with very many orders is never held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import scaled_half_up
from tessera.sources.tables import read_table

# Days without an order after which a customer counts as lapsed.
LAPSED_DAYS = 180


def lapsed_wealthy_customers(spark: SparkSession, data_dir: str, days: int = LAPSED_DAYS) -> DataFrame:
    """Customers with a balance above average and no order in the last ``days`` days up to the latest order."""
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name", "c_nationkey", "c_acctbal")
    last = (read_table(spark, data_dir, "orders").groupBy("o_custkey")
            .agg(F.max("o_orderdate").alias("last_order")))
    since = last.agg(F.max("last_order")).scalar() - F.expr(f"INTERVAL {int(days)} DAYS")
    wealthy = customers.where(F.col("c_acctbal") > customers.agg(F.avg("c_acctbal")).scalar())
    # A customer ordered in the period exactly when their latest order lies in it.
    return (wealthy.join(last, wealthy.c_custkey == last.o_custkey, "left")
            .where(~F.coalesce(F.col("last_order") >= since, F.lit(False)))
            .select("c_custkey", "c_name", "c_nationkey", "c_acctbal", F.to_date("last_order").alias("last_order")))


LAPSED_WEALTHY_CUSTOMERS_SQL = """
SELECT c_custkey, c_name, c_nationkey, c_acctbal,
       (SELECT CAST(max(o_orderdate) AS DATE) FROM orders WHERE o_custkey = c_custkey) AS last_order
FROM customer
WHERE c_acctbal > (SELECT avg(c_acctbal) FROM customer)
  AND NOT EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey
                  AND o_orderdate >= (SELECT max(o_orderdate) FROM orders) - INTERVAL 180 DAYS)
"""


def orders_above_customer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders worth more than the mean of all orders of their customer.

    Prices are compared in whole cents, price times count against the sum, so
    equal prices never exceed their own mean by a rounding error.
    """
    orders = (read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
              .where(F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
              .withColumn("cents", scaled_half_up("o_totalprice", 2)))
    per_customer = orders.groupBy("o_custkey").agg(F.sum("cents").alias("total"), F.count(F.lit(1)).alias("n"))
    whole = "decimal(19,0)"
    return (orders.join(per_customer, "o_custkey")
            .where(F.col("cents").cast(whole) * F.col("n").cast("decimal(18,0)") > F.col("total").cast(whole))
            .select("o_orderkey", "o_custkey", "o_totalprice",
                    (F.col("total") / F.col("n") / 100).alias("customer_average")))


ORDERS_ABOVE_CUSTOMER_AVERAGE_SQL = """
WITH p AS (SELECT o_orderkey, o_custkey, o_totalprice, CAST(round(o_totalprice, 2) AS DECIMAL(18,2)) AS price
           FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL)
SELECT o_orderkey, o_custkey, o_totalprice,
       (SELECT CAST(sum(q.price) AS DOUBLE) / count(*) FROM p q WHERE q.o_custkey = p.o_custkey) AS customer_average
FROM p WHERE price * (SELECT count(*) FROM p q WHERE q.o_custkey = p.o_custkey)
             > (SELECT sum(q.price) FROM p q WHERE q.o_custkey = p.o_custkey)
"""


def customer_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with the number and value of their open orders, 0 where there are none."""
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    still_open = (read_table(spark, data_dir, "orders").where(F.col("o_orderstatus") == "O").groupBy("o_custkey")
                  .agg(F.count(F.lit(1)).alias("open_orders"),
                       F.sum(F.coalesce("o_totalprice", F.lit(0.0))).alias("open_value")))
    return (customers.join(still_open, customers.c_custkey == still_open.o_custkey, "left")
            .select("c_custkey", "c_name", F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
                    F.coalesce("open_value", F.lit(0.0)).alias("open_value")))


# The status belongs in the join condition: as a filter after the join it would drop customers without open orders.
CUSTOMER_OPEN_ORDERS_SQL = """
SELECT c_custkey, c_name, COUNT(o_orderkey)::BIGINT AS open_orders, COALESCE(SUM(o_totalprice), 0) AS open_value
FROM customer LEFT JOIN orders ON o_custkey = c_custkey AND o_orderstatus = 'O'
GROUP BY 1, 2
"""
