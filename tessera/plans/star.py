"""Star-schema reports over the order tables (lineitem, orders, part, customer).

Line revenue is computed exactly in decimal: the extended price is rounded half
up to cents, the discount to hundredths, and revenue = price * (1 - discount).

Scale notes: lineitem is the big fact.  Joins to ``orders`` are shuffle joins
on the order key (both sides grow with the data); small dimensions (part after
pre-aggregation, customer segments, nation, region) are left to Spark's
size-checked broadcast and adaptive execution.  Aggregations run partial
aggregates before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.numeric import scaled_half_up
from tessera.functions.text import strict_json
from tessera.sources.tables import read_table
from tessera.operators.hierarchy import hierarchy_depth


def line_revenue(lineitem: DataFrame) -> DataFrame:
    """Lines with exact revenue; lines with a NULL price or discount are left out.

    ``revenue`` is an exact integer in units of 1/10000: price in cents times
    (100 - discount in hundredths).  Keeping it a long lets aggregation run on
    primitive values inside generated code; ``to_revenue_decimal`` turns a
    sum back into decimal(38,4) exactly.
    """
    cents = scaled_half_up("l_extendedprice", 2)
    hundredths = scaled_half_up("l_discount", 2)
    return (lineitem
            .where(F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull())
            .withColumn("revenue", cents * (F.lit(100) - hundredths)))


def to_revenue_decimal(c) -> "F.Column":
    """A sum of ``line_revenue`` units as an exact decimal(38,4)."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("decimal(38,0)") / F.lit(10000).cast("decimal(38,0)")).cast("decimal(38,4)")


def monthly_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year, month and product name, highest revenue first within each month.

    The part join is done after aggregating lines to (year, month, partkey),
    so the fact is reduced before the second join and part is never joined
    row by row against lineitem.
    """
    li = line_revenue(read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey", "l_extendedprice", "l_discount"))
    orders = (read_table(spark, data_dir, "orders")
              .where(F.col("o_orderdate").isNotNull())
              .select("o_orderkey", F.year("o_orderdate").alias("year"),
                      F.month("o_orderdate").alias("month")))
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_name")
    per_part = (li.join(orders, li.l_orderkey == orders.o_orderkey)
                .groupBy("year", "month", "l_partkey")
                .agg(F.sum("revenue").alias("revenue")))
    return (per_part.join(part, per_part.l_partkey == part.p_partkey)
            .groupBy("year", "month", "p_name")
            .agg(to_revenue_decimal(F.sum("revenue")).alias("revenue"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "p_name", "revenue")
            .orderBy("year", "month", F.desc("revenue"), F.asc_nulls_first("p_name")))


MONTHLY_REVENUE_BY_PRODUCT_SQL = """
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS year, CAST(month(o.o_orderdate) AS INTEGER) AS month,
       p.p_name,
       CAST(SUM(CAST(round(l.l_extendedprice, 2) AS DECIMAL(12,2))
                * (1 - CAST(round(l.l_discount, 2) AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN part p ON l.l_partkey = p.p_partkey
WHERE l.l_extendedprice IS NOT NULL AND l.l_discount IS NOT NULL AND o.o_orderdate IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2, 4 DESC, 3 NULLS FIRST
"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and counted line count per order date."""
    li = line_revenue(read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_extendedprice", "l_discount"))
    orders = (read_table(spark, data_dir, "orders").where(F.col("o_orderdate").isNotNull())
              .select("o_orderkey", F.to_date("o_orderdate").alias("order_date")))
    # Aggregate lines per order first: one row per order joins to orders.
    per_order = li.groupBy("l_orderkey").agg(F.sum("revenue").alias("revenue"),
                                             F.count(F.lit(1)).alias("lines"))
    return (per_order.join(orders, per_order.l_orderkey == orders.o_orderkey)
            .groupBy("order_date")
            .agg(to_revenue_decimal(F.sum("revenue")).alias("revenue"),
                 F.sum("lines").cast("bigint").alias("lines")))


DAILY_REVENUE_SQL = """
SELECT CAST(o.o_orderdate AS DATE) AS order_date,
       CAST(SUM(CAST(round(l.l_extendedprice, 2) AS DECIMAL(12,2))
                * (1 - CAST(round(l.l_discount, 2) AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS revenue,
       COUNT(*)::BIGINT AS lines
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE l.l_extendedprice IS NOT NULL AND l.l_discount IS NOT NULL AND o.o_orderdate IS NOT NULL
GROUP BY 1
"""


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and customers with a counted line per market segment, highest first."""
    li = line_revenue(read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_extendedprice", "l_discount"))
    per_order = li.groupBy("l_orderkey").agg(F.sum("revenue").alias("revenue"))
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    per_cust = (per_order.join(orders, per_order.l_orderkey == orders.o_orderkey)
                .groupBy("o_custkey").agg(F.sum("revenue").alias("revenue")))
    cust = read_table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment")
    return (per_cust.join(cust, per_cust.o_custkey == cust.c_custkey)
            .groupBy("c_mktsegment")
            .agg(to_revenue_decimal(F.sum("revenue")).alias("revenue"),
                 F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("c_mktsegment")))


REVENUE_BY_SEGMENT_SQL = """
SELECT c.c_mktsegment,
       CAST(SUM(CAST(round(l.l_extendedprice, 2) AS DECIMAL(12,2))
                * (1 - CAST(round(l.l_discount, 2) AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS revenue,
       COUNT(DISTINCT c.c_custkey)::BIGINT AS customers
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
WHERE l.l_extendedprice IS NOT NULL AND l.l_discount IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS FIRST
"""


def sla_breaches_daily(spark: SparkSession, data_dir: str, allowed_days: int = 30) -> DataFrame:
    """Per order date: orders shipped, orders shipped later than ``allowed_days``, worst delay."""
    ship = (read_table(spark, data_dir, "lineitem").where(F.col("l_shipdate").isNotNull())
            .groupBy("l_orderkey").agg(F.max("l_shipdate").alias("shipped_at")))
    orders = (read_table(spark, data_dir, "orders").where(F.col("o_orderdate").isNotNull())
              .select("o_orderkey", "o_orderdate"))
    delays = (orders.join(ship, orders.o_orderkey == ship.l_orderkey)
              .select(F.to_date("o_orderdate").alias("order_date"),
                      F.datediff(F.to_date("shipped_at"), F.to_date("o_orderdate")).alias("delay_days")))
    return (delays.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("delay_days") > allowed_days).alias("breaches"),
                 F.max("delay_days").cast("int").alias("max_delay")))


SLA_BREACHES_DAILY_SQL = """
WITH ship AS (SELECT l_orderkey, max(l_shipdate) AS shipped_at FROM lineitem
              WHERE l_shipdate IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(o.o_orderdate AS DATE) AS order_date,
             date_diff('day', CAST(o.o_orderdate AS DATE), CAST(s.shipped_at AS DATE)) AS delay_days
      FROM orders o JOIN ship s ON o.o_orderkey = s.l_orderkey WHERE o.o_orderdate IS NOT NULL)
SELECT order_date, COUNT(*)::BIGINT AS orders, COUNT(*) FILTER (WHERE delay_days > 30)::BIGINT AS breaches,
       CAST(max(delay_days) AS INTEGER) AS max_delay
FROM d GROUP BY 1
"""


def reconcile_order_totals(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Each order key's stated total against the sum of its line amounts."""
    lines = (read_table(spark, data_dir, "lineitem")
             .select("l_orderkey",
                     (F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))).alias("amt"))
             .groupBy("l_orderkey")
             .agg(F.sum("amt").alias("actual")))
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", F.col("o_totalprice").alias("expected"))
    j = orders.join(lines, orders.o_orderkey == lines.l_orderkey, "full_outer")
    diff = F.col("actual") - F.col("expected")
    status = (F.when(F.col("o_orderkey").isNull(), "orphan")
              .when(F.col("l_orderkey").isNull(), "unpaid")
              .when(F.abs(diff) <= tolerance, "matched")
              .otherwise("mismatched"))
    return j.select(F.coalesce("o_orderkey", "l_orderkey").alias("order_key"),
                    "expected", "actual", diff.alias("diff"), status.alias("status"))


RECONCILE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT l_orderkey, SUM(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS actual
           FROM lineitem GROUP BY 1)
SELECT COALESCE(o.o_orderkey, l.l_orderkey) AS order_key, o.o_totalprice AS expected, l.actual,
       l.actual - o.o_totalprice AS diff,
       CASE WHEN o.o_orderkey IS NULL THEN 'orphan' WHEN l.l_orderkey IS NULL THEN 'unpaid'
            WHEN abs(l.actual - o.o_totalprice) <= 0.01 THEN 'matched' ELSE 'mismatched' END AS status
FROM orders o FULL OUTER JOIN l ON o.o_orderkey = l.l_orderkey
"""


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per order with its lines nested and sorted; orders without lines get ``[]``.

    Lines are grouped per order key before the join, so each group is one
    order's lines (bounded by the order size), never a hot key of the table.
    """
    li = read_table(spark, data_dir, "lineitem")
    line = F.struct(F.col("l_linenumber").alias("linenumber"), F.col("l_partkey").alias("partkey"),
                    F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("extendedprice"))
    nested = li.groupBy("l_orderkey").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    empty = F.array().cast("array<struct<linenumber:int,partkey:bigint,quantity:double,extendedprice:double>>")
    lines = F.coalesce(F.col("lines"), empty)
    return (orders.join(nested, orders.o_orderkey == nested.l_orderkey, "left")
            .select("o_orderkey", "o_custkey", F.size(lines).alias("line_count"), lines.alias("lines")))


ORDER_DOCUMENTS_SQL = """
WITH l AS (SELECT l_orderkey, list({'linenumber': l_linenumber, 'partkey': l_partkey, 'quantity': l_quantity,
             'extendedprice': l_extendedprice} ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST,
             l_quantity NULLS FIRST, l_extendedprice NULLS FIRST) AS lines FROM lineitem GROUP BY 1)
SELECT o.o_orderkey, o.o_custkey, CAST(len(COALESCE(l.lines, [])) AS INTEGER) AS line_count,
       COALESCE(l.lines, []) AS lines
FROM orders o LEFT JOIN l ON l.l_orderkey = o.o_orderkey
"""


def customer_flat_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, nation and region snowflake collapsed into one flat dimension (chained left joins)."""
    cust = read_table(spark, data_dir, "customer").select("c_custkey", "c_name", "c_mktsegment", "c_nationkey")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name", "n_regionkey")
    region = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    nr = nation.join(region, nation.n_regionkey == region.r_regionkey, "left")
    return (cust.join(nr, cust.c_nationkey == nr.n_nationkey, "left")
            .select("c_custkey", "c_name", "c_mktsegment", "n_name", "r_name"))


CUSTOMER_FLAT_DIMENSION_SQL = """
SELECT c.c_custkey, c.c_name, c.c_mktsegment, n.n_name, r.r_name
FROM customer c LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
"""

# Role that sees every row, and the role-to-nation mapping used by default.
ADMIN_ROLE = "SYSADMIN"
DEFAULT_ENTITLEMENTS = [("ANALYST", "NATION_1"), ("ANALYST", "NATION_2")]


def filter_by_entitlement(customers: DataFrame, nation: DataFrame, mapping: DataFrame, role: str) -> DataFrame:
    """Row-level access: the admin role sees all rows, other roles rows of nations mapped to them."""
    with_nation = customers.join(nation.select("n_nationkey", "n_name"),
                                 customers.c_nationkey == nation.n_nationkey, "left")
    if role == ADMIN_ROLE:
        return with_nation
    allowed = mapping.where(F.col("role") == role).select("n_name").distinct()
    return with_nation.join(allowed, "n_name", "left_semi")


def customers_by_entitlement(spark: SparkSession, data_dir: str, role: str = "ANALYST",
                             mapping: list | None = None) -> DataFrame:
    """Customers visible to ``role`` under the nation entitlement mapping."""
    rows = DEFAULT_ENTITLEMENTS if mapping is None else mapping
    mapping_df = spark.createDataFrame(rows, "role string, n_name string")
    cust = read_table(spark, data_dir, "customer").select("c_custkey", "c_name", "c_nationkey")
    nation = read_table(spark, data_dir, "nation")
    return filter_by_entitlement(cust, nation, mapping_df, role).select("c_custkey", "c_name", "c_nationkey", "n_name")


CUSTOMERS_BY_ENTITLEMENT_SQL = """
SELECT c.c_custkey, c.c_name, c.c_nationkey, n.n_name
FROM customer c JOIN nation n ON n.n_nationkey = c.c_nationkey
WHERE n.n_name IN ('NATION_1', 'NATION_2')
"""


def second_highest_balance_per_nation(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n-th highest distinct balance per nation and how many customers hold it.

    Balances are first reduced to (nation, balance, holders); the dense rank
    then runs over distinct balances only.
    """
    cust = read_table(spark, data_dir, "customer").where(F.col("c_acctbal").isNotNull())
    per_balance = cust.groupBy("c_nationkey", "c_acctbal").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("c_nationkey").orderBy(F.desc("c_acctbal"))
    return (per_balance.withColumn("rk", F.dense_rank().over(w))
            .where(F.col("rk") == n)
            .select("c_nationkey", F.col("c_acctbal").alias("balance"), "customers"))


SECOND_HIGHEST_BALANCE_PER_NATION_SQL = """
WITH b AS (SELECT c_nationkey, c_acctbal, COUNT(*) AS customers FROM customer
           WHERE c_acctbal IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC) AS rk FROM b)
SELECT c_nationkey, c_acctbal AS balance, customers::BIGINT AS customers FROM r WHERE rk = 2
"""


def supplier_hierarchy_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and root of every supplier in the stand-in parent hierarchy.

    A supplier ``s >= 1`` has parent ``floor((s - 1) / 3)`` when that key is
    itself a supplier; otherwise (and for keys <= 0) it is a root.
    """
    sup = read_table(spark, data_dir, "supplier").select("s_suppkey")
    candidate = (sup.where(F.col("s_suppkey") >= 1)
                 .select("s_suppkey", F.floor((F.col("s_suppkey") - 1) / 3).cast("bigint").alias("cand")))
    keys = sup.select(F.col("s_suppkey").alias("cand"))
    parents = candidate.join(keys, "cand", "left_semi").select("s_suppkey", F.col("cand").alias("parent_key"))
    edges = sup.join(parents, "s_suppkey", "left")
    walked = hierarchy_depth(spark, edges, "s_suppkey", "parent_key")
    return walked.select("s_suppkey", "parent_key", F.col("depth").cast("int"), "root_key")


SUPPLIER_HIERARCHY_DEPTH_SQL = """
WITH RECURSIVE p AS (
  SELECT s.s_suppkey, CASE WHEN s.s_suppkey >= 1 AND EXISTS (SELECT 1 FROM supplier x
         WHERE x.s_suppkey = (s.s_suppkey - 1) // 3) THEN (s.s_suppkey - 1) // 3 END AS parent_key
  FROM supplier s),
w AS (SELECT s_suppkey, parent_key, s_suppkey AS node, 0 AS depth FROM p
      UNION ALL
      SELECT w.s_suppkey, w.parent_key, p.parent_key, w.depth + 1 FROM w JOIN p ON p.s_suppkey = w.node
      WHERE p.parent_key IS NOT NULL)
SELECT s_suppkey, parent_key, CAST(max(depth) AS INTEGER) AS depth, arg_max(node, depth) AS root_key
FROM w GROUP BY 1, 2
"""


def events_props_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed value of top-level key ``k`` of each event's JSON properties.

    Properties are parsed once into a VARIANT; ``k`` is kept only when it is
    a JSON integer that fits 64 bits (the variant stores it as an integer type).
    """
    ev = (read_table(spark, data_dir, "events").select("event_id", "event_type", "props")
          .withColumn("parsed", strict_json("props")))
    k_type = F.schema_of_variant(F.try_variant_get("parsed", "$.k", "variant"))
    is_int = k_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return ev.select(
        "event_id", "event_type",
        F.when(is_int, F.try_variant_get("parsed", "$.k", "bigint")).alias("k"),
        F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False)).alias("props_valid"))


EVENTS_PROPS_EXTRACT_SQL = """
SELECT event_id, event_type,
       CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k,
       COALESCE(json_valid(props) AND json_type(props) = 'OBJECT', false) AS props_valid
FROM events
"""
