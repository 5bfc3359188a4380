"""Retail invoice jobs: cleaning, validation, star schema, revenue reports and profiling.

Line revenue is ``quantity * unit_price`` rounded half up to cents per line,
summed exactly as decimal(18,2).  Invoice dates are ``d/M/yyyy H:mm`` text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import stable_key
from tessera.functions.numeric import cents_to_decimal, line_cents
from tessera.functions.timeparse import date_key, parse_retail
from tessera.operators.joins import broadcast_if_small
from tessera.operators.quality import profile
from tessera.operators.windows import running_sum_bucketed, top_n_per_group
from tessera.operators.modelling import build_dim_date
from tessera.session import new_run_path
from tessera.sources.tables import read_table

INVOICE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
                   "customer_id", "country"]


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with positive quantity and price and a customer, with the parsed ``invoice_ts``."""
    return (lines.where((F.col("quantity") > 0) & (F.col("unit_price") > 0) & F.col("customer_id").isNotNull())
            .withColumn("invoice_ts", parse_retail("invoice_date")))


def clean_retail_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean invoice lines; an unparseable date gives a NULL invoice_ts and the line is kept."""
    return clean_lines(read_invoices(spark, data_dir)).select(
        "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country")


RETAIL_TS = """CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
  THEN try_strptime(invoice_date, '%d/%m/%Y %H:%M') END"""

CLEAN_CTE = f"""
clean AS (SELECT *, {RETAIL_TS} AS invoice_ts, CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS amt
          FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL)
"""

CLEAN_RETAIL_ORDERS_SQL = "WITH " + CLEAN_CTE + """
SELECT invoice_no, stock_code, description, quantity, timezone('UTC', invoice_ts) AS invoice_ts, unit_price,
       customer_id, country FROM clean
"""

def invoice_rules() -> list:
    """Validation rules in reporting order: (reason, condition that breaks the rule)."""
    return [
        ("missing_quantity", F.col("quantity").isNull()),
        ("missing_price", F.col("unit_price").isNull()),
        ("bad_date", parse_retail("invoice_date").isNull()),
        ("missing_customer", F.col("customer_id").isNull()),
        ("zero_quantity", F.col("quantity") == 0),
        ("negative_quantity",
         (F.col("quantity") < 0) & ~F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))),
        ("negative_price", F.col("unit_price") < 0),
    ]


def split_rejects(df: DataFrame, rules: list) -> DataFrame:
    """Add ``reasons`` (every broken rule, in order) and ``valid`` (no reason)."""
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def validate_invoice_lines(spark: SparkSession, data_dir: str, dry_run: bool = False,
                           target: str | None = None, load_id: str | None = None) -> DataFrame:
    """Every line with its broken rules; valid lines go to the invoice table, the rest to quarantine.

    With ``dry_run`` nothing is written and the verdicts are only returned.
    Each load has its own folder in both tables, named after ``load_id`` or
    else the input folder, and a rerun replaces it.
    """
    checked = split_rejects(read_invoices(spark, data_dir), invoice_rules())
    out_cols = ["invoice_no", "stock_code", "quantity", "invoice_date", "unit_price", "customer_id", "valid",
                "reasons"]
    if dry_run:
        return checked.select(*out_cols)
    base = target or new_run_path(spark, "invoice_load")
    checked.write.mode("overwrite").parquet(f"{base}/checked")
    stored = spark.read.parquet(f"{base}/checked")
    load = load_id or hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    stored.where("valid").drop("reasons", "valid").write.mode("overwrite").parquet(f"{base}/invoices/load_id={load}")
    stored.where(~F.col("valid")).write.mode("overwrite").parquet(f"{base}/quarantine/load_id={load}")
    return stored.select(*out_cols)


VALIDATE_INVOICE_LINES_SQL = f"""
WITH r AS (SELECT *, list_filter([
  CASE WHEN quantity IS NULL THEN 'missing_quantity' END,
  CASE WHEN unit_price IS NULL THEN 'missing_price' END,
  CASE WHEN ({RETAIL_TS}) IS NULL THEN 'bad_date' END,
  CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
  CASE WHEN quantity = 0 THEN 'zero_quantity' END,
  CASE WHEN quantity < 0 AND NOT starts_with(invoice_no, 'C') THEN 'negative_quantity' END,
  CASE WHEN unit_price < 0 THEN 'negative_price' END], lambda x: x IS NOT NULL) AS reasons FROM invoice_lines)
SELECT invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, len(reasons) = 0 AS valid, reasons
FROM r
"""


def product_dimension(clean: DataFrame) -> DataFrame:
    """One row per stock_code: its stable key and most frequent description (ties: smallest)."""
    counts = (clean.where(F.col("description").isNotNull())
              .groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n")))
    chosen = (counts.withColumn("_neg", F.col("n") * -1)
              .groupBy("stock_code").agg(F.min(F.struct("_neg", "description")).alias("_m"))
              .select("stock_code", F.col("_m.description").alias("description")))
    codes = clean.select("stock_code").distinct()
    return (codes.join(chosen, "stock_code", "left")
            .select(stable_key("stock_code").alias("product_key"), "stock_code", "description"))


def star_fact(clean: DataFrame) -> DataFrame:
    """Fact at (invoice_no, stock_code) grain with product and date keys."""
    dated = clean.where(F.col("invoice_ts").isNotNull())
    return (dated.groupBy("invoice_no", "stock_code")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                 cents_to_decimal(F.sum(line_cents("quantity", "unit_price"))).alias("revenue"),
                 date_key(F.min("invoice_ts")).alias("date_key"), F.min("customer_id").alias("customer_id"))
            .select("invoice_no", stable_key("stock_code").alias("product_key"), "stock_code", "date_key",
                    "customer_id", "quantity", "revenue"))


def invoice_star_fact(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the product dimension, the date dimension and the sales fact; return the fact rows."""
    clean = clean_lines(read_invoices(spark, data_dir))
    base = target or new_run_path(spark, "invoice_star")
    product_dimension(clean).write.mode("overwrite").parquet(f"{base}/dim_product")
    fact = star_fact(clean)
    fact.write.mode("overwrite").parquet(f"{base}/fact_sales")
    stored = spark.read.parquet(f"{base}/fact_sales")
    bounds = stored.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.to_date(F.col("lo").cast("string"), "yyyyMMdd"),
                                              F.to_date(F.col("hi").cast("string"), "yyyyMMdd"))).alias("full_date"))
    build_dim_date(days).write.mode("overwrite").parquet(f"{base}/dim_date")
    return stored.select("invoice_no", "product_key", "stock_code", "date_key", "customer_id", "quantity", "revenue")


INVOICE_STAR_FACT_SQL = "WITH " + CLEAN_CTE + """
SELECT invoice_no, ('0x' || substr(md5('V' || stock_code), 1, 15))::BIGINT AS product_key, stock_code,
       CAST(strftime(min(invoice_ts), '%Y%m%d') AS INTEGER) AS date_key, min(customer_id) AS customer_id,
       SUM(quantity)::BIGINT AS quantity, CAST(SUM(amt) AS DECIMAL(18,2)) AS revenue
FROM clean WHERE invoice_ts IS NOT NULL GROUP BY invoice_no, stock_code
"""


def invoice_monthly_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and quantity per year, month and product; best sellers first within each month."""
    clean = clean_lines(read_invoices(spark, data_dir))
    fact = star_fact(clean)
    dim = product_dimension(clean).select("stock_code", "description")
    per = (fact.groupBy((F.col("date_key") / 10000).cast("int").alias("year"),
                        ((F.col("date_key") / 100).cast("int") % 100).alias("month"), "stock_code")
           .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                F.sum("revenue").cast("decimal(18,2)").alias("revenue")))
    return (per.join(dim, "stock_code", "left")
            .select("year", "month", "stock_code", "description", "quantity", "revenue")
            .orderBy("year", "month", F.desc("revenue"), "stock_code"))


INVOICE_MONTHLY_REVENUE_BY_PRODUCT_SQL = "WITH " + CLEAN_CTE + """,
d AS (SELECT stock_code, description, COUNT(*) AS n FROM clean WHERE description IS NOT NULL GROUP BY 1, 2),
dim AS (SELECT stock_code, arg_min(description, (-n, description)) AS description FROM d GROUP BY 1),
f AS (SELECT invoice_no, stock_code, min(invoice_ts) AS ts, SUM(quantity) AS quantity, SUM(amt) AS revenue
      FROM clean WHERE invoice_ts IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, f.stock_code, dim.description,
       SUM(quantity)::BIGINT AS quantity, CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
FROM f LEFT JOIN dim USING (stock_code) GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 6 DESC, 3
"""


def invoice_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct invoices and distinct customers per country, highest revenue first."""
    clean = clean_lines(read_invoices(spark, data_dir))
    return (clean.groupBy("country")
            .agg(cents_to_decimal(F.sum(line_cents("quantity", "unit_price"))).alias("revenue"),
                 F.count_distinct("invoice_no").alias("invoices"),
                 F.count_distinct("customer_id").alias("customers"))
            .orderBy(F.desc("revenue"), "country"))


INVOICE_REVENUE_BY_COUNTRY_SQL = "WITH " + CLEAN_CTE + """
SELECT country, CAST(SUM(amt) AS DECIMAL(18,2)) AS revenue, COUNT(DISTINCT invoice_no)::BIGINT AS invoices,
       COUNT(DISTINCT customer_id)::BIGINT AS customers
FROM clean GROUP BY 1 ORDER BY 2 DESC, 1
"""


def top_customers_per_country(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n customers with the highest revenue in each country (ties by customer_id)."""
    clean = clean_lines(read_invoices(spark, data_dir))
    per = (clean.groupBy("country", "customer_id")
           .agg(cents_to_decimal(F.sum(line_cents("quantity", "unit_price"))).alias("revenue")))
    top = top_n_per_group(per, ["country"], [F.desc("revenue"), F.asc("customer_id")], n)
    return top.select("country", F.col("rank").cast("int"), "customer_id", "revenue")


TOP_CUSTOMERS_PER_COUNTRY_SQL = "WITH " + CLEAN_CTE + """,
p AS (SELECT country, customer_id, CAST(SUM(amt) AS DECIMAL(18,2)) AS revenue FROM clean GROUP BY 1, 2)
SELECT country, CAST(rk AS INTEGER) AS rank, customer_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id) AS rk FROM p) WHERE rk <= 3
"""


def invoice_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, NULL share, mean, sample deviation, min, quartiles and max of quantity and unit_price."""
    return profile(read_invoices(spark, data_dir), ["quantity", "unit_price"])


INVOICE_NUMERIC_PROFILE_SQL = """
WITH l AS (SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS value FROM invoice_lines
           UNION ALL SELECT 'unit_price', unit_price FROM invoice_lines)
SELECT column_name, COUNT(value)::BIGINT AS count, COUNT(*) FILTER (WHERE value IS NULL) / COUNT(*) AS null_share,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM l GROUP BY 1
"""


def customer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per customer over invoice time; invoices at the same time share one total.

    The running sum is bucketed by invoice day, so a large customer is not
    held by one task.
    """
    clean = clean_lines(read_invoices(spark, data_dir)).where(F.col("invoice_ts").isNotNull())
    inv = (clean.groupBy("customer_id", "invoice_no")
           .agg(F.min("invoice_ts").alias("invoice_ts"),
                cents_to_decimal(F.sum(line_cents("quantity", "unit_price"))).alias("invoice_revenue")))
    out = running_sum_bucketed(inv, "customer_id", F.to_date("invoice_ts"), "invoice_ts", "invoice_revenue",
                               "running_total")
    return out.select("customer_id", "invoice_no", "invoice_ts", "invoice_revenue",
                      F.col("running_total").cast("decimal(18,2)"))


CUSTOMER_RUNNING_REVENUE_SQL = "WITH " + CLEAN_CTE + """,
i AS (SELECT customer_id, invoice_no, min(invoice_ts) AS invoice_ts, CAST(SUM(amt) AS DECIMAL(18,2)) AS invoice_revenue
      FROM clean WHERE invoice_ts IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, invoice_no, timezone('UTC', invoice_ts) AS invoice_ts, invoice_revenue,
       CAST(SUM(invoice_revenue) OVER (PARTITION BY customer_id ORDER BY invoice_ts
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total
FROM i
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on the same invoices, and how much more often than by chance they meet.

    Lines are reduced to distinct products per invoice first, and pairs are
    counted in every task before the shuffle.
    """
    on_invoice = clean_lines(read_invoices(spark, data_dir)).select("invoice_no", "stock_code").distinct()
    counts = on_invoice.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    total = on_invoice.select("invoice_no").distinct().count()
    side = lambda name: on_invoice.select("invoice_no", F.col("stock_code").alias(name))
    pairs = (side("product_a").join(side("product_b"), "invoice_no").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices")))
    known = lambda letter: broadcast_if_small(counts.select(F.col("stock_code").alias(f"product_{letter}"), F.col("n").alias(f"invoices_{letter}")))
    lift = F.col("invoices") * F.lit(float(total)) / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return (pairs.join(known("a"), "product_a").join(known("b"), "product_b")
            .select("product_a", "product_b", "invoices", "invoices_a", "invoices_b", lift.alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + CLEAN_CTE + """,
i AS (SELECT DISTINCT invoice_no, stock_code FROM clean),
n AS (SELECT stock_code, COUNT(*) AS n FROM i GROUP BY 1)
SELECT a.stock_code AS product_a, b.stock_code AS product_b, COUNT(*) AS invoices, any_value(na.n) AS invoices_a,
       any_value(nb.n) AS invoices_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT invoice_no) FROM i) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
JOIN n na ON na.stock_code = a.stock_code JOIN n nb ON nb.stock_code = b.stock_code GROUP BY 1, 2
"""
