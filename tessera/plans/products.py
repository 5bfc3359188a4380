"""Product master jobs: slowly changing dimensions, change capture and history.

``product_feed`` is a change log delivered in daily batches: op I/U/D with
the source change time ``updated_at``.  All product dimensions share the
same applied rows: I and U rows applied batch by batch in (batch_date,
updated_at) order, where a row not later than the product's last applied
row is stale.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timeparse import utc_midnight
from tessera.operators.changes import cdc_apply, cdc_diff, scd1_state, version_rows
from tessera.operators.history import change_counts, state_as_of
from tessera.operators.windows import latest_per_key
from tessera.session import new_run_path
from tessera.sources.tables import read_table

KEY = "product_id"
TRACKED = ["product_name", "category", "price"]
# Column order used to break ties between rows of equal time deterministically.
TIE = ["op", "product_name", "category", "price"]


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_feed")


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of every product, with the values before each and the latest ones (see ``version_rows``)."""
    feed = read_feed(spark, data_dir).where(F.col("op").isin("I", "U"))
    return version_rows(feed, KEY, "batch_date", "updated_at", TIE, TRACKED)


def _write_new(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    path = target or new_run_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def product_scd1(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type 1: name and price overwritten in place when they change, category never; new products inserted.

    The new dimension state is written to a new location, never over the table being read.
    """
    state = scd1_state(product_versions(spark, data_dir), KEY, "updated_at",
                       ["product_name", "price"], ["category"])
    out = state.select(KEY, "product_name", "category", "price", "last_updated")
    return _write_new(spark, out, "product_dim_scd1", target).select(KEY, "product_name", "category", "price",
                                                                     "last_updated")


def product_scd0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 0: each product keeps the values of its first applied row forever, which is its first row of all."""
    feed = read_feed(spark, data_dir).where(F.col("op").isin("I", "U"))
    first = latest_per_key(feed, [KEY], ["batch_date", "updated_at", *TIE], [], newest=False)
    return first.select(KEY, "product_name", "category", "price", F.col("updated_at").alias("inserted_at"))


def product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2: a change in name, category or price closes the current version and opens the next."""
    return product_versions(spark, data_dir).select(
        KEY, "version", *TRACKED, F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def product_scd3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3: current values plus the price held before the latest price change."""
    changed = (F.col("version") > 1) & ~F.col("price").eqNullSafe(F.col("previous.price"))
    state = product_versions(spark, data_dir).groupBy(KEY).agg(
        F.max(F.struct("version", *TRACKED)).alias("now"),
        F.max(F.when(changed, F.struct("version", "updated_at", "previous.price"))).alias("change"))
    return state.select(KEY, *[f"now.{c}" for c in TRACKED], F.col("change.price").alias("previous_price"),
                        F.col("change.updated_at").alias("price_changed_at"))


def product_scd4(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type 4: a current table overwritten in place plus a history table of every change.

    Returns the history rows; the current table (last history row per
    product) is written beside the history.  Only changes that the history
    does not hold yet are appended, so a rerun adds nothing.
    """
    changes = product_versions(spark, data_dir)
    history = changes.select(KEY, F.col("updated_at").alias("changed_at"),
                             F.when(F.col("version") == 1, "insert").otherwise("update").alias("change"), *TRACKED)
    base = target or new_run_path(spark, "product_dim_scd4")
    try:
        known = spark.read.schema(history.schema).parquet(f"{base}/history").select(KEY, "changed_at")
        # Written beside the history first, since a table cannot be appended to while it is read.
        fresh = f"{base}/loads/{uuid.uuid4().hex}"
        history.join(known, [KEY, "changed_at"], "left_anti").write.parquet(fresh)
        history = spark.read.schema(history.schema).parquet(fresh)
    except AnalysisException:  # the first load
        pass
    history.write.mode("append").parquet(f"{base}/history")
    stored = spark.read.parquet(f"{base}/history")
    current = latest_per_key(stored, [KEY], ["changed_at"], TRACKED)
    current.write.mode("overwrite").parquet(f"{base}/current")
    return stored.select(KEY, "changed_at", "change", *TRACKED)


def product_scd6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 6: versions carrying the current price and the previous version's price."""
    return product_versions(spark, data_dir).select(
        KEY, "version", *TRACKED, F.col("latest.price").alias("current_price"),
        F.col("previous.price").alias("previous_price"), F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def product_state(spark: SparkSession, data_dir: str, point, inclusive: bool) -> DataFrame:
    feed = read_feed(spark, data_dir)
    st = state_as_of(feed, KEY, "updated_at", point, inclusive, ["updated_at", "batch_date"], TRACKED)
    return st.where(F.col("op").isin("I", "U")).select(KEY, *TRACKED, "updated_at")


def product_state_as_of(spark: SparkSession, data_dir: str, point: str = "2026-02-15T00:00:00",
                        inclusive: bool = True) -> DataFrame:
    """Products as they stood at ``point``, rebuilt from the change log (AT or BEFORE)."""
    return product_state(spark, data_dir, point, inclusive)


def product_restore_as_of(spark: SparkSession, data_dir: str, point: str = "2026-02-15T00:00:00",
                          inclusive: bool = True, target: str | None = None) -> DataFrame:
    """Write an independent copy of the product table as of ``point`` to a new table."""
    return _write_new(spark, product_state(spark, data_dir, point, inclusive), "product_restore", target)


def product_snapshot(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Products at the end of UTC day ``day`` (changes before the next midnight)."""
    return product_state(spark, data_dir, utc_midnight(day, 1), False).select(KEY, *TRACKED)


def product_cdc_diff(spark: SparkSession, data_dir: str, d1: str = "2026-02-10", d2: str = "2026-02-20") -> DataFrame:
    """Products inserted, updated or deleted between the end-of-day snapshots of d1 and d2."""
    return cdc_diff(product_snapshot(spark, data_dir, d1), product_snapshot(spark, data_dir, d2), KEY, TRACKED)


def product_cdc_apply(spark: SparkSession, data_dir: str, d1: str = "2026-02-10", d2: str = "2026-02-20") -> DataFrame:
    """Apply the d1-to-d2 change set to snapshot(d1); the result equals snapshot(d2)."""
    old = product_snapshot(spark, data_dir, d1)
    return cdc_apply(old, product_cdc_diff(spark, data_dir, d1, d2), KEY).select(KEY, *TRACKED)


def product_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates, deletes and unknown ops per delivered batch (identical rows once)."""
    return change_counts(read_feed(spark, data_dir), "batch_date", KEY)


def product_expire_history(spark: SparkSession, data_dir: str, cutoff: str = "2026-02-10T00:00:00",
                           target: str | None = None) -> DataFrame:
    """Collapse changes up to ``cutoff`` into one base row per product; later changes stay as they are.

    The collapsed log replaces the retained one by being written as a new
    version; state at any point >= cutoff is the same on both logs.
    """
    feed = read_feed(spark, data_dir).where(F.col("op").isNotNull())
    cols = [KEY, *TRACKED, "op", "updated_at", "batch_date"]
    base = (state_as_of(feed, KEY, "updated_at", cutoff, True, ["updated_at", "batch_date"], TRACKED)
            .select(KEY, *TRACKED, F.lit("I").alias("op"), "updated_at", "batch_date"))
    later = feed.where(F.col("updated_at") > F.lit(cutoff).cast("timestamp")).select(*cols)
    return _write_new(spark, base.unionByName(later), "product_log_expired", target).select(*cols)


STATE_AS_OF_SQL = """
SELECT product_id, product_name, category, price, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, batch_date DESC, op DESC,
         product_name DESC, category DESC, price DESC) AS rn
  FROM product_feed WHERE op IS NOT NULL AND updated_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00')
WHERE rn = 1 AND op IN ('I', 'U')
"""

CHANGE_HISTORY_SQL = """
SELECT batch_date, COUNT(*) FILTER (WHERE op = 'I')::BIGINT AS inserts, COUNT(*) FILTER (WHERE op = 'U')::BIGINT AS updates,
       COUNT(*) FILTER (WHERE op = 'D')::BIGINT AS deletes,
       COUNT(*) FILTER (WHERE op IS NULL OR op NOT IN ('I', 'U', 'D'))::BIGINT AS unknown,
       COUNT(DISTINCT product_id)::BIGINT AS products
FROM (SELECT DISTINCT * FROM product_feed) GROUP BY 1
"""

# Applied rows of the product dimensions, in SQL: stale rows removed by a running maximum.
APPLIED_CTE = """
applied AS (
  SELECT * FROM (
    SELECT *, max(updated_at) OVER (PARTITION BY product_id ORDER BY batch_date, updated_at, op, product_name,
             category, price ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
    FROM product_feed WHERE op IN ('I', 'U'))
  WHERE pm IS NULL OR updated_at > pm),
chg AS (
  SELECT *, lag(product_name) OVER w AS p_name, lag(category) OVER w AS p_cat, lag(price) OVER w AS p_price,
         row_number() OVER w AS pos
  FROM applied WINDOW w AS (PARTITION BY product_id ORDER BY updated_at))
"""

SCD2_SQL = "WITH " + APPLIED_CTE + """,
starts AS (SELECT * FROM chg WHERE pos = 1 OR product_name IS DISTINCT FROM p_name
           OR category IS DISTINCT FROM p_cat OR price IS DISTINCT FROM p_price)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, product_name, category, price,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)
"""

SCD1_SQL = "WITH " + APPLIED_CTE + """
SELECT product_id, arg_max_null(product_name, updated_at) AS product_name,
       arg_min_null(category, updated_at) AS category, arg_max_null(price, updated_at) AS price,
       max(updated_at) FILTER (WHERE pos = 1 OR product_name IS DISTINCT FROM p_name
                                OR price IS DISTINCT FROM p_price) AS last_updated
FROM chg GROUP BY 1
"""

SCD0_SQL = "WITH " + APPLIED_CTE + """
SELECT product_id, product_name, category, price, updated_at AS inserted_at FROM chg WHERE pos = 1
"""

SCD3_SQL = "WITH " + APPLIED_CTE + """,
pc AS (SELECT product_id, arg_max_null(p_price, updated_at) AS previous_price, max(updated_at) AS price_changed_at
       FROM chg WHERE pos > 1 AND price IS DISTINCT FROM p_price GROUP BY 1),
cur AS (SELECT product_id, arg_max_null(product_name, updated_at) AS product_name,
               arg_max_null(category, updated_at) AS category, arg_max_null(price, updated_at) AS price
        FROM chg GROUP BY 1)
SELECT cur.product_id, product_name, category, price, previous_price, price_changed_at
FROM cur LEFT JOIN pc USING (product_id)
"""

SCD4_SQL = "WITH " + APPLIED_CTE + """
SELECT product_id, updated_at AS changed_at, CASE WHEN pos = 1 THEN 'insert' ELSE 'update' END AS change,
       product_name, category, price
FROM chg WHERE pos = 1 OR product_name IS DISTINCT FROM p_name OR category IS DISTINCT FROM p_cat
               OR price IS DISTINCT FROM p_price
"""

SCD6_SQL = "WITH v AS (" + SCD2_SQL + """)
SELECT product_id, version, product_name, category, price,
       first_value(price) OVER (PARTITION BY product_id ORDER BY version DESC) AS current_price,
       lag(price) OVER (PARTITION BY product_id ORDER BY version) AS previous_price,
       valid_from, valid_to, is_current
FROM v
"""


def _snapshot_sql(day_end: str) -> str:
    return f"""
SELECT product_id, product_name, category, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, batch_date DESC, op DESC,
         product_name DESC, category DESC, price DESC) AS rn
  FROM product_feed WHERE op IS NOT NULL AND updated_at < TIMESTAMPTZ '{day_end} 00:00:00+00')
WHERE rn = 1 AND op IN ('I', 'U')"""


CDC_DIFF_SQL = f"""
WITH a AS ({_snapshot_sql('2026-02-11')}), b AS ({_snapshot_sql('2026-02-21')})
SELECT COALESCE(a.product_id, b.product_id) AS product_id,
       CASE WHEN a.product_id IS NULL THEN 'I' WHEN b.product_id IS NULL THEN 'D' ELSE 'U' END AS cdc_op,
       CASE WHEN b.product_id IS NULL THEN a.product_name ELSE b.product_name END AS product_name,
       CASE WHEN b.product_id IS NULL THEN a.category ELSE b.category END AS category,
       CASE WHEN b.product_id IS NULL THEN a.price ELSE b.price END AS price
FROM a FULL OUTER JOIN b ON a.product_id = b.product_id
WHERE a.product_id IS NULL OR b.product_id IS NULL OR a.product_name IS DISTINCT FROM b.product_name
   OR a.category IS DISTINCT FROM b.category OR a.price IS DISTINCT FROM b.price
"""

CDC_APPLY_SQL = _snapshot_sql("2026-02-21")

EXPIRE_HISTORY_SQL = """
WITH s AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, batch_date DESC, op DESC,
         product_name DESC, category DESC, price DESC) AS rn
  FROM product_feed WHERE op IS NOT NULL AND updated_at <= TIMESTAMPTZ '2026-02-10 00:00:00+00')
  WHERE rn = 1 AND op IN ('I', 'U'))
SELECT product_id, product_name, category, price, 'I' AS op, updated_at, batch_date FROM s
UNION ALL
SELECT product_id, product_name, category, price, op, updated_at, batch_date FROM product_feed
WHERE op IS NOT NULL AND updated_at > TIMESTAMPTZ '2026-02-10 00:00:00+00'
"""
