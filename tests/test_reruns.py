"""Reruns, time zones, broken JSON, NULL keys and hostile texts."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.keys import row_hash
from tessera.functions.text import strict_json
from tessera.operators.relational import not_in, pick_within_budget
from tessera.operators.windows import lag_lead, prev_max_bucketed, row_number_bucketed, running_sum_bucketed
from tessera.plans import clicks, orders, products, retail, sellers
from tessera.session import OUTPUT_SETTING
from tessera.sources.writers import write_compacted


def test_json_text_must_be_one_value(spark):
    good = ['{"a":1}', ' {"a":{"b":[1]}} ', "{}", "[1,2]", "3", '"x"', "null"]
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":1},"w":{"b":2}', '{"a":1', "", " ", "1,2", "]["]
    rows = spark.createDataFrame([(t, True) for t in good] + [(t, False) for t in bad] + [(None, False)], "t string, ok boolean")
    assert [r.t for r in rows.withColumn("v", strict_json("t").isNotNull()).where("v <> ok").collect()] == []


def test_windows_keep_null_keys(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 30, 7), ("a", 2, 1), ("a", 3, 9), ("a", 40, 2)], "k string, t int, v int")
    bucket, w = F.floor(F.col("t") / 10), Window.partitionBy("k").orderBy("t")
    same = lambda a, b: sorted(map(str, a.select("k", "t", "x").collect())) == sorted(map(str, b.select("k", "t", "x").collect()))
    assert same(lag_lead(rows, "k", bucket, ["t"], "v", "x", "n"), rows.withColumn("x", F.lag("v").over(w)))
    assert same(lag_lead(rows, "k", None, ["t"], "v", "x", "n"), rows.withColumn("x", F.lag("v").over(w)))
    assert same(lag_lead(rows, "k", None, ["t"], "v", "p", "n", position_name="x"), rows.withColumn("x", F.row_number().over(w)))
    assert same(running_sum_bucketed(rows, "k", None, "t", "v", "x"), rows.withColumn("x", F.sum("v").over(w)))
    assert same(row_number_bucketed(rows, "k", bucket, ["t"], "x"), rows.withColumn("x", F.row_number().over(w)))
    assert same(running_sum_bucketed(rows, "k", bucket, "t", "v", "x"), rows.withColumn("x", F.sum("v").over(w)))
    assert same(prev_max_bucketed(rows, "k", bucket, ["t"], "v", "x"),
                rows.withColumn("x", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))))


def test_compaction_keeps_rows_without_a_partition_value(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, None)], "id int, part string")
    write_compacted(rows, str(tmp_path / "out"), "part", 10)
    assert {(r.id, r.part) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {(1, "a"), (2, None), (3, None)}


def test_reruns_change_nothing(spark, small_dir, tmp_path):
    first = products.product_scd4(spark, small_dir, target=str(tmp_path / "scd4")).count()
    assert products.product_scd4(spark, small_dir, target=str(tmp_path / "scd4")).count() == first
    valid = retail.validate_invoice_lines(spark, small_dir, target=str(tmp_path / "invoices")).where("valid").count()
    retail.validate_invoice_lines(spark, small_dir, target=str(tmp_path / "invoices"))
    assert spark.read.parquet(str(tmp_path / "invoices/invoices")).count() == valid


def write_orders(spark, folder, rows):
    """Made-up order rows of ``(order, status, time)``."""
    data = spark.createDataFrame(rows, "order_id string, status string, at string")
    data.select("order_id", F.lit(1).cast("long").alias("item_id"), F.lit("c").alias("customer_id"), F.lit(1).alias("qty"),
                F.lit(5).cast("decimal(12,2)").alias("amount"), "status", F.col("at").cast("timestamp").alias("updated_at"),
                F.col("at").cast("timestamp").alias("ingested_at"), F.lit("f").alias("source_file")
                ).write.mode("overwrite").parquet(str(folder / "order_updates.parquet"))


def periods(df):
    return {(r.grain, str(r.period_start), r.paid_orders) for r in df.collect()}


def test_aggregates_follow_a_late_correction(spark, tmp_path):
    """A late row moves the only payment of 10 February to the 8th."""
    for days in (["10"], ["10", "08"]):
        write_orders(spark, tmp_path, [("o1", "PAID", f"2026-02-{day} 10:00:00") for day in days])
        got = orders.order_daily_aggregates(spark, str(tmp_path), target=str(tmp_path / "out"))
        got = periods(got)
    assert got == {("day", "2026-02-08", 1), ("month", "2026-02-01", 1)}


def test_a_refresh_replaces_only_its_months(spark, tmp_path):
    """The payment of February moves to January, but only February and March are refreshed."""
    refresh = lambda **months: periods(orders.order_daily_aggregates(spark, str(tmp_path), target=str(tmp_path / "out"), **months))
    write_orders(spark, tmp_path, [("o1", "PAID", "2026-02-03 10:00:00"), ("o2", "PAID", "2026-04-05 10:00:00")])
    april = {("day", "2026-04-05", 1), ("month", "2026-04-01", 1)}
    assert refresh() == april | {("day", "2026-02-03", 1), ("month", "2026-02-01", 1)}
    write_orders(spark, tmp_path, [("o1", "PAID", "2026-01-03 10:00:00"), ("o3", "PAID", "2026-03-01 10:00:00")])
    assert refresh(months=("2026-02-01", "2026-03-01")) == april | {("day", "2026-03-01", 1), ("month", "2026-03-01", 1)}


def test_aggregates_without_payments(spark, tmp_path):
    write_orders(spark, tmp_path, [("o1", "CREATED", "2026-02-03 10:00:00")])
    assert periods(orders.order_daily_aggregates(spark, str(tmp_path), target=str(tmp_path / "out"))) == set()


def test_a_rerun_keeps_the_audit_table(spark, small_dir, tmp_path):
    audit = lambda: spark.read.parquet(str(tmp_path / "layers/audit")).groupBy("batch_id").count().collect()
    for batch in ("monday", "monday", "tuesday"):
        orders.layered_orders(spark, small_dir, batch_id=batch, target=str(tmp_path / "layers"))
    assert {(r.batch_id, r["count"]) for r in audit()} == {("monday", 4), ("tuesday", 4)}


def test_row_hash_tells_values_apart(spark):
    rows = spark.createDataFrame([(None, "x"), ("N", "x"), ("<NULL>", "x"), ("a||b", "c"), ("a", "b||c"), ("", "x")], "a string, b string")
    assert rows.select(row_hash("a", "b")).distinct().count() == 6


def test_budget_and_not_in(spark):
    items = spark.createDataFrame([("g", 5), ("g", 5)], "part string, price int")
    assert pick_within_budget(items, "part", "price", 7).count() == 1
    ids = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    other = spark.createDataFrame([(1,)], "v int")
    assert [r.id for r in not_in(ids, "id", other, "v").collect()] == [2]
    assert not_in(ids, "id", other.where("v > 5"), "v").count() == 3


def test_seller_texts(spark):
    """Made-up texts: a line break behind a number and a percentage beyond all bounds."""
    rows = [(1, "1-16 of over 12\n results", "99999999999% positive in the last 12 months (3 ratings)"), (2, "1-16 of over 2,000 results", "94% positive lifetime (312 total ratings)")]
    pages = spark.createDataFrame([(i, p, r.replace("% positive", "% positive")) for i, p, r in rows], "seller_id int, product_count_text string, ratings_text string")
    got = {r.seller_id: r for r in sellers.metrics(pages).collect()}
    assert got[1].product_count is None and got[1].rating_pct is None and got[2].product_count == 2000


def test_a_seller_count_beyond_all_bounds(spark):
    """A made-up page whose rating count is the largest whole number."""
    pages = spark.createDataFrame([("1-2 of 3 results", f"{pct}% positive ({2**63 - 1} ratings)") for pct in (50, 101)],
                                  "product_count_text string, ratings_text string")
    assert {r.positive_ratings for r in sellers.metrics(pages).collect()} == {(2**63 - 1) * 50 // 100, None}


def test_no_excluded_country(spark, small_dir):
    assert sellers.seller_identity(spark, small_dir, exclude=[]).count() == sellers.read_sellers(spark, small_dir).count()


ZONED = """
import sys
from tessera.session import build_session
from tessera.plans import api_logs, orders, products
spark = build_session("local[2]", 2)
d = sys.argv[1]
print("RESULT", sorted(map(tuple, api_logs.api_usage_vs_quota(spark, d).collect())),
      [r.value for r in orders.order_quality_gate(spark, d).collect()], products.product_cdc_diff(spark, d).count())
"""


def test_days_are_utc_on_every_machine(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    seen = set()
    for zone in ("UTC", "Asia/Kolkata"):
        env = os.environ | {"TZ": zone, "PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}"}
        run = subprocess.run([sys.executable, "-c", ZONED, small_dir], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=120)
        seen.add(next((x for x in run.stdout.splitlines() if x.startswith("RESULT")), run.stderr[-1500:]))
    assert len(seen) == 1 and next(iter(seen)).startswith("RESULT")


def test_published_tables_outlive_checkpoints(spark, small_dir, tmp_path):
    spark.conf.set(OUTPUT_SETTING, str(tmp_path))
    try:
        rows = clicks.curate_click_events(spark, small_dir).count()
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    assert spark.read.parquet(str(tmp_path / "curated_clicks")).count() == rows
