"""Modelling operators and clustered layouts on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import modelling
from tessera.sources import writers


def test_calendar_and_dimensions(spark):
    cal = modelling.calendar(F.lit(dt.date(2024, 2, 27)), F.lit(dt.date(2024, 3, 1)), spark).collect()
    assert [r.date_key for r in cal] == [20240227, 20240228, 20240229, 20240301]
    assert cal[2].month_name == "February" and cal[2].weekday == "Thursday"
    sales = spark.createDataFrame([(1, "p1", "Shoes", True, "web"), (2, "p1", "Shoes", False, "web"),
                                   (3, "p2", None, True, None)], "id int, code string, cat string, paid boolean, ch string")
    dim = modelling.build_dimension(sales, ["code"], ["cat"], "product_key")
    assert dim.count() == 2 and dim.select("product_key").distinct().count() == 2
    facts, junk = modelling.junk_dimension(sales, ["paid", "ch"], "flag_key")
    assert junk.count() == 3 and "paid" not in facts.columns
    assert modelling.factless_fact(sales, ["code", "ch"]).count() == 2


def test_snapshot_drill_and_ratio(spark):
    mv = spark.createDataFrame([("a", dt.date(2024, 1, 1), 5), ("a", dt.date(2024, 1, 3), -2),
                                ("b", dt.date(2024, 1, 2), 7), ("a", dt.date(2024, 1, 1), 1)],
                               "acct string, d date, amt int")
    snap = {(r.acct, r.d.day): (r.net_amount, r.balance) for r in modelling.periodic_snapshot(mv, "acct", "d", "amt")
            .collect()}
    assert snap == {("a", 1): (6, 6), ("a", 2): (0, 6), ("a", 3): (-2, 4), ("b", 2): (7, 7), ("b", 3): (0, 7)}
    left = spark.createDataFrame([(1, 10)], "d int, clicks long")
    right = spark.createDataFrame([(2, 3)], "d int, orders long")
    got = {r.d: (r.clicks, r.orders) for r in modelling.drill_across(left, right, ["d"]).collect()}
    assert got == {1: (10, 0), 2: (0, 3)}
    r = modelling.ratio_metric(spark.createDataFrame([("x", 1, 4), ("x", 1, 0), ("y", 1, 0)], "k string, n int, d int"),
                               ["k"], F.col("n"), F.col("d"), "rate")
    assert {x.k: x.rate for x in r.collect()} == {"x": 0.5, "y": None}


def test_zorder_layout_keeps_rows(spark, tmp_path):
    df = spark.range(2000).select((F.col("id") % 97).alias("a"), (F.col("id") % 89).cast("double").alias("b"))
    writers.write_clustered(df, str(tmp_path / "z"), ["a", "b"], 4, zorder=True)
    back = spark.read.parquet(str(tmp_path / "z"))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_layout_report_matches_brute_force(spark, tmp_path):
    from tessera.plans.clicks import layout_report
    rows = [(f"u{v:03d}",) for v in [1, 5, 9, 3, 4, 20, 25, 30, 7, 8, 26]]
    # Four files with ranges [u001, u009], [u003, u004], [u020, u030], [u007, u026].
    chunks = [rows[0:3], rows[3:5], rows[5:8], rows[8:11]]
    for i, ch in enumerate(chunks):
        spark.createDataFrame(ch, "user_id string").coalesce(1).write.mode("append").parquet(str(tmp_path / "l"))
    df = spark.read.parquet(str(tmp_path / "l"))
    got = {(r.min_value, r.max_value): (r.rows, r.overlapping_files) for r in layout_report(df, "user_id").collect()}
    ranges = [(min(c)[0], max(c)[0]) for c in chunks]
    for lo, hi in ranges:
        brute = sum(1 for a, b in ranges if (a, b) != (lo, hi) and a <= hi and b >= lo)
        assert got[(lo, hi)][1] == brute


def test_compaction_file_counts(spark, tmp_path):
    df = spark.range(3000).select((F.col("id") % 3).alias("p"), F.col("id"))
    files = writers.write_compacted(df, str(tmp_path / "c"), "p", bytes_per_row=100.0, target_bytes=40_000)
    assert files == 3 * 3
    back = spark.read.parquet(str(tmp_path / "c"))
    assert back.exceptAll(df.select("id", "p")).count() == 0 and back.count() == 3000
    per_part = back.select("p", F.col("_metadata.file_path").alias("f")).distinct().groupBy("p").count().collect()
    assert all(r["count"] <= 3 for r in per_part)
