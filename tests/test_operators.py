"""Operators on small rows built here, checked against plain Spark or brute force."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import aggregates, changes, hierarchy, joins, relational, windows


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def pair(spark):
    left = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "x"), (4, "d", "z"), (6, "e", "y")],
                                 "id long, name string, department string")
    right = spark.createDataFrame([(1, "p"), (3, "q"), (5, "r"), (1, "s")], "id long, city string")
    return left, right


def test_join_kinds(pair):
    left, right = pair
    counts = {how: left.join(right, "id", how).count() for how in ["inner", "left", "right", "full",
                                                                  "left_semi", "left_anti"]}
    assert counts == {"inner": 3, "left": 6, "right": 4, "full": 7, "left_semi": 2, "left_anti": 3}
    assert relational.join_right_semi(left, right, "id").count() == 3
    assert relational.join_right_anti(left, right, "id").count() == 1
    assert left.crossJoin(right).count() == 20


def test_salted_and_hot_key_joins_equal_plain(spark):
    rng = random.Random(7)
    fact = spark.createDataFrame([(i, 1 if rng.random() < 0.9 else rng.randint(2, 50), float(i)) for i in range(3000)]
                                 + [(9999, None, 1.0)], "row_id long, key int, v double")
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(1, 60)], "key int, name string")
    plain = fact.join(dim, "key")
    same(joins.join_salted(fact, dim, "key", salts=7), plain)
    hot = relational.top_k_frequent(fact.where(F.col("key").isNotNull()), "key", 1)
    same(joins.join_hot_keys(fact, dim, "key", hot), plain.select(*joins.join_hot_keys(fact, dim, "key", hot).columns))
    same(joins.join_salted(fact, dim, "key", salts=3, how="left"), fact.join(dim, "key", "left"))
    # The hot key is spread over as many tasks as its share of the rows calls for, and the facts are read once.
    hot_join = joins.join_hot_keys(fact, dim, "key", hot, rows_per_task=300)
    same(hot_join, plain.select(*hot_join.columns))
    left = joins.join_hot_keys(fact, dim.where("key > 1"), "key", hot, how="left", rows_per_task=300)
    same(left, fact.join(dim.where("key > 1"), "key", "left").select(*left.columns))


def test_time_range_join_matches_brute_force(spark):
    ts = dt.datetime
    events = spark.createDataFrame([("e1", ts(2024, 1, 1, 10)), ("e2", ts(2024, 1, 5, 0)), ("e3", ts(2023, 12, 1))],
                                   "event_id string, event_ts timestamp")
    wins = spark.createDataFrame([("w1", ts(2024, 1, 1), ts(2024, 1, 2)), ("w2", ts(2023, 12, 31), ts(2024, 1, 1, 11)),
                                  ("w3", ts(2024, 1, 1, 9), None), ("w4", ts(2024, 1, 1, 10), ts(2024, 1, 1, 10, 1))],
                                  "window_id string, start_time timestamp, end_time timestamp")
    got = joins.join_time_range(events, wins, "event_ts", "start_time", "end_time")
    brute = events.join(wins, (F.col("event_ts") >= F.col("start_time"))
                        & (F.col("end_time").isNull() | (F.col("event_ts") < F.col("end_time"))))
    same(got.select(*brute.columns), brute)
    assert {r[0] for r in got.select("event_id").collect()} == {"e1", "e2"}


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    versions, facts = [], []
    for k in range(5):
        t = base
        for v in range(1, 6):
            nxt = t + dt.timedelta(hours=rng.randint(1, 60))
            versions.append((k, v, t, nxt if v < 5 else None))
            t = nxt
        for i in range(40):
            facts.append((k * 100 + i, k if i % 9 else None, base + dt.timedelta(hours=rng.randint(-5, 300))))
    vdf = spark.createDataFrame(versions, "product_id int, version int, valid_from timestamp, valid_to timestamp")
    fdf = spark.createDataFrame(facts, "fact_id int, item_id int, ts timestamp")
    got = joins.join_as_of(fdf, vdf, "item_id", "product_id", "ts", "valid_from", "valid_to")
    brute = fdf.join(vdf, (fdf.item_id == vdf.product_id) & (fdf.ts >= vdf.valid_from)
                     & (vdf.valid_to.isNull() | (fdf.ts < vdf.valid_to)), "left")
    assert got.count() == fdf.count()
    same(got.select(*brute.columns), brute)


def _random_rows(spark, n=2000, keys=4, seed=1):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = [(rng.choice(["hot"] * 8 + [f"k{i}" for i in range(keys)]), base + dt.timedelta(minutes=rng.randint(0, 5000)),
             i, rng.choice([None, "a", "b", "c"]), rng.randint(-5, 50)) for i in range(n)]
    return spark.createDataFrame(rows, "k string, ts timestamp, id long, v string, x long")


def test_bucketed_windows_equal_plain(spark):
    df = _random_rows(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    plain = df.select("k", "ts", "id", "v", "x", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                      F.lag("ts").over(w).alias("pt"))
    got = windows.lag_lead(df, "k", F.date_trunc("hour", "ts"), ["ts", "id"], "v", "p", "n", prev_order_name="pt")
    same(got.select(*plain.columns), plain)
    rn = windows.row_number_bucketed(df, "k", F.date_trunc("day", "ts"), ["ts", "id"], "rn")
    same(rn, df.withColumn("rn", F.row_number().over(w)))
    pm = windows.prev_max_bucketed(df, "k", F.date_trunc("day", "ts"), ["ts", "id"], "x", "pm")
    same(pm, df.withColumn("pm", F.max("x").over(w.rowsBetween(Window.unboundedPreceding, -1))))
    rs = windows.running_sum_bucketed(df, "k", F.date_trunc("day", "ts"), "ts", "x", "rs")
    same(rs, df.withColumn("rs", F.sum("x").over(Window.partitionBy("k").orderBy("ts")
                                                  .rangeBetween(Window.unboundedPreceding, 0))))
    latest = windows.latest_per_key(df, ["k"], ["ts", "id"], ["v"])
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(F.desc("ts"), F.desc("id"))))
    same(latest, want.where("r = 1").select("k", "ts", "id", "v"))


def test_exact_percentiles_and_ranks(spark):
    df = _random_rows(spark, n=3000, seed=5).withColumn("y", (F.col("x") * 1.5).cast("double"))
    got = aggregates.exact_percentiles(df, ["k"], "y", {"p10": 0.1, "med": 0.5, "p99": 0.99}, num_partitions=5)
    pdf = df.select("k", "y").toPandas()
    for r in got.collect():
        s = pdf[pdf.k == r["k"]].y
        assert r["n"] == len(s)
        for name, p in (("p10", 0.1), ("med", 0.5), ("p99", 0.99)):
            assert r[name] == pytest.approx(s.quantile(p))
    ranks = aggregates.rank_and_cume(df.select("id", "k", "y"), ["k"], "y")
    w = Window.partitionBy("k").orderBy("y")
    want = df.select("id", "k", "y", F.percent_rank().over(w).alias("pct_rank"), F.cume_dist().over(w).alias("cume"))
    same(ranks.select(*want.columns), want)


def test_percentiles_and_ranks_with_a_frequent_value(spark):
    """Nine rows in ten share one value; equal values are one row before they are put in order."""
    df = spark.range(5000).select("id", (F.col("id") % 2).alias("k"), F.when(F.col("id") % 10 > 0, 7.0).otherwise(F.col("id") / 3).alias("y"))
    w = Window.partitionBy("k").orderBy("y")
    want = df.select("id", "k", "y", F.percent_rank().over(w).alias("pct_rank"), F.cume_dist().over(w).alias("cume"))
    same(aggregates.rank_and_cume(df, ["k"], "y"), want)
    got = aggregates.exact_percentiles(df, ["k"], "y", {"low": 0.05, "med": 0.5, "top": 0.999}, with_mean=True)
    exact = df.groupBy("k").agg(*[F.percentile("y", F.lit(p)).alias(n) for n, p in (("low", 0.05), ("med", 0.5), ("top", 0.999))],
                                F.avg("y").alias("mean"), F.count("y").alias("n"))
    for r in got.join(exact.toDF("k", "a", "b", "c", "d", "e"), "k").collect():
        assert (r["low"], r["med"], r["top"], r["mean"], r["n"]) == pytest.approx((r["a"], r["b"], r["c"], r["d"], r["e"]))
    placed = aggregates.value_positions(df, ["k"], "y")
    assert placed.count() == df.select("k", "y").distinct().count()


def test_self_position_and_pattern_joins(spark):
    staff = spark.createDataFrame([(1, None, "Ann"), (2, 1, "bob"), (3, 9, "Cy_")], "id int, boss int, name string")
    got = relational.join_self(staff, "id", "boss", ["name"]).select("id", "parent_name").collect()
    assert {tuple(r) for r in got} == {(1, None), (2, "Ann"), (3, None)}
    letters = spark.createDataFrame([("x",), ("z",), ("y",)], "letter string")
    lined = relational.join_by_position(staff.select("id"), letters, [F.desc("id")], [F.col("letter")])
    assert {tuple(r) for r in lined.collect()} == {(3, "x"), (2, "y"), (1, "z")}
    assert relational.filter_pattern(staff, "name", "B%", ignore_case=True).select("id").collect() == [(2,)]
    assert relational.filter_pattern(staff, "name", "B%").count() == 0
    staff.createOrReplaceTempView("staff_of_test")
    query = "SELECT name FROM IDENTIFIER(:t) WHERE id = :id"
    assert relational.sql_pipeline(spark, query, {"t": "staff_of_test", "id": 2}).first()[0] == "bob"


def test_row_index_and_positions(spark):
    df = _random_rows(spark, n=500)
    idx = joins.row_index(df, [F.col("ts"), F.col("id")], "i")
    want = df.withColumn("i", F.row_number().over(Window.orderBy("ts", "id")) - 1)
    same(idx.select(*want.columns), want)


def test_hierarchy_depth(spark):
    edges = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 1), (6, None), (7, 6)],
                                  "n long, parent long")
    got = {r["n"]: (r["depth"], r["root_key"]) for r in hierarchy.hierarchy_depth(spark, edges, "n", "parent").collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1), 5: (1, 1), 6: (0, 6), 7: (1, 6)}


def test_cdc_round_trip(spark):
    old = spark.createDataFrame([(1, "a", "x", 10), (2, "b", "y", 20), (3, "c", "z", 30), (5, "e", None, 50)],
                                "id long, name string, city string, salary long")
    new = spark.createDataFrame([(1, "a", "x", 10), (2, "b", "y2", 20), (4, "d", "w", 40), (5, "e", "v", 50)],
                                "id long, name string, city string, salary long")
    diff = changes.cdc_diff(old, new, "id", ["name", "city", "salary"])
    ops = {r["id"]: r["cdc_op"] for r in diff.collect()}
    assert ops == {2: "U", 3: "D", 4: "I", 5: "U"}
    same(changes.cdc_apply(old, diff, "id"), new)
    empty = diff.limit(0)
    same(changes.cdc_apply(old, empty, "id"), old)


def test_scd2_properties(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base + dt.timedelta(hours=h), n, "c", p) for h, n, p in
            [(0, "a", 1.0), (1, "a", 1.0), (2, "b", 1.0), (30, "b", 2.0), (31, None, 2.0), (55, None, 2.0)]]
    rows += [(2, base, "z", "c", 5.0)]
    df = spark.createDataFrame(rows, "product_id long, updated_at timestamp, product_name string, category string, "
                                     "price double")
    v = changes.scd2_versions(df, "product_id", "updated_at", ["product_name", "category", "price"]).orderBy(
        "product_id", "version").collect()
    assert [(r.product_id, r.version, r.product_name, r.price, r.is_current) for r in v] == [
        (1, 1, "a", 1.0, False), (1, 2, "b", 1.0, False), (1, 3, "b", 2.0, False), (1, 4, None, 2.0, True),
        (2, 1, "z", 5.0, True)]
    assert all(a.valid_to == b.valid_from for a, b in zip(v[:3], v[1:4]))


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "Sales", 7000), (2, "HR", 7000), (3, "IT", 8000), (4, "HR", 5500), (5, None, 1)],
                               "id int, dept string, salary int")
    assert relational.top_k(df, [F.desc("salary")], 1).first().salary == 8000
    assert relational.not_in(df, "id", spark.createDataFrame([(1,), (None,)], "v int"), "v").count() == 0
    assert relational.not_in(df, "id", spark.createDataFrame([(1,)], "v int"), "v").count() == 4
    above = relational.above_group_average(df, "salary", ["dept"])
    assert {r.id for r in above.collect()} == {2}
    assert relational.slice_rows(df, [F.asc("id")], 1, 2).count() == 2
    assert relational.filter_missing(df, ["dept"]).count() == 1
    typed = relational.cast_columns(spark.createDataFrame([("12",), ("x",)], "a string"), {"a": "int"})
    assert [r.a for r in typed.collect()] == [12, None]
    budget = relational.pick_within_budget(df.where("dept IS NOT NULL"), "dept", "salary", 10000)
    assert {r.id for r in budget.collect()} == {1, 3, 4}


def test_text_and_udfs(spark):
    from tessera.functions import text
    from tessera.operators import udfs
    df = spark.createDataFrame([("  Hello\t  big   World \n", "abc12x3")], "s string, t string")
    r = df.select(text.collapse_spaces("s").alias("c"), text.digits_as_int("t").alias("d"),
                  text.floor_div(F.lit(-7), F.lit(2)).alias("f")).first()
    assert (r.c, r.d, r.f) == ("Hello big World", 123, -4)
    udfs.register_day_name_after(spark)
    assert spark.sql("SELECT day_name_after(DATE'2024-01-01', 2) AS d").first().d == "Wednesday"
    names = spark.createDataFrame([("Christopher", 6), ("Ann", 6), (None, 6)], "n string, w int")
    assert [r[0] for r in names.select(udfs.short_label("n", "w")).collect()] == ["Chr...", "Ann", None]
    g = udfs.grouped_udaf(spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", 2.0)], "k string, v double"), ["k"], "v")
    assert {r.k: r.v_spread for r in g.collect()} == {"a": 3.0, "b": 0.0}
    pd_out = udfs.pandas_on_spark(spark.createDataFrame([(1,), (2,)], "a long"), lambda p: p.assign(b=p.a * 2))
    assert sorted(r.b for r in pd_out.collect()) == [2, 4]
    assert isinstance(pd.__version__, str)


def test_semi_structured_helpers(spark):
    from tessera.functions import text
    # Made-up documents for the test, one deliberately not JSON.
    docs = spark.createDataFrame(
        [(1, '{"name": "Ann", "scores": [3, 4], "tags": {"a": 1, "b": 2}}'), (2, '{"Name": "x"}'), (3, "not json"),
         (4, None)], "id int, doc string")
    got = docs.select("id", text.json_path("doc", "$.name").alias("j"),
                      text.variant_path("doc", "$.scores[1]", "int").alias("s1"),
                      text.variant_path("doc", "$.name", "string").alias("n")).orderBy("id").collect()
    assert [(r.j, r.s1, r.n) for r in got] == [("Ann", 4, "Ann"), (None, None, None), (None, None, None),
                                               (None, None, None)]
    flat = text.variant_flatten(docs.where("id = 1"), "doc", "$.tags").select("key").collect()
    assert sorted(r.key for r in flat) == ["a", "b"]
    items = text.split_explode(spark.createDataFrame([("a|b||c",)], "s string"), "s", "|", with_position=True)
    assert [(r.pos, r.item) for r in items.collect()] == [(0, "a"), (1, "b"), (2, ""), (3, "c")]
    m = spark.createDataFrame([({"a": 1, "b": 2, "c": 3}, {"b": 20, "d": 4})], "base map<string,int>, ov map<string,int>")
    merged = m.select(text.map_overlay("base", "ov", ["c"]).alias("m")).first().m
    assert merged == {"a": 1, "b": 20, "d": 4}
    words = spark.createDataFrame([("call 555-1234 or 555-9876",)], "t string")
    assert words.select(text.all_matches("t", r"[0-9]{3}-[0-9]{4}")).first()[0] == ["555-1234", "555-9876"]
    assert words.select(text.title_case(F.lit("hello wORLD"))).first()[0] == "Hello World"


def test_percentiles_of_large_groups_are_exact(spark):
    """Sketches of low accuracy bracket the positions; one group holds most rows, and values repeat, are NaN or infinite."""
    import numpy as np
    draw = np.random.default_rng(3)
    values = {"big": np.concatenate([draw.normal(size=20_000), np.repeat(0.25, 9_000)]), "steps": draw.integers(0, 4, 3_000) / 2,
              None: draw.exponential(size=2_000), "small": np.array([1.0, 2.0]), "odd": np.append(draw.normal(size=900), [np.inf] * 50)}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs] + [("nan", float("nan"))] * 600 + [("nan", float(i)) for i in range(601)] + [("small", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    probs = {"least": 0.0, "low": 0.004, "median": 0.5, "p90": 0.9, "p999": 0.999, "most": 1.0}
    got = {r.k: r for r in aggregates.exact_percentiles(df, ["k"], "v", probs, with_mean=True, accuracy=100).collect()}
    for k, vs in values.items():
        assert got[k].n == len(vs)
        for name, p in probs.items():
            if k != "odd" or p < 0.9:
                assert math.isclose(got[k][name], np.quantile(vs, p), rel_tol=1e-12, abs_tol=1e-12), (k, name)
    assert got["nan"]["median"] == 600.0 and math.isnan(got["nan"]["p90"])
    alone = aggregates.exact_percentiles(df.where("k = 'big'"), [], "v", {"median": 0.5}, accuracy=100).first()
    assert alone["median"] == np.quantile(values["big"], 0.5)
