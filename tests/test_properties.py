"""Property tests: change-capture round trips, idempotent merges, SCD 2 invariants, salted joins."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import changes, joins, windows
from tessera.plans.orders import incremental_merge

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

names = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
snapshot = st.dictionaries(st.integers(0, 12), st.tuples(names, st.one_of(st.none(), st.integers(0, 3))), max_size=10)


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SETTINGS
@given(old=snapshot, new=snapshot)
def test_cdc_apply_of_diff_gives_new(spark, old, new):
    schema = "id long, name string, v int"
    a = spark.createDataFrame([(k, n, v) for k, (n, v) in old.items()], schema)
    b = spark.createDataFrame([(k, n, v) for k, (n, v) in new.items()], schema)
    diff = changes.cdc_diff(a, b, "id", ["name", "v"])
    same(changes.cdc_apply(a, diff, "id"), b)


feed_rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), names, st.integers(0, 2)), max_size=25)


@SETTINGS
@given(rows=feed_rows)
def test_scd2_one_current_row_and_no_gaps(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(k, base + dt.timedelta(hours=h), n, p) for k, h, n, p in rows]
    df = spark.createDataFrame(data, "k long, ts timestamp, name string, p int").dropDuplicates(["k", "ts"])
    versions = changes.scd2_versions(df, "k", "ts", ["name", "p"]).collect()
    by_key = {}
    for r in versions:
        by_key.setdefault(r.k, []).append(r)
    for k, vs in by_key.items():
        vs.sort(key=lambda r: r.version)
        assert [r.version for r in vs] == list(range(1, len(vs) + 1))
        assert sum(r.is_current for r in vs) == 1 and vs[-1].is_current and vs[-1].valid_to is None
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to == b.valid_from and (a.name, a.p) != (b.name, b.p)


def applied_by_hand(rows):
    """Versions of a feed of (key, batch, time, name, price), row by row."""
    tops, versions = {}, {}
    missing_first = lambda row: [(x is not None, x) if x is not None else (False, 0) for x in row[1:]]
    for k, _, t, name, p in sorted(rows, key=missing_first):
        if k in tops and t <= tops[k]:
            continue
        tops[k] = t
        if not versions.get(k) or versions[k][-1][1:] != (name, p):
            versions.setdefault(k, []).append((t, name, p))
    return sorted(((k, i + 1, *v, vs[i - 1][2] if i else None, vs[i + 1][0] if i + 1 < len(vs) else None, vs[-1][2])
                   for k, vs in versions.items() for i, v in enumerate(vs)), key=str)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 3), st.integers(0, 60), names,
                               st.sampled_from([None, 1, 2])), max_size=25))
def test_versions_of_frequent_keys_equal_row_by_row_replay(spark, rows):
    base = dt.datetime(2024, 1, 1)
    rows = [(k, b, base + dt.timedelta(hours=h), n, p) for k, b, h, n, p in rows]
    feed = spark.createDataFrame(rows, "k long, batch int, ts timestamp, name string, p int")
    for rows_per_task in (1_000_000, 4, 0):
        got = changes.version_rows(feed, "k", "batch", "ts", ["name", "p"], ["name", "p"], rows_per_task)
        assert sorted(map(tuple, got.select("k", "version", "ts", "name", "p", "previous.p", "valid_to", "latest.p")
                          .collect()), key=str) == applied_by_hand(rows)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 50), st.integers(0, 9)), max_size=30),
       mark_rows=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 50), st.integers(0, 9)), max_size=6))
def test_incremental_merge_rerun_changes_nothing(spark, rows, mark_rows):
    base = dt.datetime(2024, 1, 1)
    schema = "order_id long, amount int, updated_at timestamp, ingested_at timestamp"
    src = spark.createDataFrame([(k, a, base + dt.timedelta(hours=h), base + dt.timedelta(hours=h))
                                 for k, h, a in rows], schema)
    tgt = spark.createDataFrame([(k, a, base + dt.timedelta(hours=h), base + dt.timedelta(hours=h))
                                 for k, h, a in mark_rows], schema).dropDuplicates(["order_id"])
    once = incremental_merge(tgt, src, "order_id", "updated_at", "ingested_at", ["amount", "updated_at"]).cache()
    twice = incremental_merge(once, src, "order_id", "updated_at", "ingested_at", ["amount", "updated_at"])
    same(twice, once)
    assert once.select("order_id").distinct().count() == once.count()


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=40), salts=st.integers(1, 6))
def test_salted_join_equals_plain(spark, keys, salts):
    fact = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row_id long, key int")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(0, 6, 2)] + [(2, "dup")], "key int, name string")
    same(joins.join_salted(fact, dim, "key", salts=salts), fact.join(dim, "key"))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["h", "h", "h", "x", "y"]), st.integers(0, 200),
                               st.integers(-3, 3)), max_size=40))
def test_bucketed_running_sum_equals_window(spark, rows):
    from pyspark.sql import Window
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(k, base + dt.timedelta(hours=h), v) for k, h, v in rows], "k string, ts timestamp, v int")
    got = windows.running_sum_bucketed(df, "k", F.date_trunc("day", "ts"), "ts", "v", "rs")
    want = df.withColumn("rs", F.sum("v").over(Window.partitionBy("k").orderBy("ts")
                                                .rangeBetween(Window.unboundedPreceding, 0)))
    same(got, want)
