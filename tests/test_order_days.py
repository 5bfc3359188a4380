"""Days published as versions, and deadlines in working days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import order_days
from tessera.sources.versions import publish_days, published_versions, read_days
from tests.compare import assert_same

CASES = [(order_days.order_day_versions, order_days.ORDER_DAY_VERSIONS_SQL), (order_days.overdue_shipments, order_days.OVERDUE_SHIPMENTS_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)
    assert_same(fn(spark, odd_dir), duck_odd, sql)


def days(spark, *rows):
    """Made-up rows of ``(day, arrival day, value)`` in February 2026."""
    return spark.createDataFrame([(dt.date(2026, 2, d), dt.date(2026, 2, a), v) for d, a, v in rows], "dt date, arrived date, v string")


def test_a_reader_keeps_its_version_while_a_day_is_published_anew(spark, tmp_path):
    target, schema = str(tmp_path / "days"), "v string"
    values = lambda df: sorted((r.dt.day, r.v) for r in df.collect())
    first = [(1, 1, "a"), (2, 2, "b")]
    publish_days(days(spark, *first), target)
    reader = read_days(spark, target, schema)
    log = publish_days(days(spark, *first, (1, 3, "late"), (3, 3, "c")), target)
    assert values(reader) == [(1, "a"), (2, "b")]
    assert values(read_days(spark, target, schema)) == [(1, "a"), (1, "late"), (2, "b"), (3, "c")]
    assert values(read_days(spark, target, schema, as_of="2026-02-02")) == [(1, "a"), (2, "b")]
    assert {(r.dt.day, r.version, r.row_count, r.new_rows) for r in log.collect()} == {(1, 1, 1, 1), (2, 1, 1, 1), (1, 2, 2, 1), (3, 1, 1, 1)}


def test_leftovers_of_a_failed_run_are_not_read_and_reruns_publish_nothing(spark, tmp_path):
    target = str(tmp_path / "days")
    rows = days(spark, (1, 1, "a"))
    publish_days(rows, target)
    rows.withColumn("version", F.lit(2)).write.partitionBy("dt", "version").parquet(f"{target}/rows/load=broken")
    assert read_days(spark, target, "v string").count() == 1
    assert publish_days(rows, target).count() == published_versions(spark, target).count() == 1


def test_nothing_to_publish(spark, tmp_path):
    assert publish_days(days(spark), str(tmp_path / "days")).count() == 0


def test_working_days_equal_a_count_day_by_day(spark):
    holidays = [dt.date(2026, 2, 16), dt.date(2026, 2, 21)]
    first, last = dt.date(2026, 2, 7), dt.date(2026, 3, 9)
    count, expected = 0, []
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(n)
        working = day.weekday() < 5 and day not in holidays
        count += working
        expected.append((day, working, count))
    got = order_days.working_days(spark, F.lit(first), F.lit(last), [str(h) for h in holidays])
    assert [tuple(r) for r in got.orderBy("day").collect()] == expected
