"""The supplier scorecard, and joins of tables that are stored in buckets."""

import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import suppliers
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_scorecard_matches_sql(spark, folder, request):
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    assert_same(suppliers.supplier_scorecard(spark, request.getfixturevalue(folder)), con, suppliers.SUPPLIER_SCORECARD_SQL)


def test_bucketed_tables_are_joined_and_grouped_without_a_shuffle(spark, sf_dir):
    orders, lines = suppliers.store_order_tables(spark, sf_dir)
    per_order = suppliers.line_totals(orders, lines)
    plan = per_order._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search(r"\bExchange\b", plan)
    plain = suppliers.line_totals(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("orders", "lineitem")))
    assert "Exchange" in plain._jdf.queryExecution().executedPlan().toString()
    assert per_order.exceptAll(plain).isEmpty() and plain.exceptAll(per_order).isEmpty()


def test_larger_tables_get_more_buckets_of_one_file_each(spark, sf_dir):
    for table in suppliers.store_order_tables(spark, sf_dir, bucket_lines=3000):
        per_file = table.groupBy(F.input_file_name().alias("file")).count()
        assert per_file.count() == -(-spark.read.parquet(f"{sf_dir}/lineitem.parquet").count() // 3000)
        assert per_file.agg(F.max("count")).first()[0] < 2 * 3000
