"""Star-schema reports compared with DuckDB SQL over the same tables."""

import pytest

from tessera.plans import star
from tests.compare import assert_same

CASES = [
    (star.monthly_revenue_by_product, star.MONTHLY_REVENUE_BY_PRODUCT_SQL, True),
    (star.daily_revenue, star.DAILY_REVENUE_SQL, False),
    (star.revenue_by_segment, star.REVENUE_BY_SEGMENT_SQL, True),
    (star.sla_breaches_daily, star.SLA_BREACHES_DAILY_SQL, False),
    (star.reconcile_order_totals, star.RECONCILE_ORDER_TOTALS_SQL, False),
    (star.customer_flat_dimension, star.CUSTOMER_FLAT_DIMENSION_SQL, False),
    (star.customers_by_entitlement, star.CUSTOMERS_BY_ENTITLEMENT_SQL, False),
    (star.second_highest_balance_per_nation, star.SECOND_HIGHEST_BALANCE_PER_NATION_SQL, False),
    (star.supplier_hierarchy_depth, star.SUPPLIER_HIERARCHY_DEPTH_SQL, False),
    (star.events_props_extract, star.EVENTS_PROPS_EXTRACT_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql, ordered):
    assert_same(fn(spark, sf_dir), duck, sql, ordered=ordered)


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, fn, sql, ordered):
    assert_same(fn(spark, odd_dir), duck_odd, sql, ordered=ordered)


def test_order_documents_round_trip(spark, sf_dir):
    from pyspark.sql import functions as F
    docs = star.order_documents(spark, sf_dir)
    li = spark.read.parquet(f"{sf_dir}/lineitem.parquet")
    orders = spark.read.parquet(f"{sf_dir}/orders.parquet")
    assert docs.count() == orders.count()
    assert docs.where(F.col("lines").isNull()).count() == 0
    back = docs.select("o_orderkey", F.explode("lines").alias("l")).select(
        "o_orderkey", "l.linenumber", "l.partkey", "l.quantity", "l.extendedprice")
    joined = li.join(orders, li.l_orderkey == orders.o_orderkey).select(
        "o_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice")
    assert back.exceptAll(joined).count() == 0 and joined.exceptAll(back).count() == 0
    assert docs.where(F.col("line_count") != F.size("lines")).count() == 0
