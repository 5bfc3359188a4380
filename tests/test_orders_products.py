"""Order and product jobs compared with DuckDB SQL, plus change-capture laws."""

import pytest

from tessera.plans import orders, products
from tests.compare import assert_same

CASES = [
    (orders.order_outcomes, orders.ORDER_OUTCOMES_SQL),
    (orders.purge_invalid_order_rows, orders.PURGE_INVALID_ORDER_ROWS_SQL),
    (orders.layered_orders, orders.LAYERED_ORDERS_SQL),
    (orders.incremental_order_merge, orders.INCREMENTAL_ORDER_MERGE_SQL),
    (orders.order_quality_gate, orders.ORDER_QUALITY_GATE_SQL),
    (orders.order_status_dates, orders.ORDER_STATUS_DATES_SQL),
    (orders.order_daily_aggregates, orders.ORDER_DAILY_AGGREGATES_SQL),
    (orders.order_amount_adjustments, orders.ORDER_AMOUNT_ADJUSTMENTS_SQL),
    (products.product_state_as_of, products.STATE_AS_OF_SQL),
    (products.product_restore_as_of, products.STATE_AS_OF_SQL),
    (products.product_change_history, products.CHANGE_HISTORY_SQL),
    (products.product_scd0, products.SCD0_SQL),
    (products.product_scd1, products.SCD1_SQL),
    (products.product_scd2, products.SCD2_SQL),
    (products.product_scd3, products.SCD3_SQL),
    (products.product_scd4, products.SCD4_SQL),
    (products.product_scd6, products.SCD6_SQL),
    (products.product_cdc_diff, products.CDC_DIFF_SQL),
    (products.product_cdc_apply, products.CDC_APPLY_SQL),
    (products.product_expire_history, products.EXPIRE_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_same(fn(spark, odd_dir), duck_odd, sql)


def test_quality_gate_blocks_publishing(spark, sf_dir, tmp_path):
    import os
    gate = orders.order_quality_gate(spark, sf_dir, publish_to=str(tmp_path / "published"))
    passed = orders.publish_allowed(gate)
    assert os.path.exists(tmp_path / "published") == passed
    audit = str(tmp_path / "audit")
    first = orders.order_quality_gate(spark, sf_dir, run_id="r1", audit=audit)
    orders.order_quality_gate(spark, sf_dir, run_id="r2", audit=audit)
    assert spark.read.parquet(audit).count() == 2 * first.count()
