"""Jobs that combine two subject areas, compared with DuckDB SQL."""

import pytest

from tessera.plans import clicks, orders
from tests.compare import assert_same

CASES = [
    (orders.order_price_as_of, orders.ORDER_PRICE_AS_OF_SQL),
    (clicks.clicks_vs_orders_by_day, clicks.CLICKS_VS_ORDERS_BY_DAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_same(fn(spark, odd_dir), duck_odd, sql)
