"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tessera.session import build_session

TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
          "click_events", "click_requests", "api_logs", "account_txns", "invoice_lines", "seller_pages",
          "movies", "movie_ratings", "movie_tags", "product_feed", "order_updates", "contacts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app="tessera-tests",
                      extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tessera-warehouse-")})
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_views(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_views(odd_dir)
