"""File exchange and the newer reports: equality with SQL, and texts that break careless readers."""

import gzip
import json

import pytest

from tessera.plans import api_logs, clicks, customers, exchange, movies, orders
from tests.compare import assert_same

CASES = [
    (exchange.order_json_exchange, exchange.ORDER_JSON_EXCHANGE_SQL),
    (customers.customer_open_orders, customers.CUSTOMER_OPEN_ORDERS_SQL),
    (customers.lapsed_wealthy_customers, customers.LAPSED_WEALTHY_CUSTOMERS_SQL),
    (customers.orders_above_customer_average, customers.ORDERS_ABOVE_CUSTOMER_AVERAGE_SQL),
    (orders.daily_revenue_restatement, orders.DAILY_REVENUE_RESTATEMENT_SQL),
    (api_logs.outage_click_impact, api_logs.OUTAGE_CLICK_IMPACT_SQL),
    (clicks.standardise_click_codes, clicks.STANDARDISE_CLICK_CODES_SQL),
    (movies.movie_activity_timeline, movies.MOVIE_ACTIVITY_TIMELINE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_same(fn(spark, odd_dir), duck_odd, sql)


def _csv_field(v):
    return "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else repr(v)


def test_invoice_files_keep_every_text_and_set_damage_aside(spark, tmp_path):
    # Made-up invoice lines with the characters that CSV readers tend to lose.
    texts = ["a,b", 'say "hi"', '"', "two\nlines", "dos\r\nline", "tail\r", "back\\slash\\", '\\"', "  spaces ", "", None,
             "NULL", "été", ","]
    rows = [(f"i{n}", "S", t, n, "1/2/2026 3:04", 0.1 + n / 3, t, "X") for n, t in enumerate(texts)]
    broken = [("b1", "POST", "a,\n\"b\""), ("b2", "POST", None)]
    lines = [",".join(_csv_field(v) for v in r) for r in rows + broken]
    (tmp_path / "in").mkdir()
    header = exchange.INVOICE_SCHEMA.replace("\n", "")
    for part, some in enumerate([lines[:7], lines[7:], []]):
        with gzip.open(tmp_path / "in" / f"part-{part}.csv.gz", "wt", newline="", encoding="utf-8") as f:
            f.write("\n".join([f'"{header}"', *some]) + "\n")
    got = exchange.load_invoice_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert sorted((tuple(r)[:8] for r in got if not r["damaged"]), key=lambda r: r[3]) == rows
    assert sorted((tuple(r)[:3] for r in got if r["damaged"]), key=str) == broken
    assert all(set(tuple(r)[3:8]) == {None} for r in got if r["damaged"])
    raw = spark.read.parquet(str(tmp_path / "out" / "damaged=true")).select("raw_record").collect()
    assert sorted(r[0].strip() for r in raw) == sorted(lines[-2:])


def test_order_files_of_three_schemas(spark, tmp_path):
    at = "timestamp'2026-02-01 00:00:00'"
    old = spark.sql(f"SELECT 'a' AS order_id, 1L AS item_id, 2 AS qty, 'PAID' AS status, {at} AS updated_at, "
                    f"{at} AS ingested_at, 'f' AS source_file, 'legacy' AS note")
    new = spark.sql(f"SELECT 'web' AS channel, 'g' AS source_file, {at} AS ingested_at, {at} AS updated_at, 'PAID' AS status, "
                    "CAST(3 AS DECIMAL(12,2)) AS amount, 4 AS qty, 'c' AS customer_id, 5L AS item_id, 'b' AS order_id")
    old.write.parquet(str(tmp_path / "schema_version=1"))
    old.where("false").write.parquet(str(tmp_path / "schema_version=2"))
    new.write.parquet(str(tmp_path / "schema_version=3"))
    got = exchange.merge_order_files(spark, str(tmp_path)).orderBy("order_id").collect()
    assert [(r["order_id"], r["item_id"], r["customer_id"], r["qty"], r["amount"], r["channel"], r["schema_version"])
            for r in got] == [("a", 1, None, 2, None, None, 1), ("b", 5, "c", 4, 3, "web", 3)]


def test_field_report_counts_each_body_once(spark, tmp_path):
    # Made-up request bodies: nesting, arrays, a key with a dot that meets a nested path, long numbers, no object.
    deep = {"k": 1}
    for _ in range(60):
        deep = {"d": deep}
    bodies = [{"a": {"b": 1}, "a.b": 2}, {"a": [{"x": 1}], "n": None, "t": True}, {"a": {"b": "s", "c": {}}}, {}, deep]
    texts = [json.dumps(b) for b in bodies] + ['{"long": ' + "9" * 5000 + "}", '{"\\ud800": {"\\u0000": 1}}', "[1]", "{} {}", "no json", ""]
    rows = [(str(n), "POST", t.encode()) for n, t in enumerate(texts)] + [("get", "GET", b'{"g": 1}')]
    (spark.createDataFrame(rows, "request_id string, http_method string, body binary")
     .selectExpr("*", "timestamp_seconds(cast(request_id AS int)) AS received_at").where("request_id <> 'get'")
     .write.parquet(str(tmp_path / "click_requests.parquet")))
    got = {(r["path"], r["json_type"]): r for r in exchange.click_request_field_report(spark, str(tmp_path)).collect()}
    counts = {k: r["bodies"] for k, r in got.items() if not k[0].startswith("d")}
    known = {("a", "object"): 2, ("a", "array"): 1, ("a.b", "number"): 1, ("a.b", "string"): 1, ("n", "null"): 1,
             ("t", "boolean"): 1, ("a.c", "object"): 1}
    # Not every parser takes a number beyond all types, half a character or an unprintable one; what is taken counts.
    odd = {k: n for k, n in counts.items() if k not in known}
    assert counts == known | odd and set(odd.values()) <= {1}
    accepted = 5 + sum("." not in path for path, _ in odd)
    assert got["a", "object"]["share"] == pytest.approx(2 / accepted)
    assert got["a", "object"]["first_received"].timestamp() != got["a", "object"]["last_received"].timestamp()
    assert got["d." * 60 + "k", "number"]["bodies"] == 1


def test_standardising_twice_changes_nothing(spark, sf_dir, tmp_path):
    once = clicks.standardise_click_codes(spark, sf_dir, str(tmp_path / "click_events.parquet"))
    again = clicks.standardise_click_codes(spark, str(tmp_path))
    assert once.where("changed").count() > 0
    assert again.where("changed").count() == 0
