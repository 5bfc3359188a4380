"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(round(x, 5)) if isinstance(x, float) else str(x)) for x in row)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql, ordered: bool = False, approx: float = 1e-6):
    got_raw = spark_rows(df)
    want_raw = con.execute(sql).fetchall()
    cols = df.columns
    assert len(got_raw) == len(want_raw), f"row count {len(got_raw)} != {len(want_raw)}"
    if ordered:
        got, want = [tuple(_norm(v) for v in r) for r in got_raw], [tuple(_norm(v) for v in r) for r in want_raw]
    else:
        got, want = normalise(got_raw), normalise(want_raw)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"column count {len(g)} != {len(w)}"
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=approx, abs_tol=approx), f"row {i} {c}: {a} != {b}\n{g}\n{w}"
            else:
                assert a == b, f"row {i} col {c}: {a!r} != {b!r}\n got {g}\nwant {w}"
