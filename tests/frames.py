"""Helpers that compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("stock_panel", "test_predictions", "tbill_daily", "index_monthly")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_canon(x, digits) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def canonical_rows(rows, digits: int = 7):
    out = [tuple(_canon(v, digits) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_rows, duck_rows, digits: int = 7, label: str = ""):
    a = canonical_rows(spark_rows, digits)
    b = canonical_rows(duck_rows, digits)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} reference rows"
    tol = 2 * 10.0 ** (-digits)
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, tol), f"{label}: row {i} differs\n spark: {x}\n   ref: {y}"


def _close(x, y, tol) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return x == y or abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return x == y


def compare_with_sql(df, con, sql: str, digits: int = 7, label: str = ""):
    cols = df.columns
    duck_rel = con.sql(sql)
    duck_cols = duck_rel.columns
    assert [c.lower() for c in duck_cols] == [c.lower() for c in cols], f"{label}: columns {cols} vs {duck_cols}"
    assert_same_rows(df.collect(), duck_rel.fetchall(), digits, label)
