"""Comparison helpers: run reference SQL in DuckDB over the same Parquet
tables and compare its rows with a Spark result as a multiset."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["tickers", "flow_runs", "price_payloads", "news_payloads", "price_rows",
          "article_rows", "news_corpus", "fact_history"]


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, f"{v:.5e}"))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual_cols, actual_rows, expected_cols, expected_rows, tol=1e-6):
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y, tol) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"


def assert_matches_sql(df, root: str, sql: str, tol=1e-6):
    """The Spark DataFrame equals the DuckDB result of ``sql`` over ``root``."""
    cols, rows = duck_rows(root, sql)
    assert_rows_equal(df.columns, [tuple(r) for r in df.collect()], cols, rows, tol)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
