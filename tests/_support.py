"""Shared helpers for tests: result normalisation and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["web_events", "web_visitors", "site_pages", "ad_campaigns", "basket_lines",
          "product_tree", "ledger_txns", "node_stays", "plan_changes", "mart_weekly",
          "pizza_lines", "runner_trips", "customer", "part", "orders", "lineitem", "supplier",
          "nation", "region"]


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def norm_rows(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, expected_rows, tol=1e-6):
    got = norm_rows(spark_rows(spark_df))
    exp = norm_rows(expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}\n{got[:5]}\n{exp[:5]}"
    for g, e in zip(got, exp):
        assert len(g) == len(e), (g, e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
