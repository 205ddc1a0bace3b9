"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["loan_applications", "loan_messages", "call_records", "call_reloads"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(df: DataFrame, root: str, sql: str, check_names: bool = True) -> int:
    """Assert ``df`` holds the same rows (as a multiset) and columns as ``sql``; return the row count."""
    expected_names, expected = duckdb_rows(root, sql)
    got = df.collect()
    if check_names:
        assert df.columns == expected_names, (df.columns, expected_names)
    got_n, exp_n = normalized(got), normalized(expected)
    assert len(got_n) == len(exp_n), f"{len(got_n)} rows != {len(exp_n)} expected"
    for a, b in zip(got_n, exp_n):
        assert a == b, f"\n spark:  {a}\n duckdb: {b}"
    return len(got_n)
