"""Helpers comparing a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDED_TABLES = ["tracker_issues", "tracker_users", "tracker_projects", "api_pages", "sync_cursors"]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(df, con, sql, ordered: bool = False, limit: int = 5):
    """Return a description of the differences, or None when equal."""
    a = spark_rows(df)
    b = duck_rows(con, sql)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    names = [c[0] for c in cols]
    if names != list(df.columns):
        return f"columns differ: spark={df.columns} duckdb={names}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if a == b:
        return None
    if len(a) != len(b):
        msg = f"row counts differ: spark={len(a)} duckdb={len(b)}"
    else:
        msg = "rows differ"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    if not only_a and not only_b:
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"{msg}; first difference at {i}: spark={x} duckdb={y}"
    return f"{msg}; spark only: {only_a}; duckdb only: {only_b}"
