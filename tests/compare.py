"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDED = ["txn_feed", "customer_feed", "customer_dim", "fx_feed", "category_dim", "spend_history"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LANDED:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result; empty when equal."""
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got = normalise(spark_df.collect())
    want = normalise(expected)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    gs, ws = set(got), set(want)
    for r in sorted(gs - ws, key=_key)[:limit]:
        problems.append(f"only in spark: {r}")
    for r in sorted(ws - gs, key=_key)[:limit]:
        problems.append(f"only in sql:   {r}")
    return problems
