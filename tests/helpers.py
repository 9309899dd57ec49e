"""Comparing a DataFrame with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["user_actions", "log_lines", "products", "city_areas", "funnels", "movie_area",
          "events", "nation", "region", "part", "customer"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when the DataFrame and the SQL return the same multiset of rows."""
    a, b = rows_of_spark(df), rows_of_sql(con, sql)
    if a == b:
        return ""
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
