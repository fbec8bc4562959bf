"""Comparison of a job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ["counties", "states", "world", "employment", "population", "gdp", "elections", "world_static_data"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every feed of ``folder`` as a view under its table name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when the two multisets of rows agree (floats to 9 significant digits)."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"{sum(a.values())} vs {sum(b.values())} rows; "
        f"only in Spark: {only_a}; only in DuckDB: {only_b}"
    )
