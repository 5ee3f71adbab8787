"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "status_events", "listing_snapshots", "metro_counties", "state_names", "national_inventory",
    "sentiment_sheet", "sentiment_readings", "survey_docs", "indicator_reports", "zip_shapes",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()], df.columns


def rows_of_duck(con, sql: str):
    rel = con.sql(sql)
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()], rel.columns


def compare(df, con, sql: str):
    """Returns a message on mismatch, else None."""
    got, gcols = rows_of_spark(df)
    want, wcols = rows_of_duck(con, sql)
    if list(gcols) != list(wcols):
        return f"columns differ: {gcols} vs {wcols}"
    if Counter(got) != Counter(want):
        g, w = Counter(got), Counter(want)
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        return f"rows differ: spark {len(got)} duck {len(want)}; spark-only {extra}; duck-only {missing}"
    return None
