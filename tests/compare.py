"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb

TABLES = ["pings", "block_shapes", "fence_shapes", "landuse_shapes", "pois", "zip_zones", "ad_requests",
          "ad_tracking", "ad_details", "packed_scores", "prior_feed", "raw_locations"]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, cols, digits=9):
    return collections.Counter(tuple(_norm(r[c], digits) for c in cols) for r in records)


def duck_rows(root: str, sql: str, cols, digits=9):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(recs, cols, digits)


def spark_rows(df, digits=9):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def diff(a, b, limit=5):
    return list((a - b).items())[:limit], list((b - a).items())[:limit]
