"""Order-insensitive comparison of Spark results with DuckDB expected results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDING = ("market_pages", "book_snapshots", "spot_depth")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duckdb_rows(landing_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in LANDING:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{landing_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df, landing_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(landing_dir, sql)
    got = df.collect()
    assert list(df.columns) == list(cols), (df.columns, cols)
    g = Counter(norm(tuple(r)) for r in got)
    e = Counter(norm(tuple(r)) for r in expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
