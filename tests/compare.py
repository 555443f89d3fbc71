"""Multiset comparison of Spark results with DuckDB results, tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shooting_victims", "crime_incidents", "published_victims", "court_lookups", "stat_pages",
          "homicide_ledger", "city_limits", "area_boundaries", "street_centerlines", "street_network"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits) if abs(f) < 1e9 else round(f, 2)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values, digits: int = 6) -> list:
    return sorted((tuple(norm(x, digits) for x in r) for r in values), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
