"""Comparison of a job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = ["registry_rows", "detail_rows", "listing_pages", "index_pages", "detail_pages",
          "position_lines", "vessel_info", "port_zones", "zone_details"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, root: str, sql: str, digits: int = 6) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = normalise(s_rows, digits), normalise(d_rows, digits)
    only_s, only_d = s - d, d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in DuckDB; "
        f"spark e.g. {list(only_s)[:3]}, duckdb e.g. {list(only_d)[:3]}")
