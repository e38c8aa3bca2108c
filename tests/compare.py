"""Order-insensitive comparison of query results with DuckDB expected SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

LANDED = (
    "show_rows", "venue_payloads", "movie_pages", "catalog_payloads", "registry_records", "listing_html",
    "city_catalog", "movie_matches", "stored_movies", "capture_runs",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__float__") and not isinstance(v, int):
        return round(float(v), places) + 0.0
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(actual: DataFrame, sql: str, folder: str, places: int = 6, show: int = 5) -> str:
    """'' when the query and the SQL return the same multiset of rows, else a description."""
    a_cols, a_rows = spark_rows(actual)
    e_cols, e_rows = duckdb_rows(sql, folder)
    if a_cols != e_cols:
        return f"columns differ: {a_cols} vs {e_cols}"
    a = Counter(tuple(_norm(v, places) for v in r) for r in a_rows)
    e = Counter(tuple(_norm(v, places) for v in r) for r in e_rows)
    if a == e:
        return ""
    extra = list((a - e).elements())[:show]
    missing = list((e - a).elements())[:show]
    return f"{len(a_rows)} vs {len(e_rows)} rows; only in query: {extra}; only in SQL: {missing}"
