"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "visits",
    "outlets",
    "key_account_times",
    "sub_channel_times",
    "key_account_aliases",
    "planned_overrides",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, duck_rows, places: int = 6) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the DuckDB result."""
    a, b = normalise(spark_rows, places), normalise(duck_rows, places)
    return a - b, b - a
