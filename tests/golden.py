"""A small, hand-worked case: every row below is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldvisits import schemas

DEFAULT_START = dt.datetime(2019, 6, 3, 8, 0)
DEFAULT_END = dt.datetime(2019, 6, 3, 9, 0)
LOADED = dt.datetime(2019, 11, 2, 2, 0)

# (code, type, account, execution start, minutes, changes)
VISIT_ROWS = [
    ("A1", "ZR", "0001", "2019-06-03 08:00", 30, {}),
    ("Ax", "MERCH", "0001", "2019-06-03 14:00", 15, {}),
    ("Am", "MERCH", "0001", "2019-06-04 08:00", 75, {}),
    ("A2", "ZR", "0001", "2019-06-05 08:00", 0, {}),
    ("BX", "MERCH", "0002", "2019-06-03 09:00", 30, {}),
    ("BBX", "MERCH", "0002", "2019-06-03 09:00", 30, {}),
    ("Bb", "MERCH", "0002", "2019-06-04 09:00", 60, {}),
    ("C1", "ZR", "0003", "2019-06-03 08:00", 60, {}),
    ("C2", "ZR", "0003", "2019-06-04 08:00", None, {}),
    ("D1", "ZR", "0004", "2019-06-03 08:00", 600, {}),
    ("DM", "MERCH", "0004", "2019-06-04 08:00", 120, {}),
    ("D2", "ZR", "0004", "2019-06-05 08:00", 601, {}),
    ("E1", "ZR", "0005", "2019-06-03 08:00", 360, {}),
    ("EX", "MERCH", "0005", "2019-06-03 18:00", -60, {}),
    ("F1", "ZR", "0006", "2019-06-03 08:00", 1.5, {"planned_end": dt.datetime(2019, 11, 1)}),
    ("G1", "ZR", "junk", "2019-06-03 08:00", 10, {}),
    ("GX", "MERCH", "junk", "2019-06-03 23:50", 30, {}),
    ("A3", "OTHER", "0001", "2019-06-06 08:00", 10, {}),
    ("A4", "ZR", "0001", "2019-06-07 08:00", 10, {"status": "OPEN"}),
    ("A5", "ZR", "0001", "2019-06-08 08:00", 10, {"source": "EXT"}),
    ("A6", "ZR", "0001", "2019-06-09 08:00", 10, {"planned_end": dt.datetime(2019, 11, 1, 0, 0, 1)}),
    ("A7", "ZR", "0001", "2019-06-10 08:00", 10, {"planned_start": dt.datetime(2019, 5, 31, 23, 59, 59)}),
]

OUTLET_ROWS = [
    (1, "Alpha", "1,200", "North  FL", "ACME SUPERMARKETS IN", "Retail", "HOUSEHOLD"),
    (2, "Beta", "300 cs", "North  FL", "SOLO", "Retail", "BUILDING"),
    (3, "Gamma", "n/a", "South  FL  FL", "INDIE", "Retail", "MACHINERY"),
    (4, "Delta", "900", "South  FL  FL", "ACME SUPERMARKETS IN", "Retail", "HOUSEHOLD"),
    (5, "Echo", "50", "West", "INDIE", "Retail", "MACHINERY"),
]


def _visit(code, vtype, account, start, minutes, changes):
    s = dt.datetime.strptime(start, "%Y-%m-%d %H:%M")
    end = None if minutes is None else s + dt.timedelta(minutes=minutes)
    row = {
        "visit_code": code,
        "visit_type": vtype,
        "account": account,
        "account_name": "N" + account,
        "planned_start": DEFAULT_START,
        "planned_end": DEFAULT_END,
        "execution_start": s.strftime("%Y-%m-%d %H:%M:%S"),
        "execution_end": None if end is None else end.strftime("%Y-%m-%d %H:%M:%S"),
        "status": "FINAL",
        "source": "INT",
        "loaded_at": LOADED,
    }
    row.update(changes)
    return tuple(row[f] for f in schemas.VISITS.fieldNames())


def visits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([_visit(*r) for r in VISIT_ROWS], schemas.VISITS)


def outlets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(OUTLET_ROWS, schemas.OUTLETS)


def key_account_aliases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("ACME SUPERMARKETS IN", "ACME SUPERMARKETS INC")], schemas.KEY_ACCOUNT_ALIASES
    )


def key_account_times(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("ACME SUPERMARKETS INC", 45.0), ("BOLT", 60.0), ("SOLO", None)], schemas.KEY_ACCOUNT_TIMES
    )


def sub_channel_times(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("HOUSEHOLD", 35.0), ("BUILDING", 22.9), ("FURNITURE", 0.0), ("AUTOMOBILE", None)],
        schemas.SUB_CHANNEL_TIMES,
    )


def planned_overrides(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(4, 270.0), (10, 420.0)], schemas.PLANNED_OVERRIDES)


def write_tables(spark: SparkSession, folder: str) -> None:
    """Store the case as a folder of Parquet tables."""
    for name, make in (
        ("visits", visits),
        ("outlets", outlets),
        ("key_account_aliases", key_account_aliases),
        ("key_account_times", key_account_times),
        ("sub_channel_times", sub_channel_times),
        ("planned_overrides", planned_overrides),
    ):
        make(spark).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
