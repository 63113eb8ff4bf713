"""Whole, exact results when one outlet holds a large share of the visits.

The visit log below gives outlet 1 two fifths of all rows and unreadable
account texts another tenth.  The outlet totals are checked against a count
done in plain Python, once with the master broadcast and once with every join
forced to a shuffle and AQE told to split skewed partitions, so the hot
outlet's rows really meet in shuffled partitions.  Every row is made up for
the test.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from collections import defaultdict

import pytest

from fieldvisits import jobs, schemas

from .compare import normalise

HOT = 1
UNKNOWN = 61  # visited, but not in the master
OVERRIDDEN = 2  # planned minutes 45.5 from an override, kept as 45
DAY = dt.datetime(2019, 6, 3, 8, 0)
LOADED = dt.datetime(2019, 11, 2, 2, 0)


def _account(i: int) -> str | None:
    if i % 10 < 4:
        return f"{HOT:04d}"
    if i % 10 == 4:
        return "junk" if i % 20 == 4 else None
    return f" {2 + i % 60} "


def _minutes(i: int) -> float | None:
    if i % 97 == 0:
        return None
    return float((i * 37) % 700 - 20) + (0.5 if i % 3 == 0 else 0.0)


def visit_rows() -> list[tuple]:
    rows = []
    for i in range(3000):
        start = DAY + dt.timedelta(days=i % 5, minutes=i % 300)
        minutes = _minutes(i)
        end = None if minutes is None else start + dt.timedelta(minutes=minutes)
        row = {
            "visit_code": f"V{i}{'0123456789Xm'[i % 12]}",
            "visit_type": "ZR" if i % 2 else "MERCH",
            "account": _account(i),
            "account_name": "N",
            "planned_start": DAY,
            "planned_end": DAY + dt.timedelta(hours=1),
            "execution_start": start.strftime("%Y-%m-%d %H:%M:%S"),
            "execution_end": None if end is None else end.strftime("%Y-%m-%d %H:%M:%S"),
            "status": "FINAL",
            "source": "INT",
            "loaded_at": LOADED,
        }
        rows.append(tuple(row[f] for f in schemas.VISITS.fieldNames()))
    # a repeated landing of some hot-outlet rows counts again, as in the log
    return rows + [r for r in rows[:400] if r[2] == f"{HOT:04d}"]


def outlet_rows() -> list[tuple]:
    return [
        (c, f"Outlet {c}", "1,000" if c % 2 else "250 cs", "Town  FL", "NONE", "Retail", "S")
        for c in range(1, UNKNOWN)
    ]


def expected_totals() -> list[tuple]:
    """The outlet totals counted row by row."""
    planned = {OVERRIDDEN: 45}
    volume = {c: 1000.0 if c % 2 else 250.0 for c in range(1, UNKNOWN)}
    acc = defaultdict(lambda: {"p": 0, "a": 0.0, "n": 0, "v": [], "core": 0})
    for row in visit_rows():
        account = row[2]
        if account is None or not account.strip().isdigit():
            continue
        c = int(account)
        start = dt.datetime.strptime(row[6], "%Y-%m-%d %H:%M:%S")
        d = None if row[7] is None else (
            dt.datetime.strptime(row[7], "%Y-%m-%d %H:%M:%S") - start
        ).total_seconds() / 60.0
        if d is None or d > 600:
            continue
        t = acc[c]
        t["n"] += 1
        if d > 0:
            t["p"] += planned.get(c, 30 if c in volume else 20)
            t["a"] += d
        if 0 < d < 360:
            t["core"] += 1
            if c in volume:
                t["v"].append(volume[c])
    return [
        (c, t["p"], t["a"], t["n"], sum(t["v"]) / len(t["v"]) if t["v"] else None, t["core"])
        for c, t in acc.items()
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("skew"))
    tables = {
        "visits": (visit_rows(), schemas.VISITS),
        "outlets": (outlet_rows(), schemas.OUTLETS),
        "key_account_times": ([("OTHER", 50.0)], schemas.KEY_ACCOUNT_TIMES),
        "sub_channel_times": ([("S", 30.0)], schemas.SUB_CHANNEL_TIMES),
        "key_account_aliases": ([("NON", "NONE")], schemas.KEY_ACCOUNT_ALIASES),
        "planned_overrides": ([(OVERRIDDEN, 45.5)], schemas.PLANNED_OVERRIDES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{path}/{name}.parquet")
    return path


@contextlib.contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SHUFFLED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def executed_plan(df) -> str:
    """The physical plan as ``explain`` prints it; after an action this is
    the plan AQE settled on."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_outlet_holds_two_fifths_of_the_rows():
    hot = sum(1 for r in visit_rows() if r[2] == f"{HOT:04d}")
    assert hot * 5 >= 2 * len(visit_rows())


def test_outlet_totals_with_broadcast_master(spark, folder):
    assert rows(jobs.outlet_totals(spark, folder)) == normalise(expected_totals())


def test_outlet_totals_with_shuffled_joins(spark, folder):
    with settings(spark, **SHUFFLED):
        df = jobs.outlet_totals(spark, folder)
        assert rows(df) == normalise(expected_totals())
        text = executed_plan(df)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    # AQE splits the rows of a large chain rather than give them to one task
    assert "skew=true" in text


def test_a_hot_outlet_is_split_where_visits_are_joined(spark, folder):
    with settings(spark, **SHUFFLED):
        df = jobs.apply_overrides(spark, folder)
        df.collect()
        text = executed_plan(df)
    # AQE split the hot outlet's partition rather than give it to one task
    assert "SortMergeJoin(skew=true)" in text


def test_reports_do_not_depend_on_the_join_strategy(spark, folder):
    names = ["outlet_report", "visit_time_share_report", "second_visit_day_comparison"]
    broadcast = {n: rows(getattr(jobs, n)(spark, folder)) for n in names}
    with settings(spark, **SHUFFLED):
        shuffled = {n: rows(getattr(jobs, n)(spark, folder)) for n in names}
    assert broadcast == shuffled
    assert all(broadcast[n] for n in names)


def test_visits_are_combined_before_the_outlet_shuffle(spark, folder):
    """The per-outlet aggregation runs a partial step in every map task, so
    the shuffle carries one row per outlet and task, not the hot outlet's
    visits."""
    with settings(spark, **SHUFFLED):
        df = jobs.outlet_totals(spark, folder)
        df.collect()
        text = executed_plan(df)
    assert "partial_sum" in text and "partial_count" in text
