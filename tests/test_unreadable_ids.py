"""Visits and master rows without an outlet id all match each other: what that costs, and
that the results stay the same.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldvisits.plans import reports, visits


@pytest.fixture
def shuffled_joins(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture
def distinct(spark):
    day = lambda n: dt.datetime(2019, 8, 1 + n, 9)
    rows = [
        (cls, "ZR", customer, day(n % 3), f"name {n % 5}", day(n % 3).date(), float(5 + n))
        for customer in (None, 1, 2) for n, cls in enumerate(["ZR", "M", "X", "ZR", "X", "M", "ZR"])
    ]
    schema = "class string, visit_type string, customer long, execution_start timestamp_ntz, account_name string, visit_date date, minutes double"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def outlets(spark):
    rows = [(c, "n", "1", f"place {i}", f"chain {i % 2}", "ch", None) for c, count in ((None, 5), (1, 2)) for i in range(count)]
    return spark.createDataFrame(rows, "customer long, name string, volume string, location string, key_account string, channel string, sub_channel string")


def test_visits_without_id_are_joined_by_many_tasks(spark, outlets, shuffled_joins):
    start = F.expr("timestamp_ntz'2019-08-01 00:00:00' + make_dt_interval(0, 0, id)")
    selected = spark.range(400).select(F.when(F.col("id") < 10, F.col("id")).alias("customer"), start.alias("execution_start"))
    joined = visits.enrich_visits(selected, outlets)
    assert joined.columns == ["customer", "execution_start", *visits.MASTER_ATTRIBUTES]
    per_task = joined.where("customer is null").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 390 * 5 and len(per_task) > 4
    assert joined.where("customer is not null").count() == 11


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reports_equal_those_of_joined_visits(distinct, outlets, monkeypatch):
    monkeypatch.setattr(reports, "LIST_LENGTH", 2)
    joined = visits.with_attribute_sets(distinct, outlets)
    share = reports.visit_time_share(joined)
    assert _rows(reports.outlet_time_share(distinct, outlets)) == _rows(share)
    for by in ("key_account", "sub_channel"):
        expected = {r[0]: r[1:] for r in reports.time_share_rollup(share, by).collect()}
        got = {r[0]: r[1:] for r in reports.outlet_time_share_rollup(distinct, outlets, by).collect()}
        assert got.keys() == expected.keys()
        assert all(got[k] == pytest.approx(expected[k]) for k in got)
    compared = reports.outlet_second_visit_comparison(distinct, outlets)
    assert _rows(compared) == _rows(reports.second_visit_day_comparison(joined))
