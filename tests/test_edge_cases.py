"""Boundary instants, odd values, repeated rule keys, old files and repeated snapshots."""

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fieldvisits import schemas
from fieldvisits.functions import account_id, parse_timestamp
from fieldvisits.operators.keys import unique_by_key
from fieldvisits.plans import reports
from fieldvisits.sources import snapshots


def test_a_trailing_line_break_is_unreadable(spark):
    df = spark.createDataFrame([("42\n", "2019-06-01 08:00:00\n"), ("42", "2019-06-01 08:00:00")], "a string, t string")
    read = df.select(account_id("a"), parse_timestamp("t")).collect()
    assert tuple(read[0]) == (None, None) and None not in read[1]


@pytest.mark.parametrize("volume", [1e30, 1.2e-13])
def test_volumes_of_any_size(spark, volume):
    row = [(7, 20, 30.0, str(volume))] * 3
    planned = spark.createDataFrame(row, "customer long, planned_minutes int, minutes double, volume string")
    assert reports.outlet_totals(reports.visit_parts(planned)).first()["volume"] == pytest.approx(volume)


def test_a_repeated_rule_key_fails_even_a_count(spark):
    rules = spark.createDataFrame([("A", 1.0), ("A", 2.0)], "chain string, minutes double")
    visits = spark.createDataFrame([("A",)], "chain string")
    joined = visits.join(unique_by_key(rules, "chain", "rules"), "chain")
    filtered = unique_by_key(rules.withColumn("minutes", F.lit(None).cast("double")), "chain", "rules").where("minutes > 0")
    for action in (joined.count, joined.collect, filtered.collect):
        with pytest.raises(Exception, match="repeated key in rules"):
            action()


def test_a_second_snapshot_replaces_the_first(spark, scratch):
    schema = schemas.SCHEMAS["key_account_times"]
    for rows in ([("A", 1.0), ("B", None)], [("C", 2.5)], []):
        snapshots.write_snapshot(spark.createDataFrame(rows, schema), scratch, "key_account_times")
        stored = snapshots.read_snapshot(spark, scratch, "key_account_times")
        assert sorted(map(tuple, stored.collect())) == rows
