"""Visits in progress, forecasts, name matching and the period run on small made-up rows."""

import datetime as dt

import pytest

from fieldvisits import jobs
from fieldvisits.plans import activity, forecast, name_matching, reports, visits

SELECTED = "execution_start timestamp_ntz, execution_end timestamp_ntz, minutes double"


def timed(spark, *spans):
    rows = [(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in spans]
    return spark.createDataFrame([(a, b, (b - a).total_seconds() / 60) for a, b in rows], SELECTED)


def test_a_visit_that_ends_when_another_begins_does_not_overlap_it(spark):
    rows = timed(
        spark,
        ("2019-06-03 08:00:00", "2019-06-03 09:00:00"), ("2019-06-03 09:00:00", "2019-06-03 10:00:00"),
        ("2019-06-03 23:30:00", "2019-06-04 00:00:00"), ("2019-06-03 23:40:00.000001", "2019-06-04 00:10:00"),
        ("2019-06-05 08:00:30", "2019-06-05 08:00:50"), ("2019-06-05 08:00:40.5", "2019-06-05 08:01:00"),
        ("2019-06-05 10:00:00", "2019-06-05 21:00:00"), ("2019-06-05 11:00:00", "2019-06-05 11:00:00"),
    )
    got = {r["day"].day: (r["visits"], r["peak_visits"], str(r["peak_start"])) for r in activity.peak_in_progress(rows).collect()}
    assert got == {
        3: (4, 2, "2019-06-03 23:40:00.000001"), 4: (1, 1, "2019-06-04 00:00:00"), 5: (2, 2, "2019-06-05 08:00:40.500000"),
    }


def test_days_grow_as_older_days_did(spark):
    day = lambda n: dt.datetime(2019, 10, n)
    # made-up visits: (planned day, days until landed, number)
    counts = [(1, 0, 4), (1, 1, 4), (2, 0, 2), (2, 1, 4), (2, 2, 2), (3, 0, 5), (3, -1, 1), (4, 0, 10), (5, 0, 9), (4, 2, 7)]
    rows = [(day(d), day(d) + dt.timedelta(lag)) for d, lag, n in counts for _ in range(n)]
    landed = spark.createDataFrame(rows, "planned_start timestamp_ntz, loaded_at timestamp_ntz")
    got = {r[0].day: tuple(r)[1:] for r in forecast.expected_visits(landed, dt.date(2019, 10, 4)).collect()}
    first, second = (8 + 6 + 6) / (4 + 2 + 6), (8 + 8) / (8 + 6)
    assert got == {1: (8, 8.0), 2: (8, 8.0), 3: (6, pytest.approx(6 * second)), 4: (10, pytest.approx(10 * first * second))}
    assert forecast.expected_visits(landed.limit(0), dt.date(2019, 10, 4)).count() == 0


def test_names_that_differ_by_one_character(spark):
    known = [("cafe 12", 1), ("café 12", 2), ("bar", 3), ("bar", 4), ("corner store 7", 5), ("x" * 3000, 6), ("a", 7)]
    wanted = ["cafe 12", "caf 12", "cafe 13", "cafe 1", "baar", "bar", "corner storr 7", "coner stor 7", "x" * 2999, "x" * 2998 + "yz", "", "b", "1"]
    names = spark.createDataFrame([(n,) for n in wanted], "wanted string").repartition(3)
    got = {r["wanted"]: tuple(r)[1:] for r in name_matching.match_names(names, spark.createDataFrame(known, "known_name string, found long")).collect()}
    assert got == {
        "cafe 12": ("same", 1, 1), "caf 12": ("near", 2, None), "baar": ("near", 2, None), "bar": ("same", 2, None),
        "corner storr 7": ("near", 1, 5), "x" * 2999: ("near", 1, 6), "": ("near", 1, 7), "b": ("near", 1, 7),
    }


def test_second_visits_on_an_unknown_day_are_left_out(spark):
    schema = "class string, customer long, account_name string, visit_date date, minutes double, location string, key_account string, sub_channel string"
    row = lambda cls, customer, day, minutes: (cls, customer, "n", day, minutes, None, None, None)
    day = dt.date(2019, 6, 3)
    rows = [row("X", 1, None, 5.0), row("ZR", 1, None, 7.0), row("X", 1, day, 9.0), row("X", 2, None, 1.0), row("M", None, day, 2.0), row("X", None, day, 3.0)]
    distinct = spark.createDataFrame(rows, schema)
    got = reports.second_visit_day_comparison(distinct).select("customer", "visit_date", "first_minutes", "second_minutes")
    assert [tuple(r) for r in got.collect()] == [(1, day, None, 9.0), (None, day, 2.0, 3.0)]
    assert visits.second_visit_days(distinct).count() == 3


def core_minutes(spark, folder):
    """(sub_channel, minutes) of every visit that the percentiles cover."""
    rows = jobs.enrich_visits(spark, folder).where("customer is not null and minutes > 0 and minutes <= 600")
    return rows.select("sub_channel", "minutes").collect()


def test_duration_percentiles_rank_within_one_percent(spark, data_dir):
    groups = {}
    for kind, minutes in core_minutes(spark, f"{data_dir}/sf0.01"):
        groups.setdefault(kind, []).append(minutes)
    found = jobs.duration_percentiles_by_sub_channel(spark, f"{data_dir}/sf0.01").collect()
    assert {r["sub_channel"]: r["visits"] for r in found} == {kind: len(x) for kind, x in groups.items()}
    for r in found:
        x = groups[r["sub_channel"]]
        for share, value in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            assert value in x and sum(d < value for d in x) < share * len(x) <= sum(d <= value for d in x)


def test_approximate_outlet_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    seen = jobs.select_visits(spark, folder).where("customer is not null and visit_date is not null")
    pairs = {tuple(r) for r in seen.select("visit_date", "customer").distinct().collect()}
    exact = lambda first, last: len({c for day, c in pairs if first <= day <= last})
    for r in jobs.distinct_outlets_per_day(spark, folder).collect():
        assert abs(r["outlets"] - exact(r["visit_date"], r["visit_date"])) <= 0.05 * r["outlets"]
    periods = jobs.outlets_reached_by_period(spark, folder).collect()
    assert len(periods) == 23 + 5 and min(r["first_day"] for r in periods) == dt.date(2019, 6, 1)
    for r in periods:
        assert abs(r["outlets"] - exact(r["first_day"], r["last_day"])) <= 0.05 * r["outlets"]
