"""The four reports on the hand-worked case."""

import datetime as dt

import pytest

from fieldvisits import jobs

from . import golden
from .compare import normalise

D = dt.date(2019, 6, 3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    golden.write_tables(spark, path)
    return path


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_selection_and_trimmed_mean(spark, folder):
    assert jobs.select_visits(spark, folder).count() == 17
    r = jobs.trimmed_mean_duration(spark, folder).first()
    assert r["visits"] == 15
    assert round(r["mean_minutes"], 6) == 90.766667


def test_outlet_report(spark, folder):
    expected = [
        (1, 135, 120.0, 1200.0, "Alpha", "ACME SUPERMARKETS IN", "North", 2.25, 2.0, 0.25, 4, 30.0,
         533.333333, 600.0, 45),
        (2, 66, 120.0, 300.0, "Beta", "SOLO", "North", 1.1, 2.0, -0.9, 3, 40.0, 272.727273, 150.0, 22),
        (3, 20, 60.0, None, "Gamma", "INDIE", "South  FL", 0.333333, 1.0, -0.666667, 1, 60.0, None,
         None, 20),
        (4, 540, 720.0, 900.0, "Delta", "ACME SUPERMARKETS IN", "South  FL", 9.0, 12.0, -3.0, 2, 360.0,
         100.0, 75.0, 270),
        (6, 20, 1.5, None, None, None, None, 0.333333, 0.025, 0.308333, 1, 1.5, None, None, 20),
    ]
    assert rows(jobs.outlet_report(spark, folder)) == normalise(expected)


def test_location_rollup(spark, folder):
    expected = [("North", 3.35, 4.0, 1500.0), ("South  FL", 9.333333, 13.0, None), (None, 0.333333, 0.025, None)]
    assert rows(jobs.location_hours_rollup(spark, folder)) == normalise(expected)


def test_visit_time_share(spark, folder):
    expected = [
        (1, 1.25, 0.25, 0.5, 120.0, 62.5, 12.5, 25.0, "N0001", "North  FL", "ACME SUPERMARKETS IN", "HOUSEHOLD"),
        (2, 0.0, 0.5, 0.0, 30.0, 0.0, 100.0, 0.0, "N0002", "North  FL", "SOLO", "BUILDING"),
        (3, 0.0, 0.0, 0.0, 0.0, None, None, None, "N0003", "South  FL  FL", "INDIE", "MACHINERY"),
        (4, 2.0, 0.0, 20.016667, 1321.0, 9.084027, 0.0, 90.915973, "N0004", "South  FL  FL",
         "ACME SUPERMARKETS IN", "HOUSEHOLD"),
        (5, 0.0, -1.0, 6.0, 300.0, 0.0, -20.0, 120.0, "N0005", "West", "INDIE", "MACHINERY"),
        (6, 0.0, 0.0, 0.025, 1.5, 0.0, 0.0, 100.0, "N0006", None, None, None),
        (None, 0.0, 0.5, 0.166667, 40.0, 0.0, 75.0, 25.0, "Njunk", None, None, None),
    ]
    assert rows(jobs.visit_time_share_report(spark, folder)) == normalise(expected)


def test_first_second_comparison_in_order(spark, folder):
    expected = [
        (1, D, "N0001", "North  FL", "ACME SUPERMARKETS IN", "HOUSEHOLD", 30.0, 15.0),
        (2, D, "N0002", "North  FL", "SOLO", "BUILDING", None, 30.0),
        (5, D, "N0005", "West", "INDIE", "MACHINERY", 360.0, -60.0),
        (None, D, "Njunk", None, None, None, 10.0, 30.0),
    ]
    got = [tuple(r) for r in jobs.second_visit_day_comparison(spark, folder).collect()]
    assert got == expected


def test_rollup_conserves_report_hours(spark, folder):
    report = jobs.outlet_report(spark, folder).agg({"planned_hours": "sum", "actual_hours": "sum"}).first()
    rollup = jobs.location_hours_rollup(spark, folder).agg(
        {"planned_hours": "sum", "actual_hours": "sum"}
    ).first()
    assert round(report[0], 9) == round(rollup[0], 9) or round(report[1], 9) == round(rollup[1], 9)
    assert sorted(round(x, 9) for x in report) == sorted(round(x, 9) for x in rollup)
