"""Column functions and guards on small rows built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldvisits import schemas
from fieldvisits.functions import (
    account_id,
    clean_location,
    duration_micros,
    duration_minutes,
    extract_number,
    is_excluded_code,
    parse_timestamp,
    strict_sum_minutes,
    visit_class,
)
from fieldvisits.operators import null_safe_join, unique_by_key
from fieldvisits.plans import planning, reports, visits


def one_column(spark, values, ddl="x string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_timestamp(spark):
    texts = [
        "2019-06-01 08:00:00.0000000",
        "2019-06-01 08:00:00.123456789",
        "bad",
        "31.07.2019 10:15",
        "0000-00-00 00:00:00",
        "2019-02-30 08:00:00",
        " 2019-06-01 08:00:00",
        "2019-06-01T08:00:00",
        "",
        None,
    ]
    got = [r[0] for r in one_column(spark, texts).select(parse_timestamp("x")).collect()]
    assert got[0] == dt.datetime(2019, 6, 1, 8, 0)
    assert got[1] == dt.datetime(2019, 6, 1, 8, 0, 0, 123456)
    assert got[2:] == [None] * 8


def test_duration_minutes_is_exact_and_signed(spark):
    df = spark.createDataFrame(
        [
            ("2019-06-01 08:00:00", "2019-06-01 08:01:30"),
            ("2019-06-01 08:00:00", "2019-06-02 08:01:30"),
            ("2019-06-01 08:00:00", "2019-06-01 07:00:00"),
            ("2019-06-01 08:00:00", None),
        ],
        "a string, b string",
    )
    got = [r[0] for r in df.select(duration_minutes(parse_timestamp("a"), parse_timestamp("b"))).collect()]
    assert got == [1.5, 1441.5, -60.0, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_duration_follows_the_wall_clock_in_any_session_zone(spark, zone):
    # clock times around daylight-saving changes of the zones above
    df = spark.createDataFrame(
        [
            ("2019-03-10 01:59:00", "2019-03-10 03:01:00.5"),
            ("2019-11-03 00:30:00", "2019-11-03 02:30:00.123456789"),
            ("2019-04-07 01:45:00", "2019-04-07 02:15:00"),
            ("1969-12-31 23:59:59.999999", "1970-01-01 00:00:00"),
        ],
        "a string, b string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r[0] for r in df.select(duration_micros(parse_timestamp("a"), parse_timestamp("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [3_720_500_000, 7_200_123_456, 1_800_000_000, 1]


def test_account_id(spark):
    texts = ["0600000042", " 600000042 ", " 0042 ", "+7", "-3", "junk", "N/A", "", "42.0", "4e2",
             "12345678901234567890", None]
    got = [r[0] for r in one_column(spark, texts).select(account_id("x")).collect()]
    assert got == [600000042, 600000042, 42, 7, -3, None, None, None, None, None, None, None]


def test_extract_number(spark):
    texts = ["1,234.5", "$1,200 cs", "(12)", "-7", ".5", "1e3", "12 of 30", "n/a", "", None, "1,234 cs"]
    got = [r[0] for r in one_column(spark, texts).select(extract_number("x")).collect()]
    assert got == [1234.5, 1200.0, 12.0, -7.0, 0.5, 1000.0, 12.0, None, None, None, 1234.0]


def test_clean_location_removes_only_the_first_tag(spark):
    texts = ["Town  FL", "Town  FL  FL", "Town FL", "Town  fl", "Town  GA", "", None, "  FLTown"]
    got = [r[0] for r in one_column(spark, texts).select(clean_location("x")).collect()]
    assert got == ["Town", "Town  FL", "Town FL", "Town  fl", "Town  GA", "", None, "Town"]


def test_visit_class_and_exclusions(spark):
    codes = ["A1", "A9", "AM", "Am", "AX", "Ax", "AB", "Ag", "AQ", "Ab", "AG", "Aj", "Ak", "Al", "AL", None, ""]
    df = one_column(spark, codes)
    got = [(r[0], r[1]) for r in df.select(visit_class("x"), is_excluded_code("x")).collect()]
    assert [c for c, _ in got[:9]] == ["ZR", "ZR", "M", "M", "X", "X", "B", "g", "Q"]
    assert [e for _, e in got] == [False] * 9 + [True] * 7 + [False]


def test_strict_sum_is_null_on_any_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 3.5)], "k string, m double")
    got = dict(df.groupBy("k").agg(strict_sum_minutes("m").alias("s")).collect())
    assert got == {"a": None, "b": 5.5}


def test_null_keys_match_in_joins(spark):
    left = spark.createDataFrame([(None, "v"), (1, "w")], "k long, a string")
    right = spark.createDataFrame([(None, "x"), (2, "y")], "k long, b string")
    got = sorted(null_safe_join(left, right, "k").collect(), key=lambda r: r["a"])
    assert [tuple(r) for r in got] == [(None, "v", "x"), (1, "w", None)]


def test_repeated_rule_key_fails(spark):
    times = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("B", 3.0)], schemas.KEY_ACCOUNT_TIMES)
    with pytest.raises(PySparkException, match="repeated key in key_account_times"):
        unique_by_key(times, "key_account", "key_account_times").collect()


def test_null_chain_matches_null_standard(spark):
    """A visit without a chain takes the standard keyed by null."""
    enriched = spark.createDataFrame(
        [("V1", 1, None, "X")], "visit_code string, customer long, key_account string, sub_channel string"
    )
    aliases = spark.createDataFrame([], schemas.KEY_ACCOUNT_ALIASES)
    chains = spark.createDataFrame([(None, 33.0)], schemas.KEY_ACCOUNT_TIMES)
    channels = spark.createDataFrame([("X", 10.0)], schemas.SUB_CHANNEL_TIMES)
    r = planning.resolve_planned_time(enriched, chains, channels, aliases).first()
    assert r["standard_minutes"] == 33.0


def test_override_truncates_and_repeated_override_fails(spark):
    resolved = spark.createDataFrame(
        [(1, 22.9, "sub_channel"), (2, -0.5, "sub_channel"), (None, 20.0, "default")],
        "customer long, standard_minutes double, standard_source string",
    )
    none = spark.createDataFrame([], schemas.PLANNED_OVERRIDES)
    got = sorted(tuple(r) for r in planning.apply_overrides(resolved, none).select("customer", "planned_minutes").collect())
    assert got == [(1, 22), (2, 0)]
    twice = spark.createDataFrame([(1, 30.0), (1, 40.0)], schemas.PLANNED_OVERRIDES)
    with pytest.raises(PySparkException, match="repeated key in planned_overrides"):
        planning.apply_overrides(resolved, twice).collect()


def _distinct(spark, rows):
    return spark.createDataFrame(
        rows,
        "class string, visit_type string, customer long, execution_start timestamp_ntz, account_name string, "
        "visit_date date, minutes double, location string, key_account string, sub_channel string",
    )


def test_time_share_without_second_visits_has_all_columns(spark):
    d = dt.date(2019, 6, 3)
    df = _distinct(spark, [("ZR", "ZR", 1, None, "n", d, 30.0, None, None, None),
                           ("M", "MERCH", 1, None, "n", d, 30.0, None, None, None)])
    out = reports.visit_time_share(df)
    assert out.columns == reports.TIME_SHARE_COLUMNS
    r = out.first()
    assert (r["second_hours"], r["sales_pct"], r["no_order_pct"]) == (0.0, 50.0, 50.0)


def test_reports_on_no_visits_keep_their_schema(spark):
    empty = _distinct(spark, [])
    assert reports.visit_time_share(empty).count() == 0
    cmp = reports.second_visit_day_comparison(empty)
    assert cmp.columns == reports.COMPARISON_COLUMNS and cmp.count() == 0
    planned = spark.createDataFrame(
        [], "customer long, minutes double, planned_minutes int, volume string, name string, "
            "key_account string, location string",
    )
    rep = reports.outlet_report(reports.visit_parts(planned))
    assert rep.columns == reports.OUTLET_REPORT_COLUMNS and rep.count() == 0
    assert reports.hours_rollup(rep).count() == 0


def test_second_visit_days_keep_each_visit_once(spark):
    d = dt.date(2019, 6, 3)
    df = _distinct(spark, [
        ("X", "MERCH", None, None, "a", d, 10.0, None, None, None),
        ("X", "MERCH", None, None, "b", d, 20.0, None, None, None),
        ("ZR", "ZR", None, None, "c", d, 5.0, None, None, None),
        ("ZR", "ZR", 7, None, "c", d, 5.0, None, None, None),
        ("X", "MERCH", 8, None, "c", None, 5.0, None, None, None),
    ])
    got = visits.second_visit_days(df)
    assert sorted(r["account_name"] for r in got.collect()) == ["a", "b", "c"]
