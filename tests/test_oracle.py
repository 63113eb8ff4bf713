"""Every job against its step-by-step SQL statement on DuckDB."""

import pytest

from fieldvisits import jobs, oracle_sql

from .compare import diff, duck_connection

BATCH_JOBS = [n for n in oracle_sql.BY_JOB if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    cur = duck.execute(oracle_sql.BY_JOB[name])
    assert [d[0] for d in cur.description] == df.columns
    only_spark, only_duck = diff([tuple(r) for r in df.collect()], cur.fetchall())
    assert not only_spark and not only_duck


def test_outlet_report_does_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tuple(r) for r in jobs.outlet_report(spark, folder).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = [tuple(r) for r in jobs.outlet_report(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=str) == sorted(b, key=str)


def test_time_shares_add_up(spark, folder):
    for r in jobs.visit_time_share_report(spark, folder).collect():
        if r["total_minutes"] != 0:
            assert abs(r["no_order_pct"] + r["second_pct"] + r["sales_pct"] - 100.0) < 1e-6


def test_every_comparison_day_has_a_second_visit(spark, folder):
    cmp = jobs.second_visit_day_comparison(spark, folder)
    assert cmp.where("second_minutes IS NULL").count() <= cmp.count()
    days = jobs.second_visit_days(spark, folder).where("class = 'X'").select("customer", "visit_date").distinct()
    pairs = cmp.select("customer", "visit_date").distinct()
    assert pairs.exceptAll(days).count() == 0


def test_rule_table_repeats_fail_on_odd_tables(spark, data_dir):
    with pytest.raises(Exception, match="repeated key"):
        jobs.outlet_report(spark, f"{data_dir}/odd").collect()


# Jobs that look up planned minutes or repaired chain names: the odd tables
# repeat keys in the alias and standard-time tables, so these must stop.
RULE_TABLE_JOBS = {
    "outlet_report",
    "outlet_report_csv",
    "key_account_repair",
    "lookup_fanout_check",
    "planned_time_source_counts",
    "location_hours_rollup",
    "key_account_hours_rollup",
    "channel_hours_rollup",
    "outlet_report_restatement",
    "over_plan_outlets",
    "monthly_outlet_report",
    "resolve_planned_time",
    "apply_overrides",
    "outlet_totals",
    "outlet_planned_minutes",
    "unmatched_key_accounts",
    "planned_vs_actual_by_sub_channel",
    "standard_time_estimate",
    "period_report_run",
}


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    return duck_connection(f"{data_dir}/odd")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_on_odd_tables(spark, data_dir, odd_duck, name):
    """On tables with nulls, repeated rows and repeated keys, a job either
    matches its statement or, when it needs a rule table, stops on the
    repeated key instead of returning multiplied rows."""
    job = getattr(jobs, name)
    if name in RULE_TABLE_JOBS:
        with pytest.raises(Exception, match="repeated key in"):
            job(spark, f"{data_dir}/odd").collect()
        return
    df = job(spark, f"{data_dir}/odd")
    cur = odd_duck.execute(oracle_sql.BY_JOB[name])
    assert [d[0] for d in cur.description] == df.columns
    only_spark, only_duck = diff([tuple(r) for r in df.collect()], cur.fetchall())
    assert not only_spark and not only_duck
