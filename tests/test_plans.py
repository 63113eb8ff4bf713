"""The physical plans: pushed filters, pruned columns, broadcast rule
tables, one shuffle for the outlet report and no Python in the plan."""

import contextlib
import io
import re

import pytest

from fieldvisits import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_report_predicates_reach_the_scan(spark, folder):
    text = plan(jobs.visit_extract_load(spark, folder))
    assert "EqualTo(status,FINAL)" in text and "EqualTo(source,INT)" in text
    assert "GreaterThanOrEqual(planned_start" in text


def test_outlet_report_plan(spark, folder):
    text = plan(jobs.outlet_report(spark, folder))
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # loaded_at and visit_code are not read by the report
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "visit_type" in line]
    assert scan and "loaded_at" not in scan[0] and "visit_code" not in scan[0]


@pytest.mark.parametrize("name", ["outlet_report", "visit_time_share_report", "second_visit_day_comparison",
                                  "monthly_outlet_report"])
def test_no_python_evaluation(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


@pytest.mark.parametrize("name", ["outlet_report", "monthly_outlet_report", "visit_quality_counts"])
def test_each_timestamp_is_parsed_at_most_twice(spark, folder, name):
    """Durations and checks read each parsed timestamp as a column, so a
    pushed-down duration filter and the projection above it parse each text
    once each, and the quality checks share one parse."""
    text = plan(getattr(jobs, name)(spark, folder))
    for column in ("execution_start", "execution_end"):
        assert 1 <= text.count(f"RLIKE({column}#") <= 2


@pytest.mark.parametrize("name", ["visit_time_share_report", "outlet_second_visit_summary", "outlet_report",
                                  "outlet_daily_load", "visit_class_domain", "outlet_report_restatement",
                                  "second_visit_days", "no_order_follow_up"])
def test_the_visit_log_is_read_once(spark, folder, name):
    """Where a report uses the visits twice, both uses read one shuffle."""
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    final = plan(df).split("+- == Initial Plan ==")[0]
    details = plan(df).split("\n\n\n")
    read = [d for d in details if "Scan parquet" in d and "visits.parquet" in d]
    used = [d for d in read if re.search(rf"Scan parquet +{re.escape(d.split()[0])}", final)]
    assert len(used) == 1


def test_standard_times_are_looked_up_before_visits_are_joined(spark, folder):
    """Visits without an outlet id meet every master row without one, so no rule table is
    joined to these pairs: the last join is that of visits by outlet."""
    text = plan(jobs.resolve_planned_time(spark, folder))
    number = re.search(r"Join .*?\((\d+)\)", text)[1]
    detail = next(d for d in text.split("\n\n") if re.search(rf"^\({number}\) \w*Join", d, re.M))
    keys = detail.split("Left keys")[1].splitlines()[0]
    assert "customer" in keys and "sub_channel" not in keys
