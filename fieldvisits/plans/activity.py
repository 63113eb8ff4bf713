"""How field staff and outlets fare over time: visits in progress at once, stretches
without a visit, and what became of the planned visits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import account_id, parse_timestamp
from ..functions.aggregates import count_where
from ..functions.parsing import MICROS_PER_MINUTE, duration_micros


def peak_in_progress(selected: DataFrame, max_minutes: float = schemas.MAX_VISIT_MINUTES) -> DataFrame:
    """Per day, how many visits were in progress, the most at one moment, and when that began.

    ``selected`` holds each visit once.  Visits longer than zero and up to ``max_minutes``
    count, from their start up to but not including their end, in every day they touch.

    Starts and ends are first added up per moment, and moments per minute.  The running
    number then needs only the minutes of a day in order, and the moments of a minute.
    """
    d = F.col("minutes")
    last = F.col("execution_end") - F.expr("interval 1 microsecond")
    days = F.explode(F.sequence(F.to_date("execution_start"), F.to_date(last)))
    parts = selected.where((d > 0) & (d <= max_minutes)).select("execution_start", "execution_end", days.alias("day"))
    begin = F.struct(F.greatest("execution_start", F.col("day").cast("timestamp_ntz")).alias("moment"), F.lit(1).alias("change"))
    end = F.struct(F.col("execution_end").alias("moment"), F.lit(-1).alias("change"))
    moments = (
        parts.select("day", F.inline(F.array(begin, end)))
        .where(F.to_date("moment") == F.col("day"))
        .groupBy("day", "moment")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
        .withColumn("into_day", duration_micros(F.col("day").cast("timestamp_ntz"), "moment"))
        .withColumn("minute", F.floor(F.col("into_day") / MICROS_PER_MINUTE))
    )
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    minutes = minutes.select("day", "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    inside = Window.partitionBy("day", "minute").orderBy("moment")
    running = moments.join(minutes, ["day", "minute"]).withColumn("running", F.col("carried") + F.sum("change").over(inside))
    return running.groupBy("day").agg(
        F.sum("begun").alias("visits"),
        F.max("running").alias("peak_visits"),
        F.max_by("moment", F.struct("running", -F.col("into_day"))).alias("peak_start"),
    )


def coverage_gaps(selected: DataFrame, outlets: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every outlet of the master with its number of visit days from ``first`` to ``last``,
    the latest of them, and the most days in a row without a visit.

    The days of an outlet are bounded by the period, however many visits it has.
    """
    day = F.col("visit_date")
    visited = selected.where(F.col("customer").isNotNull() & day.between(F.lit(first), F.lit(last)))
    days = visited.groupBy("customer").agg(F.array_sort(F.collect_set(day)).alias("days"))
    # Gaps lie between neighbours, with the days just outside the period as outer ones.
    outer = lambda date: F.array(F.lit(date))
    known = F.coalesce("days", F.array().cast("array<date>"))
    bounds = F.concat(outer(first - dt.timedelta(1)), known, outer(last + dt.timedelta(1)))
    gaps = F.zip_with(F.slice("bounds", 2, F.size("bounds") - 1), F.slice("bounds", 1, F.size("bounds") - 1), lambda b, a: F.date_diff(b, a) - 1)
    master = outlets.where(F.col("customer").isNotNull()).select("customer").distinct()
    return (
        master.join(days, "customer", "left")
        .withColumn("bounds", bounds)
        .select(
            "customer",
            F.size(known).cast("long").alias("visit_days"),
            F.element_at("bounds", F.when(F.size("bounds") > 2, -2)).alias("last_visit_date"),
            F.array_max(gaps).alias("longest_gap_days"),
        )
    )


def plan_fulfilment(
    latest: DataFrame,
    start: dt.datetime = schemas.PERIOD_START,
    end: dt.datetime = schemas.PERIOD_END,
    source: str = schemas.INTERNAL_SOURCE,
    types: Sequence[str] = schemas.REPORT_VISIT_TYPES,
) -> DataFrame:
    """Per outlet, the visits planned inside the period by what became of them, and how
    many minutes after their planned start the finished ones began on average.

    ``latest`` holds one row per visit code, its current state.
    """
    planned = latest.where(
        (F.col("source") == source)
        & F.col("visit_type").isin(*types)
        & (F.col("planned_start") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("planned_end") <= F.lit(end).cast("timestamp_ntz"))
    )
    finished = F.col("status") == schemas.FINISHED_STATUS
    delay = F.when(finished, duration_micros("planned_start", parse_timestamp("execution_start")))
    rows = planned.select(account_id("account").alias("customer"), "status", delay.alias("delay"))
    return rows.groupBy("customer").agg(
        F.count(F.lit(1)).alias("planned_visits"),
        count_where(finished).alias("finished_visits"),
        count_where(F.col("status") == "CANCELLED").alias("cancelled_visits"),
        count_where(F.col("status") == "OPEN").alias("open_visits"),
        F.try_divide(F.sum("delay"), F.count("delay") * MICROS_PER_MINUTE).alias("start_delay_minutes"),
    )


#: Sketches of 2**12 registers: the estimates are within about 2% of the true number.
SKETCH_BITS = 12


def daily_outlet_sketches(selected: DataFrame) -> DataFrame:
    """(visit_date, outlets): per day, a small sketch of which outlets were visited."""
    known = selected.where(F.col("customer").isNotNull() & F.col("visit_date").isNotNull())
    return known.groupBy("visit_date").agg(F.hll_sketch_agg("customer", SKETCH_BITS).alias("outlets"))


def outlets_reached(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first_day, last_day) with about how many outlets were visited in each, 0 if none.

    Sketches of days are merged, so an outlet counts once in a period however often it was visited.
    """
    days = periods.withColumn("visit_date", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(sketches, "visit_date", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("outlets").alias("outlets"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("outlets"), F.lit(0)).alias("outlets"))
