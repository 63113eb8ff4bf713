"""Monthly outlet reports kept in a store, and their refresh after a rule
table changes.

The store holds one partition per report month.  When a standard-time,
alias or override table is replaced, every month already in the store is
recomputed with the new rules in a single job and its partition replaced;
months not yet reported are left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import VisitTables
from . import planning, reports, visits


def monthly_visits(log: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Selected visits, once for each calendar month of ``[first, end)`` that holds them.

    A month holds a visit whose planned start is not before its first day and whose
    planned end is not after the first instant of the next month.  A visit at such an
    instant belongs to both months; one planned across it to none."""
    start = dt.datetime.combine(first, dt.time())
    stop = dt.datetime.combine(end, dt.time())
    sel = visits.select_visits(log, start, stop)
    ended = F.trunc(F.to_date("planned_end"), "month")
    at_first_instant = F.col("planned_end") == ended.cast("timestamp_ntz")
    low = F.greatest(F.when(at_first_instant, F.add_months(ended, -1)).otherwise(ended), F.lit(first))
    high = F.least(F.trunc(F.to_date("planned_start"), "month"), F.add_months(F.lit(end), -1))
    months = F.when(low <= high, F.sequence(low, high, F.expr("interval 1 month")))
    return sel.withColumn("month", F.explode(months))


def monthly_outlet_reports(t: VisitTables, first: dt.date, end: dt.date) -> DataFrame:
    """The outlet report of every month in ``[first, end)``, all months in one
    aggregation keyed by (month, outlet)."""
    keys = ("month", "customer")
    outlets = reports.parts_per_outlet(monthly_visits(t.visits, first, end), keys)
    return reports.outlet_report(planning.with_planned_time(outlets, t), keys=keys)


def write_monthly_reports(monthly: DataFrame, store: str) -> None:
    """Write reports into ``store``, replacing only the months they hold."""
    (
        monthly.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(store)
    )


def reported_months(spark: SparkSession, store: str) -> list[dt.date]:
    """The months present in the store (one small row per month)."""
    rows = spark.read.parquet(store).select("month").distinct().collect()
    return sorted(r["month"] for r in rows)


def refresh_reported_months(spark: SparkSession, t: VisitTables, store: str) -> list[dt.date]:
    """Recompute every month already in ``store`` with the rules in ``t`` and
    replace those months; returns the months refreshed.

    The month list is read first, since a job may not overwrite the folder it
    is reading; it holds one value per reported month.
    """
    months = reported_months(spark, store)
    if not months:
        return []
    first = months[0]
    last = months[-1]
    end = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    fresh = monthly_outlet_reports(t, first, end).where(F.col("month").isin(months))
    write_monthly_reports(fresh, store)
    return months
