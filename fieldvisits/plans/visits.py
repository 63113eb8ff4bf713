"""Visit selection, enrichment and classing.

These are the first steps of every report: keep the visits a report looks at,
type their raw text, attach the outlet master, and class each visit from its
code.  All of it is narrow (per-row) work except the master join and the
removal of repeated visits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import (
    NO_ORDER,
    SECOND,
    account_id,
    duration_minutes,
    is_excluded_code,
    parse_timestamp,
    visit_class,
    visit_day,
)
from ..functions.parsing import MICROS_PER_MINUTE, duration_micros
from ..operators import null_safe_join

SELECTED_COLUMNS = [
    "visit_code",
    "visit_type",
    "account",
    "customer",
    "account_name",
    "planned_start",
    "planned_end",
    "execution_start",
    "execution_end",
    "minutes",
    "visit_date",
    "status",
    "source",
    "loaded_at",
]

MASTER_ATTRIBUTES = ["name", "volume", "location", "key_account", "channel", "sub_channel"]

# Columns that identify a classed visit once its code is reduced to the class.
DISTINCT_VISIT_COLUMNS = [
    "class",
    "visit_type",
    "customer",
    "execution_start",
    "account_name",
    "visit_date",
    "minutes",
    "location",
    "key_account",
    "sub_channel",
]

# Those of them that the outlet master gives; the class reports need no others.
CLASS_ATTRIBUTES = ["location", "key_account", "sub_channel"]

# Outlet attributes the class reports show beside each outlet.
VISIT_ATTRIBUTES = ["account_name", "location", "key_account", "sub_channel"]


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A wall-clock timestamp literal (no time zone is applied)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def extract_filter(
    visits: DataFrame,
    start: str | dt.datetime = schemas.PERIOD_START,
    end: str | dt.datetime = schemas.PERIOD_END,
    status: str = schemas.FINISHED_STATUS,
    source: str = schemas.INTERNAL_SOURCE,
) -> DataFrame:
    """Visits of one status and source whose planned interval lies inside the
    period, both bounds inclusive.

    The predicates are on typed source columns, so they reach the Parquet or
    JDBC scan.  Text compares exactly and a null fails.
    """
    return visits.where(
        (F.col("status") == status)
        & (F.col("source") == source)
        & (F.col("planned_start") >= timestamp_literal(start))
        & (F.col("planned_end") <= timestamp_literal(end))
    )


def with_timing(visits: DataFrame) -> DataFrame:
    """Replace the execution texts by timestamps and add the signed duration
    in minutes and the visit day."""
    return visits.withColumns(
        {
            "execution_start": parse_timestamp("execution_start"),
            "execution_end": parse_timestamp("execution_end"),
        }
    ).withColumns(
        {
            "minutes": duration_minutes("execution_start", "execution_end"),
            "visit_date": visit_day("execution_start"),
        }
    )


def select_visits(
    visits: DataFrame,
    start: str | dt.datetime = schemas.PERIOD_START,
    end: str | dt.datetime = schemas.PERIOD_END,
    status: str = schemas.FINISHED_STATUS,
    source: str = schemas.INTERNAL_SOURCE,
    types: Sequence[str] = schemas.REPORT_VISIT_TYPES,
) -> DataFrame:
    """Finished internal visits of the wanted types planned inside the period,
    with the numeric outlet id, parsed times, duration and visit day.

    Repeated rows are kept.  See :func:`extract_filter` for the period rule.
    A source without ``loaded_at`` (such as a database extract) is accepted.
    """
    kept = extract_filter(visits, start, end, status, source).where(
        F.col("visit_type").isin(*types)
    )
    typed = with_timing(kept.withColumn("customer", account_id("account")))
    return typed.select(*[c for c in SELECTED_COLUMNS if c in typed.columns])


def enrich_visits(selected: DataFrame, outlets: DataFrame) -> DataFrame:
    """Attach the master attributes to each visit by numeric outlet id.

    A null id matches master rows with a null id; a visit appears once per
    matching master row and once, with null attributes, when nothing matches.
    The master is not broadcast by hint: Catalyst broadcasts it when its
    statistics are under the broadcast threshold and otherwise shuffles both
    sides, where AQE splits the partitions of very large outlets.
    """
    master = outlets.select("customer", *MASTER_ATTRIBUTES)
    return null_safe_join(selected, master, "customer", "left", spread_by=_spread_column(selected))


def _spread_column(rows: DataFrame) -> str | None:
    """The column that tells rows of one outlet apart; sums per outlet have none."""
    return next((c for c in ("execution_start", "account_name") if c in rows.columns), None)


def classify_visits(selected: DataFrame) -> DataFrame:
    """Add each visit's class and drop visits with a null or excluded code."""
    return selected.where(~is_excluded_code("visit_code")).withColumn(
        "class", visit_class("visit_code")
    )


def distinct_visits(classified: DataFrame) -> DataFrame:
    """Classed visits without repeats, before the master is joined.

    The distinct runs after the code is reduced to its class, so two visits
    with different codes but the same class and values become one row.
    """
    return classified.select(*[c for c in DISTINCT_VISIT_COLUMNS if c not in CLASS_ATTRIBUTES]).distinct()


def with_attribute_sets(rows: DataFrame, outlets: DataFrame) -> DataFrame:
    """Each row once per distinct (location, chain, sub-channel) of its outlet in the
    master, or once with nulls when the master does not know the outlet."""
    sets = outlets.select("customer", *CLASS_ATTRIBUTES).distinct()
    return null_safe_join(rows, sets, "customer", "left", spread_by=_spread_column(rows))


def times_attribute_sets(rows: DataFrame, outlets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` as if every row stood once per attribute set of its outlet
    (see :func:`with_attribute_sets`), without repeating the rows."""
    sets = outlets.select("customer", *CLASS_ATTRIBUTES).distinct()
    number = sets.groupBy("customer").agg(F.count(F.lit(1)).alias("__sets"))
    times = F.coalesce(F.col("__sets"), F.lit(1))
    joined = null_safe_join(rows, number, "customer", "left")
    return joined.withColumns({c: F.col(c) * times for c in columns}).drop("__sets")


def distinct_classified_visits(classified: DataFrame, outlets: DataFrame) -> DataFrame:
    """Classed visits with master attributes, repeats removed.

    Repeats go before the join, so the large shuffle carries no master texts.
    """
    return with_attribute_sets(distinct_visits(classified), outlets).select(*DISTINCT_VISIT_COLUMNS)


def outlet_names(distinct: DataFrame) -> DataFrame:
    """Distinct (customer, account name) of distinct visits."""
    # The count keeps the removal of repeats in the plan, where other uses of the visits share its shuffle.
    names = distinct.groupBy("customer", "account_name").agg(F.count(F.lit(1)).alias("__visits"))
    return names.where("__visits > 0").select("customer", "account_name")


def outlet_attributes(distinct: DataFrame, outlets: DataFrame) -> DataFrame:
    """Distinct (customer, account name, location, chain, sub-channel) of
    distinct visits without master attributes."""
    return with_attribute_sets(outlet_names(distinct), outlets).select("customer", *VISIT_ATTRIBUTES)


def second_visit_days(distinct_visits: DataFrame) -> DataFrame:
    """Distinct classed visits on (outlet, day) pairs that had a second visit.

    A semi join keeps each visit once however many second visits share its
    day; null outlet ids match each other, a null day matches nothing.
    """
    # Second visits are counted and not filtered, so that both sides read one shuffle of the visits.
    seconds = F.count_if((F.col("class") == SECOND) & F.col("visit_date").isNotNull())
    days = (
        distinct_visits.groupBy("customer", "visit_date")
        .agg(seconds.alias("__seconds"))
        .where("__seconds > 0")
        .select("customer", "visit_date")
    )
    return null_safe_join(distinct_visits, days, ["customer", "visit_date"], "left_semi")


def next_second_visits(classified: DataFrame) -> DataFrame:
    """For each (outlet, start) of a first visit without order, the start of the
    outlet's next second visit, the wait in minutes and whether it came the same day.

    Visits without an outlet id or start are left out.  The search runs within each
    outlet's day and then over the outlet's days, so a large outlet is spread over tasks.
    """
    start, day = F.col("execution_start"), visit_day("execution_start")
    known = classified.where(
        F.col("class").isin(NO_ORDER, SECOND) & F.col("customer").isNotNull() & start.isNotNull()
    )
    starts = known.groupBy("customer", "execution_start").agg(
        F.bool_or(F.col("class") == NO_ORDER).alias("__no_order"),
        F.max(F.when(F.col("class") == SECOND, start)).alias("__second"),
    ).withColumn("__day", day)

    def earliest_after(column: str, by: Sequence[str], order: str) -> Column:
        later = Window.partitionBy(*by).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return F.min(column).over(later)

    # Counting the first visits lets both uses of the starts read one shuffle; other days need no answer.
    days = starts.groupBy("customer", "__day").agg(
        F.min("__second").alias("__first"), F.count_if("__no_order").alias("__asked")
    )
    later_day = earliest_after("__first", ["customer"], "__day").alias("__later_day")
    days = days.select("customer", "__day", "__asked", later_day).where("__asked > 0").drop("__asked")
    same_day = starts.withColumn("__same_day", earliest_after("__second", ["customer", "__day"], "execution_start"))
    found = same_day.where("__no_order").join(days, ["customer", "__day"])
    return found.select(
        "customer", "execution_start", F.coalesce("__same_day", "__later_day").alias("second_start"),
        F.col("__same_day").isNotNull().alias("same_day"),
    ).select(
        "customer", "execution_start", "second_start",
        duration_minutes("execution_start", "second_start").alias("wait_minutes"), "same_day",
    )


def time_on_site(selected: DataFrame, max_minutes: float = schemas.MAX_VISIT_MINUTES) -> DataFrame:
    """Per outlet and calendar day: visits in progress, their summed minutes, and the
    minutes with at least one visit in progress.

    Visits longer than zero and up to ``max_minutes`` count, each in every day it
    touches with its part in that day.  Parts that start together are combined before
    the days are put in order, so repeats cost nothing there.
    """
    d = F.col("minutes")
    touched = F.sequence(F.to_date("execution_start"), F.to_date("execution_end"))
    midnight = F.col("day").cast("timestamp_ntz")
    parts = (
        selected.where(F.col("customer").isNotNull() & (d > 0) & (d <= max_minutes))
        .select("customer", "execution_start", "execution_end", F.explode(touched).alias("day"))
        .select(
            "customer", "day",
            F.greatest("execution_start", midnight).alias("start"),
            F.least("execution_end", F.date_add("day", 1).cast("timestamp_ntz")).alias("end"),
        )
        .where(F.col("start") < F.col("end"))
        .groupBy("customer", "day", "start")
        .agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("visits"), F.sum(duration_micros("start", "end")).alias("us"))
    )
    earlier = Window.partitionBy("customer", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.max("end").over(earlier))
    new = parts.withColumn("new_us", F.greatest(duration_micros(covered, F.col("end")), F.lit(0)))
    per_minute = F.lit(float(MICROS_PER_MINUTE))
    return new.groupBy("customer", "day").agg(
        F.sum("visits").alias("visits"),
        (F.sum("us").cast("double") / per_minute).alias("visit_minutes"),
        (F.sum("new_us").cast("double") / per_minute).alias("on_site_minutes"),
    )
