"""The reports: planned against actual time per outlet, totals by location or
chain, the split of visit time between visit classes, and first against
second visits on the same day.

Each report is one or two aggregations.  Aggregations over visits always
group on the outlet id or a coarser key and use only sums, counts, means and
sets bounded by the master or rule tables, so Spark combines partial results
before the shuffle and a very large outlet costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import (
    NO_ORDER,
    SALES,
    SECOND,
    clean_location,
    count_where,
    extract_number,
    minutes_to_micros,
    safe_divide,
    strict_sum,
    strict_sum_minutes,
    sum_minutes,
)
from ..functions.parsing import MICROS_PER_MINUTE
from ..operators import null_safe_join
from .visits import CLASS_ATTRIBUTES, VISIT_ATTRIBUTES, outlet_names, times_attribute_sets, with_attribute_sets

OUTLET_TOTALS_COLUMNS = [
    "customer",
    "planned_minutes",
    "actual_minutes",
    "visit_count",
    "volume",
    "core_visits",
]

OUTLET_REPORT_COLUMNS = list(schemas.OUTLET_REPORT_LABELS)
TIME_SHARE_COLUMNS = list(schemas.TIME_SHARE_LABELS)
TIME_SHARE_VALUES = [
    "no_order_hours",
    "second_hours",
    "sales_hours",
    "total_minutes",
    "no_order_pct",
    "second_pct",
    "sales_pct",
]
COMPARISON_COLUMNS = [
    "customer",
    "visit_date",
    *VISIT_ATTRIBUTES,
    "first_minutes",
    "second_minutes",
]


#: What visits add to their outlet's totals: visits up to the longest that counts and
#: their microseconds, the same for those longer than zero, and those that weigh the volume.
VISIT_PARTS = ["visits", "visit_us", "summed_visits", "summed_us", "core_visits"]


def visit_parts(
    visits: DataFrame,
    max_minutes: float = schemas.MAX_VISIT_MINUTES,
    volume_max_minutes: float = schemas.VOLUME_MAX_MINUTES,
) -> DataFrame:
    """Visits of at most ``max_minutes`` with what each adds to its outlet's totals
    (``VISIT_PARTS``)."""
    d, us = F.col("minutes"), minutes_to_micros("minutes")
    return visits.where(d <= max_minutes).withColumns(
        {
            "visits": F.lit(1).cast("long"),
            "visit_us": us,
            "summed_visits": (d > 0).cast("long"),
            "summed_us": F.when(d > 0, us).otherwise(0),
            "core_visits": ((d > 0) & (d < volume_max_minutes)).cast("long"),
        }
    )


def parts_per_outlet(selected: DataFrame, keys: Sequence[str] = ("customer",)) -> DataFrame:
    """``VISIT_PARTS`` summed per outlet, before anything is joined.

    Planned minutes, names and volumes depend on the outlet alone, so the reports look
    them up for these few rows and not for every visit.
    """
    sums = [F.sum(c).alias(c) for c in VISIT_PARTS[1:]]
    return visit_parts(selected).groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"), *sums)


def _outlet_aggregates() -> list[Column]:
    volume, core = extract_number("volume"), F.col("core_visits")
    planned = F.col("planned_minutes").cast("long") * F.col("summed_visits")
    return [
        F.coalesce(F.sum(planned), F.lit(0)).alias("planned_minutes"),
        (F.sum("summed_us").cast("double") / F.lit(float(MICROS_PER_MINUTE))).alias("actual_minutes"),
        F.sum("visits").alias("visit_count"),
        F.try_divide(
            F.sum(F.when(core > 0, volume * core)), F.sum(F.when(volume.isNotNull() & (core > 0), core))
        ).alias("volume"),
        F.sum(core).alias("core_visits"),
    ]


def outlet_totals(planned: DataFrame, keys: Sequence[str] = ("customer",)) -> DataFrame:
    """Per outlet: planned and actual minutes, visit count and mean volume.

    ``planned`` holds rows with ``VISIT_PARTS``, planned minutes and volume: one per visit
    or, from :func:`parts_per_outlet`, one per outlet and master row.  Planned and actual
    minutes add up visits longer than zero; the visit count includes zero and negative
    durations; volume is the mean parsed master volume over the ``core_visits``.
    """
    return (
        planned.groupBy(*keys)
        .agg(*_outlet_aggregates())
        .select(*[k for k in keys if k != "customer"], *OUTLET_TOTALS_COLUMNS)
    )


def outlet_report_totals(
    planned: DataFrame, keys: Sequence[str] = ("customer",), more_attributes: Sequence[str] = ()
) -> DataFrame:
    """The single aggregation behind :func:`outlet_report`: per outlet the
    totals of :func:`outlet_totals`, the set of (name, chain, location) of its
    master rows and the set of planned visit lengths.

    Both sets are bounded by the master and rule tables, not by the number of
    visits.
    """
    return planned.groupBy(*keys).agg(
        *_outlet_aggregates(),
        F.collect_set(F.struct("name", "key_account", "location", *more_attributes)).alias("__attrs"),
        F.collect_set("planned_minutes").alias("__plans"),
    )


def outlet_report_rows(
    totals: DataFrame,
    location_tag: str = "  FL",
    keys: Sequence[str] = ("customer",),
    more_attributes: Sequence[str] = (),
) -> DataFrame:
    """Report rows from :func:`outlet_report_totals`: outlets with a core
    visit, one row per attribute set and planned length, with hours and
    volume per hour."""
    rows = (
        totals.where(F.col("core_visits") > 0)
        .withColumn("__attr", F.explode_outer("__attrs"))
        .withColumn("planned_visit_minutes", F.explode_outer("__plans"))
        .withColumns(
            {
                "name": F.col("__attr.name"),
                "key_account": F.col("__attr.key_account"),
                "location": clean_location(F.col("__attr.location"), location_tag),
                **{c: F.col(f"__attr.{c}") for c in more_attributes},
                "planned_hours": F.col("planned_minutes") / F.lit(60.0),
                "actual_hours": F.col("actual_minutes") / F.lit(60.0),
            }
        )
    )
    return rows.withColumns(
        {
            "hours_difference": F.col("planned_hours") - F.col("actual_hours"),
            "actual_visit_minutes": safe_divide("actual_minutes", "visit_count"),
            "planned_volume_per_hour": safe_divide("volume", "planned_hours"),
            "actual_volume_per_hour": safe_divide("volume", "actual_hours"),
        }
    ).select(*[k for k in keys if k != "customer"], *OUTLET_REPORT_COLUMNS, *more_attributes)


def outlet_report(
    planned: DataFrame,
    location_tag: str = "  FL",
    keys: Sequence[str] = ("customer",),
    more_attributes: Sequence[str] = (),
) -> DataFrame:
    """Planned against actual hours and volume per hour, per outlet.

    An outlet is listed when it has a core visit (see :func:`visit_parts`).  It gets one
    row per distinct (name, chain, location, ``more_attributes``) of its master rows and
    per distinct planned visit length.  The location is shown without its first state
    tag; the chain is shown as in the master.  ``keys`` may add grouping columns in front
    of the outlet id, such as a report month.
    """
    totals = outlet_report_totals(planned, keys, more_attributes)
    return outlet_report_rows(totals, location_tag, keys, more_attributes)


def outlet_restatement(planned: DataFrame) -> DataFrame:
    """Outlets with more visits now than when the report was first issued, with their
    totals then and now.

    ``planned`` is as for :func:`outlet_totals`, with a column ``late`` that is true for
    visits landed after the first issue.  Outlets without visits then count 0.
    """
    now = _outlet_aggregates()[:3]
    at_first = planned.withColumns(
        {f"first_{c}": F.when(F.col("late"), 0).otherwise(F.col(c)) for c in ("visits", "summed_visits", "summed_us")}
    )
    first_planned = F.sum(F.col("planned_minutes").cast("long") * F.col("first_summed_visits"))
    totals = at_first.groupBy("customer").agg(
        *now,
        F.sum("first_visits").alias("first_visit_count"),
        F.coalesce(first_planned, F.lit(0)).alias("first_planned_minutes"),
        (F.sum("first_summed_us").cast("double") / F.lit(float(MICROS_PER_MINUTE))).alias("first_actual_minutes"),
    )
    pairs = [(f"first_{c}", c) for c in ("visit_count", "planned_minutes", "actual_minutes")]
    return totals.where(F.col("visit_count") > F.col("first_visit_count")).select("customer", *sum(pairs, ()))


def hours_rollup(report: DataFrame, by: str = "location") -> DataFrame:
    """Planned hours, actual hours and volume summed over the outlet report
    per value of ``by`` (null is a group).

    Report rows count as they stand.  The sums are strict: one null in a
    group makes that group's sum null.
    """
    return report.groupBy(by).agg(
        strict_sum("planned_hours").alias("planned_hours"),
        strict_sum("actual_hours").alias("actual_hours"),
        strict_sum("volume").alias("volume"),
    )


def _class_parts(class_col: str = "class") -> list[Column]:
    """Per class: summed microseconds and the number of null durations."""
    cols = []
    for name, cls in (("m", NO_ORDER), ("x", SECOND), ("z", SALES)):
        is_cls = F.col(class_col) == cls
        cols.append(F.sum(F.when(is_cls, minutes_to_micros("minutes"))).alias(f"__{name}_us"))
        cols.append(count_where(is_cls & F.col("minutes").isNull()).alias(f"__{name}_nulls"))
    return cols


def _time_share_values(m_us: Column, x_us: Column, z_us: Column) -> dict[str, Column]:
    """Hours per class, total minutes and shares from class microseconds."""
    per_minute = F.lit(float(MICROS_PER_MINUTE))
    per_hour = F.lit(float(MICROS_PER_MINUTE) * 60.0)
    total = m_us + x_us + z_us
    return {
        "no_order_hours": m_us.cast("double") / per_hour,
        "second_hours": x_us.cast("double") / per_hour,
        "sales_hours": z_us.cast("double") / per_hour,
        "total_minutes": total.cast("double") / per_minute,
        "no_order_pct": safe_divide(m_us.cast("double") * 100.0, F.nullif(total, F.lit(0))),
        "second_pct": safe_divide(x_us.cast("double") * 100.0, F.nullif(total, F.lit(0))),
        "sales_pct": safe_divide(z_us.cast("double") * 100.0, F.nullif(total, F.lit(0))),
    }


def time_share_parts(
    distinct_visits: DataFrame, keys: Sequence[str] = ("customer", *VISIT_ATTRIBUTES)
) -> DataFrame:
    """Per outlet and attribute set, or per other ``keys``: microseconds and null
    durations of each class (a partial aggregation that later merges add up)."""
    return distinct_visits.groupBy(*keys).agg(*_class_parts())


def time_share_from_parts(parts: DataFrame) -> DataFrame:
    """The time-share report from :func:`time_share_parts` rows.

    The rows of each outlet are added up and the totals joined back to them, so that
    an outlet with very many names, such as the unreadable one, needs no single task.
    A class with a null duration counts 0.
    """
    rows = null_safe_join(parts.select("customer", *VISIT_ATTRIBUTES), _class_totals(parts), "customer", "inner")
    return _with_time_share(rows).select(*TIME_SHARE_COLUMNS)


def _class_totals(parts: DataFrame) -> DataFrame:
    """Per outlet: its number of ``parts`` rows and the microseconds of each class."""

    def class_total(name: str) -> Column:
        micros = F.coalesce(F.sum(f"__{name}_us"), F.lit(0))
        return F.when(F.sum(f"__{name}_nulls") > 0, F.lit(0)).otherwise(micros).cast("long")

    totals = [class_total(n).alias(f"__{n}") for n in ("m", "x", "z")]
    return parts.groupBy("customer").agg(F.count(F.lit(1)).alias("__parts"), *totals)


def _with_time_share(rows: DataFrame) -> DataFrame:
    return rows.withColumns(_time_share_values(F.col("__m"), F.col("__x"), F.col("__z")))


def time_share_of_names(parts: DataFrame, outlets: DataFrame) -> DataFrame:
    """The time-share report from :func:`time_share_parts` per outlet and account name.

    Names without an outlet id meet every master row without one, so the master's
    attributes come last and only the report itself has all these pairs.
    """
    totals = times_attribute_sets(_class_totals(parts), outlets, ["__m", "__x", "__z"])
    names = null_safe_join(parts.select("customer", "account_name"), totals, "customer", "inner")
    return with_attribute_sets(_with_time_share(names), outlets).select(*TIME_SHARE_COLUMNS)


def visit_time_share(distinct_visits: DataFrame) -> DataFrame:
    """Per outlet, hours and share of time in no-order, second and sales visits.

    Per outlet and class the minutes are summed strictly: one null duration
    makes that class count 0.  Other classes count nowhere.  The outlet gets
    one row per distinct (account name, location, chain, sub-channel) of its
    visits; shares are null when the total is 0.
    """
    return time_share_from_parts(time_share_parts(distinct_visits))


def _name_parts(distinct: DataFrame) -> DataFrame:
    # The row count keeps the removal of repeats in both uses of these parts, which then share its shuffle.
    return (
        distinct.groupBy("customer", "account_name")
        .agg(*_class_parts(), F.count(F.lit(1)).alias("__visits"))
        .where("__visits > 0")
    )


def outlet_time_share(distinct: DataFrame, outlets: DataFrame) -> DataFrame:
    """:func:`visit_time_share` from distinct visits without master attributes.

    The visits are reduced per outlet and account name before the master is joined.
    """
    return time_share_of_names(_name_parts(distinct), outlets)


def outlet_time_share_rollup(distinct: DataFrame, outlets: DataFrame, by: str) -> DataFrame:
    """:func:`time_share_rollup` of :func:`outlet_time_share` per master attribute ``by``.

    An outlet's report rows differ only in name and master attributes, so its names are
    counted and not listed.
    """
    totals = times_attribute_sets(_class_totals(_name_parts(distinct)), outlets, ["__m", "__x", "__z"])
    return time_share_rollup(with_attribute_sets(_with_time_share(totals), outlets), by, weight="__parts")


def time_share_rollup(time_share: DataFrame, by: str, weight: str | None = None) -> DataFrame:
    """Class hours and total minutes of the time-share report summed per
    value of ``by`` (null is a group), with each share taken of the summed
    total (6000 times hours over minutes); shares are null when the total
    is 0.  A row counts once, or as often as its column ``weight`` says."""
    times = F.lit(1) if weight is None else F.col(weight)
    parts = ("no_order_hours", "second_hours", "sales_hours", "total_minutes")
    summed = time_share.groupBy(by).agg(*[F.sum(F.col(c) * times).alias(c) for c in parts])
    total = F.nullif(F.col("total_minutes"), F.lit(0.0))

    def share(c: str) -> Column:
        return safe_divide(F.col(c) * 6000.0, total)

    return summed.select(
        by,
        *parts,
        share("no_order_hours").alias("no_order_pct"),
        share("second_hours").alias("second_pct"),
        share("sales_hours").alias("sales_pct"),
    )


def second_visit_day_parts(distinct_visits: DataFrame) -> DataFrame:
    """Per (outlet, day): number of second visits and, for first and second
    visits, rows, null durations and summed microseconds.  Additive, so
    partial results of several loads merge by adding.  A null day has no second
    visits since they cannot be matched to it."""
    cls = F.col("class")
    first, second = cls.isin(SALES, NO_ORDER), (cls == SECOND) & F.col("visit_date").isNotNull()
    nulls = F.col("minutes").isNull()
    us = minutes_to_micros("minutes")
    return (
        distinct_visits.groupBy("customer", "visit_date")
        .agg(
            count_where(second).alias("__seconds"),
            count_where(first).alias("__first_rows"),
            count_where(first & nulls).alias("__first_nulls"),
            F.sum(F.when(first, us)).alias("__first_us"),
            count_where(second & nulls).alias("__second_nulls"),
            F.sum(F.when(second, us)).alias("__second_us"),
        )
    )


def second_visit_days_from_parts(parts: DataFrame) -> DataFrame:
    """Days with a second visit and their strict first and second sums."""
    per_minute = F.lit(float(MICROS_PER_MINUTE))

    def strict(rows: Column, nulls: Column, us: Column) -> Column:
        return F.when((rows > 0) & (nulls == 0), us.cast("double") / per_minute)

    return parts.where(F.col("__seconds") > 0).select(
        "customer",
        "visit_date",
        strict(F.col("__first_rows"), F.col("__first_nulls"), F.col("__first_us")).alias(
            "first_minutes"
        ),
        strict(F.col("__seconds"), F.col("__second_nulls"), F.col("__second_us")).alias(
            "second_minutes"
        ),
    )


def second_visit_day_totals(distinct_visits: DataFrame) -> DataFrame:
    """Per (outlet, day) with a second visit: strict sums of minutes in first
    visits (sales and no-order classes) and in second visits, from one
    partial aggregation on (outlet, day)."""
    return second_visit_days_from_parts(second_visit_day_parts(distinct_visits))


def attach_visit_attributes(days: DataFrame, attributes: DataFrame) -> DataFrame:
    """Repeat each day row for every attribute set of its outlet and order
    by outlet, then day, nulls last."""
    joined = null_safe_join(days, attributes, "customer", "inner")
    return joined.select(*COMPARISON_COLUMNS).orderBy(
        F.asc_nulls_last("customer"), F.asc_nulls_last("visit_date")
    )


def second_visit_day_comparison(distinct_visits: DataFrame) -> DataFrame:
    """Per outlet and day with a second visit: minutes in first visits (sales
    and no-order classes) against minutes in second visits.

    Both sums are strict (one null duration makes the sum null) and null when
    the class did not occur that day.  'First' and 'second' are classes, not
    clock order.  Each day is repeated for every distinct attribute set of
    the outlet.  Rows come ordered by outlet, then day, nulls last.
    """
    days = second_visit_day_totals(distinct_visits)
    attributes = distinct_visits.select("customer", *VISIT_ATTRIBUTES).distinct()
    return attach_visit_attributes(days, attributes)


SECOND_VISIT_SUMS = ["__first_us", "__second_us"]


def outlet_second_visit_days(distinct: DataFrame, outlets: DataFrame) -> DataFrame:
    """:func:`second_visit_day_totals` from distinct visits without master attributes."""
    parts = second_visit_day_parts(distinct)
    return second_visit_days_from_parts(times_attribute_sets(parts, outlets, SECOND_VISIT_SUMS))


def outlet_second_visit_comparison(distinct: DataFrame, outlets: DataFrame, as_text: bool = False) -> DataFrame:
    """:func:`second_visit_day_comparison` from distinct visits without master attributes."""
    return attach_names_and_sets(outlet_second_visit_days(distinct, outlets), outlet_names(distinct), outlets, as_text)


#: Names, and attribute sets, that are joined to an outlet's days at once; their product
#: bounds how many result rows one ordered row stands for
LIST_LENGTH = 64


def _in_lists(rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """The rows of each outlet in lists of at most ``LIST_LENGTH``."""
    place = F.row_number().over(Window.partitionBy("customer").orderBy(*columns))
    numbered = rows.select("customer", *columns, F.floor((place - 1) / LIST_LENGTH).alias("__list"))
    return numbered.groupBy("customer", "__list").agg(F.collect_list(F.struct(*columns)).alias(name)).drop("__list")


def attach_names_and_sets(days: DataFrame, names: DataFrame, outlets: DataFrame, as_text: bool = False) -> DataFrame:
    """:func:`attach_visit_attributes` for every pair of an outlet's account names and its
    attribute sets in the master.

    Days, names and sets without an outlet id all match each other.  They are joined and
    put in order as lists, which are written out last, where they stand.  Lists of one day
    are ordered by name too, so that they can be shared out among tasks.

    ``as_text`` gives all columns as text, for a text report: a day's values are then turned
    into text once and not for each of its rows.
    """
    sets = outlets.select("customer", *CLASS_ATTRIBUTES).distinct()
    joined = null_safe_join(days, _in_lists(names, ["account_name"], "__names"), "customer", "inner")
    joined = null_safe_join(joined, _in_lists(sets, CLASS_ATTRIBUTES, "__sets"), "customer", "left")
    ordered = joined.orderBy(F.asc_nulls_last("customer"), F.asc_nulls_last("visit_date"), F.col("__names")[0])
    if as_text:
        ordered = ordered.withColumns({c: F.col(c).cast("string") for c in days.columns})
    named = ordered.withColumn("__name", F.explode("__names")).drop("__names")
    return named.withColumn("__set", F.explode_outer("__sets")).select(
        "customer", "visit_date", "__name.account_name", *[f"__set.{c}" for c in CLASS_ATTRIBUTES], "first_minutes", "second_minutes"
    )
