"""Named jobs over a folder of tables.

Each function takes a session and the folder holding the Parquet tables
(``visits``, ``outlets`` and the four rule tables) and returns a lazy
DataFrame with the job's result; nothing is collected to the driver.  Jobs
that must also store their result (reports, snapshots, quarantined rows)
write under the session's shared folder (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .functions import (
    NO_ORDER,
    SALES,
    SECOND,
    account_id,
    clean_location,
    count_where,
    extract_number,
    folded_ending,
    is_excluded_code,
    sum_minutes,
    visit_class,
)
from .functions.parsing import MICROS_PER_MINUTE
from .operators import null_safe_join, unique_by_key
from .plans import activity, comparisons, diagnostics, forecast, name_matching, period_run, planning, refresh, reports, visits
from .session import run_folder, shared_folder
from .sources import csv as csv_source
from .sources import snapshots
from .sources.tables import VisitTables, load_tables, read_table
from .streaming.visit_streams import latest_per_code

# ---------------------------------------------------------------- pipelines


def _selected(t: VisitTables) -> DataFrame:
    return visits.select_visits(t.visits)


def _enriched(t: VisitTables) -> DataFrame:
    return visits.enrich_visits(_selected(t), t.outlets)


def _resolved(t: VisitTables) -> DataFrame:
    """Enriched visits with their standard minutes.

    These depend on the outlet alone, so they are looked up once per outlet visited and
    master row.  Visits come last, since those without an outlet id meet every master row
    without one.
    """
    selected = _selected(t)
    visited = visits.enrich_visits(selected.select("customer").distinct(), t.outlets)
    standards = planning.resolve_planned_time(
        visited, t.key_account_times, t.sub_channel_times, t.key_account_aliases
    )
    return null_safe_join(selected, standards, "customer", "inner", spread_by="execution_start")


def _planned(t: VisitTables) -> DataFrame:
    return planning.with_planned_time(_selected(t), t)


def _outlets_visited(t: VisitTables) -> DataFrame:
    """Sums of the selected visits per outlet with the master's attributes."""
    return visits.enrich_visits(reports.parts_per_outlet(_selected(t)), t.outlets)


def _outlets_planned(t: VisitTables) -> DataFrame:
    """Sums of the selected visits per outlet with its planned minutes."""
    return planning.with_planned_time(reports.parts_per_outlet(_selected(t)), t)


def _visits_per_outlet(t: VisitTables) -> DataFrame:
    """Number of selected visits per outlet, whatever their duration."""
    return _selected(t).groupBy("customer").agg(F.count(F.lit(1)).alias("visits"))


def _classified(t: VisitTables) -> DataFrame:
    return visits.classify_visits(_selected(t))


def _distinct(t: VisitTables) -> DataFrame:
    return visits.distinct_visits(_classified(t))


def _distinct_classified(t: VisitTables) -> DataFrame:
    return visits.distinct_classified_visits(_classified(t), t.outlets)


def _outlet_report(t: VisitTables) -> DataFrame:
    return reports.outlet_report(_outlets_planned(t))


def _time_share(t: VisitTables) -> DataFrame:
    return reports.outlet_time_share(_distinct(t), t.outlets)


def _time_share_rollup(t: VisitTables, by: str) -> DataFrame:
    return reports.outlet_time_share_rollup(_distinct(t), t.outlets, by)


# ------------------------------------------------------------ column steps


def visit_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit row with parsed execution times, signed duration in
    minutes and visit day, whatever its status or type."""
    v = read_table(spark, folder, "visits")
    return visits.with_timing(v).select(
        "visit_code", "execution_start", "execution_end", "minutes", "visit_date"
    )


def account_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct account text with its numeric outlet id (null when it
    cannot be read) and its number of visit rows."""
    v = read_table(spark, folder, "visits")
    return (
        v.where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("account", account_id("account").alias("customer"), "rows")
    )


def outlet_volume_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each master row's volume text and the number read from it."""
    o = read_table(spark, folder, "outlets")
    return o.select("customer", "volume", extract_number("volume").alias("volume_number"))


def location_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct master location and its form in the outlet report."""
    o = read_table(spark, folder, "outlets")
    return (
        o.select("location")
        .distinct()
        .select("location", clean_location("location").alias("clean_location"))
    )


def key_account_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct master chain name, its repaired full name and its
    number of master rows."""
    t = load_tables(spark, folder)
    per_name = t.outlets.groupBy("key_account").agg(F.count(F.lit(1)).alias("outlets"))
    return planning.repair_key_account(per_name, t.key_account_aliases, output="repaired").select(
        "key_account", "repaired", "outlets"
    )


def visit_class_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct code endings (m and x folded) and distinct classes of the
    kept visits, to spot unknown endings."""
    sel = _selected(load_tables(spark, folder)).where(~is_excluded_code("visit_code"))
    ending, cls = folded_ending("visit_code"), visit_class("visit_code")
    stages = F.array(
        F.struct(F.lit("ending").alias("stage"), ending.alias("code")),
        F.struct(F.lit("class").alias("stage"), cls.alias("code")),
    )
    return sel.select(F.inline(stages)).distinct()


# ------------------------------------------------------------ visit steps


def select_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Finished internal sales and merchandising visits planned inside the
    report period, typed."""
    return _selected(load_tables(spark, folder))


def enrich_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Selected visits with the outlet master's attributes."""
    return _enriched(load_tables(spark, folder)).select(
        "visit_code",
        "visit_type",
        "customer",
        "account_name",
        "planned_start",
        "execution_start",
        "execution_end",
        "minutes",
        "visit_date",
        *visits.MASTER_ATTRIBUTES,
    )


def resolve_planned_time(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched visits with their standard minutes from chain, sub-channel or
    the default."""
    return _resolved(load_tables(spark, folder)).select(
        "visit_code",
        "customer",
        "minutes",
        "visit_date",
        "key_account",
        "sub_channel",
        "repaired_key_account",
        "standard_minutes",
    )


def apply_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Visits with a known outlet id and their whole planned minutes after
    outlet overrides."""
    return _planned(load_tables(spark, folder)).select(
        "visit_code",
        "customer",
        "minutes",
        "visit_date",
        "name",
        "volume",
        "location",
        "key_account",
        "sub_channel",
        "planned_minutes",
    )


def classify_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Selected visits with their class from the code ending."""
    return _classified(load_tables(spark, folder)).select(
        "visit_code",
        "class",
        "visit_type",
        "customer",
        "account_name",
        "execution_start",
        "minutes",
        "visit_date",
    )


def distinct_classified_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Classed visits with master attributes, repeats removed."""
    return _distinct_classified(load_tables(spark, folder))


def second_visit_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct classed visits on outlet days that had a second visit."""
    t = load_tables(spark, folder)
    found = visits.with_attribute_sets(visits.second_visit_days(_distinct(t)), t.outlets)
    return found.select(*visits.DISTINCT_VISIT_COLUMNS)


def outlet_visit_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct attribute combinations seen per outlet in classed visits."""
    t = load_tables(spark, folder)
    return visits.outlet_attributes(_distinct(t), t.outlets)


def outlet_planned_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct planned visit lengths of each outlet's visits of at most
    600 minutes."""
    return _outlets_planned(load_tables(spark, folder)).select("customer", "planned_minutes").distinct()


# ------------------------------------------------------------ reports


def outlet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet planned and actual minutes, visit count and mean volume."""
    return reports.outlet_totals(_outlets_planned(load_tables(spark, folder)))


def outlet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Planned against actual hours and volume per hour, per outlet."""
    return _outlet_report(load_tables(spark, folder))


def location_hours_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Planned hours, actual hours and volume per cleaned location."""
    return reports.hours_rollup(_outlet_report(load_tables(spark, folder)), "location")


def key_account_hours_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Planned hours, actual hours and volume per chain as in the master."""
    return reports.hours_rollup(_outlet_report(load_tables(spark, folder)), "key_account")


def channel_hours_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Planned hours, actual hours and volume per channel of the master.  A report row
    whose outlet stands under several channels counts once under each."""
    report = reports.outlet_report(_outlets_planned(load_tables(spark, folder)), more_attributes=["channel"])
    return reports.hours_rollup(report, "channel")


FIRST_ISSUE = dt.datetime(2019, 11, 2)


def outlet_report_restatement(
    spark: SparkSession, folder: str, first_issue: dt.datetime = FIRST_ISSUE
) -> DataFrame:
    """Outlets whose visit count grew after the report's first issue, because visits
    landed later, with their count and minutes then and now."""
    t = load_tables(spark, folder)
    on_time = F.col("loaded_at") <= F.lit(first_issue).cast(t.visits.schema["loaded_at"].dataType)
    selected = _selected(t).withColumn("late", ~F.coalesce(on_time, F.lit(False)))
    outlets = reports.parts_per_outlet(selected, ("customer", "late"))
    return reports.outlet_restatement(planning.with_planned_time(outlets, t))


def outlet_time_on_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet and day, minutes with a visit in progress beside the summed visit
    minutes; the difference is overlap and repeats."""
    return visits.time_on_site(_selected(load_tables(spark, folder)))


def no_order_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """For each first visit without an order, the outlet's next second visit."""
    return visits.next_second_visits(_classified(load_tables(spark, folder)))


def over_plan_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Outlets whose actual hours exceed their planned hours."""
    return (
        _outlet_report(load_tables(spark, folder))
        .where(F.col("hours_difference") < 0)
        .select(
            "customer",
            "name",
            "key_account",
            "location",
            "planned_hours",
            "actual_hours",
            "hours_difference",
        )
        .distinct()
    )


REPORT_MONTHS = (dt.date(2019, 6, 1), dt.date(2019, 11, 1))


def monthly_outlet_report(spark: SparkSession, folder: str) -> DataFrame:
    """The outlet report for each month from June to October 2019, all
    months computed in one aggregation keyed by (month, outlet)."""
    return refresh.monthly_outlet_reports(load_tables(spark, folder), *REPORT_MONTHS)


def visit_time_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet, hours and share of time in no-order, second and sales
    visits."""
    return _time_share(load_tables(spark, folder))


def visit_time_share_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The time-share report under its display labels, written as a CSV
    report with a header under the shared folder and returned as read back
    from it."""
    report = schemas.labelled(_time_share(load_tables(spark, folder)), schemas.TIME_SHARE_LABELS)
    path = run_folder(spark, "visit_time_share_csv")
    csv_source.write_csv_report(report, path)
    return csv_source.read_csv_report(spark, path, report.schema)


def key_account_time_share(spark: SparkSession, folder: str) -> DataFrame:
    """Class hours and shares per chain from the time-share report."""
    return _time_share_rollup(load_tables(spark, folder), "key_account")


def location_time_share(spark: SparkSession, folder: str) -> DataFrame:
    """Class hours and shares per location from the time-share report."""
    return _time_share_rollup(load_tables(spark, folder), "location")


def sub_channel_time_share(spark: SparkSession, folder: str) -> DataFrame:
    """Class hours and shares per sub-channel from the time-share report."""
    return _time_share_rollup(load_tables(spark, folder), "sub_channel")


def second_visit_day_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """First against second visit minutes per outlet day with a second visit.

    The result is written as a CSV report with a header under the shared
    folder and returned as read back from that report, in report order.
    """
    t = load_tables(spark, folder)
    distinct = _distinct(t)
    schema = reports.outlet_second_visit_comparison(distinct, t.outlets).schema
    path = run_folder(spark, "second_visit_day_comparison")
    csv_source.write_csv_report(reports.outlet_second_visit_comparison(distinct, t.outlets, as_text=True), path)
    return csv_source.read_ordered_csv_report(spark, path, schema)


def outlet_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The outlet report under its display labels, written as a CSV report
    with a header under the shared folder and returned as read back from it.

    The report is written by as many tasks as it has partitions, one file
    each; the read binds the columns by their labels.
    """
    report = schemas.labelled(_outlet_report(load_tables(spark, folder)), schemas.OUTLET_REPORT_LABELS)
    path = run_folder(spark, "outlet_report_csv")
    csv_source.write_csv_report(report, path)
    return csv_source.read_csv_report(spark, path, report.schema)


def outlet_second_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet: days that needed a second visit, days without a first
    visit, and total and mean second-visit minutes."""
    t = load_tables(spark, folder)
    days = reports.outlet_second_visit_days(_distinct(t), t.outlets)
    second = F.col("second_minutes")
    return days.groupBy("customer").agg(
        F.count(F.lit(1)).alias("second_visit_days"),
        count_where(F.col("first_minutes").isNull()).alias("days_without_first"),
        sum_minutes(second).alias("second_minutes"),
        (sum_minutes(second) / F.count(second)).alias("mean_second_minutes"),
    )


def outlet_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet and day: distinct classed visits by class and their minutes.

    A visit counts once per distinct attribute set of its outlet in the master.
    """
    t = load_tables(spark, folder)
    cls = F.col("class")
    counts = {"visits": F.lit(True), "sales_visits": cls == SALES, "no_order_visits": cls == NO_ORDER}
    counts["second_visits"] = cls == SECOND
    daily = _distinct(t).groupBy("customer", "visit_date").agg(
        *[count_where(cond).alias(c) for c, cond in counts.items()], sum_minutes("minutes").alias("minutes")
    )
    return visits.times_attribute_sets(daily, t.outlets, [*counts, "minutes"])


def daily_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per visit day and class: distinct visits, outlets and minutes.

    A visit counts once per distinct attribute set of its outlet in the master.
    """
    t = load_tables(spark, folder)
    per_outlet = _distinct(t).groupBy("customer", "visit_date", "class").agg(
        F.count(F.lit(1)).alias("visits"),
        sum_minutes("minutes").alias("minutes"),
        count_where(F.col("minutes").isNull()).alias("null_minutes"),
    )
    counted = visits.times_attribute_sets(per_outlet, t.outlets, ["visits", "minutes", "null_minutes"])
    return counted.groupBy("visit_date", "class").agg(
        F.sum("visits").alias("visits"),
        F.count("customer").alias("outlets"),
        sum_minutes("minutes").alias("minutes"),
        F.sum("null_minutes").alias("null_minutes"),
    )


def visit_type_class_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Classed visits counted by visit type and class."""
    c = _classified(load_tables(spark, folder))
    return c.groupBy("visit_type", "class").agg(F.count(F.lit(1)).alias("visits"))


# ------------------------------------------------------------ activity and comparisons

PERIOD_DAYS = (dt.date(2019, 6, 1), dt.date(2019, 10, 31))
CUT_OFF = dt.date(2019, 11, 1)


def _first_landed(t: VisitTables) -> DataFrame:
    """Selected visits without rows that landed again, with their first landing."""
    first = diagnostics.visit_repeat_groups(t.visits).withColumnRenamed("first_loaded_at", "loaded_at")
    return visits.select_visits(first)


def peak_visits_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most visits in progress at one moment over all outlets, and when."""
    return activity.peak_in_progress(_first_landed(load_tables(spark, folder)))


def outlet_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every master outlet's visit days in the period and its longest stretch without one."""
    t = load_tables(spark, folder)
    return activity.coverage_gaps(_selected(t), t.outlets, *PERIOD_DAYS)


def outlet_plan_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet, how many planned visits were finished, cancelled or left open, and how
    late the finished ones began."""
    return activity.plan_fulfilment(latest_per_code(read_table(spark, folder, "visits")))


def late_load_forecast(spark: SparkSession, folder: str, cut_off: dt.date = CUT_OFF) -> DataFrame:
    """The visits to expect for each day up to the cut-off once all late rows have landed."""
    t = load_tables(spark, folder)
    in_time = t.visits.where(F.to_date("loaded_at") <= F.lit(cut_off))
    return forecast.expected_visits(_first_landed(t.replaced(visits=in_time)), cut_off)


def outlet_id_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Visits without a master outlet, and the outlet that their account name points to."""
    t = load_tables(spark, folder)
    return name_matching.recover_outlets(_selected(t), t.visits, t.outlets)


def visit_time_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and minutes for every combination of chain, location and class, with all subtotals."""
    t = load_tables(spark, folder)
    return comparisons.visit_time_cube(_distinct(t), t.outlets)


def outlet_time_for_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Each outlet's mean visit length beside what its sub-channel takes for such a volume."""
    t = load_tables(spark, folder)
    known = _outlets_visited(t).where(F.col("customer").isNotNull())
    totals = reports.outlet_totals(known.withColumn("planned_minutes", F.lit(None).cast("int")))
    return comparisons.time_for_volume(totals, t.outlets)


PERIOD_REPORTS = {
    "outlet_report": _outlet_report,
    "location_hours_rollup": lambda t: reports.hours_rollup(_outlet_report(t), "location"),
    "visit_time_share_report": _time_share,
    "second_visit_day_comparison": lambda t: reports.outlet_second_visit_comparison(_distinct(t), t.outlets),
    "visit_quarantine": lambda t: diagnostics.visit_quarantine(t.visits),
}


def period_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all reports of the period, set unusable visits aside, and return the control
    sheet, which accounts for every row of the visit log."""
    t = load_tables(spark, folder)
    return period_run.run_period(t, visits.extract_filter(t.visits), PERIOD_REPORTS, run_folder(spark, "period_report_run"))


# ------------------------------------------------------------ planning checks


def planned_time_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per source of their planned minutes: override, chain standard,
    sub-channel standard or default."""
    t = load_tables(spark, folder)
    p = planning.with_planned_time(_visits_per_outlet(t), t)
    checks = {s: F.col("planned_source") == s for s in planning.PLANNED_SOURCES}
    return diagnostics.counts_as_rows(p, checks, "source", "visits", weight="visits")


def planned_vs_actual_by_sub_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Planned against actual minutes per sub-channel over visits longer than
    zero and at most 600 minutes."""
    planned = F.col("planned_minutes").cast("long") * F.col("summed_visits")
    return (
        _outlets_planned(load_tables(spark, folder))
        .where("summed_visits > 0")
        .groupBy("sub_channel")
        .agg(
            F.sum("summed_visits").alias("visits"),
            F.sum(planned).alias("planned_minutes"),
            (F.sum("summed_us") / F.lit(float(MICROS_PER_MINUTE))).alias("actual_minutes"),
        )
        .withColumn(
            "actual_to_planned",
            F.try_divide(F.col("actual_minutes"), F.nullif(F.col("planned_minutes"), F.lit(0))),
        )
    )


def standard_time_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean actual visit minutes per sub-channel beside its current standard."""
    t = load_tables(spark, folder)
    per_outlet = _outlets_visited(t).where(F.col("customer").isNotNull() & (F.col("summed_visits") > 0))
    minutes = F.sum("summed_us") / F.lit(float(MICROS_PER_MINUTE))
    per_channel = per_outlet.groupBy("sub_channel").agg(
        F.sum("summed_visits").alias("visits"), (minutes / F.sum("summed_visits")).alias("mean_minutes")
    )
    standard = unique_by_key(t.sub_channel_times, "sub_channel", "sub_channel_times").select(
        "sub_channel", F.col("minutes").alias("standard_minutes")
    )
    return null_safe_join(per_channel, standard, "sub_channel", "left")


def duration_percentiles_by_sub_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of visit minutes per sub-channel: the smallest duration
    that half, or nine tenths, of the visits do not exceed."""
    t = load_tables(spark, folder)
    d = F.col("minutes")
    core = _selected(t).where(F.col("customer").isNotNull() & (d > 0) & (d <= schemas.MAX_VISIT_MINUTES))
    return comparisons.duration_percentiles(core, t.outlets)


def override_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each outlet override with whether the outlet is in the master and how
    many selected visits it governs.

    Visits and master rows are first narrowed to the listed outlets by semi
    joins against the (small) override table, so only their rows are
    aggregated.
    """
    t = load_tables(spark, folder)
    ids = t.planned_overrides.where(F.col("customer").isNotNull()).select("customer").distinct()
    in_master = (
        t.outlets.join(ids, "customer", "left_semi")
        .select("customer")
        .distinct()
        .withColumn("in_master", F.lit(True))
    )
    counts = (
        _selected(t)
        .join(ids, "customer", "left_semi")
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return (
        t.planned_overrides.join(in_master, "customer", "left")
        .join(counts, "customer", "left")
        .select(
            "customer",
            "minutes",
            F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master"),
            F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits"),
        )
    )


def sub_channels_without_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Master sub-channels with no usable standard time, with their number of
    master rows."""
    t = load_tables(spark, folder)
    per_channel = t.outlets.groupBy("sub_channel").agg(F.count(F.lit(1)).alias("outlets"))
    usable = t.sub_channel_times.where(F.col("minutes").isNotNull()).select("sub_channel")
    return null_safe_join(per_channel, usable, "sub_channel", "left_anti")


def unmatched_key_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Master chain names whose repaired name has no chain standard time."""
    t = load_tables(spark, folder)
    per_name = t.outlets.groupBy("key_account").agg(F.count(F.lit(1)).alias("outlets"))
    repaired = planning.repair_key_account(per_name, t.key_account_aliases, output="repaired")
    chains = unique_by_key(t.key_account_times, "key_account", "key_account_times")
    usable = chains.where(F.col("minutes").isNotNull()).select("key_account")
    return null_safe_join(
        repaired, usable, "repaired", "left_anti", right_on="key_account"
    ).select("key_account", "repaired", "outlets")


def lookup_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether chain-matched and fallback visits add up to all enriched
    visits."""
    t = load_tables(spark, folder)
    enriched = visits.enrich_visits(_visits_per_outlet(t), t.outlets)
    return diagnostics.lookup_fanout_check(enriched, t.key_account_times, t.key_account_aliases, weight="visits")


def rule_table_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated in any of the four rule tables."""
    t = load_tables(spark, folder)
    return diagnostics.rule_table_key_check(
        t.key_account_times, t.sub_channel_times, t.key_account_aliases, t.planned_overrides
    )


# ------------------------------------------------------------ visit checks


def trimmed_mean_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean minutes of enriched visits of at most 600 minutes."""
    visited = _outlets_visited(load_tables(spark, folder))
    minutes = F.sum("visit_us") / F.lit(float(MICROS_PER_MINUTE))
    n = F.coalesce(F.sum("visits"), F.lit(0))
    return visited.agg(n.alias("visits"), F.try_divide(minutes, n).alias("mean_minutes"))


def outlet_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched visits of at most 600 minutes per outlet."""
    visited = _outlets_visited(load_tables(spark, folder))
    return visited.groupBy("customer").agg(F.sum("visits").alias("visit_count"))


DURATION_BANDS = ("null", "not_positive", "core", "long", "over_600")


def duration_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Selected visits per duration band of the outlet report."""
    d = F.col("minutes")
    checks = {
        "null": d.isNull(),
        "not_positive": d <= 0,
        "core": (d > 0) & (d < schemas.VOLUME_MAX_MINUTES),
        "long": (d >= schemas.VOLUME_MAX_MINUTES) & (d <= schemas.MAX_VISIT_MINUTES),
        "over_600": d > schemas.MAX_VISIT_MINUTES,
    }
    return diagnostics.counts_as_rows(_selected(load_tables(spark, folder)), checks, "band", "visits")


def long_visit_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet, selected visits over 600 minutes: count, longest, total."""
    s = _selected(load_tables(spark, folder)).where(
        F.col("minutes") > schemas.MAX_VISIT_MINUTES
    )
    return s.groupBy("customer").agg(
        F.count(F.lit(1)).alias("long_visits"),
        F.max("minutes").alias("max_minutes"),
        sum_minutes("minutes").alias("long_minutes"),
    )


def distinct_outlets_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per visit day, the number of visits and the approximate number of
    distinct outlets (HyperLogLog++, 1% relative standard error)."""
    s = _selected(load_tables(spark, folder)).where(
        F.col("customer").isNotNull() & F.col("visit_date").isNotNull()
    )
    return s.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("customer", 0.01).alias("outlets"),
    )


def outlets_reached_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """For each week and each month of the report period, about how many outlets were visited.

    One sketch per day is stored; any period is answered from the sketches of its days."""
    path = run_folder(spark, "daily_outlet_sketches")
    activity.daily_outlet_sketches(_selected(load_tables(spark, folder))).write.parquet(path)
    first, last = (F.lit(day) for day in PERIOD_DAYS)
    each = lambda unit: F.transform(
        F.sequence(F.date_trunc(unit, first).cast("date"), last, F.expr(f"interval 1 {unit}")),
        lambda day: F.struct(F.greatest(day, first).alias("first_day"), F.least(F.date_sub((day + F.expr(f"interval 1 {unit}")).cast("date"), 1), last).alias("last_day")),
    )
    periods = spark.range(1).select(F.inline(F.array_union(each("week"), each("month"))))
    return activity.outlets_reached(spark.read.parquet(path), periods)


def unknown_outlet_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Selected outlet ids that the master does not know."""
    t = load_tables(spark, folder)
    return diagnostics.unknown_outlet_visits(_selected(t), t.outlets)


def late_visit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Visit rows landed more than a day after their planned day."""
    return diagnostics.late_visit_rows(read_table(spark, folder, "visits"))


def visit_repeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Visits landed more than once, with copies and landing times."""
    return diagnostics.visit_repeat_rows(read_table(spark, folder, "visits"))


def visit_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visit rows failing each quality check."""
    t = load_tables(spark, folder)
    return diagnostics.visit_quality_counts(t.visits, t.outlets)


def master_duplicate_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet ids with more than one master row."""
    return diagnostics.master_duplicate_outlets(read_table(spark, folder, "outlets"))


# ------------------------------------------------------------ loads and stores


def visit_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """The visit columns both reports use, under the report's status, source
    and period predicates, text left as landed.

    The source is bound to the visit schema by name before anything is read,
    and Parquet splits the scan into parallel slices; the predicates reach the
    scan as pushed filters.
    """
    v = read_table(spark, folder, "visits")
    return visits.extract_filter(v).select(
        "visit_code",
        "visit_type",
        "account",
        "account_name",
        "planned_start",
        "execution_start",
        "execution_end",
        "status",
        "source",
    )


def visit_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Selected visits with an unreadable outlet id or duration, written to
    their own table under the shared folder and returned as stored."""
    v = read_table(spark, folder, "visits")
    rows = diagnostics.visit_quarantine(visits.extract_filter(v))
    path = run_folder(spark, "visit_quarantine")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def standard_time_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store both standard-time tables as typed snapshots, reload them, and
    list their rows."""
    t = load_tables(spark, folder)
    root = f"{shared_folder(spark)}/fieldvisits/standard_times"
    snapshots.write_snapshot(t.key_account_times, root, "key_account_times")
    snapshots.write_snapshot(t.sub_channel_times, root, "sub_channel_times")
    ka = snapshots.read_snapshot(spark, root, "key_account_times")
    sc = snapshots.read_snapshot(spark, root, "sub_channel_times")
    return ka.select(
        F.lit("key_account_times").alias("table"), F.col("key_account").alias("name"), "minutes"
    ).unionByName(
        sc.select(
            F.lit("sub_channel_times").alias("table"), F.col("sub_channel").alias("name"), "minutes"
        )
    )
