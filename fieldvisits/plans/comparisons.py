"""Visit time in comparison: over all combinations of chain, location and class, and
against what outlets of the same kind and volume take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import minutes_to_micros
from ..functions.parsing import MICROS_PER_MINUTE
from ..operators import null_safe_join
from .visits import enrich_visits, with_attribute_sets

LEVELS = {"key_account": "all_key_accounts", "location": "all_locations", "class": "all_classes"}


def visit_time_cube(distinct: DataFrame, outlets: DataFrame) -> DataFrame:
    """Visits and their minutes for every combination of chain, location and class, each
    either kept or summed over.

    ``distinct`` holds distinct classed visits without master attributes.  They are reduced
    per outlet and class first, so only those few rows are repeated for the subtotals.
    """
    per_outlet = distinct.groupBy("customer", "class").agg(
        F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum(minutes_to_micros("minutes")), F.lit(0)).alias("us")
    )
    sums = with_attribute_sets(per_outlet, outlets).cube(*LEVELS).agg(
        *[(F.grouping(c) == 1).alias(all_of) for c, all_of in LEVELS.items()],
        F.sum("visits").alias("visits"),
        (F.sum("us").cast("double") / F.lit(float(MICROS_PER_MINUTE))).alias("minutes"),
    )
    return sums.select(*LEVELS, *LEVELS.values(), "visits", "minutes")


def duration_percentiles(visits: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per sub-channel, the number of ``visits`` and their median and 90th percentile minutes.

    Visits are counted per outlet and duration before the master is joined, and per sub-channel
    and duration before they are put in order, so no task orders single visits.
    """
    per_outlet = visits.groupBy("customer", "minutes").agg(F.count(F.lit(1)).alias("visits"))
    counts = enrich_visits(per_outlet, outlets).groupBy("sub_channel", "minutes").agg(F.sum("visits").alias("visits"))
    kind = Window.partitionBy("sub_channel")
    up_to = F.sum("visits").over(kind.orderBy("minutes"))
    ranked = counts.withColumns({"up_to": up_to, "total": F.sum("visits").over(kind)})
    reaching = lambda share: F.min(F.when(F.col("up_to") >= F.col("total") * share, F.col("minutes")))
    return ranked.groupBy("sub_channel").agg(
        F.sum("visits").alias("visits"), reaching(0.5).alias("p50_minutes"), reaching(0.9).alias("p90_minutes")
    )


LEAST_VOLUMES = 3


def time_for_volume(totals: DataFrame, outlets: DataFrame) -> DataFrame:
    """Each outlet's mean visit length beside what outlets of its sub-channel with its volume take.

    ``totals`` has customer, actual_minutes, visit_count, volume and core_visits.  Within a
    sub-channel the mean length is fitted as a straight line over the logarithm of the volume
    (least squares, each outlet once); with fewer than three distinct volumes there is none.
    """
    rows = totals.where("core_visits > 0 and volume > 0").select(
        "customer", "volume", (F.col("actual_minutes") / F.col("visit_count")).alias("visit_minutes")
    )
    kinds = outlets.where(F.col("customer").isNotNull()).select("customer", "sub_channel").distinct()
    rows = rows.join(kinds, "customer").withColumn("level", F.ln("volume"))
    fits = rows.groupBy("sub_channel").agg(
        F.regr_slope("visit_minutes", "level").alias("slope"),
        F.avg("level").alias("mean_level"),
        F.avg("visit_minutes").alias("mean_minutes"),
        (F.count_distinct("volume") >= LEAST_VOLUMES).alias("fitted"),
    )
    line = F.col("mean_minutes") + F.col("slope") * (F.col("level") - F.col("mean_level"))
    return null_safe_join(rows, fits, "sub_channel", "inner").select(
        "customer", "sub_channel", "volume", "visit_minutes", F.when(F.col("fitted"), line).alias("expected_minutes")
    )
