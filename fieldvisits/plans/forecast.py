"""How many visits recent days will have once all late rows have landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def expected_visits(landed: DataFrame, cut_off: dt.date) -> DataFrame:
    """Per planned day up to ``cut_off``, its visits landed so far and those to expect in the end.

    ``landed`` (planned_start, loaded_at) holds each visit once, with its first landing.  How
    much a day grows from one day of age to the next is taken from all days that are
    old enough to show it (development factors).  A day is expected to grow as those did.

    Visits are counted per day and lag first; all later tables have a row per day or per
    pair of days.
    """
    planned = F.to_date("planned_start")
    lag = F.greatest(F.date_diff(F.to_date("loaded_at"), planned), F.lit(0))
    counts = (
        landed.where((planned <= F.lit(cut_off)) & (F.to_date("loaded_at") <= F.lit(cut_off)))
        .groupBy(planned.alias("planned_date"), lag.alias("lag"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    days = counts.groupBy("planned_date").agg(
        F.sum("visits").alias("visits_landed"), F.collect_list(F.struct("lag", "visits")).alias("lags")
    )
    days = days.withColumn("age", F.date_diff(F.lit(cut_off), "planned_date"))

    def by_age(age):
        reached = F.filter("lags", lambda x: x["lag"] <= age)
        return F.aggregate(reached, F.lit(0).cast("long"), lambda total, x: total + x["visits"])

    steps = days.where("age > 0").select("lags", F.explode(F.sequence(F.lit(0), F.col("age") - 1)).alias("step"))
    factor = F.coalesce(F.try_divide(F.sum(by_age(F.col("step") + 1)), F.sum(by_age(F.col("step")))), F.lit(1.0))
    factors = steps.groupBy("step").agg(factor.alias("factor"))
    onwards = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)  # one row per day of age
    growth = factors.select(F.col("step").alias("age"), F.product("factor").over(onwards).alias("growth"))
    grown = F.col("visits_landed") * F.coalesce("growth", F.lit(1.0))
    return days.join(growth, "age", "left").select("planned_date", "visits_landed", grown.alias("expected_visits"))
