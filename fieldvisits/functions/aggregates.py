"""Aggregate and arithmetic expressions shared by the reports.

Durations are summed as whole microseconds and divided once, so a total does
not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col
from .parsing import MICROS_PER_MINUTE


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def minutes_to_micros(minutes) -> Column:
    """Whole microseconds of a duration in minutes that came from microseconds."""
    return F.round(as_col(minutes) * F.lit(float(MICROS_PER_MINUTE))).cast("long")


def sum_minutes(minutes, where: Column | None = None) -> Column:
    """Sum of durations in minutes, skipping nulls; null when nothing is summed.

    Each value is turned back into whole microseconds, summed as a long and
    divided once, which makes the result independent of partitioning.
    """
    m = as_col(minutes)
    if where is not None:
        m = F.when(where, m)
    return F.sum(minutes_to_micros(m)).cast("double") / F.lit(float(MICROS_PER_MINUTE))


def strict_sum_minutes(minutes, where: Column | None = None) -> Column:
    """Sum of durations that is null as soon as one summed value is null.

    Rows outside ``where`` are ignored; with no row in range the sum is null.
    """
    m = as_col(minutes)
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    rows = F.count_if(cond)
    nulls = F.count_if(cond & m.isNull())
    return F.when((rows > 0) & (nulls == 0), sum_minutes(m, cond))


def strict_sum(values) -> Column:
    """Sum of doubles that is null if any value of the group is null."""
    v = as_col(values)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v.cast("double")))


def safe_divide(numerator, denominator) -> Column:
    """Quotient that is null instead of an error or infinity when the
    denominator is zero or null."""
    return F.try_divide(as_col(numerator), as_col(denominator))
