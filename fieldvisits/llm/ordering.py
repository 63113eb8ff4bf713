"""Positions of rows in a distributed sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldvisits.llm.components import checkpointed

#: ``monotonically_increasing_id`` counts the rows of a task in this many low bits.
_ROW_BITS = 33


def group_name(column: str | Column) -> Column:
    """A text that is never null and sorts like ``column`` as text, null first."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with a column ``place``: 0, 1, 2... within each ``group`` (not null) by ``order``, nulls first.

    Spark range-partitions and sorts the rows, whatever the size of a group, and a group's
    rows in earlier partitions are added to the positions within the partition.  Rows that
    are equal in ``order`` come in any order, but always in that one: the result is kept in
    the shared checkpoint folder.  ``rows`` should come from a table or checkpoint, whose
    tasks see the same rows in the same order when they run again.
    """
    keys = [group, *order]
    copies = F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20))  # parts equal rows
    spread = rows.withColumn("_copy", copies).repartitionByRange(*keys, "_copy").drop("_copy").sortWithinPartitions(*keys)
    spread = checkpointed(spread.withColumn("_at", F.monotonically_increasing_id()))
    spread = spread.withColumn("_part", F.shiftright("_at", _ROW_BITS))

    runs = spread.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return spread.join(runs, [group, "_part"]).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"))
