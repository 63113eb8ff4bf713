"""Guards for the small, hand-kept rule tables.

A rule table with a repeated key would multiply visits in a lookup.  The
guards below reject such tables lazily: the check is part of the plan and
fails the job when the table is read, without a separate pass over the data
or any collection to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_by_key(table: DataFrame, key: str | Sequence[str], name: str) -> DataFrame:
    """Return ``table`` with one row per key, failing if any key repeats.

    Null is a key like any other.  Every column is replaced by an expression
    that raises an error for a repeated key, so any job that looks a row up in
    this table, or first filters it by a value, fails instead of returning
    multiplied rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in table.columns if c not in keys]
    counted = table.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.first(c).alias(c) for c in values]
    )
    message = F.concat(
        F.lit(f"repeated key in {name}: "),
        F.coalesce(F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]), F.lit("NULL")),
    )
    checked = lambda c: F.when(F.col("__rows") > 1, F.raise_error(message)).otherwise(F.col(c)).alias(c)
    return counted.select(*[checked(c) for c in (*keys, *values)])


def repeated_keys(table: DataFrame, key: str, name: str) -> DataFrame:
    """Keys that occur in two or more rows of ``table``, with their row counts.

    Returns ``(table, key, rows)`` with the key as text; null is a key like
    any other.
    """
    return (
        table.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(name).alias("table"), F.col(key).cast("string").alias("key"), "rows")
    )
