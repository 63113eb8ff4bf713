"""Joins in which a null key matches a null key.

The visit scripts this library replaces join with data-frame semantics: a
missing outlet id on a visit matches a missing id in the master, and repeated
keys multiply rows.  ``eqNullSafe`` gives the same result and still plans an
ordinary hash or sort-merge join, so Catalyst remains free to pick a broadcast
for small sides (by their statistics, against
``spark.sql.autoBroadcastJoinThreshold``) and AQE can split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which rows without a key are dealt
NULL_KEY_SHARES = 64


def _key_condition(left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    conds = [F.col(lk).eqNullSafe(F.col(rk)) for lk, rk in zip(left_keys, right_keys, strict=True)]
    return reduce(lambda a, b: a & b, conds)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    right_on: str | Sequence[str] | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``right`` onto ``left`` where every key pair is equal or both null.

    ``on`` names the left keys (and the right keys unless ``right_on`` is
    given).  The right key columns are dropped from the result, so the output
    has the left columns followed by the other right columns.  Non-key column
    names must differ between the sides.

    ``spread_by`` names a left column for joins on one key of which both sides have many
    rows without a key.  All of these match each other, so they are dealt over many
    tasks by the values of that column.
    """
    left_keys = [on] if isinstance(on, str) else list(on)
    if right_on is None:
        right_keys = left_keys
    else:
        right_keys = [right_on] if isinstance(right_on, str) else list(right_on)
    tmp = [f"__join_key_{i}" for i in range(len(right_keys))]
    r = right.withColumnsRenamed(dict(zip(right_keys, tmp, strict=True)))
    condition = _key_condition(left_keys, tmp)
    if spread_by is not None:
        share = F.pmod(F.xxhash64(spread_by), F.lit(NULL_KEY_SHARES)).cast("int")
        left = left.withColumn("__share", F.when(F.col(left_keys[0]).isNull(), share).otherwise(0))
        shares = F.when(F.col(tmp[0]).isNull(), F.sequence(F.lit(0), F.lit(NULL_KEY_SHARES - 1))).otherwise(F.array(F.lit(0)))
        r = r.withColumn("__join_share", F.explode(shares))
        condition &= F.col("__share") == F.col("__join_share")
        tmp += ["__share", "__join_share"]
    joined = left.join(r, condition, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*tmp)
