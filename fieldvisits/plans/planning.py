"""Planned visit time: chain and sub-channel standards, alias repair and
outlet overrides.

The rules come as small tables.  Each lookup is a left join on a table that
is guarded against repeated keys, and the fallback order is one ``coalesce``
instead of splitting visits into branches and gluing them back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators import null_safe_join, unique_by_key
from ..sources.tables import VisitTables
from .visits import enrich_visits

# Where a visit's planned minutes came from, in order of precedence.
SOURCE_OVERRIDE = "override"
SOURCE_KEY_ACCOUNT = "key_account"
SOURCE_SUB_CHANNEL = "sub_channel"
SOURCE_DEFAULT = "default"
PLANNED_SOURCES = (SOURCE_OVERRIDE, SOURCE_KEY_ACCOUNT, SOURCE_SUB_CHANNEL, SOURCE_DEFAULT)


def repair_key_account(
    df: DataFrame,
    aliases: DataFrame,
    column: str = "key_account",
    output: str = "repaired_key_account",
) -> DataFrame:
    """Add ``output``: the alias's full name where ``column`` equals a raw
    name of ``aliases`` exactly (null matches null), else ``column`` as is.

    A raw name given twice fails the job.
    """
    table = unique_by_key(aliases, "raw_name", "key_account_aliases").select(
        "raw_name", F.col("full_name").alias("__alias_full"), F.lit(True).alias("__alias_hit")
    )
    joined = null_safe_join(df, table, column, "left", right_on="raw_name")
    return joined.withColumn(
        output,
        F.when(F.col("__alias_hit"), F.col("__alias_full")).otherwise(F.col(column)),
    ).drop("__alias_full", "__alias_hit")


def resolve_planned_time(
    enriched: DataFrame,
    key_account_times: DataFrame,
    sub_channel_times: DataFrame,
    aliases: DataFrame,
    default: float = schemas.DEFAULT_PLANNED_MINUTES,
) -> DataFrame:
    """Give every enriched visit its standard minutes.

    The chain standard (looked up by the repaired chain name) wins, then the
    sub-channel standard, then ``default``; a matched row with null minutes
    falls through, while 0 is a real standard.  Keys compare exactly and null
    matches null.  The row count is unchanged, and a repeated key in any of
    the three rule tables fails the job.  Adds ``repaired_key_account``,
    ``standard_minutes`` and ``standard_source``.
    """
    repaired = repair_key_account(enriched, aliases)
    chain = unique_by_key(key_account_times, "key_account", "key_account_times").select(
        "key_account", F.col("minutes").alias("__chain_minutes")
    )
    channel = unique_by_key(sub_channel_times, "sub_channel", "sub_channel_times").select(
        "sub_channel", F.col("minutes").alias("__channel_minutes")
    )
    looked_up = null_safe_join(
        repaired, chain, "repaired_key_account", "left", right_on="key_account"
    )
    looked_up = null_safe_join(looked_up, channel, "sub_channel", "left")
    chain_m, channel_m = F.col("__chain_minutes"), F.col("__channel_minutes")
    return looked_up.withColumns(
        {
            "standard_minutes": F.coalesce(chain_m, channel_m, F.lit(float(default))),
            "standard_source": F.when(chain_m.isNotNull(), F.lit(SOURCE_KEY_ACCOUNT))
            .when(channel_m.isNotNull(), F.lit(SOURCE_SUB_CHANNEL))
            .otherwise(F.lit(SOURCE_DEFAULT)),
        }
    ).drop("__chain_minutes", "__channel_minutes")


def apply_overrides(resolved: DataFrame, overrides: DataFrame) -> DataFrame:
    """Fix each visit's planned minutes as a whole number.

    Visits without an outlet id are dropped.  An outlet listed in
    ``overrides`` with non-null minutes takes those minutes instead of the
    standard; the result is truncated toward zero.  A customer listed twice
    fails the job.  Adds ``planned_minutes`` and ``planned_source``.
    """
    table = unique_by_key(overrides, "customer", "planned_overrides").select(
        "customer", F.col("minutes").alias("__override_minutes")
    )
    joined = null_safe_join(resolved.where(F.col("customer").isNotNull()), table, "customer")
    override = F.col("__override_minutes")
    return joined.withColumns(
        {
            "planned_minutes": F.coalesce(override, F.col("standard_minutes")).try_cast("int"),
            "planned_source": F.when(override.isNotNull(), F.lit(SOURCE_OVERRIDE)).otherwise(
                F.col("standard_source")
            ),
        }
    ).drop("__override_minutes")


def with_planned_time(rows: DataFrame, t: VisitTables) -> DataFrame:
    """Master attributes and planned minutes for ``rows`` with an outlet id: visits, or
    one row per outlet when only sums per outlet are wanted."""
    resolved = resolve_planned_time(
        enrich_visits(rows, t.outlets), t.key_account_times, t.sub_channel_times, t.key_account_aliases
    )
    return apply_overrides(resolved, t.planned_overrides)
