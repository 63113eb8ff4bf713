"""Input schemas, the usual report period and display labels.

Tables are bound to these schemas by column name when they are read, so a
source with columns in another order, or with extra columns, is read the same
way, and a source that lacks a needed column fails before any work is done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

VISITS = T.StructType(
    [
        T.StructField("visit_code", T.StringType()),
        T.StructField("visit_type", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("planned_start", T.TimestampNTZType()),
        T.StructField("planned_end", T.TimestampNTZType()),
        T.StructField("execution_start", T.StringType()),
        T.StructField("execution_end", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

OUTLETS = T.StructType(
    [
        T.StructField("customer", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("key_account", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sub_channel", T.StringType()),
    ]
)

KEY_ACCOUNT_TIMES = T.StructType(
    [T.StructField("key_account", T.StringType()), T.StructField("minutes", T.DoubleType())]
)

SUB_CHANNEL_TIMES = T.StructType(
    [T.StructField("sub_channel", T.StringType()), T.StructField("minutes", T.DoubleType())]
)

KEY_ACCOUNT_ALIASES = T.StructType(
    [T.StructField("raw_name", T.StringType()), T.StructField("full_name", T.StringType())]
)

PLANNED_OVERRIDES = T.StructType(
    [T.StructField("customer", T.LongType()), T.StructField("minutes", T.DoubleType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "visits": VISITS,
    "outlets": OUTLETS,
    "key_account_times": KEY_ACCOUNT_TIMES,
    "sub_channel_times": SUB_CHANNEL_TIMES,
    "key_account_aliases": KEY_ACCOUNT_ALIASES,
    "planned_overrides": PLANNED_OVERRIDES,
}

# The usual report period: visits planned inside it, both bounds inclusive.
PERIOD_START = dt.datetime(2019, 6, 1, 0, 0, 0)
PERIOD_END = dt.datetime(2019, 11, 1, 0, 0, 0)

# Visits the reports look at: finished, internal, sales or merchandising.
FINISHED_STATUS = "FINAL"
INTERNAL_SOURCE = "INT"
REPORT_VISIT_TYPES = ("ZR", "MERCH")

# Planned minutes for a visit with neither a chain nor a sub-channel standard.
DEFAULT_PLANNED_MINUTES = 20.0

# Duration limits of the outlet report, in minutes.
MAX_VISIT_MINUTES = 600.0
VOLUME_MAX_MINUTES = 360.0

# Column labels for the printed outlet report.
OUTLET_REPORT_LABELS = {
    "customer": "Customer",
    "planned_minutes": "Planned Time (minutes)",
    "actual_minutes": "Actual Time (minutes)",
    "volume": "Volume",
    "name": "Name",
    "key_account": "Key Account",
    "location": "Location",
    "planned_hours": "Planned Hours",
    "actual_hours": "Actual Hours",
    "hours_difference": "Hours Difference",
    "visit_count": "Visit Count",
    "actual_visit_minutes": "Actual Visit Duration",
    "planned_volume_per_hour": "Planned Volume per Hour",
    "actual_volume_per_hour": "Actual Volume per Hour",
    "planned_visit_minutes": "Planned Visit Duration",
}

# Column labels for the printed time-share report.  The total column holds
# minutes although its label says hours.
TIME_SHARE_LABELS = {
    "customer": "Customer",
    "no_order_hours": "First Visit No Order Total Hours",
    "second_hours": "Second Visit Total Hours",
    "sales_hours": "Sales Visit",
    "total_minutes": "Total Hours",
    "no_order_pct": "FVNO Percentage",
    "second_pct": "Second Visit Percentage",
    "sales_pct": "Sales Percentage",
    "account_name": "ACCOUNT_NAME",
    "location": "Location",
    "key_account": "KeyAccount",
    "sub_channel": "SubChannel",
}


def labelled(df, labels: dict[str, str]):
    """``df`` with its columns renamed to display labels (for printing or a
    CSV report); columns without a label keep their name."""
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})
