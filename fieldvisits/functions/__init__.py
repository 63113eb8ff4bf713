"""Native Spark column expressions: parsers, visit classes and aggregates."""

from .aggregates import (
    count_where,
    minutes_to_micros,
    safe_divide,
    strict_sum,
    strict_sum_minutes,
    sum_minutes,
)
from .classes import (
    CLASSES,
    EXCLUDED_ENDINGS,
    NO_ORDER,
    SALES,
    SECOND,
    code_ending,
    folded_ending,
    is_excluded_code,
    visit_class,
)
from .parsing import (
    account_id,
    clean_location,
    duration_micros,
    duration_minutes,
    extract_number,
    parse_timestamp,
    remove_first,
    visit_day,
)

__all__ = [
    "CLASSES",
    "EXCLUDED_ENDINGS",
    "NO_ORDER",
    "SALES",
    "SECOND",
    "account_id",
    "clean_location",
    "code_ending",
    "count_where",
    "duration_micros",
    "duration_minutes",
    "extract_number",
    "folded_ending",
    "is_excluded_code",
    "minutes_to_micros",
    "parse_timestamp",
    "remove_first",
    "safe_divide",
    "strict_sum",
    "strict_sum_minutes",
    "sum_minutes",
    "visit_class",
    "visit_day",
]
