"""Column expressions that turn the raw text of the visit log and the outlet
master into typed values.

Every function takes and returns a ``Column`` built from native Spark
expressions, so the work stays inside whole-stage code generation and never
enters a Python worker.  Unreadable input gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

# Layout accepted for execution times: date, one blank, time, and an optional
# fraction of up to nine digits.  Anything else (other layouts, surrounding
# blanks, a 'T' separator) is unreadable.
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"

# An outlet id: optional blanks, an optional sign and decimal digits only.
ACCOUNT_LAYOUT = r"^ *([+-]?[0-9]+) *\z"

# First number in free text: an optional minus sign, then digits that may
# carry grouping commas after the first digit, with an optional point and
# decimals, or a point and decimals; then an optional exponent.
NUMBER_PATTERN = r"-?(?:[0-9][0-9,]*(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"

MICROS_PER_MINUTE = 60_000_000


def parse_timestamp(text) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS[.fraction]' as a wall-clock timestamp.

    The fraction is kept to the microsecond (further digits are cut).
    Impossible dates such as '0000-00-00 00:00:00', other layouts, empty
    text and null all give null.
    """
    c = as_col(text)
    return F.when(c.rlike(TIMESTAMP_LAYOUT), c.try_cast("timestamp_ntz"))


def duration_micros(start, end) -> Column:
    """Signed whole microseconds from ``start`` to ``end``; null if either is null.

    The values are wall-clock timestamps (``timestamp_ntz``), which carry no
    time zone, so the difference is taken on the clock: a visit across a
    daylight-saving change lasts as long as its clock times say, whatever
    the session's time zone.  Each timestamp is read once, so the parse
    behind it is not repeated when Catalyst copies the duration into a
    pushed-down filter.
    """
    return F.timestamp_diff("MICROSECOND", as_col(start), as_col(end))


def duration_minutes(start, end) -> Column:
    """Signed, fractional minutes from ``start`` to ``end``, exact to the microsecond.

    Spark's MINUTE difference truncates (90 seconds would be 1), so the
    difference is taken in whole microseconds and divided once.
    """
    return duration_micros(start, end).cast("double") / F.lit(float(MICROS_PER_MINUTE))


def visit_day(start) -> Column:
    """Calendar day of a visit's execution start (a visit crossing midnight
    belongs to the day it started)."""
    return F.to_date(as_col(start))


def account_id(text) -> Column:
    """Outlet id from the account text of the visit log.

    Leading and trailing blanks are dropped and the rest must be an optional
    sign followed by digits; it is read as a 64-bit integer, so leading zeros
    go.  Junk ('N/A', '', '42.0', '4e2') and numbers too long for 64 bits
    give null.
    """
    # no match extracts '', which the cast turns into null
    return F.regexp_extract(as_col(text), ACCOUNT_LAYOUT, 1).try_cast("long")


def extract_number(text) -> Column:
    """First number inside formatted text, read as a double.

    Grouping commas are removed, and text before or after the number (units,
    currency, brackets) is ignored: '1,234.5' -> 1234.5, '$1,200 cs' -> 1200,
    '(12)' -> 12, '.5' -> 0.5, '1e3' -> 1000.  No number, empty or null text
    gives null.
    """
    # no match extracts '', which the cast turns into null
    found = F.regexp_extract(as_col(text), NUMBER_PATTERN, 0)
    return F.replace(found, F.lit(","), F.lit("")).try_cast("double")


def remove_first(text, tag: str) -> Column:
    """Remove only the first occurrence of ``tag`` from ``text``, wherever it is.

    Later occurrences stay; null stays null and text without the tag is
    returned unchanged.  Matching is exact (case and blanks count).
    """
    c = as_col(text)
    pos = F.instr(c, tag)
    head = F.substring(c, F.lit(1), pos - 1)
    tail = F.substring(c, pos + len(tag), F.lit(2_147_483_647))
    return F.when(pos > 0, F.concat(head, tail)).otherwise(c)


# The state tag the location report strips: two blanks, then the state code.
LOCATION_STATE_TAG = "  FL"


def clean_location(location, tag: str = LOCATION_STATE_TAG) -> Column:
    """Location as the outlet report shows it: the first state tag removed."""
    return remove_first(location, tag)
