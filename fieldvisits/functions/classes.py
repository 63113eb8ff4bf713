"""Visit classes derived from the last character of a visit code.

The class comes from the code alone, never from the visit type, and matching
is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

SALES = "ZR"      # code ends in a digit: sales visit
NO_ORDER = "M"    # code ends in M or m: first visit, no order
SECOND = "X"      # code ends in X or x: second visit
CLASSES = (NO_ORDER, SECOND, SALES)

# Code endings whose visits are left out of the class reports.
EXCLUDED_ENDINGS = ("b", "G", "j", "k", "l", "L")

DIGITS = tuple("0123456789")


def code_ending(code) -> Column:
    """Last character of a visit code ('' for an empty code)."""
    return F.substring(as_col(code), -1, 1)


def is_excluded_code(code) -> Column:
    """True when the code is null or ends in an excluded character."""
    c = as_col(code)
    return c.isNull() | code_ending(c).isin(*EXCLUDED_ENDINGS)


def folded_ending(code) -> Column:
    """The ending with lower-case m and x folded to M and X."""
    end = code_ending(code)
    return F.when(end == "m", F.lit(NO_ORDER)).when(end == "x", F.lit(SECOND)).otherwise(end)


def visit_class(code) -> Column:
    """Class of a visit code: digits give 'ZR', M/m give 'M', X/x give 'X';
    any other ending is its own class."""
    end = folded_ending(code)
    return F.when(code_ending(code).isin(*DIGITS), F.lit(SALES)).otherwise(end)
