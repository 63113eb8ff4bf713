"""Column expressions on document texts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def fold_case(text: Column) -> Column:
    """``text`` with A-Z as a-z and every other character as it is."""
    ascii_only = F.length(text) == F.octet_length(text)  # then lower() touches A-Z alone, and is faster
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
