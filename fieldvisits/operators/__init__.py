"""Relational building blocks: null-safe joins and rule-table key guards."""

from .joins import null_safe_join
from .keys import repeated_keys, unique_by_key

__all__ = ["null_safe_join", "repeated_keys", "unique_by_key"]
