"""Sources and sinks: Parquet tables, CSV files, JDBC extracts and snapshots."""

from .tables import SchemaMismatch, VisitTables, conform, load_tables, read_table

__all__ = ["SchemaMismatch", "VisitTables", "conform", "load_tables", "read_table"]
