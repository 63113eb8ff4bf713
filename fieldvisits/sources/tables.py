"""Reading the visit tables from Parquet, bound to their schemas by name."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas


class SchemaMismatch(ValueError):
    """A source lacks a needed column, or holds it with an unusable type."""


# Types that may stand in for a declared type; the value is cast on entry.
_COMPATIBLE = {
    T.TimestampNTZType: (T.TimestampType, T.StringType),
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType, T.StringType, T.DecimalType),
    T.DoubleType: (T.FloatType, T.IntegerType, T.LongType, T.DecimalType, T.StringType),
    T.StringType: (),
}


def conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` by name and cast them to
    the declared types.

    Fails with :class:`SchemaMismatch` if a column is missing or has a type
    that cannot stand in for the declared one.  Extra source columns are
    ignored and the column order of the source does not matter.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in fields]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        have = fields[f.name]
        if have == f.dataType:
            cols.append(df[f.name])
            continue
        allowed = _COMPATIBLE.get(type(f.dataType), ())
        if not isinstance(have, allowed):
            raise SchemaMismatch(
                f"{name}.{f.name}: type {have.simpleString()} cannot be read as "
                f"{f.dataType.simpleString()}"
            )
        cols.append(df[f.name].cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and bind it to the table's schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, schemas.SCHEMAS[name], name)


@dataclass(frozen=True)
class VisitTables:
    """The visit log, the outlet master and the four rule tables."""

    visits: DataFrame
    outlets: DataFrame
    key_account_times: DataFrame
    sub_channel_times: DataFrame
    key_account_aliases: DataFrame
    planned_overrides: DataFrame


class FolderTables:
    """The six tables of a folder, each bound on first use.

    Binding reads a table's footer to check its columns, so a job pays only
    for the tables it uses.  Attributes match :class:`VisitTables`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    @cached_property
    def visits(self) -> DataFrame:
        return self._read("visits")

    @cached_property
    def outlets(self) -> DataFrame:
        return self._read("outlets")

    @cached_property
    def key_account_times(self) -> DataFrame:
        return self._read("key_account_times")

    @cached_property
    def sub_channel_times(self) -> DataFrame:
        return self._read("sub_channel_times")

    @cached_property
    def key_account_aliases(self) -> DataFrame:
        return self._read("key_account_aliases")

    @cached_property
    def planned_overrides(self) -> DataFrame:
        return self._read("planned_overrides")

    def replaced(self, **tables: DataFrame) -> VisitTables:
        """All six tables, with the given ones replaced (for example a new
        rule table)."""
        current = {n: getattr(self, n) for n in VisitTables.__dataclass_fields__ if n not in tables}
        return VisitTables(**current, **tables)


def load_tables(spark: SparkSession, folder: str) -> FolderTables:
    """The six tables stored as Parquet files in ``folder``, bound lazily."""
    return FolderTables(spark, folder)
