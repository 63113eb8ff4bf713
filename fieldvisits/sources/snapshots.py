"""Typed snapshots of the small rule tables.

Hand-kept rule tables are stored as Parquet snapshots so that the planning
jobs reload them with their types intact: text exactly, doubles bit for bit,
nulls as nulls.  Writing a snapshot replaces the earlier one of that name.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from .tables import conform


def snapshot_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_snapshot(table: DataFrame, root: str, name: str) -> str:
    """Write ``table`` as the newest version of the snapshot ``name`` under ``root``.

    Returns the version's path.  Readers see the newest version only; earlier ones are
    left for whoever owns the folder to remove."""
    version = time.time_ns()
    path = snapshot_path(root, name)
    table.write.parquet(f"{path}/{version}")
    written = table.sparkSession.range(version, version + 1, 1, 1).toDF("version")
    written.write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{version}"


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reload the newest snapshot ``name``, bound to its declared schema when the
    name is one of the known tables."""
    path = snapshot_path(root, name)
    version = spark.read.parquet(f"{path}/versions").agg({"version": "max"}).first()[0]
    df = spark.read.parquet(f"{path}/{version}")
    schema = schemas.SCHEMAS.get(name)
    return conform(df, schema, name) if schema is not None else df
