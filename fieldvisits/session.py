"""Session settings and the shared folder for tables the jobs write."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are written for.  Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.  The
# streaming jobs keep state for every key they have seen (no watermark), so
# their state lives in RocksDB on local disk rather than in the JVM heap, and
# each micro-batch checkpoints only the changed state (changelog).  A
# query's state store is fixed when it first starts from a new checkpoint.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fieldvisits", **conf) -> SparkSession:
    """Create or get a session with the recommended settings (``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``,
    else the folder given to ``SparkContext.setCheckpointDir``.

    When neither is set and Spark runs in local mode, a fresh local folder is
    made and given to ``setCheckpointDir`` (the setting itself cannot be
    changed in a running session).  On a cluster a missing setting is an
    error, since a machine-local folder would not be seen by other executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="fieldvisits-")
    log.warning("spark.checkpoint.dir is not set; using local folder %s", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/fieldvisits/{job}/{uuid.uuid4().hex}"
