"""Spark session settings and the shared work folder used for written layers.

Jobs that write tables (layers, warehouse copies, stream sinks) put them under
the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
shared file system.  The same folder backs ``DataFrame.checkpoint()``, which
the jobs use to cut lineage before a result is read twice.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "greenledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only when the session has none.

    A folder configured by the cluster (``spark.checkpoint.dir``) always wins.
    Without one, a local-mode session (tests, a laptop) gets a fresh folder
    under the system temp directory; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                           "before running jobs that checkpoint or write layers")
    local = tempfile.mkdtemp(prefix="greenledger-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


@contextmanager
def short_reads(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Let each task read at most ``size`` of files, so that it can sort what it reads in memory.

    Sorted rows take ten times the room of their files or more; with Spark's usual share of a
    large table for each task they would be spilled to disk.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's written tables, under the shared checkpoint root."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/greenledger-runs/{label}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``, with or without rows."""
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it names."""
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getFileStatus(place) if system.exists(place) else None


__all__ = ["build_session", "ensure_checkpoint_dir", "is_folder", "new_run_dir", "short_reads", "table_exists"]
