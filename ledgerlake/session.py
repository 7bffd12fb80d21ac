"""Spark session settings and the shared working folder.

Every job expects the session time zone to be UTC: quote times, payment
timestamps and the dates derived from them are defined in UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "ledgerlake", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    On a cluster, pass the cluster's master and a shuffle partition count sized
    to the data (about 128 MB of shuffle data per partition); AQE then coalesces
    small partitions and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which all date rules assume."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let a few tasks per core list many single files; Spark would otherwise start a task for each file."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    few = max(32, 4 * spark.sparkContext.defaultParallelism)
    if int(spark.conf.get(name)) > few:
        spark.conf.set(name, str(few))


def hand_few_rows_to_python(spark: SparkSession, rows: int = 2500) -> None:
    """Let Python tasks take at most ``rows`` rows at once; a batch of texts is held several times, in Python and in Spark."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local session without one gets a fresh temporary folder;
    on a cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    local = _strip_scheme(path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path
