"""Session construction and the shared work folder.

Every job that stores a table writes it below the folder named by the
session setting ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage (HDFS, object store) visible to all executors; the library
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "millrace",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "static",
        # Automatic broadcasts are bounded twice: the planner's size comes from
        # the files on disk (filters and aggregates never shrink it), and
        # adaptive execution re-checks the measured size of the built side.
        # Explicit broadcast hints are only given after a row count.
        "spark.sql.autoBroadcastJoinThreshold": "10MB",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from the session; raises when it is unset so that a job never
    silently writes to a machine-local place.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/millrace/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the work root as the checkpoint folder for ``Dataset.checkpoint``."""
    root = work_root(spark)
    jsc = spark.sparkContext._jsc.sc()
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(f"{root}/millrace/_rdd_checkpoints")
