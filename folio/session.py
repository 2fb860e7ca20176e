"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every folio session wants: UTC timestamps, adaptive execution with
# skew handling, and no web UI. Date-partitioned tables hold one folder per
# trading day, so two file settings matter: a lower open cost lets a read task
# take many small per-day files (large files are unaffected), and partition
# discovery lists the day folders with a bounded number of tasks.
FOLDER_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}
DEFAULT_CONF = FOLDER_CONF | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "folio",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with folio's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_for_folders(spark: SparkSession) -> None:
    """Give a session built elsewhere the settings for tables of many day folders,
    except those that it was started with."""
    started_with = spark.sparkContext.getConf()
    for key, value in FOLDER_CONF.items():
        if not started_with.contains(key):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their intermediate tables and streaming progress below it, so
    that a lost executor or a restarted job finds them again.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; folio needs a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/folio-{label}-{uuid.uuid4().hex[:12]}"
