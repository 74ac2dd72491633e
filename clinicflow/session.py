"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import zlib

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "clinicflow") -> SparkSession:
    """A session with the settings the jobs assume.

    ANSI mode stays on, adaptive execution coalesces small shuffles and splits
    skewed join partitions, the session time zone is UTC so that dates and
    weekdays agree, and the web UI is off for batch runs.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, where checkpoints go too.

    A session in one process (``local[n]``) that has no such setting gets a
    temporary folder; on a cluster the setting is required.
    """
    base = checkpoint_dir(spark)
    if not base:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="clinicflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def output_folder(spark: SparkSession, job: str, root: str) -> str:
    """Where ``job`` keeps what it writes about the tables under ``root``, on shared storage.

    The folder is the same on every run over the same tables, so that a rerun
    replaces what it wrote before.
    """
    return f"{shared_folder(spark).rstrip('/')}/clinicflow/{job}-{zlib.crc32(root.rstrip('/').encode()):08x}"
