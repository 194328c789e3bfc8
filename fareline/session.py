"""Session settings and shared storage locations.

Every job in this package works in UTC and keeps its durable files (stream
checkpoints, stream sinks, lineage cuts) under the folder the cluster names in
``spark.checkpoint.dir``.  A session without that setting gets it from
``build_session(checkpoint_dir=...)``; there is no machine-local fallback.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "fareline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off.

    ``checkpoint_dir`` is a folder that the driver and all executors share.  It
    is used only where the cluster does not already set ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    if checkpoint_dir and not shared_folder(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Clock hours and printed times are UTC in every job."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str | None:
    """The folder named by ``spark.checkpoint.dir``, or else the one set on the running context."""
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job files; a session without one is an error,
    because files in a machine's own folder do not survive a lost executor."""
    root = shared_folder(spark)
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF}, or pass checkpoint_dir to build_session: jobs keep stream state and "
            "intermediate tables in a folder that all machines share"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fareline/{job}/{uuid.uuid4().hex}"
