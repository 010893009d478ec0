"""Session defaults and the shared checkpoint folder."""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "ledgerscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time zone (timestamps are UTC instants), adaptive query
    execution with partition coalescing and skew-join splitting, Arrow for
    pandas UDFs, no web UI, and checkpoint files removed once the frames
    that made them are gone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder used to cut lineage and to stage job output.

    Read from the session's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerscope-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def materialize(df):
    """Reliable checkpoint of ``df`` in the shared folder; cuts its lineage.

    Used where one result feeds several plan branches (an eager statistic and
    the main scan), so that a lost executor recomputes nothing and every
    branch sees the same rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{checkpoint_root(spark)}/jobs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
