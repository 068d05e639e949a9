"""Spark session and shared storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def get_session(app: str = "quarry", master: str | None = None,
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings every job here relies on.

    UTC session time zone (raw feeds carry zone-less timestamps), adaptive
    execution with skew-join handling, and no web UI.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.parquet.inferTimestampNTZ.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, str(value))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "false")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints this library writes.

    Taken from ``spark.checkpoint.dir`` (the cluster's shared storage). When
    a local session has none, as in tests, a fresh folder is created and
    registered as the checkpoint directory; on a cluster that is an error, since
    executors could not read each other's files there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None) or _runtime_conf(spark)
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(local)
    return sc._jsc.sc().getCheckpointDir().get()


def _runtime_conf(spark: SparkSession) -> str | None:
    try:
        return spark.conf.get(_CHECKPOINT_KEY)
    except Exception:
        return None


def new_area(spark: SparkSession, name: str) -> str:
    """A new, empty, uniquely named folder under the shared folder."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")


def checkpoint(df):
    """Materialise ``df`` reliably in the shared checkpoint folder, cutting its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
