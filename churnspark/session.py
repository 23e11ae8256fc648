"""Session helpers: a configured SparkSession, and where jobs keep their state.

Jobs that write (cleaned tables, registry events, prediction logs, stream
checkpoints) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  When that setting is absent we fall back to a
folder inside ``spark.sql.warehouse.dir``, which on a cluster is also shared
storage.  Nothing here ever uses a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "churnspark", **conf) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set it from the warehouse folder if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def state_root(spark: SparkSession) -> str:
    """Folder under which job stores are created (shared storage)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/")


def fresh_store_path(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job (never reused, never deleted here)."""
    return f"{state_root(spark)}/churnspark-runs/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Cut lineage by writing ``df`` as a Parquet table in the shared checkpoint folder.

    A written table survives executor loss like ``DataFrame.checkpoint`` and,
    unlike it, carries no physical ordering metadata into later plans.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
