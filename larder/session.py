"""Spark session defaults for warehouse jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every warehouse job relies on: zone-free timestamps, adaptive execution for
# runtime broadcast decisions and skew splitting, and ANSI casts.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app: str = "larder", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only where none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        spark.conf.set("spark.checkpoint.dir", fallback)
        d = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate state that the driver and all executors reach.

    It is the session's checkpoint folder, or one in the warehouse where none is configured.
    """
    return ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run's stored state, under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/larder/{name}-{uuid.uuid4().hex[:12]}"
