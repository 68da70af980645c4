"""Spark session helpers shared by the jobs, the command line and the tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (all timestamps in the data are
# zone-less), adaptive execution for runtime join and partition choices, and
# skew handling for hot keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "enermart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so that a
    lost executor never takes state with it.  Where it is not set, a folder in
    the home directory of the session's default file system serves, which all
    executors of a cluster share too.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        fs = spark._jvm.org.apache.hadoop.fs.FileSystem.get(spark._jsc.hadoopConfiguration())
        value = f"{fs.getHomeDirectory().toString()}/.enermart"
    return value.rstrip("/")


def table_path(sf_dir: str, name: str) -> str:
    """Path of a stored Parquet table named ``name`` under folder ``sf_dir``."""
    return os.path.join(sf_dir, f"{name}.parquet")
