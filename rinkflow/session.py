"""Spark session helpers shared by jobs, tests and the refresh stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # The full game log is ~140 columns wide; keep whole-stage code generation on for it.
    "spark.sql.codegen.maxFields": "1000",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rinkflow") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("RINKFLOW_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach, and it
    is used as given.  Only when it is unset in a local session is a fresh
    folder made, once per Spark context; elsewhere the setting is required.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if context.getCheckpointDir():
            return context.getCheckpointDir()
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="rinkflow-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder
