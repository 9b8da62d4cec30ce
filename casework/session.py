"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning and
# skew handling, UTC session time so timestamp_ntz arithmetic is stable, and
# ANSI mode left at Spark's default (on).
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size post-shuffle partitions by bytes, not by core count: at scale this
    # keeps partitions near the advisory size; on small data it avoids
    # scheduling hundreds of near-empty tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "casework",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``master`` is only set when given, so that cluster launches keep the
    master chosen by ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    This is the session's ``spark.checkpoint.dir``, which must be set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not current:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster "
                         "share; jobs write their tables and checkpoints there")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's written tables."""
    return os.path.join(shared_dir(spark), "casework-output", *parts)


def source_key(path: str) -> str:
    """A short stable folder name for an input location.

    Streaming jobs keep their checkpoint beside their output; keying both by
    the input keeps state from one input from being resumed on another.
    """
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]
