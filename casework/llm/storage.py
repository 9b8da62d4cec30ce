"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casework.plans.jobrun import new_run_id
from casework.session import output_path


# Shuffle files of a finished step are of no use once its result is written.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into a new folder under the shared folder and read it back.

    Later steps then start from the files: a lost executor costs the tasks it
    ran, not the steps before, and every reader sees the same rows. Texts take about a
    third less room with zstandard than with Spark's default compression.
    """
    spark = df.sparkSession
    path = output_path(spark, "llm", f"{label}-{new_run_id()}")
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
