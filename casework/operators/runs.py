"""Consecutive runs ("gaps and islands") of integer values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Group distinct integer ``value``s into maximal runs of consecutive numbers.

    Returns ``keys``, ``first``, ``last`` and ``length``. A run is identified by
    ``value - dense_rank``, which is constant within a run.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    tagged = df.select(*keys, value).distinct().withColumn(
        "_island", F.col(value) - F.dense_rank().over(w))
    return (tagged.groupBy(*keys, "_island")
            .agg(F.min(value).alias("first"), F.max(value).alias("last"))
            .withColumn("length", (F.col("last") - F.col("first") + 1).cast("int"))
            .drop("_island"))
