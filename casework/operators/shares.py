"""Shares of a group total and of a grand total.

Both work on already aggregated rows. The group total is a window over the
aggregated rows partitioned by the group key, the grand total a one-row
aggregate joined by broadcast (it is one row by construction). Neither places
fact rows in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.numeric import round_ratio


def share_of_group(df: DataFrame, value: str, group: Sequence[str], out: str,
                   scale: int = 2, precision: int = 5) -> DataFrame:
    """Add ``out`` = value * 100 / (sum of value within ``group``), rounded."""
    total = F.sum(F.col(value)).over(Window.partitionBy(*group))
    return df.withColumn(out, round_ratio(F.col(value), total, scale, 100, precision))


def share_of_total(df: DataFrame, value: str, out: str, scale: int = 2,
                   precision: int = 5, total_df: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = value * 100 / grand total, rounded.

    ``total_df`` may supply the total as a one-row frame with column ``_total``;
    by default it is the sum of ``value`` over ``df``.
    """
    if total_df is None:
        total_df = df.agg(F.sum(value).alias("_total"))
    joined = df.crossJoin(F.broadcast(total_df))
    return joined.withColumn(out, round_ratio(F.col(value), F.col("_total"), scale, 100,
                                              precision)).drop("_total")
