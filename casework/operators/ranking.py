"""Top-n operators with explicit, deterministic tie-breaking.

* ``top_n`` orders globally and limits; Spark plans it as
  ``TakeOrderedAndProject``, a per-partition heap followed by a merge of at most
  ``n`` rows per partition, so no full sort or single-partition window occurs.
* ``best_per_group`` keeps one winner per group with a ``min(struct)``
  aggregate. It is partially aggregated before the shuffle, so a hot group costs
  one row per map task, not all its rows in one task.
* ``top_per_group`` keeps the first ``n`` rows per group by ``row_number``;
  Spark inserts a ``WindowGroupLimit`` that trims each group map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows by ``order`` (which must break all ties), numbered 1..n."""
    head = df.orderBy(*order).limit(n)
    # The numbering window runs over at most n rows after the limit.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_per_group(df: DataFrame, keys: Sequence[str], sort_fields: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``sort_fields`` tuple is smallest.

    ``sort_fields`` are ascending; negate a count to prefer the largest.
    ``payload`` columns are carried from the winning row.
    """
    fields = [f.alias(f"_s{i}") for i, f in enumerate(sort_fields)] + [F.col(p) for p in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col)
    return out.drop("_rn")
