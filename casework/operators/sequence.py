"""Previous and next rows in key order without windows over whole keys.

``Window.partitionBy(key)`` sends all rows of a key to one task, so a key
holding a large share of the data is processed serially. Here rows are
range-partitioned and sorted by (key, order), which splits a hot key across
many partitions; per-partition counts give every row its rank within its key
through a small prefix sum; neighbours are then fetched with an equi-join on
(key, rank - 1) or (key, rank + 1), whose keys are unique and hash-partition
evenly.

The ranked frame is checkpointed to the session's checkpoint folder so that
both uses of it (counting and joining) read one materialised layout; this also
cuts the lineage. ``order`` must make rows unique within a key (deduplicate
first when rows can repeat).
Keys may be NULL: rows without a key form a group of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import shared_dir


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def rank_within_keys(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     rank_col: str = "_rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row within its key by ``order``."""
    spark = df.sparkSession
    shared_dir(spark)
    keys, order = list(keys), list(order)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = ranked.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"),
                                               F.min("_idx").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    out = ranked.join(stats, (ranked["_pid"] == stats["_pid"]) & _same_key(ranked, stats, keys)) \
        .select(ranked["*"], "_off", "_first")
    return out.withColumn(rank_col, (F.col("_off") + F.col("_idx") - F.col("_first"))).drop(
        "_pid", "_idx", "_first", "_off")


def tied_ranks(df: DataFrame, keys: Sequence[str], order: Sequence[str], unique: Sequence[str],
               rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the rows of the key that come before; equals share a rank.

    ``unique`` tells rows with equal ``order`` apart, so that many of them spread too.
    """
    placed = rank_within_keys(df, keys, [*order, *unique])
    tied = [*keys, *order]
    first = placed.groupBy(*[F.col(c).alias(f"_of_{c}") for c in tied]).agg(
        (F.min("_rank") + 1).alias(rank_col))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in tied])
    return placed.join(first, same).select(*df.columns, rank_col)


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    cols: Sequence[str], prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add ``prev_<c>`` and/or ``next_<c>`` for each of ``cols`` (NULL at the ends)."""
    out = rank_within_keys(df, keys, order)
    side = out.select(*keys, "_rank", *cols)
    for name, step, wanted in (("prev", 1, prev), ("next", -1, nxt)):
        if wanted:
            other = side.select(*keys, (F.col("_rank") + step).alias("_rank"),
                                *[F.col(c).alias(f"{name}_{c}") for c in cols])
            out = out.join(other, (out["_rank"] == other["_rank"]) & _same_key(out, other, keys),
                           "left").select(out["*"], *[f"{name}_{c}" for c in cols])
    return out


def first_in_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` differs from the previous row's in key order (run starts)."""
    n = with_neighbours(df, keys, order, [value], prev=True, nxt=False)
    change: Column = F.col(f"prev_{value}").isNull() | (F.col(f"prev_{value}") != F.col(value))
    return n.where(change).drop(f"prev_{value}", "_rank")
