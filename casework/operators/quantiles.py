"""Exact continuous percentiles computed by a distributed sort.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task, which fails when one group holds a large share of the data. Here the
values are range-partitioned and sorted by (group keys, value); each
partition's row count per group gives, through a small prefix sum, the global
rank of every row. Only the rows at the two ranks around each requested
position, f * (n - 1), are kept and interpolated linearly — the same
definition as SQL's ``percentile_cont``.

The sorted rows are checkpointed, so that counting and picking read the same layout.
Data moves once (the range shuffle); everything else is per-partition
statistics whose size is partitions x groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.session import shared_dir


def exact_percentiles(df: DataFrame, value: str, fractions: Sequence[float],
                      keys: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Percentiles of ``value`` per ``keys``: columns ``keys..., n, p`` (array in fraction order).

    NULL values are ignored; groups with no values are absent.
    """
    spark = df.sparkSession
    shared_dir(spark)
    names, keys = list(keys), [f"_k{i}" for i in range(len(keys))]
    # A group can be NULL, which joins would drop; structs around the keys never are.
    df = df.withColumns({k: F.struct(F.col(n)) for k, n in zip(keys, names, strict=True)})
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranked = (v.repartitionByRange(parts, *keys, "_v").sortWithinPartitions(*keys, "_v")
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = ranked.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"),
                                               F.min("_idx").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys)))
    rows = ranked.join(stats.drop("_c"), ["_pid", *keys]).select(
        *keys, "_v", "_n", (F.col("_off") + F.col("_idx") - F.col("_first")).alias("_r"))
    targets = stats.select(*keys, "_n").distinct().select(
        *keys, "_n", F.posexplode(F.array(*[F.lit(float(f)) for f in fractions])).alias("_i", "_f"))
    targets = targets.withColumn("_pos", F.col("_f") * (F.col("_n") - 1)).withColumn(
        "_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    wanted = targets.select(*keys, F.explode(F.array("_lo", "_hi")).alias("_r")).distinct()
    picked = rows.join(wanted, [*keys, "_r"], "left_semi") \
        .groupBy(*keys, "_r").agg(F.first("_v").alias("_val"))
    lo = picked.select(*keys, F.col("_r").alias("_lo"), F.col("_val").alias("_vlo"))
    hi = picked.select(*keys, F.col("_r").alias("_hi"), F.col("_val").alias("_vhi"))
    t = targets.join(lo, [*keys, "_lo"]).join(hi, [*keys, "_hi"])
    t = t.withColumn("_p", F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
    return t.groupBy(*[F.col(k)[n].alias(n) for k, n in zip(keys, names, strict=True)]).agg(
        F.first("_n").cast("bigint").alias("n"),
        F.transform(F.sort_array(F.collect_list(F.struct("_i", "_p"))), lambda s: s["_p"]).alias("p"))
