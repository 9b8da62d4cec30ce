"""Writers for job outputs.

Jobs write each run into a folder of its own (``errorifexists``), so no
existing file is ever replaced or removed; a rerun on the same input writes a
table with the same rows into a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        # One task a partition value, more for values with many rows.
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)


def split_quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]]
                     ) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, quarantined) by ordered validation rules.

    ``rules`` pairs a reason with a condition that is true for a bad row. The
    first matching rule names the reason. Both outputs come from one projection
    of the input, so the checks are evaluated once per row inside code
    generation; no shuffle is involved.
    """
    reason = F.lit(None).cast("string")
    for name, bad in reversed(list(rules)):
        reason = F.when(F.coalesce(bad, F.lit(True)), F.lit(name)).otherwise(reason)
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad_rows = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed(
        "_reason", "quarantine_reason")
    return good, bad_rows
