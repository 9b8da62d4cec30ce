"""Equal rows counted before a shuffle and told apart after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEAT_BLOCK = 1 << 16


def spread_copies(groups: DataFrame) -> DataFrame:
    """One row for each of the ``copies`` of a row, numbered from 0 in ``copy``.

    Numbers are made in two steps, so that no array grows with the copies.
    """
    first = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1,
                       F.lit(REPEAT_BLOCK).cast("long"))
    last = F.least(F.col("_first") + REPEAT_BLOCK, F.col("copies")) - 1
    return groups.withColumn("_first", F.explode(first)) \
        .withColumn("copy", F.explode(F.sequence(F.col("_first"), last))).drop("_first", "copies")
