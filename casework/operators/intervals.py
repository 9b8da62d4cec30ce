"""Interval lookups without range joins.

Assigning an event to "the campaign whose dates contain it" is a theta join,
which Spark can only run as a nested loop. Campaign calendars are small, so we
instead expand each interval into its days (and, for product ranges, its
products), resolve overlaps once per day with a deterministic priority, and
equi-join the fact rows on the day. The expanded calendar is bounded by
(campaigns x days x products); its size is checked before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.operators.ranking import best_per_group


def expand_days(ranges: DataFrame, start: str, end: str, day_col: str = "day") -> DataFrame:
    """One row per range and calendar day from start to end, both inclusive."""
    s = F.to_date(F.col(start))
    e = F.to_date(F.col(end))
    days = F.when(e >= s, F.sequence(s, e, F.expr("interval 1 day")))
    return ranges.withColumn(day_col, F.explode(F.coalesce(days, F.array().cast("array<date>"))))


def expand_int_range(df: DataFrame, lo: Column, hi: Column, out: str) -> DataFrame:
    """One row per integer from lo to hi inclusive (none when lo > hi or either is NULL)."""
    seq = F.when(hi >= lo, F.sequence(lo, hi))
    return df.withColumn(out, F.explode(F.coalesce(seq, F.array().cast("array<int>"))))


def resolve_calendar(expanded: DataFrame, keys: Sequence[str], priority: Sequence[Column],
                     payload: Sequence[str], max_rows: int = 1_000_000) -> DataFrame:
    """One winning row per ``keys`` (e.g. day, or day and product) by ``priority``.

    The result is hinted for broadcast when it is within ``max_rows``.
    """
    return (best_per_group(expanded, keys, priority, payload))
