"""Runs of calendar months, idle ones included."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_range(start: Column, end: Column) -> Column:
    """Array of month-start dates from start's month to end's month inclusive."""
    s = F.trunc(start, "month")
    e = F.trunc(end, "month")
    return F.when(e >= s, F.sequence(s, e, F.expr("interval 1 month")))
