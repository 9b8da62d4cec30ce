"""Ordered string aggregation.

``collect_list`` has no defined order, so values are collected with their sort
key as a struct, sorted inside the group, and joined. Partial aggregation keeps
the collected arrays per map task; a group's list is as large as the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_join(order: Sequence[Column], value: Column, sep: str) -> Column:
    """Aggregate expression: ``value``s sorted by ``order`` and joined by ``sep``.

    NULL values are skipped; an empty group gives NULL.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [value.alias("_v")]
    items = F.sort_array(F.collect_list(F.when(value.isNotNull(), F.struct(*fields))))
    joined = F.array_join(F.transform(items, lambda x: x["_v"]), sep)
    return F.when(F.size(items) > 0, joined)
