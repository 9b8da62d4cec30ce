"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.storage import stored


def merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Union the groups that links join.

    ``groups`` has node and root (the smallest node of its group), ``links`` has a
    and b, both nodes. Returns the groups after all unions, again with the smallest
    node as root.

    Each pass replaces the ends of the links by their roots, lets every root follow
    its smallest neighbour, shortens the chains this makes, and goes on with the
    links that still join two roots. Only joins and aggregates run, so no group of
    nodes or links has to fit one task.
    """
    while True:
        left = groups.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        right = groups.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        open_links = stored(
            links.join(left, "a").join(right, "b").where("root_a <> root_b")
            .select(F.greatest("root_a", "root_b").alias("a"),
                    F.least("root_a", "root_b").alias("b")).distinct(), "links")
        if open_links.isEmpty():
            return groups
        parents = open_links.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("parent"))
        for _ in range(3):
            above = parents.select(F.col("root").alias("parent"),
                                   F.col("parent").alias("grandparent"))
            parents = stored(parents.join(above, "parent", "left").select(
                "root", F.coalesce("grandparent", "parent").alias("parent")), "parents")
        groups = stored(groups.join(parents, "root", "left").select(
            "node", F.coalesce("parent", "root").alias("root")), "groups")
        links = open_links
