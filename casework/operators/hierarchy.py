"""Flattening a parent-child hierarchy of any depth.

Starting from the chosen leaf nodes, each step joins the current frontier to
the node table to move one level up, recording the nearest ancestor of every
requested level. Steps repeat until no frontier row has a parent left, so the
result does not assume a fixed depth. Each step is one distributed join; the
only driver work is an emptiness check per level. Every ``checkpoint_every``
levels the frontier and the findings are checkpointed, so a deep tree does not
build an ever longer lineage. A chain longer than the number of nodes holds a
cycle, which is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.session import shared_dir


def nearest_ancestors(nodes: DataFrame, leaves: Column, id_col: str, parent_col: str,
                      level_col: str, label_col: str, levels: Sequence[str],
                      checkpoint_every: int = 8) -> DataFrame:
    """For each leaf node, the id and label of its nearest ancestor at each level.

    Returns ``leaf_id`` plus ``<level>_id`` and ``<level>_label`` per level
    (lower-cased level names), NULL when no such ancestor exists.
    """
    parents = nodes.select(F.col(id_col).alias("_pid"), F.col(parent_col).alias("_pparent"),
                           F.col(level_col).alias("_plevel"), F.col(label_col).alias("_plabel"))
    frontier = nodes.where(leaves).select(F.col(id_col).alias("leaf_id"),
                                          F.col(parent_col).alias("_next"),
                                          F.lit(1).alias("_depth"))
    found: DataFrame | None = None
    depth, longest = 0, nodes.count()
    while True:
        depth += 1
        if depth % checkpoint_every == 0:
            shared_dir(nodes.sparkSession)
            frontier = frontier.checkpoint(eager=True)
            if found is not None:
                found = found.checkpoint(eager=True)
        if frontier.where(F.col("_next").isNotNull()).isEmpty():
            break
        if depth > longest:
            raise ValueError(f"the hierarchy in {id_col} and {parent_col} holds a cycle")
        step = frontier.where(F.col("_next").isNotNull()).join(
            parents, F.col("_next") == F.col("_pid"), "inner")
        hits = step.where(F.col("_plevel").isin(list(levels))).select(
            "leaf_id", "_depth", F.col("_plevel").alias("level"),
            F.col("_pid").alias("anc_id"), F.col("_plabel").alias("anc_label"))
        found = hits if found is None else found.unionByName(hits)
        frontier = step.select("leaf_id", F.col("_pparent").alias("_next"),
                               (F.col("_depth") + 1).alias("_depth"))
    base = nodes.where(leaves).select(F.col(id_col).alias("leaf_id"))
    if found is None:
        out = base
        for lv in levels:
            out = out.withColumn(f"{lv.lower()}_id", F.lit(None).cast("bigint")) \
                     .withColumn(f"{lv.lower()}_label", F.lit(None).cast("string"))
        return out
    nearest = found.groupBy("leaf_id").pivot("level", list(levels)).agg(
        F.min_by(F.struct("anc_id", "anc_label"), F.col("_depth")))
    out = base.join(nearest, "leaf_id", "left")
    cols = [F.col("leaf_id")]
    for lv in levels:
        cols.append(F.col(f"`{lv}`.anc_id").alias(f"{lv.lower()}_id"))
        cols.append(F.col(f"`{lv}`.anc_label").alias(f"{lv.lower()}_label"))
    return out.select(*cols)


def ancestors(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Every node with itself and all nodes above it: ``node`` and ``ancestor``.

    Each step doubles the reach: a node's ancestors are those known so far, and those of
    the node that its pointer has come to; then the pointer jumps to where that node's
    pointer stands. A tree of depth d so takes about log2(d) joins. A parent that is no
    node ends the way. In a circle every node is an ancestor of every other, once.
    """
    shared_dir(nodes.sparkSession)
    known = nodes.select(F.col(id_col).alias("node"))
    above = known.withColumnRenamed("node", "to")
    pointers = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("to")) \
        .join(above, "to").select("node", "to").checkpoint()
    reached = known.select("node", F.col("node").alias("ancestor"))
    reach, longest = 1, nodes.count()
    while reach <= longest and not pointers.isEmpty():
        further = pointers.join(reached.withColumnRenamed("node", "to"), "to").select(
            "node", "ancestor")
        reached = reached.union(further).distinct().checkpoint()
        pointers = pointers.join(pointers.select(F.col("node").alias("to"), F.col("to").alias("next")),
                                 "to").select("node", F.col("next").alias("to")).checkpoint()
        reach *= 2
    return reached
