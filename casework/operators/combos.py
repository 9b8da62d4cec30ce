"""Item combinations within a group (market-basket triples).

``top_triple`` first prunes items that cannot belong to the answer (see there).

Each basket's distinct items are collected into a sorted array, and triples
are generated in stages with ``posexplode`` so that no basket ever materialises
more than its own n(n-1)(n-2)/6 triples. Counting triples is an ordinary
aggregation with map-side combine, so a product that sits in many baskets is
counted in parallel rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import shared_dir


def basket_triples(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """One row per basket and unordered triple of distinct items (i1 < i2 < i3)."""
    sets = (lines.where(F.col(item).isNotNull()).select(basket, item).distinct()
            .groupBy(basket).agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .where(F.size("_items") >= 3))
    a = sets.select(basket, "_items", F.posexplode("_items").alias("_p1", "i1"))
    b = a.select(basket, "_items", "_p1", "i1",
                 F.posexplode(F.slice("_items", F.col("_p1") + 2, F.size("_items"))).alias("_q2", "i2"))
    b = b.withColumn("_p2", F.col("_p1") + 1 + F.col("_q2"))
    c = b.select(basket, "i1", "i2",
                 F.explode(F.slice("_items", F.col("_p2") + 2, F.size("_items"))).alias("i3"))
    return c


def count_triples(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """Number of baskets containing each triple of distinct items."""
    return basket_triples(lines, basket, item).groupBy("i1", "i2", "i3").agg(
        F.count(F.lit(1)).alias("baskets"))


def top_triple(lines: DataFrame, basket: str, item: str, seed_items: int = 12) -> DataFrame:
    """The triple in the most baskets (ties to the smallest i1, i2, i3), exactly.

    A triple can be in at most as many baskets as each of its items, so items
    bought in fewer baskets than some known triple count L cannot be in the
    answer. L is found by counting triples among the ``seed_items`` most
    frequent items only (a handful of small jobs); then every basket is reduced
    to its items with frequency >= L before triples are generated. The top
    triple and all triples tied with it survive the pruning, so the result is
    the same as full enumeration, while large baskets of rare items no longer
    expand combinatorially.
    """
    shared_dir(lines.sparkSession)
    # Three steps read the distinct items, so they are stored.
    items = lines.where(F.col(item).isNotNull()).select(basket, item).distinct().checkpoint()
    freq = items.groupBy(item).agg(F.count(F.lit(1)).alias("_f"))
    seed = freq.orderBy(F.col("_f").desc(), F.col(item)).limit(seed_items).select(item)
    seeded = items.join(F.broadcast(seed), item, "left_semi")
    bound = count_triples(seeded, basket, item).agg(F.max("baskets")).first()[0] or 1
    frequent = freq.where(F.col("_f") >= bound).select(item)
    pruned = items.join(frequent, item, "left_semi")
    counts = count_triples(pruned, basket, item)
    return counts.orderBy(F.col("baskets").desc(), "i1", "i2", "i3").limit(1)


PAIR_BLOCK = 256


def count_pairs(items: DataFrame, basket: str, item: str, block: int = PAIR_BLOCK) -> DataFrame:
    """Number of baskets with each pair of items: ``i1 < i2`` and ``baskets``.

    ``items`` holds each basket's distinct items. A basket of more than ``block`` items is
    dealt into blocks by a hash of the item, and every two blocks meet in a group of their
    own; so no task has to hold a large basket or to make all of its pairs.
    """
    sizes = items.groupBy(F.col(basket).alias("_b")).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > block)
    blocks = F.coalesce(F.ceil(F.col("_n") / block), F.lit(1)).cast("int")
    dealt = items.join(sizes, F.col(basket) == F.col("_b"), "left").select(
        basket, item, blocks.alias("_k"),
        F.pmod(F.xxhash64(item), blocks).cast("int").alias("_own"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    met = dealt.groupBy(basket, F.least("_own", "_other").alias("_low"),
                        F.greatest("_own", "_other").alias("_high")).agg(
        F.collect_list(F.when(F.col("_own") <= F.col("_other"), F.col(item))).alias("_left"),
        F.collect_list(F.when(F.col("_own") >= F.col("_other"), F.col(item))).alias("_right"))
    pairs = met.select("_low", "_high", "_right", F.explode("_left").alias("_a")).select(
        "_low", "_high", "_a", F.explode("_right").alias("_b")) \
        .where((F.col("_low") < F.col("_high")) | (F.col("_a") < F.col("_b")))
    return pairs.groupBy(F.least("_a", "_b").alias("i1"), F.greatest("_a", "_b").alias("i2")).agg(
        F.count(F.lit(1)).alias("baskets"))
