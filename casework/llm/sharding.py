"""Shards of equal row count from a consistent-hash ring with bounded loads.

The ring has a fixed number of cells. Every shard owns several virtual nodes,
each at one cell; a row belongs to the first virtual node clockwise from the
cell its key hashes to. A shard takes no more rows than its capacity: rows that
reach a full shard continue clockwise to the next node whose shard has room. The
capacities add up to the number of rows, so shard sizes differ by one at most,
and only the overflow of full shards leaves its place on the plain ring.

Rows are never brought together by shard. One aggregate counts the rows of each
cell; the walk around the ring runs over those counts, whose number is fixed, and
yields for each cell which of its rows go to which shard.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.repeats import spread_copies
from casework.llm.storage import stored

RING_CELLS = 1 << 14
VIRTUAL_NODES = 128


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES,
               cells: int = RING_CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order.

    A node's cell depends on its own shard and number alone, so another shard
    adds nodes and moves none.
    """
    def cell(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % cells

    return sorted((cell(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def fill_ring(cell_rows: dict[int, int], nodes: list[tuple[int, int]],
              shards: int) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of every cell on shards with room.

    Each shard first takes rows of its own cells until it is full; what is left then
    continues clockwise. Returns (cell, first, end, shard, slot): rows ``first`` to
    ``end - 1`` of the cell go to the shard, the first of them at position ``slot``.
    """
    total = sum(cell_rows.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    places = []

    def place(cell: int, first: int, node: int) -> int:
        shard = nodes[node % len(nodes)][1]
        end = min(cell_rows[cell], first + room[shard] - used[shard])
        if end > first:
            places.append((cell, first, end, shard, used[shard]))
            used[shard] += end - first
        return end

    home = {cell: bisect_left(nodes, (cell, -1)) for cell in sorted(cell_rows)}
    left = [(cell, place(cell, 0, node), node) for cell, node in home.items()]
    for cell, first, node in left:
        while first < cell_rows[cell]:
            node += 1
            first = place(cell, first, node)
    return places


def shard_documents(docs: DataFrame, shards: int = 8,
                    virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``rows``: shard sizes differ by one row at most), shard, slot (position in
    the shard from 0, without gaps) and grown_shard (NULL: under this law a
    further shard moves rows between the old ones too).

    A NULL text counts as empty. A NULL doc_id is a key like any other. The place on the
    ring follows from doc_id and text, so one doc_id with many texts spreads. Repeated
    rows are counted before the shuffle and spread again after it, so a doc_id
    that fills a third of the table is no larger than others; each copy gets its
    own slot. An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")) \
        .withColumn("cell", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(RING_CELLS))
                 .cast("int"))
    groups = stored(rows.groupBy("cell", "doc_id", "size", "text_crc32")
                    .agg(F.count("*").alias("copies")), "ring")

    counts = {r["cell"]: r["n"] for r in
              groups.groupBy("cell").agg(F.sum("copies").alias("n")).collect()}
    places = spark.createDataFrame(
        fill_ring(counts, ring_nodes(shards, virtual_nodes), shards),
        "cell int, first long, end long, shard int, slot long")

    before = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = spread_copies(groups.withColumn(
        "start", F.coalesce(F.sum("copies").over(before), F.lit(0)))) \
        .withColumn("rank", F.col("start") + F.col("copy"))
    # At most one place for each cell and one more for each shard that fills up.
    placed = ranked.join(F.broadcast(places), "cell").where(
        (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
