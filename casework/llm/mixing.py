"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target divided by its size says how often its documents enter the mix. The
whole part holds for every document. The rest is a probability, and which documents
get the additional copy is drawn so that the mix keeps the expected number of
documents and of words.

The cube method moves the vector of probabilities inside the unit cube. Three
documents at a time change along the one direction that leaves both totals as they
are, until one of them reaches 0 or 1 and is decided; the next takes its place. Blocks
of documents do this independently and leave two undecided documents each; those form
new blocks, until a source has one block. Its last documents, a dozen of all sizes, are
decided together, by the combination that comes nearest to the totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import islice, product
from operator import length_hint
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.repeats import spread_copies
from casework.llm.storage import stored
from casework.operators.sequence import rank_within_keys

BLOCK_DOCUMENTS = 4000
LANDING_DOCUMENTS = 12
MAX_REPEATS = 3
_NEAR = 1e-9


def flight(size: np.ndarray, chance: np.ndarray, leave: int, random: Random) -> np.ndarray:
    """Move probabilities to 0 or 1 until ``leave`` documents (2 at least) are undecided.

    The sums of ``chance`` and of ``chance * size`` stay as they are. Documents are
    taken in the given order. Which way a move goes is drawn so that every document
    keeps its chance.
    """
    sizes = size.astype(float).tolist()
    # A chance this close to a whole number is decided already.
    values = [v if _NEAR < v < 1 - _NEAR else float(round(v)) for v in chance.tolist()]
    following = iter([i for i, v in enumerate(values) if _NEAR < v < 1 - _NEAR])
    moving = list(islice(following, 3))
    waiting = len(moving) + length_hint(following)
    while waiting > max(leave, 2):
        a, b, c = moving
        # The direction orthogonal to (1, 1, 1) and to the three sizes.
        move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        pairs = [(i, m) for i, m in zip(moving, move, strict=True) if m]
        up = min((1 - values[i] if m > 0 else values[i]) / abs(m) for i, m in pairs)
        down = min((values[i] if m > 0 else 1 - values[i]) / abs(m) for i, m in pairs)
        step = up if random.random() * (up + down) < down else -down
        for i, m in pairs:
            values[i] += step * m
        moving = []
        for i in (a, b, c):
            if _NEAR < values[i] < 1 - _NEAR:
                moving.append(i)
            else:
                values[i] = float(round(values[i]))
        waiting -= 3 - len(moving)
        moving += islice(following, 3 - len(moving))
    return np.array(values)


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Decide the undecided documents by the choice nearest to the expected totals.

    Words count first, the number of documents settles ties.
    """
    chance = chance.copy()
    open_ = np.flatnonzero((chance > _NEAR) & (chance < 1 - _NEAR))
    choices = np.array(list(product((0.0, 1.0), repeat=len(open_))))
    words = np.abs(choices @ size[open_] - chance[open_] @ size[open_])
    documents = np.abs(choices.sum(axis=1) - chance[open_].sum())
    chance[open_] = choices[np.lexsort((documents, words))[0]]
    return np.round(chance)


def _landing_last(n: int) -> np.ndarray:
    """An order of ``n`` documents sorted by size that ends with some of every size.

    The flight leaves the last documents; only a mixture of long and short ones can
    come near any total.
    """
    last = np.unique(np.linspace(0, n - 1, LANDING_DOCUMENTS - 2).astype(int)) \
        if n else np.array([], int)
    return np.concatenate([np.setdiff1d(np.arange(n), last), last])


def source_targets(sizes: DataFrame, weights: Sequence[int]) -> DataFrame:
    """source, source_size and target of every source.

    Sources in code point order, NULL last, take the weights in turn and share the
    total size by them. No target exceeds ``MAX_REPEATS`` times its source's size; what
    is over goes to the other sources by weight. With every source filled up to a
    common level times its weight or its limit, the level follows from sums over the
    sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), place).alias("weight"))
    limit = (MAX_REPEATS * F.col("source_size")).cast("double")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0.0))) \
        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # The first source that its level leaves below the limit sets the level for the
    # rest; later sources would compute lower ones.
    leveled = sources.withColumn("level", level).withColumn("limit", limit)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))) \
        .over(everything)
    return leveled.select("source", "source_size",
                          F.least(F.col("limit"), F.coalesce(reached * F.col("weight"),
                                                             F.col("limit"))).alias("target"))


def _draw_copies(rows: DataFrame) -> DataFrame:
    """``rows`` (source, size, chance, place and others) with every chance 0 or 1."""
    columns = rows.columns

    def settle(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("place", "ascending")])
        size = group.column("size").to_numpy()
        chance = group.column("chance").to_numpy()
        block, blocks = key[1].as_py(), key[2].as_py()
        random = Random(f"{block}/{blocks}/{len(size)}")
        if blocks == 1:
            order = _landing_last(len(size))
            group, size, chance = group.take(order), size[order], chance[order]
            chance = land(size, flight(size, chance, LANDING_DOCUMENTS, random))
        else:
            chance = flight(size, chance, 2, random)
        return group.select(columns).set_column(columns.index("chance"), "chance",
                                                pa.array(chance))

    decided = []
    while True:
        counts = rows.groupBy(F.col("source").alias("of")).agg(
            F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
        placed = rows.join(counts, F.col("source").eqNullSafe(F.col("of"))).withColumn(
            "block", F.pmod(F.xxhash64("place", "blocks"), "blocks"))
        moved = stored(placed.groupBy("source", "block", "blocks")
                       .applyInArrow(settle, rows.schema), "mixed")
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(moved.where(~undecided))
        rows = moved.where(undecided)
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, decided)


def _word_count(text: Column) -> Column:
    words = F.size(F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), ""))
    return F.when(text.isNull(), 0).otherwise(words).cast("long")


def _decide(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` (doc_id, source, size, copy and others) with source_size, target and copies.

    ``copy`` numbers the rows of equal doc_id, source and size from 0.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + _NEAR)
    planned = rows.join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))) \
        .select(*rows.columns, "source_size", "target", whole.alias("whole"),
                F.greatest(rate - whole, F.lit(0.0)).alias("chance"),
                F.xxhash64("doc_id", "size", "copy").alias("place"))
    return _draw_copies(planned).withColumn(
        "copies", (F.col("whole") + F.col("chance")).cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Decide how often each row of ``docs`` (doc_id, text, source) enters the mix.

    Returns doc_id, source, size (words: runs of characters other than space and 0x09
    to 0x0D), source_size, target, copies and taken (copies times size). The taken
    words of a source come near its target; no document is taken over three times.

    NULL and wordless texts have size 0 and follow their source's rate. Every input row
    is decided for itself, repeated ones too. The result depends on the rows alone, not
    on their order. Other columns are ignored; an empty table gives an empty mix.
    """
    sizes = docs.select("doc_id", "source", _word_count(F.col("text")).alias("size"))
    groups = stored(sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies")),
                    "sizes")
    targets = source_targets(groups.select("source", (F.col("size") * F.col("copies"))
                                           .alias("size")), weights)
    return _decide(spread_copies(groups), targets).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def apply_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    Every row has the decision that ``mix_sources`` makes for it, also where rows share
    a doc_id or have none.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), row), "rows")
    sizes = keyed.select("key", "row.doc_id", "row.source",
                         _word_count(F.col("row.text")).alias("size"),
                         F.xxhash64("row.text").alias("version"))
    # Ordered by text first, so that the mix does not depend on the order of the rows.
    numbered = stored(rank_within_keys(sizes, ["doc_id", "source", "size"], ["version", "key"],
                                       "copy").drop("version"), "sizes")
    taken = _decide(numbered, source_targets(numbered.select("source", "size"), weights)) \
        .where("copies > 0").select("key", "copies")
    return spread_copies(keyed.join(taken, "key")).select("row.*")
