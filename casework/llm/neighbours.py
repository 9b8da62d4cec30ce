"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample and holds every vector: each falls to the leaf
whose centres lie nearest on the way down. A search walks the tree best bin first. A
priority queue holds the open branches by the inner product of query and centre; the
best one is opened next, until enough leaves are visited. How many are enough is
calibrated on the sample, by visiting more until the wanted recall is reached.

Leaves that lie next to each other share a block of bounded size, and a leaf that is
larger is dealt over several. A query goes once to each block that holds a leaf it
visits, is compared with all vectors there, and brings back one list of the nearest.
Queries meet a block in groups of bounded size too.

Vectors that occur more than once are one vector with several ids, of which a search
can need only the smallest few; a vector that fills a third of the table so costs no
more than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.storage import stored

SAMPLE_VECTORS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 300
CALIBRATION_QUERIES = 400
WANTED_RECALL = 0.97
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192


@dataclass
class Branch:
    """A node of the tree: its children's centres, or a leaf's number."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Branch] = field(default_factory=list)


def k_means(vectors: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """Centres after a few of Lloyd's rounds from random vectors."""
    centres = vectors[random.choice(len(vectors), k, replace=False)].copy()
    for _ in range(8):
        nearest = _nearest(vectors, centres)
        for c in range(k):
            if (nearest == c).any():
                centres[c] = vectors[nearest == c].mean(axis=0)
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


class SearchTree:
    """A k-means tree over a sample, and the leaf visits that reach a recall."""

    def __init__(self, sample: np.ndarray, k: int):
        self.leaves = 0
        self._random = np.random.default_rng(0)
        self._root = self._grow(sample)
        self.visits = self._calibrate(sample, k)

    def _grow(self, vectors: np.ndarray) -> Branch:
        if len(vectors) > LEAF_SAMPLE:
            centres = k_means(vectors, BRANCHES, self._random)
            nearest = _nearest(vectors, centres)
            if np.bincount(nearest).max() < len(vectors):
                return Branch(centres=centres, children=[
                    self._grow(vectors[nearest == c]) for c in range(BRANCHES)])
        self.leaves += 1
        return Branch(leaf=self.leaves - 1)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        found = np.zeros(len(vectors), np.int64)
        waiting = [(self._root, np.arange(len(vectors)))]
        while waiting:
            branch, rows = waiting.pop()
            if branch.centres is None:
                found[rows] = branch.leaf
                continue
            nearest = _nearest(vectors[rows], branch.centres)
            waiting += [(child, rows[nearest == c]) for c, child in enumerate(branch.children)
                        if (nearest == c).any()]
        return found

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """The leaves, the most promising branch first."""
        queue = [(0.0, 0, self._root)]
        entered = 1
        while queue:
            _, _, branch = heappop(queue)
            if branch.centres is None:
                yield branch.leaf
                continue
            for score, child in zip((branch.centres @ query).tolist(), branch.children,
                                    strict=True):
                heappush(queue, (-score, entered, child))
                entered += 1

    def _calibrate(self, sample: np.ndarray, k: int) -> int:
        """Leaf visits after which the sample's own searches reach the wanted recall.

        The sample is thinner than the table, so its k nearest lie further out and are
        harder to find than those of the table.
        """
        if not len(sample):
            return self.leaves
        leaf_of = self.assign(sample)
        chosen = self._random.choice(len(sample), min(CALIBRATION_QUERIES, len(sample)),
                                     replace=False)
        needed = []
        for at in chosen:
            scores = sample @ sample[at]
            scores[at] = -np.inf
            place = {leaf: n for n, leaf in enumerate(self.visit(sample[at]), 1)}
            needed += [place[leaf] for leaf in leaf_of[np.argsort(-scores)[:k]].tolist()]
        return int(np.quantile(needed, WANTED_RECALL, method="higher"))


def share_blocks(sizes: list[int]) -> tuple[list[int], list[int]]:
    """The first block of every leaf, and over how many blocks the leaf is dealt.

    Neighbouring leaves share a block as long as it has room for them.
    """
    first, number = [], []
    block = used = 0
    for size in sizes:
        if used and used + size > BLOCK_VECTORS:
            block, used = block + 1, 0
        first.append(block)
        number.append(max(-(-size // BLOCK_VECTORS), 1))
        used += size
        if number[-1] > 1:
            block, used = block + number[-1], 0
    return first, number


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be searched, as doubles; most rows' length is the right one."""
    typed = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < np.inf))
    nonzero = F.exists("vector", lambda x: x != 0)
    sound = typed.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()) \
        .where(finite & nonzero)
    length = sound.groupBy(F.size("vector").alias("n")).count() \
        .orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("vector") == (length["n"] if length else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each query among ``vectors`` (vec_id, embedding).

    Queries are the rows whose vec_id is divisible by ``every``. Returns query_id, rank
    from 1, vec_id and score, the inner product in double precision; ties go to the
    smaller vec_id. With ``k`` or fewer other rows all are returned.

    Vectors that are NULL, zero, of an unusual length, or hold a NULL, NaN or infinite
    component take no part, nor do rows without a vec_id. A repeated vec_id with the
    same vector counts once; with several vectors, each is a candidate and a query.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors).distinct()
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
                      "vectors")
    sample = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector") \
        .limit(SAMPLE_VECTORS).toArrow().column("vector")
    tree = SearchTree(_matrix(sample) if len(sample) else np.empty((0, 1)), k)
    shared = spark.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.assign(_matrix(batch.column("vector")))
                yield batch.append_column("leaf", pa.array(leaf))

    placed = stored(distinct.select("vector", "ids").mapInArrow(
        assign, "vector array<double>, ids array<long>, leaf long"), "leaves")
    sizes = {r["leaf"]: r["n"] for r in placed.groupBy("leaf").count()
             .withColumnRenamed("count", "n").collect()}
    first, blocks = share_blocks([sizes.get(leaf, 0) for leaf in range(tree.leaves)])
    plan = spark.sparkContext.broadcast((sizes, first, blocks))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first_block, n_blocks = plan.value
        for batch in batches:
            source, block_of = [], []
            for at, query in enumerate(_matrix(batch.column("vector")) if batch.num_rows else ()):
                visited = found = 0
                wanted = set()
                for leaf in shared.value.visit(query):
                    if visited >= shared.value.visits and found > k:
                        break
                    visited += 1
                    found += held.get(leaf, 0)
                    wanted.update(range(first_block[leaf], first_block[leaf] + n_blocks[leaf]))
                source += [at] * len(wanted)
                block_of += wanted
            chosen = batch.take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(block_of, pa.int64())],
                                             ["query_id", "vector", "block"])

    asking = rows.where(F.col("vec_id") % every == 0)
    parts = asking.count() // BLOCK_QUERIES + 1
    queries = asking.select(F.col("vec_id").alias("query_id"), "vector") \
        .mapInArrow(route, "query_id long, vector array<double>, block long") \
        .withColumn("part", F.pmod(F.xxhash64("query_id", "vector"), F.lit(parts)))
    start_of, number_of = (F.array(*[F.lit(x) for x in values or [0]]) for values in (first, blocks))
    leaf = F.col("leaf").cast("int")
    members = placed.withColumn(
        "block", start_of[leaf] + F.pmod(F.xxhash64("vector"), F.greatest(number_of[leaf], F.lit(1)))) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def score(group: pa.Table, asked: pa.Table) -> pa.Table:
        names, found = [], []
        if group.num_rows and asked.num_rows:
            members_, ids = _matrix(group.column("vector")), group.column("ids").to_pylist()
            names = asked.column("query_id").to_pylist()
            wanted = min(k + 1, len(ids))
            for start in range(0, len(names), 512):
                part = _matrix(asked.slice(start, 512).column("vector"))
                best = np.argpartition(-(part @ members_.T), wanted - 1, axis=1)[:, :wanted]
                # Sums in one fixed order: equal vectors get equal scores.
                exact = (members_[best] * part[:, None, :]).sum(axis=2)
                for query_id, chosen, scores in zip(names[start:start + 512], best.tolist(),
                                                    exact.tolist(), strict=True):
                    near = sorted((-s, i) for s, m in zip(scores, chosen, strict=True)
                                  for i in ids[m] if i != query_id)[:k]
                    found.append([{"vec_id": i, "score": -s} for s, i in near])
        nearest = pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())]))
        return pa.table({"query_id": pa.array(names, pa.int64()),
                         "nearest": pa.array(found, nearest)})

    near = members.groupBy("block", "part").cogroup(queries.groupBy("block", "part")) \
        .applyInArrow(score, "query_id long, nearest array<struct<vec_id: long, score: double>>") \
        .select("query_id", F.inline("nearest"))
    best = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = best.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
