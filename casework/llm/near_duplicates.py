"""Near-duplicate documents by SuperMinHash signatures, banding and verification.

1. Every document becomes the set of its word shingles. Equal sets are one node from
   the start, so thousands of copies cost as much as one document. Nodes are numbered in
   the order of their smallest doc_ids; a doc_id with several texts has several nodes.
2. SuperMinHash draws for every shingle a random permutation of the signature's
   slots together with increasing ranks. The ranks of a shingle differ between
   slots, which makes signatures less noisy than independent minima, and a set is
   finished once every slot holds a rank below the next one to be drawn.
3. Signatures are cut into bands; documents with an equal band share a bucket.
4. Each bucket's first member is compared with the others on the full sets, and
   confirmed links join groups. A bucket of near copies so takes one comparison a
   document instead of one a pair.
5. Members of buckets that still hold several groups may be linked to each other. Sets
   that similar must meet among their rarest shingles, where a passage that many
   documents share does not count; the pairs that do are compared too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.components import merge_components
from casework.llm.shingles import scramble, shingle_sets
from casework.llm.storage import stored

BANDS = 30
BAND_ROWS = 5
SET_BLOCK = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def super_min_hash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """Signatures of non-empty hash sets, one row of ``slots`` values for each.

    Step j gives every shingle one more slot of its own permutation, with a value
    of j and a random fraction. All values of a step exceed those before it, so a
    set takes further steps only while it has an empty slot.
    """
    signature = np.full(len(sets) * slots, _EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets)
    order = None
    for step in range(slots):
        draw = scramble(element + np.uint64((step + 1) * int(_STEP) % 2**64))
        pick = step + ((draw >> np.uint64(40)) * np.uint64(slots - step) >> np.uint64(24)) \
            .astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(element))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        value = (np.uint64(step) << np.uint64(40)) | (draw & np.uint64((1 << 40) - 1))
        np.minimum.at(signature, owner * slots + slot, value)
        unfinished = (signature.reshape(-1, slots) == _EMPTY).any(axis=1)[owner]
        if not unfinished.any():
            break
        if order is None:
            # Permutations are kept for the sets that go on after the first step.
            element, owner, pick = element[unfinished], owner[unfinished], pick[unfinished]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(element), 1))
            order[np.arange(len(element)), pick] = 0
        elif unfinished.mean() < 0.5:
            element, owner, order = element[unfinished], owner[unfinished], order[unfinished]
    return signature.reshape(-1, slots)


def _blocks(sets: list[np.ndarray]) -> Iterator[slice]:
    """Runs of sets with about ``SET_BLOCK`` shingles together."""
    start = total = 0
    for i, found in enumerate(sets):
        if total and total + len(found) > SET_BLOCK:
            yield slice(start, i)
            start, total = i, 0
        total += len(found)
    if start < len(sets):
        yield slice(start, len(sets))


def document_signatures(docs: DataFrame, words: int, bands: int = BANDS,
                        band_rows: int = BAND_ROWS) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set, and its bands.

    ``version`` tells the texts of one doc_id apart.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text").to_pylist(), words))
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list[list[int] | None] = [None] * len(sets)
            filled = [sets[i] for i in full]
            for block in _blocks(filled):
                signature = super_min_hash(filled[block], bands * band_rows)
                banded = signature.reshape(-1, bands, band_rows)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), banded.shape[:2])
                for r in range(band_rows):
                    key = scramble(key * _STEP + banded[:, :, r])
                for i, row in zip(full[block], key.view(np.int64).tolist(), strict=True):
                    keys[i] = row
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("version"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "version", "n_shingles", "fingerprint", "bands"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("version"),
                       F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(sign, "doc_id long, version long, n_shingles long, "
                                 "fingerprint binary, bands array<long>")


def _shingle_table(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, and the fingerprint and shingles of its text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text").to_pylist(), words))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "fingerprint", "shingles"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(cut, "doc_id long, fingerprint binary, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of percent/100 or more."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").where(
        # 100 * shared >= percent * (size a + size b - shared)
        (100 + percent) * shared >= percent * (F.size("set_a") + F.size("set_b"))
    ).select("a", "b")


def _rare_pairs(open_sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of different groups that can reach the similarity.

    ``open_sets`` has node, root and shingles. Shingles are put in one order: first those
    that stay within one group, as they match nothing, then the others from rare to
    frequent. At the first shingle that two sets share, ``room`` counts the shingles from
    there on, and no more can be shared. Sets of m <= n shingles that are similar enough
    share percent / (100 + percent) * (m + n), so only a few first shingles of each leave
    room for that, and fewer in the smaller set than in the larger one.
    """
    entries = open_sets.select("node", "root", F.size("shingles").alias("n"),
                               F.explode("shingles").alias("shingle"))
    crossing = entries.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low <> high").select("shingle", "count")
    ordered = entries.join(crossing, "shingle").groupBy("node", "root", "n").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("crossing"))
    larger = ordered.select("node", "root", "n", F.size("crossing").alias("size"),
                            F.posexplode("crossing").alias("at", "entry")) \
        .select("node", "root", "n", (F.col("size") - F.col("at")).alias("room"),
                F.col("entry.shingle").alias("shingle")) \
        .where(100 * F.col("room") >= percent * F.col("n"))
    smaller = larger.where((100 + percent) * F.col("room") >= 2 * percent * F.col("n")) \
        .select(F.col("node").alias("b"), F.col("root").alias("root_b"),
                F.col("n").alias("n_b"), F.col("room").alias("room_b"), "shingle")
    return larger.join(smaller, "shingle").where(
        (F.struct("n_b", "b") < F.struct("n", "node")) & (F.col("root") != F.col("root_b"))
        & ((100 + percent) * F.least("room", "room_b") >= percent * (F.col("n") + F.col("n_b")))) \
        .select(F.col("node").alias("a"), "b").distinct()


def _linked_sets(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, ...]:
    """The signatures of ``docs``, the nodes of their sets, and the nodes' groups.

    Nodes have node, fingerprint and first_id, the smallest doc_id with that set. Groups
    have node and root, the group's smallest node, whose first_id is the smallest too.
    """
    signed = stored(document_signatures(docs, words), "signatures")
    nodes = stored(
        signed.where("doc_id is not null and n_shingles > 0").groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"))
        .orderBy("first_id", "fingerprint")
        .withColumn("node", F.monotonically_increasing_id()), "nodes")
    groups = nodes.select("node", F.col("node").alias("root"))

    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    entries = stored(entries.join(shared.where("first <> last"), "bucket")
                     .select("bucket", "node", "first"), "buckets")
    needed = nodes.join(entries.select("node").distinct(), "node", "left_semi").select(
        F.col("first_id").alias("doc_id"), "fingerprint", "node")
    texts = docs.select("doc_id", "text").join(needed, "doc_id", "left_semi")
    sets = stored(_shingle_table(texts, words).join(needed, ["doc_id", "fingerprint"])
                  .groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")

    pairs = entries.where("node <> first").select(
        F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    groups = merge_components(groups, stored(_confirmed(pairs, sets, percent), "confirmed"))
    current = entries.select("bucket", "node").join(groups, "node")
    mixed = current.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low <> high").select("bucket")
    still_open = current.join(mixed, "bucket").select("node", "root").distinct()
    pairs = _rare_pairs(sets.join(still_open, "node"), percent)
    groups = merge_components(groups, stored(_confirmed(pairs, sets, percent), "confirmed"))
    return signed, nodes.drop("bands"), groups


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by near-duplicate links.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent``/100 or more. Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links, itself included) and
    kept (doc_id = component_id), one row for each input row.

    NULL and wordless texts have an empty set and no links. A doc_id with several
    texts joins the groups of all of them. A NULL doc_id gets its row, with a
    NULL component, and links nothing. Other columns are ignored.
    """
    signed, nodes, groups = _linked_sets(docs, words, percent)
    members = stored(signed.where("doc_id is not null and n_shingles > 0")
                     .join(nodes.select("fingerprint", "node"), "fingerprint")
                     .select("doc_id", "node").distinct(), "members")
    first = members.groupBy("doc_id").agg(F.min("node").alias("first"))
    groups = merge_components(groups, members.join(first, "doc_id").where("node <> first")
                              .select(F.col("first").alias("a"), F.col("node").alias("b")))

    components = groups.join(nodes.select(F.col("node").alias("root"), "first_id"), "root") \
        .select(F.col("node").alias("first"), F.col("first_id").alias("component_id"))
    found = first.join(components, "first").select("doc_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every near-duplicate group, with all columns of ``docs``.

    Texts are judged, not doc_ids: of linked texts, one with the group's smallest doc_id
    stays, in one row, and unlike texts under one doc_id all stay. Of the wordless texts
    of a doc_id one stays. Rows without a doc_id stay.
    """
    signed, nodes, groups = _linked_sets(docs, words, percent)
    first = nodes.join(groups.where("node = root"), "node", "left_semi") \
        .select(F.col("first_id").alias("doc_id"), "fingerprint")
    known = signed.where("doc_id is not null").select(
        "doc_id", "version", "n_shingles", "fingerprint")
    # Texts that differ in case or white space only have equal sets.
    kept = known.join(first, ["doc_id", "fingerprint"], "left_semi") \
        .unionByName(known.where("n_shingles = 0")).groupBy("doc_id", "fingerprint") \
        .agg(F.min("version").alias("version")) \
        .select(F.col("doc_id").alias("_kept_id"), F.col("version").alias("_kept_version"))
    named = docs.where(F.col("doc_id").isNotNull()).withColumn("_version", F.xxhash64("text"))
    return named.join(kept, (named["doc_id"] == kept["_kept_id"])
                      & (named["_version"] == kept["_kept_version"]), "left_semi") \
        .dropDuplicates(["doc_id", "_version"]).drop("_version") \
        .unionByName(docs.where(F.col("doc_id").isNull()))
