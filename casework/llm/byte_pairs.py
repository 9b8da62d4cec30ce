"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

The symbols of the pre-tokens form linked lists. Every pair of neighbours that the
vocabulary can merge stands in the bucket of its rank, and a bitmap in two levels
marks the ranks whose buckets hold pairs. The lowest set bit names the next merge;
entries of pairs that no longer exist are skipped when they come up. One queue
serves all pre-tokens of a batch, so a merge is done for all of them at once, and a
pre-token of a million characters costs no more for each character than a word.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.pieces import PieceEncoder
from casework.llm.workers import worker_state
from casework.plans.jobrun import new_run_id

# The split pattern published with the vocabulary files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

BATCH_DOCUMENTS = 4000
# Pieces merged together: many share the cost of each rank, few keep the arrays small.
PIECES_AT_ONCE = 100_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairMerger:
    """Merges pre-tokens by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        # Ranks whose merge can make a pair of a still lower rank possible.
        self._revived = set()
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
                self._revived.update(r for r in (left, right) if r is not None and r > rank)
        self._pairs = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[p] for p in self._pairs.tolist()] + [-1], np.int64)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; -1 where the vocabulary has none."""
        wanted = left << 32 | right
        at = np.searchsorted(self._pairs, wanted)
        found = self._pairs[np.minimum(at, len(self._pairs) - 1)] == wanted
        return np.where(found, self._pair_ranks[at], -1)

    def __call__(self, tokens: list[bytes]) -> list[bytes]:
        """Each pre-token's ids as little-endian unsigned 32-bit integers."""
        whole = self._ranks.get
        results = [b"" if (rank := whole(t)) is None else rank.to_bytes(4, "little")
                   for t in tokens]
        rest = [i for i, ids in enumerate(results) if not ids and tokens[i]]
        if rest:
            ids, counts = self._merge([tokens[i] for i in rest])
            packed = ids.astype("<u4").tobytes()
            start = 0
            for i, end in zip(rest, (4 * np.cumsum(counts)).tolist(), strict=True):
                results[i] = packed[start:end]
                start = end
        return results

    def _merge(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(t) for t in tokens])
        symbol = self._byte_ids[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), lengths)
        last = np.cumsum(lengths) - 1
        after = np.arange(1, len(symbol) + 1)
        before = np.arange(-1, len(symbol) - 1)
        after[last] = -1
        before[last - lengths + 1] = -1
        alive = np.ones(len(symbol), bool)
        pair_rank = np.full(len(symbol), -1)

        buckets: dict[int, list[np.ndarray]] = {}
        blocks: dict[int, int] = {}
        top = 0
        entering = np.flatnonzero(after >= 0)
        while True:
            if len(entering):
                rank = self._rank_of(symbol[entering], symbol[after[entering]])
                pair_rank[entering] = rank
                order = np.argsort(rank, kind="stable")
                order = order[np.count_nonzero(rank < 0):]
                rank, entering = rank[order], entering[order]
                starts = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
                ends = [*starts[1:], len(rank)] if starts else []
                for start, end, r in zip(starts, ends, rank[starts].tolist(), strict=True):
                    if r not in buckets:
                        buckets[r] = []
                        blocks[r >> 8] = blocks.get(r >> 8, 0) | 1 << (r & 255)
                        top |= 1 << (r >> 8)
                    buckets[r].append(entering[start:end])
            if not top:
                break
            block = (top & -top).bit_length() - 1
            bits = blocks[block]
            r = block << 8 | (bits & -bits).bit_length() - 1
            chunks = buckets[r]
            at = np.sort(np.concatenate(chunks)) if len(chunks) > 1 else chunks[0]
            at = at[pair_rank[at] == r]
            # Of overlapping pairs, every other one merges, from the left.
            queued = at
            joined = np.zeros(len(at), bool)
            joined[1:] = after[at[:-1]] == at[1:]
            if joined.any():
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(joined, 0, index))) % 2 == 0]
            buckets[r] = []
            if r in self._revived and len(at):
                ready = self._until_revival(r, at, symbol, after, before, owner)
                if not ready.all():
                    buckets[r] = [np.setdiff1d(queued, at[ready], assume_unique=True)]
                    at = at[ready]
            if not buckets[r]:
                del buckets[r]
                blocks[block] = bits = bits & bits - 1
                if not bits:
                    top &= top - 1
            gone = after[at]
            end = after[gone]
            symbol[at] = r
            after[at] = end
            before[end[end >= 0]] = at[end >= 0]
            alive[gone] = False
            pair_rank[gone] = -1
            pair_rank[at] = -1
            left = before[at]
            entering = np.concatenate([at[end >= 0], left[left >= 0]])
            if len(entering) > 1:
                entering = np.unique(entering)
        return symbol[alive], np.bincount(owner[alive], minlength=len(tokens))

    def _until_revival(self, r: int, at: np.ndarray, symbol: np.ndarray, after: np.ndarray,
                       before: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Which merges of rank ``r`` come before a pair of lower rank appears.

        In each pre-token these are the merges up to the first that makes such a
        pair with a neighbour; that pair goes first then.
        """
        end, left = after[after[at]], before[at]
        left_symbol = symbol[left]
        left_symbol[1:][end[:-1] == at[1:]] = r
        with_right = np.where(end >= 0, self._rank_of(np.full(len(at), r), symbol[end]), -1)
        with_left = np.where(left >= 0, self._rank_of(left_symbol, np.full(len(at), r)), -1)
        lower = ((with_right >= 0) & (with_right < r)) | ((with_left >= 0) & (with_left < r))
        earlier = np.cumsum(lower) - lower
        first = np.maximum.accumulate(
            np.where(np.diff(owner[at], prepend=-1) != 0, np.arange(len(at)), 0))
        return earlier == earlier[first]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces of text, each split into pre-tokens first."""
        split = regex.compile(SPLIT_PATTERN).findall
        found = [split(piece) for piece in pieces]
        distinct = list(dict.fromkeys(chain.from_iterable(found)))
        ids = dict(zip(distinct, self([t.encode() for t in distinct]), strict=True))
        return [b"".join([ids[t] for t in tokens]) for tokens in found]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and the ids of every whole text of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers without special tokens; a
    NULL or empty text has none. Every input row gives a row; a NULL doc_id and
    repeated rows are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    job = new_run_id()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(
            job, lambda: PieceEncoder(PairMerger(shared.value).encode_pieces, PIECES_AT_ONCE))
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(start, BATCH_DOCUMENTS)
                ids = encoder(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(start, BATCH_DOCUMENTS)
                texts = [decode_ids(ids, tokens) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids binary, decoded binary")


def encoding_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode ``docs``; return doc_id, n_tokens and the digests of both.

    ids_sha256 covers the ids as little-endian unsigned 32-bit integers,
    decoded_sha256 the decoded bytes. Rows are those of ``encode_documents``. One step
    does it all, so a task needs one worker and one vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    job = new_run_id()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = worker_state(job, lambda: (
            PieceEncoder(PairMerger(shared.value).encode_pieces, PIECES_AT_ONCE),
            {rank: token for token, rank in shared.value.items()}))
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(start, BATCH_DOCUMENTS)
                encoded = encoder(part.column("text").to_pylist())
                decoded = [hashlib.sha256(decode_ids(ids, tokens)).hexdigest() for ids in encoded]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded], pa.string()),
                    pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
