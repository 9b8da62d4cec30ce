"""Token ids of documents in compressed files with access to single documents.

The files are Parquet tables under one folder:

``blocks``      one row for every run of documents in doc_id order: their doc_ids,
                token counts and the offsets of their frames, and the frames
                themselves, one after the other. A frame is the zstandard
                compression of one document's ids (little-endian unsigned 32-bit
                integers); no frame needs another one.
``dictionary``  the zstandard dictionary that all frames share, and its hash. Every
                block names the hash, so frames cannot be read with a wrong one.

A dictionary lets short documents compress as well as long ones. The offsets are
columns of their own: finding a document reads no frames but its block's.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Iterator
from itertools import accumulate, chain, compress, islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casework.llm.pieces import Memory, PieceEncoder
from casework.llm.workers import worker_state
from casework.plans.jobrun import new_run_id

DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCUMENTS = 1000
SAMPLE_IDS = 2048
BATCH_DOCUMENTS = 4000
BLOCK_DOCUMENTS = 1000
BLOCK_BYTES = 1 << 22
# Every piece that is encoded takes a large object of the library until it is read out.
PIECES_AT_ONCE = 4096
WORDS_AT_ONCE = 64

_SPACE = "Ġ"  # how byte-level vocabularies write a space
_WORD = re.compile(r" \S[^ ]*")
_ENDING = string.punctuation + "\n"

_BLOCK_SCHEMA = ("part int, block int, dictionary_hash string, first_id long, last_id long, "
                 "doc_ids array<long>, counts array<long>, offsets array<long>, frames binary")


def _without_ending(text: str) -> list[str]:
    """A word and the punctuation behind it; any other text whole."""
    word = text.rstrip(_ENDING)
    # Newer letters may count as symbols for a tokenizer with an older table of characters.
    if len(word) < len(text) and "A" <= word[-1:] < "\u0250" and word[-1].isalpha():
        return [word, text[len(word):]]
    return [text]


def word_parts(piece: str) -> list[str]:
    """The piece cut where byte-level pre-tokenizers always begin a new token.

    Many pieces differ only in punctuation or in the word on the next line. Line breaks
    that follow white space stay whole, as they depend on what comes next.
    """
    line = piece.rfind("\n") + 1
    if line > 1 and piece[line:line + 1].isalpha() and not piece[line - 2].isspace():
        return _without_ending(piece[:line]) + _without_ending(piece[line:])
    return _without_ending(piece)


class LibraryEncoder:
    """Encodes texts with a tokenizer of the tokenizers library.

    Special tokens get no treatment of their own: their strings are ordinary text.
    """

    def __init__(self, definition: str):
        # Tasks already keep every core busy; the library's own threads only add work.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._by_part = Memory(self._parts, PIECES_AT_ONCE)
        self._by_piece = PieceEncoder(self._pieces, PIECES_AT_ONCE)
        vocabulary = self._tokenizer.get_vocab()
        self._spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._spaced[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of every piece, from those of its parts."""
        parts = [word_parts(piece) for piece in pieces]
        ids = iter(self._by_part(list(chain.from_iterable(parts))))
        return [b"".join(islice(ids, len(x))) for x in parts]

    def _parts(self, parts: list[str]) -> list[bytes]:
        """The ids of every part.

        Words behind a space go through the library in texts of many, which takes half the
        time. Their ids are told apart by the tokens that begin with a space.
        """
        is_word = [_WORD.fullmatch(part) is not None for part in parts]
        words = list(compress(parts, is_word))
        texts = ["".join(words[start:start + WORDS_AT_ONCE])
                 for start in range(0, len(words), WORDS_AT_ONCE)]
        encoded = self._tokenizer.encode_batch_fast(
            [*texts, *(part for part, word in zip(parts, is_word, strict=True) if not word)],
            add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(x.ids for x in encoded[:len(texts)])), "<u4")
        starts = (4 * np.flatnonzero(self._spaced[ids])).tolist()
        if len(starts) != len(words):
            raise ValueError("the tokenizer does not begin a token at every space")
        packed = ids.tobytes()
        of_words = (packed[start:end] for start, end in pairwise([*starts, len(packed)]))
        of_others = (np.array(x.ids, "<u4").tobytes() for x in encoded[len(texts):])
        return [next(of_words if word else of_others) for word in is_word]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        return self._by_piece(texts)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for data like the samples.

    With too few samples to train on, the samples themselves serve as one.
    """
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or bytes(8)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) into new files under ``path``.

    Every document ends with ``end_id``; a NULL or empty text has that id alone.
    Documents stand in ascending doc_id order, a NULL doc_id first and repeated ids
    side by side. Other columns are ignored; an empty table gives empty files.

    The dictionary is trained on at most ``SAMPLE_DOCUMENTS`` documents, those whose
    doc_id and length hash lowest, and the first ``SAMPLE_IDS`` ids of each.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select("doc_id", "text")
    placed = rows.withColumn("place", F.xxhash64("doc_id", F.length("text")))
    # Hashes alone are ranked; only the chosen texts travel.
    last = placed.select("place").orderBy("place").limit(SAMPLE_DOCUMENTS).agg(F.max("place"))
    chosen = placed.where(F.col("place") <= (last.first()[0] or 0)) \
        .select(F.substring("text", 1, 8 * SAMPLE_IDS).alias("text")) \
        .limit(SAMPLE_DOCUMENTS).collect()
    samples = [ids[:4 * SAMPLE_IDS] for ids in
               LibraryEncoder(definition)([r["text"] for r in chosen]) if ids]
    dictionary = train_dictionary(samples)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    shared = spark.sparkContext.broadcast((definition, dictionary))
    job = new_run_id()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(job, lambda: LibraryEncoder(shared.value[0]))
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(shared.value[1]))
        part, block = TaskContext.get().partitionId(), 0
        doc_ids, counts, offsets, frames, size = [], [], [], [], 0

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "dictionary_hash": digest,
                "first_id": doc_ids[0], "last_id": doc_ids[-1], "doc_ids": doc_ids,
                "counts": counts, "offsets": offsets, "frames": b"".join(frames)}],
                schema=pa.schema([
                    ("part", pa.int32()), ("block", pa.int32()), ("dictionary_hash", pa.string()),
                    ("first_id", pa.int64()), ("last_id", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                    ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())]))

        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCUMENTS):
                run = batch.slice(start, BATCH_DOCUMENTS)
                encoded = encoder(run.column("text").to_pylist())
                for doc_id, ids in zip(run.column("doc_id").to_pylist(), encoded, strict=True):
                    if len(doc_ids) >= BLOCK_DOCUMENTS or size >= BLOCK_BYTES:
                        yield finished()
                        block += 1
                        doc_ids, counts, offsets, frames, size = [], [], [], [], 0
                    frame = compressor.compress(ids + end)
                    doc_ids.append(doc_id)
                    counts.append(len(ids) // 4 + 1)
                    offsets.append(size)
                    frames.append(frame)
                    size += len(frame)
        if doc_ids:
            yield finished()

    rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id") \
        .mapInArrow(encode, _BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """part, block, before, doc_id and ids of the documents in the files under ``path``.

    ``before`` counts the ids of the documents before it in its block. With ``doc_ids``, only blocks that can hold them are read and only their frames
    are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((stored["hash"], bytes(stored["dictionary"])))
    wanted = None if doc_ids is None else set(doc_ids)
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if doc_ids is not None:
        blocks = blocks.where((F.col("last_id") >= min(doc_ids, default=0))
                              & (F.col("first_id") <= max(doc_ids, default=-1)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, dictionary = shared.value
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                if row["dictionary_hash"] != digest:
                    raise ValueError("the block was compressed with another dictionary")
                ends = [*row["offsets"][1:], len(row["frames"])]
                before = accumulate(row["counts"][:-1], initial=0)
                found = [(earlier, doc_id, decompressor.decompress(row["frames"][start:end]))
                         for earlier, doc_id, start, end in
                         zip(before, row["doc_ids"], row["offsets"], ends, strict=True)
                         if wanted is None or doc_id in wanted]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(found), pa.int32()),
                    pa.array([row["block"]] * len(found), pa.int32()),
                    pa.array([x[0] for x in found], pa.int64()),
                    pa.array([x[1] for x in found], pa.int64()),
                    pa.array([x[2] for x in found], pa.binary())],
                    ["part", "block", "before", "doc_id", "ids"])

    return blocks.select("part", "block", "dictionary_hash", "doc_ids", "counts", "offsets",
                         "frames") \
        .mapInArrow(decode, "part int, block int, before long, doc_id long, ids binary")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. Sums run over documents in
    their block, blocks in their part, and parts, of which there is one a file.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks").select(
        "part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
        .alias("tokens"))
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier.orderBy("part")),
                                            F.lit(0)).alias("part_start"))
    starts = blocks.withColumn("block_start", F.coalesce(
        F.sum("tokens").over(earlier.partitionBy("part").orderBy("block")), F.lit(0)))
    documents = read_tokens(spark, path).select(
        "part", "block", "before", "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return documents.join(starts, ["part", "block"]).join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("before"))
        .alias("start"),
        "n_tokens", "ids_crc32")
