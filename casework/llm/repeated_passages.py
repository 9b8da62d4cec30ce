"""Passages that occur earlier in the corpus, byte by byte.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts earlier: in
a document with a smaller doc_id, or before in the same one. Sorting all strings would
shuffle many times the corpus, so a difference cover picks the ones to sort:

1. Of every ``PERIOD`` places in a text, those in ``COVER`` are samples. The differences
   between its members include every number below the period, so two equal strings,
   wherever they start, hold samples at one common distance from their starts. A sample's
   name is the hash of its next ``GRAM`` bytes, which lie inside both strings.
2. The samples are sorted by name, packed into slices of the range of names. One whose
   name occurs once belongs to no repeat.
3. The others are named again, by their context: all strings that such a sample can
   stand for. Sorted by both names, all but the earliest of equal contexts are repeats
   as a whole.
4. Only where different contexts share a sample, at the edges of a repeated passage, are
   the remaining strings between samples merged in and compared with their neighbours.

Names are hashes, so equal strings stand side by side, but not in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casework.llm.shared_hashes import Hashed, shared_hashes
from casework.llm.shingles import scramble
from casework.llm.storage import stored

LENGTH = 100
PERIOD = 57
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])
GRAM = LENGTH - PERIOD + 1
NAME_BYTES = 5
BATCH_DOCUMENTS = 1000
PIECE = PERIOD << 16

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))


class SubstringHashes:
    """Hashes of any substrings of a text from running sums over its bytes."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray):
        self._extend(len(text) + 1)
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_VALUES[text] * self._powers[:len(text)], out=self._sums[1:])

    @classmethod
    def _extend(cls, size: int) -> None:
        """Powers of the base and of its inverse for texts of ``size`` bytes."""
        if len(cls._powers) < size:
            size = max(size, 1 << 16)
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors, dtype=np.uint64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self._sums[end] - self._sums[start]) * self._inverses[start])


def sample_names(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and name of every sample of a text; none in a text without a whole string."""
    places, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    # Very long texts go in pieces of whole periods.
    for begin in range(0, len(text) - GRAM + 1 if len(text) >= LENGTH else 0, PIECE):
        piece = text[begin:begin + PIECE + GRAM - 1]
        place = (np.arange(0, len(piece), PERIOD)[:, None] + COVER).ravel()
        place = place[place <= len(piece) - GRAM]
        places.append(place + begin)
        names.append(SubstringHashes(piece)(place, place + GRAM))
    return np.concatenate(places), np.concatenate(names)


def sample_contexts(text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Name, context, and first and last string of the samples at sorted ``places``."""
    found = []
    for begin in range(0, len(text), PIECE):
        place = places[np.searchsorted(places, begin):np.searchsorted(places, begin + PIECE)]
        if len(place):
            start = max(begin - PERIOD, 0)
            hashes = SubstringHashes(text[start:begin + PIECE + LENGTH])
            first = np.maximum(place - PERIOD + 1, 0)
            last = np.minimum(place, len(text) - LENGTH)
            context = hashes(first - start, last + LENGTH - start)
            # Contexts are equal when the sample stands at the same place in them too.
            shape = ((place - first) << 8 | last - first).astype(np.uint64)
            found.append((hashes(place - start, place + GRAM - start),
                          scramble(context + scramble(shape + np.uint64(1))), first, last))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges, ends left out."""
    depth = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(depth)[:size] > 0


def _later_in_batch(context: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which contexts also stand at an earlier place of the same batch."""
    order = np.lexsort((place, context))
    context, place = context[order], place[order]
    group = np.append(True, context[1:] != context[:-1])
    earliest = place[np.maximum.accumulate(np.where(group, np.arange(len(group)), 0))]
    later = np.empty(len(order), bool)
    later[order] = place != earliest
    return later


def _keyed(docs: DataFrame, *others: Column) -> DataFrame:
    """doc_id, version and text as bytes; versions tell texts of one doc_id apart."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", F.hash(text).alias("version"), text.alias("text"), *others)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a bounded number of documents."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_DOCUMENTS):
            yield batch.slice(start, BATCH_DOCUMENTS)


def _owners(part: pa.RecordBatch, at: np.ndarray) -> list[pa.Array]:
    """doc_id and version of the documents numbered ``at``."""
    return part.select(["doc_id", "version"]).take(pa.array(at)).columns


def _shared_samples(rows: DataFrame) -> DataFrame:
    """doc_id, version and the places of the samples whose names occur more than once."""
    def name(batch: pa.RecordBatch) -> Iterator[Hashed]:
        for doc_id, version, text in zip(*map(batch.column, ("doc_id", "version", "text")),
                                         strict=True):
            yield (doc_id.as_py(), version.as_py(),
                   *sample_names(np.frombuffer(text.as_buffer(), np.uint8)))

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A sample that only seems to be shared does no harm, so short names will do.
    shared = shared_hashes(rows, name, size * len(COVER) // PERIOD, NAME_BYTES)
    return stored(shared.groupBy("doc_id", "version").agg(
        F.flatten(F.collect_list("places")).alias("places")), "samples")


def _context_table(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Every shared sample with its context and strings, ``first`` and ``more`` after it.

    ``later`` marks runs of strings that the same batch shows to be repeats as a whole.
    Only the others have to be compared with the rest of the corpus.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            owners = list(zip(part.column("doc_id").to_pylist(),
                              part.column("version").to_pylist(), strict=True))
            # NULL comes first, as it does in Spark's order.
            ranks = {owner: rank for rank, owner in enumerate(sorted(
                set(owners), key=lambda x: (x[0] is not None, x[0] or 0, x[1])))}
            rank = np.array([ranks[owner] for owner in owners], np.int64)
            found = [sample_contexts(np.frombuffer(text.as_buffer(), np.uint8),
                                     np.unique(places.values.to_numpy()))
                     for text, places in zip(part.column("text"), part.column("places"),
                                             strict=True)]
            at = np.repeat(np.arange(len(found)), [len(names) for names, *_ in found])
            name, context, first, last = map(np.concatenate, zip(*found, strict=True))
            later = _later_in_batch(context, rank[at] << 32 | first)
            # Known repeats join up to runs, as nothing is left to compare.
            known = np.flatnonzero(later)
            fresh = np.append(True, (at[known][1:] != at[known][:-1])
                              | (first[known][1:] > last[known][:-1] + 1))[:len(known)]
            heads = np.flatnonzero(fresh)
            tails = np.append(heads[1:], len(known))[:len(heads)] - 1
            rest = np.flatnonzero(~later)
            kept = np.concatenate([rest, known[heads]])
            end = np.concatenate([last[rest], last[known[tails]]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[kept].view(np.int64)), pa.array(context[kept].view(np.int64)),
                 pa.array(first[kept].astype(np.int32)),
                 pa.array((end - first[kept]).astype(np.int32)),
                 *_owners(part, at[kept]), pa.array(later[kept])],
                ["name", "context", "first", "more", "doc_id", "version", "later"])

    return _with_spans(rows, samples, "inner").select("doc_id", "version", "text", "places") \
        .mapInArrow(find, "name long, context long, first int, more int, doc_id long, "
                          "version int, later boolean")


def _edge_strings(rows: DataFrame, strings: DataFrame) -> DataFrame:
    """Hash and start of the strings that occur again, of those not yet known to be repeats.

    The earliest of equal strings is never a known repeat, so it is among them.
    """
    def cut(batch: pa.RecordBatch) -> Iterator[Hashed]:
        for doc_id, version, data, spans in zip(
                *map(batch.column, ("doc_id", "version", "text", "strings")), strict=True):
            text = np.frombuffer(data.as_buffer(), np.uint8)
            first = spans.values.field("first").to_numpy()
            end = first + spans.values.field("more").to_numpy() + 1
            known = spans.values.field("repeats").to_numpy(zero_copy_only=False)
            size = len(text) - LENGTH + 1
            start = np.flatnonzero(covered(size, first[~known], end[~known])
                                   & ~covered(size, first[known], end[known]))
            yield (doc_id.as_py(), version.as_py(), start,
                   SubstringHashes(text)(start, start + LENGTH))

    wanted = strings.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("first", "more", "repeats")).alias("strings")) \
        .where(F.exists("strings", lambda s: ~s["repeats"]))
    expected = strings.where("not repeats").agg(F.sum(F.col("more") + 1)).first()[0] or 0
    texts = _with_spans(rows, wanted, "inner").select("doc_id", "version", "text", "strings")
    # Once they are written, the shuffled texts leave the disk to the comparison.
    return stored(shared_hashes(texts, cut, expected), "strings").select(
        "doc_id", "version", F.explode(F.arrays_zip("places", "hashes")).alias("found")).select(
        "doc_id", "version", F.col("found.places").alias("start"),
        F.col("found.hashes").alias("string"))


def _with_spans(rows: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join the spans to their texts. Only spans are hashed; texts need no sort."""
    named = spans.withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"}) \
        .hint("shuffle_hash")
    return rows.join(named, rows["doc_id"].eqNullSafe(named["_doc_id"])
                     & (rows["version"] == named["_version"]), how)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, version and spans (start, end) of strings that also start earlier.

    Spans can overlap. Documents without any have no row.
    """
    rows = _keyed(docs)
    place = F.struct("doc_id", "version", "first")
    # Known repeats take no part in the comparison and spread over all tasks.
    key = F.when(F.col("later"), F.xxhash64(place)).otherwise(F.col("name"))
    by_name = Window.partitionBy("key", "later")
    by_context = Window.partitionBy("key", "later", "context")
    shared = stored(
        _context_table(rows, _shared_samples(rows)).withColumn("key", key).drop("name")
        .withColumn("varied", F.min("context").over(by_name) != F.max("context").over(by_name))
        .withColumn("repeats", F.col("later") | (F.min(place).over(by_context) != place))
        .where("varied or repeats")
        .select("doc_id", "version", "first", "more", "repeats").distinct(), "contexts")
    strings = _edge_strings(rows, shared)
    place = F.struct("doc_id", "version", "start")
    later = strings.withColumn("earliest", F.min(place).over(Window.partitionBy("string"))) \
        .where(F.col("earliest") != place)
    found = shared.where("repeats").select(
        "doc_id", "version", F.col("first").alias("start"),
        (F.col("first") + F.col("more") + LENGTH).alias("end")).unionByName(
        later.select("doc_id", "version", "start", (F.col("start") + LENGTH).alias("end")))
    return stored(found.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Cut what occurs earlier from every text of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept, the remaining
    UTF-8 bytes, and row, the input row without its text, for every input row. A cut can
    fall inside a character; with ``whole_characters`` its other bytes leave ``kept`` too.

    Strings are judged on the input, not on what is left, and end with their document.
    A NULL text counts as empty; texts under 100 bytes stay whole. A NULL doc_id comes
    before all others. Equal rows count as one document, and each gets its result;
    other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            sizes = [len(text.as_buffer()) for text in batch.column("text")]
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                whole = np.frombuffer(text.as_buffer(), np.uint8)
                if not spans.is_valid:
                    kept.append(whole.tobytes())
                    removed.append(0)
                    runs.append(0)
                    continue
                gone = covered(len(whole), spans.values.field("start").to_numpy(),
                               spans.values.field("end").to_numpy())
                rest = whole[~gone].tobytes()
                kept.append(rest.decode(errors="ignore").encode() if whole_characters else rest)
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                pa.array(kept, pa.binary()), batch.column("row")],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "row"])

    row = F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns
                               if c not in ("doc_id", "text")]).alias("row")
    found = _with_spans(_keyed(docs, row), repeated_spans(docs), "left") \
        .select("doc_id", "text", "spans", "row")
    return found.mapInArrow(cut, StructType([
        *StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, "
                            "kept binary").fields, found.schema["row"]]))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that occur earlier, in the same columns.

    ``n_chars``, where there is such a column, is counted anew. Documents of which
    nothing is left go.
    """
    left = remove_repeats(docs, whole_characters=True)
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.where((F.col("n_removed") == 0) | (F.octet_length("kept") > 0)) \
        .select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
