"""Hashes of documents that occur more than once in a corpus.

Most hashes occur once, and a row for each would take several times its size. They are
packed instead:

1. Tasks gather the hashes of their documents in parts. A part is sorted, cut into slices
   of the hash range and sent out, each hash once with its number in the part. One more
   row keeps what the numbers stand for.
2. The slices of one range are compared. A hash that stands in every document comes once
   from each part, so no range gets much larger than the others.
3. What is shared goes back to its part and becomes documents and places again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PART_HASHES = 1 << 19
SLICE_HASHES = 1 << 20
NUMBER_BYTES = 3

_PART = "part long, hashes binary, numbers binary, doc_ids array<long>, versions array<int>, " \
        "counts array<int>, places binary"
_COLUMNS = pa.schema([
    ("slice", pa.int64()), ("part", pa.int64()), ("hashes", pa.binary()),
    ("numbers", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
    ("versions", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("places", pa.binary())])

# doc_id and version of a document, and places in it with their hashes
Hashed = tuple[int | None, int, np.ndarray, np.ndarray]


def _narrow(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of every number."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _wide(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The numbers in all rows of a column, of ``width`` bytes each."""
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)
    values = np.zeros((len(packed), 8), np.uint8)
    values[:, :width] = packed
    return values.view("<u8").ravel()


def _parts(found: Iterator[Hashed]) -> Iterator[list[Hashed]]:
    """Documents in runs of at most ``PART_HASHES`` hashes; longer ones are divided."""
    part: list[Hashed] = []
    room = PART_HASHES
    for doc_id, version, places, hashes in found:
        start = 0
        while start < len(hashes):
            end = start + room
            part.append((doc_id, version, places[start:end], hashes[start:end]))
            room -= len(part[-1][3])
            start = end
            if not room:
                yield part
                part, room = [], PART_HASHES
    if part:
        yield part


def _sliced(number: int, part: list[Hashed], bits: int, width: int) -> pa.RecordBatch:
    """The rows of a part: its slices, and one with its documents and own repeats."""
    doc_ids, versions, places, hashes = zip(*part, strict=True)
    merged = np.concatenate(hashes)
    order = np.argsort(merged, kind="stable")
    merged = merged[order]
    first = np.append(True, merged[1:] != merged[:-1])
    repeated = ~(first & np.append(first[1:], True))
    steps = np.diff(np.concatenate(places), prepend=0).astype("<i4").tobytes()
    rows = [{"slice": -1 - number, "part": number, "hashes": _narrow(merged[repeated], width),
             "numbers": _narrow(order[repeated], NUMBER_BYTES), "doc_ids": doc_ids,
             "versions": versions, "counts": list(map(len, hashes)),
             "places": pa.compress(steps, "zstd", asbytes=True)}]
    merged, order = merged[first], order[first]
    ranges = (merged >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(ranges, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(merged)], strict=True):
        rows.append({"slice": int(ranges[start]), "part": number,
                     "hashes": _narrow(merged[start:end], width),
                     "numbers": _narrow(order[start:end], NUMBER_BYTES)})
    return pa.RecordBatch.from_pylist(rows, schema=_COLUMNS)


def _matched(slices: pa.Table, width: int) -> pa.Table:
    """Of the slices of one range, the hashes that more than one part has."""
    if slices.column("doc_ids")[0].is_valid:
        return slices.drop_columns("slice")
    ends = np.cumsum([len(hashes) // width for hashes in slices.column("hashes").to_pylist()])
    hashes = _wide(slices.column("hashes"), width)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(hashes), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    at = np.flatnonzero(shared)
    numbers = _wide(slices.column("numbers"), NUMBER_BYTES)[at]
    hashes = hashes[at]
    cuts = [0, *np.searchsorted(at, ends).tolist()]
    return pa.Table.from_pylist(
        [{"part": part, "hashes": _narrow(hashes[start:end], width),
          "numbers": _narrow(numbers[start:end], NUMBER_BYTES)}
         for part, start, end in zip(slices.column("part").to_pylist(), cuts[:-1], cuts[1:],
                                     strict=True) if start < end],
        schema=_COLUMNS.remove(0))


def _placed(part: pa.Table, width: int) -> pa.Table:
    """The shared hashes of a part by document and place."""
    owner = part.filter(part.column("doc_ids").is_valid()).to_pylist()[0]
    numbers, first = np.unique(_wide(part.column("numbers"), NUMBER_BYTES).astype(np.int64),
                               return_index=True)
    hashes = _wide(part.column("hashes"), width)[first]
    steps = pa.decompress(owner["places"], 4 * sum(owner["counts"]), "zstd", asbytes=True)
    places = np.cumsum(np.frombuffer(steps, "<i4"), dtype=np.int32)[numbers]
    ends = np.searchsorted(numbers, np.cumsum([0, *owner["counts"]])).astype(np.int32)
    found = pa.table({
        "doc_id": pa.array(owner["doc_ids"], pa.int64()),
        "version": pa.array(owner["versions"], pa.int32()),
        "places": pa.ListArray.from_arrays(pa.array(ends), pa.array(places)),
        "hashes": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))})
    return found.filter(pa.array(np.diff(ends) > 0))


def shared_hashes(rows: DataFrame, find: Callable[[pa.RecordBatch], Iterator[Hashed]],
                  expected: int, width: int = 8) -> DataFrame:
    """doc_id, version, places and hashes of all hashes that occur more than once.

    ``find`` gives the hashes of the documents in a batch of ``rows``, about ``expected``
    in all. A document has a row for each part that it lies in. Only the low ``width`` bytes
    of hashes are compared and returned, and their highest bits compared: with fewer than
    8, a few that occur once are returned too.
    """
    bits = max(expected // SLICE_HASHES, 1).bit_length()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        found = (hashed for batch in batches for hashed in find(batch))
        for number, part in enumerate(_parts(found), base):
            yield _sliced(number, part, bits, width)

    return rows.mapInArrow(cut, "slice long, " + _PART) \
        .groupBy("slice").applyInArrow(lambda slices: _matched(slices, width), _PART) \
        .groupBy("part").applyInArrow(
            lambda part: _placed(part, width),
            "doc_id long, version int, places array<int>, hashes array<long>")
