"""Packed comparison of hashes against a plain count."""

from collections import Counter

import numpy as np

from casework.llm import shared_hashes


def test_shared_hashes_equal_a_plain_count(spark):
    """Made-up hashes: some in many documents, some twice in one, most alone."""
    def hashes(doc_id):
        random = np.random.default_rng(doc_id or 0)
        own = random.integers(0, 1 << 63, 300).astype(np.uint64) * np.uint64(2)
        few = random.integers(0, 400, 20).astype(np.uint64) << np.uint64(55)
        return np.concatenate([own, few, own[:3], np.array([7], np.uint64)])

    def find(batch):
        for doc_id in batch.column("doc_id").to_pylist():
            found = hashes(doc_id)
            yield doc_id, 5, np.arange(len(found)) * 3, found

    ids = [None, *range(1, 60)]
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long").repartition(7)
    count = Counter(h for i in ids for h in hashes(i).tolist())
    want = {(i, 3 * at, h) for i in ids for at, h in enumerate(hashes(i).tolist()) if count[h] > 1}
    rows = shared_hashes.shared_hashes(docs, find, 5 << 20).collect()
    got = [(r.doc_id, place, h % 2**64) for r in rows
           for place, h in zip(r.places, r.hashes, strict=True)]
    assert len(got) == len(want) and set(got) == want


def test_a_hash_takes_few_bytes():
    # Made-up hashes of two texts, one of them longer than a part.
    random = np.random.default_rng(1)
    found = [(i, 0, np.arange(n), random.integers(0, 1 << 63, n).astype(np.uint64))
             for i, n in enumerate((1000, shared_hashes.PART_HASHES + 500))]
    parts = list(shared_hashes._parts(iter(found)))
    assert [sum(len(h) for *_, h in part) for part in parts] == [shared_hashes.PART_HASHES, 1500]
    assert shared_hashes._sliced(0, parts[0], 5, 5).nbytes < 8.1 * shared_hashes.PART_HASHES
