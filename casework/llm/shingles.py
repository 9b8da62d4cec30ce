"""Word shingles of documents as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

CACHED_WORDS = 400_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words by their bytes, remembered for words that come back."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: list[bytes | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    ASCII letters are lower-cased; words are runs of bytes other than space and
    0x09 to 0x0D, as ``bytes.split`` cuts them. A text with fewer words than a
    shingle has one shingle of all its words; one without words has none.
    """
    known = WordHashes()
    for text in texts:
        found = text.lower().split() if text else []
        if len(known) > CACHED_WORDS:
            known.clear()
        hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        width = min(words, len(hashes))
        if not width:
            yield hashes
            continue
        mixed = np.full(len(hashes) - width + 1, width, np.uint64)
        for k in range(width):
            mixed = mixed * _MIX + hashes[k:len(hashes) - width + 1 + k]
        yield np.unique(scramble(mixed))
