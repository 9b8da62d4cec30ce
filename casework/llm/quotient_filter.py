"""Counting quotient filters: exact counts of word-id n-grams in sorted, mergeable form.

An n-gram is n word ids of 64 bits. An invertible permutation mixes all of them into the
first, so that its high bits, the quotient, spread evenly even where one word or phrase
fills a large share of a text. The low bits and the other ids are the remainder, which is
kept in full: nothing is lost, and the n-grams can be read back. Entries lie sorted by
quotient and remainder, so filters are merged like sorted lists, and the entries of a
range of quotients form a slice that can be counted on its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


def _scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(ids: np.ndarray) -> np.ndarray:
    """Keys of n-grams, one a row; applied to keys, it gives the n-grams again."""
    mixed = np.zeros(len(ids), np.uint64)
    for column in range(ids.shape[1] - 1, 0, -1):
        mixed = _scramble(mixed + ids[:, column] + np.uint64(column))
    keys = ids.copy()
    keys[:, 0] ^= mixed
    return keys


@dataclass
class QuotientFilter:
    """Keys in ascending order, each once, and how often each was counted."""

    keys: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.counts)

    @classmethod
    def of(cls, ids: np.ndarray) -> QuotientFilter:
        """Counts of the n-grams in the rows of ``ids``."""
        return cls._summed(permute(ids), np.ones(len(ids), np.int64))

    @classmethod
    def merged(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """One filter with the counts of all; they hold n-grams of one length."""
        if len(filters) == 1:
            return filters[0]
        return cls._summed(np.concatenate([f.keys for f in filters]),
                           np.concatenate([f.counts for f in filters]))

    @classmethod
    def _summed(cls, keys: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        # The stable sort takes runs that are in order as they are.
        order = np.argsort(keys[:, 0], kind="stable")
        placed = keys[order]
        new = (placed[1:] != placed[:-1]).any(axis=1)
        if (new & (placed[1:, 0] == placed[:-1, 0])).any():
            order = np.lexsort(keys.T[::-1])
            placed = keys[order]
            new = (placed[1:] != placed[:-1]).any(axis=1)
        first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), new]))
        return cls(placed[first], np.add.reduceat(counts[order], first) if len(first) else counts)

    def slices(self, bits: int) -> Iterator[tuple[int, QuotientFilter]]:
        """The entries of each quotient of ``bits`` bits that has any."""
        quotients = self.keys[:, 0] >> np.uint64(64 - bits) if bits else np.zeros(len(self), int)
        starts = np.flatnonzero(np.diff(quotients.astype(np.int64), prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(self)], strict=True):
            yield int(quotients[start]), QuotientFilter(self.keys[start:end],
                                                        self.counts[start:end])

    def packed(self) -> tuple[bytes, bytes]:
        return self.keys.astype("<u8").tobytes(), self.counts.astype("<i8").tobytes()

    @classmethod
    def unpacked(cls, keys: bytes, counts: bytes) -> QuotientFilter:
        numbers = np.frombuffer(counts, "<i8")
        return cls(np.frombuffer(keys, "<u8").reshape(len(numbers), -1), numbers)
