"""Encoding texts by their pieces, each distinct piece once."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space before a character that is no white space always begins a new token of
# the byte-level pre-tokenizers, whose tokens hold a space in first place only.
_CUT = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")

CACHED_PIECES = 500_000
CACHED_LENGTH = 64
# Split texts take many times their size until Arrow has them.
TEXTS_AT_ONCE = 200


def _split(text: str | None) -> list[str]:
    text = text or ""
    # Where every space begins a token, a plain split gives the same and is faster.
    return _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


class Memory:
    """Encodes strings and remembers the short ones, so that each is encoded once.

    ``encode`` turns a list of at most ``at_once`` strings into their encoded bytes.
    Between calls at most ``CACHED_PIECES`` strings of up to ``CACHED_LENGTH`` characters
    are kept. Frequent ones come early, so a full memory keeps what it has.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], at_once: int):
        self._encode = encode
        self._at_once = at_once
        self._known: dict[str, bytes] = {}

    def __call__(self, strings: list[str]) -> list[bytes]:
        known = list(map(self._known.get, strings))
        new = list(dict.fromkeys(s for s, ids in zip(strings, known, strict=True) if ids is None))
        encoded = {}
        for start in range(0, len(new), self._at_once):
            part = new[start:start + self._at_once]
            encoded.update(zip(part, self._encode(part), strict=True))
        short = ((s, ids) for s, ids in encoded.items() if len(s) <= CACHED_LENGTH)
        self._known.update(islice(short, CACHED_PIECES - len(self._known)))
        return [encoded[s] if ids is None else ids for s, ids in zip(strings, known, strict=True)]


class PieceEncoder:
    """Encodes texts piece by piece, with a ``Memory`` of the pieces that come back.

    Joining the pieces' results equals encoding the text at once.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], at_once: int):
        self._encoded = Memory(encode, at_once)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The encoded bytes of every text; a missing text counts as empty."""
        heads, counts, parts = [], [0], [pa.array([], pa.large_string())]
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            split = [_split(text) for text in texts[start:start + TEXTS_AT_ONCE]]
            # Every piece but a text's first had a space before it.
            heads += [pieces.pop(0) for pieces in split]
            counts += map(len, split)
            parts.append(pa.array(list(chain.from_iterable(split)), pa.large_string()))
        # Arrow finds the distinct pieces and puts their results in the texts' order.
        pieces = pa.concat_arrays(parts).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._encoded([" " + piece for piece in distinct]), pa.large_binary()) \
            .take(pieces.indices)
        sizes = pc.binary_length(ids).to_numpy()
        bounds = np.append(0, np.cumsum(sizes))[np.cumsum(counts)].tolist()
        packed = memoryview(ids.buffers()[2] or b"")
        return [head + packed[start:end]
                for head, (start, end) in zip(self._encoded(heads), pairwise(bounds), strict=True)]
