"""Token counts of documents under a unigram vocabulary.

A word's count comes from its likeliest division into pieces, found from left to
right: the score of a prefix is the best over its last piece. Words that begin alike
share those scores: in sorted order their common prefixes lie together, and each is
scored once. Short words are divided together, all prefixes of one length at a time;
long ones, which few others have the length of, one after another.

Models of the public kind rank their pieces without probabilities. ``fit_pieces`` finds
these on the corpus itself: it divides all distinct words by the probabilities so far and
takes each piece's share of the tokens as its next probability.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casework.llm.storage import stored

# Texts are split together up to about this many bytes.
BYTES_AT_ONCE = 1 << 23
SPACES = bytes(32 if 9 <= i <= 13 else i for i in range(256))
WORD_START = "▁"
# Words of up to this many characters are divided together, so many at once.
SHORT = 32
WORDS_AT_ONCE = 20_000
# Its last characters tell which short pieces end at a place and how long others can be.
TAIL = 3
CACHED_TAILS = 100_000


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model and their log-probabilities.

    The model ranks its pieces without probabilities; by Zipf's law a piece's
    probability is in inverse proportion to its rank. ``fit_pieces`` starts from there.
    """
    model = SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    # Words hold no white space, so pieces of it alone take no part.
    pieces = [model.id_to_piece(i) for i in sorted(normal, key=model.get_score, reverse=True)
              if model.id_to_piece(i) == WORD_START or model.id_to_piece(i).strip(WORD_START)]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class _Division(NamedTuple):
    """The likeliest divisions of words, by their distinct prefixes, shorter ones first."""

    last: np.ndarray  # each word's own prefix, the whole word
    columns: np.ndarray  # where the prefixes of each length begin
    tokens: np.ndarray
    before: np.ndarray  # the prefix before the last piece
    piece: np.ndarray


def _short_words(words: Iterable[str]) -> Iterator[list[str]]:
    """The short words in sorted order, so many at once."""
    short = sorted([word for word in words if len(word) <= SHORT])
    for start in range(0, len(short), WORDS_AT_ONCE):
        yield short[start:start + WORDS_AT_ONCE]


class UnigramCounter:
    """Counts the pieces in the likeliest division of words.

    A character that no piece holds counts as one token for each of its UTF-8 bytes,
    each as unlikely as the rarest piece. Of equally likely divisions the one with
    fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float]):
        self._pieces = pieces
        self._floor = min(pieces.values(), default=-1.0)
        self._longer = defaultdict(set)
        for piece in pieces:
            if len(piece) > TAIL:
                self._longer[piece[-TAIL:]].add(len(piece))
        self._endings: dict[str, tuple[list[tuple[int, float, int]], list[int]]] = {}
        # The ends of pieces form a trie, numbered so that the keys of its edges ascend.
        ends = sorted({piece[-n:][::-1] for piece in pieces for n in range(1, len(piece) + 1)},
                      key=lambda end: (len(end), end))
        number = {end: i for i, end in enumerate(["", *ends])}
        self._edges = np.array([number[end[:-1]] << 21 | ord(end[-1]) for end in ends]
                               + [np.iinfo(np.int64).max])
        self._piece_at = np.full(len(number), -1)
        self._piece_at[[number[piece[::-1]] for piece in pieces]] = np.arange(len(pieces))
        self._gains = np.array([*pieces.values(), 0.0])

    def __call__(self, words: list[str]) -> dict[str, int]:
        counts = {word: -scores[-1][1] for word, scores in self._walk(
            [word for word in words if len(word) > SHORT])}
        for part in _short_words(words):
            division = self._divide(part)
            counts.update(zip(part, division.tokens[division.last].tolist(), strict=True))
        return counts

    def piece_counts(self, words: dict[str, int]) -> Counter[str]:
        """How often each piece occurs in the likeliest divisions of words with counts."""
        found: defaultdict[str, int] = defaultdict(int)
        for word, scores in self._walk([word for word in words if len(word) > SHORT]):
            text, end, n = WORD_START + word, len(word) + 1, words[word]
            while end:
                start = scores[end][2]
                found[text[start:end]] += n
                end = start
        # The rest are characters that no piece holds.
        counts = Counter({piece: n for piece, n in found.items() if piece in self._pieces})
        totals = np.zeros(len(self._gains), np.int64)
        for part in _short_words(words):
            division = self._divide(part)
            times = np.zeros(len(division.piece) + 1, np.int64)
            np.add.at(times, division.last, [words[word] for word in part])
            # What follows a prefix is divided first, so its own count is complete.
            for stop, first in pairwise(division.columns[::-1]):
                np.add.at(times, division.before[first:stop], times[first:stop])
            np.add.at(totals, division.piece, times[:-1])
        counts.update({piece: n for piece, n in zip(self._pieces, totals.tolist()) if n})
        return counts

    def _divide(self, words: list[str]) -> _Division:
        """Divide sorted words together."""
        sizes = np.array([len(word) + 1 for word in words])
        inside = np.arange(sizes.max())[:, None] < sizes
        codes = np.full(inside.shape, -1)
        codes.T[inside.T] = np.frombuffer(
            (WORD_START + WORD_START.join(words)).encode("utf-32-le"), np.uint32)
        # A prefix is new where the word differs from the one before it by then.
        new = inside.copy()
        new[:, 1:] &= np.logical_or.accumulate(codes[:, 1:] != codes[:, :-1])
        prefix = np.cumsum(new).reshape(new.shape) - 1
        column, word = np.nonzero(new)
        codes = codes[new]
        parent = np.where(column > 0, prefix[column - 1, word], -1)
        columns = np.searchsorted(column, np.arange(len(new) + 1))

        end, before, piece = self._last_pieces(codes, parent)
        unknown = np.flatnonzero(piece < 0)
        code = codes[end[unknown]]
        tokens = np.ones(len(end), np.int64)
        tokens[unknown] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        gains = self._gains[piece]
        gains[unknown] = tokens[unknown] * self._floor

        # The last place stands for the empty prefix, the parent -1 of the first ones.
        scores = np.zeros(len(codes) + 1)
        counts = np.zeros(len(codes) + 1, np.int64)
        chosen = np.zeros(len(codes), np.int64)
        bounds = np.searchsorted(end, np.arange(len(codes) + 1))
        for first, stop in pairwise(columns):
            low, high = bounds[first], bounds[stop]
            groups = bounds[first:stop] - low
            score = scores[before[low:high]] + gains[low:high]
            best = np.maximum.reduceat(score, groups)
            # Fewest tokens, then the latest start, which comes last in its group.
            count = counts[before[low:high]] + tokens[low:high]
            rank = np.where(score == np.repeat(best, np.diff(bounds[first:stop + 1])),
                            np.arange(low, high) - (count << 32), np.iinfo(np.int64).min)
            chosen[first:stop] = np.maximum.reduceat(rank, groups) & 0xFFFFFFFF
            scores[first:stop] = best
            counts[first:stop] = count[chosen[first:stop] - low]
        return _Division(prefix[sizes - 1, np.arange(len(words))], columns, counts,
                         before[chosen], piece[chosen])

    def _last_pieces(self, codes: np.ndarray, parent: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prefix, the prefix before its last piece, and that piece, for all that fit.

        Ordered by prefix, longest piece first. Piece -1 is a character that is none.
        """
        end = at = np.arange(len(codes))
        node = np.zeros(len(codes), np.int64)
        found = []
        while len(end):
            keys = node << 21 | codes[at]
            edge = np.searchsorted(self._edges, keys)
            fits = self._edges[edge] == keys
            piece = np.where(fits, self._piece_at[(edge + 1) * fits], -1)
            taken = np.flatnonzero(piece >= 0) if found else slice(None)
            found.append((end[taken], parent[at[taken]], piece[taken]))
            more = np.flatnonzero(fits & (parent[at] >= 0))
            end, at, node = end[more], parent[at[more]], edge[more] + 1
        end, before, piece = map(np.concatenate, zip(*reversed(found), strict=True))
        order = np.argsort(end, kind="stable")
        return end[order], before[order], piece[order]

    def _walk(self, words: list[str]) -> Iterator[tuple[str, list[tuple[float, int, int]]]]:
        """Each word with the scores of its prefixes; the list is reused for the next."""
        path = ""
        scores = [(0.0, 0, 0)]
        for word in sorted(words):
            text = WORD_START + word
            shared = 0
            for a, b in zip(path, text):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                scores.append(self._best(text, end, scores))
            path = text
            yield word, scores

    def _best(self, text: str, end: int, scores: list[tuple[float, int, int]]
              ) -> tuple[float, int, int]:
        """The best division of ``text[:end]``: score, negative tokens, start of the last."""
        tail = text[max(0, end - TAIL):end]
        short, longer = self._endings.get(tail) or self._ending(tail)
        best = (-math.inf, 0, 0)
        for length, gain, tokens in short:
            score, count, _ = scores[end - length]
            score += gain
            if score >= best[0]:
                best = max(best, (score, count - tokens, end - length))
        for length in longer:
            if length > end:
                break
            gain = self._pieces.get(text[end - length:end])
            if gain is not None:
                score, count, _ = scores[end - length]
                score += gain
                if score >= best[0]:
                    best = max(best, (score, count - 1, end - length))
        return best

    def _ending(self, tail: str) -> tuple[list[tuple[int, float, int]], list[int]]:
        """Length, score and tokens of the pieces within ``tail``; lengths of longer ones."""
        short = [(n, self._pieces[tail[-n:]], 1) for n in range(1, len(tail) + 1)
                 if tail[-n:] in self._pieces]
        if tail[-1] not in self._pieces:
            size = len(tail[-1].encode())
            short.append((1, size * self._floor, size))
        if len(self._endings) >= CACHED_TAILS:
            self._endings.clear()
        self._endings[tail] = short, sorted(self._longer.get(tail, ()))
        return self._endings[tail]


def _split(batches: Iterator[pa.RecordBatch]
           ) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Parts of the batches, the words of their texts, and where each text's words begin."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        for start, stop in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]):
            rows = batch.slice(start, stop - start)
            texts = pa.array([(text.as_py() or b"").translate(SPACES)
                              for text in rows.column("text")], pa.large_binary())
            split = pc.split_pattern(texts, b" ")
            words = split.flatten()
            full = pc.greater(pc.binary_length(words), 0)
            begins = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
            yield rows, words.filter(full), begins[split.offsets.to_numpy()]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the texts and how often they occur; a word can come more than once."""
    for _, words, _ in _split(batches):
        found, counts = words.value_counts().flatten()
        yield pa.RecordBatch.from_arrays([found.cast(pa.string()), counts], ["word", "n"])


def fit_pieces(docs: DataFrame, pieces: dict[str, float], rounds: int = 2) -> dict[str, float]:
    """Log-probabilities of ``pieces`` on the texts of ``docs``, from those given.

    Each round counts the pieces in the likeliest divisions of all words. One more is
    added to every count, so that a piece the texts lack stays possible. The driver gets
    one number for each piece of the vocabulary.
    """
    words = stored(docs.select(F.col("text").cast("binary").alias("text"))
                   .mapInArrow(_word_counts, "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "words")
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(UnigramCounter(pieces))

        def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                found.update(shared.value.piece_counts(dict(zip(
                    batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True))))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                              pa.array(list(found.values()), pa.int64())],
                                             ["piece", "n"])

        counts = {r["piece"]: r["n"] for r in words.mapInArrow(divide, "piece string, n long")
                  .groupBy("piece").agg(F.sum("n").alias("n")).collect()}
        total = math.log(sum(counts.values()) + len(pieces))
        pieces = {piece: math.log(counts.get(piece, 0) + 1) - total for piece in pieces}
    return pieces


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """doc_id, n_words and n_tokens of every row of ``docs`` (doc_id, text).

    Words are runs of characters other than space and 0x09 to 0x0D. NULL and
    wordless texts have no tokens. Repeated rows and NULL doc_ids are kept, other
    columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(UnigramCounter(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, begins in _split(batches):
            coded = words.dictionary_encode()
            distinct = [word.decode(errors="replace") for word in coded.dictionary.to_pylist()]
            counts = shared.value(list(set(distinct)))
            tokens = np.array([counts[word] for word in distinct], np.int64)[coded.indices]
            total = np.append(0, np.cumsum(tokens))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(np.diff(begins)),
                pa.array(np.diff(total[begins]))], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")
