"""Unigram token counts of documents against a plain search through all divisions."""

import math
import sys
from collections import Counter
from functools import cache
from itertools import product

import pytest

from casework.llm.token_counts import WORD_START, UnigramCounter, count_tokens, fit_pieces

PIECES = {p: -2.0 - i / 7 for i, p in enumerate(
    ["▁", "▁a", "a", "b", "ab", "ba", "▁ab", "abab", "c", "é"])}


def best_division(word, pieces):
    """Pieces of the likeliest division; an unknown character gives one a byte."""
    floor = min(pieces.values())

    @cache
    def best(text):
        if not text:
            return 0.0, 0, ()
        found = []
        if text[-1] not in pieces:
            score, count, parts = best(text[:-1])
            size = len(text[-1].encode())
            found.append((score + size * floor, count - size, parts))
        for start in range(len(text)):
            if text[start:] in pieces:
                score, count, parts = best(text[:start])
                found.append((score + pieces[text[start:]], count - 1, (*parts, text[start:])))
        return max(found, key=lambda f: f[:2])
    return best(WORD_START + word)


def test_counts_of_odd_documents(spark, odd_documents):
    texts = spark.createDataFrame([(1, "ab abab  cab\tébc x y", 0), (1, "ab", 1), (None, "ba", 2)],
                                  "doc_id long, text string, n_tokens int")
    docs = odd_documents.select("doc_id", "text").union(texts.select("doc_id", "text"))
    expected = []
    for doc_id, text in docs.collect():
        words = [w.decode() for w in (text or "").encode().split()]
        # The plain search goes as deep as a word is long.
        if all(len(w) < 500 for w in words):
            expected.append((doc_id, len(words), sum(-best_division(w, PIECES)[1] for w in words)))
    found = [tuple(r) for r in count_tokens(docs, PIECES).collect()]
    assert len(found) == docs.count()
    assert not Counter(expected) - Counter(found)
    assert len(expected) > 8


def test_fitting_takes_each_pieces_share(spark):
    texts = ["ab ab ab abab", "ba c", None, "", "ab éé"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, doc_id int")
    pieces = PIECES
    for rounds in (1, 2):
        counts = Counter(p for t in texts for w in (t or "").split()
                         for p in best_division(w, pieces)[2])
        total = sum(counts.values()) + len(pieces)
        pieces = {p: math.log((counts[p] + 1) / total) for p in pieces}
        assert fit_pieces(docs, PIECES, rounds) == pytest.approx(pieces)


def test_few_strings_are_looked_up_among_the_pieces():
    """Made-up vocabulary with one long piece, which ends few of the words' prefixes."""
    class Counted(dict):
        lookups = 0

        def get(self, key, default=None):
            self.lookups += 1
            return super().get(key, default)

    pieces = Counted({**PIECES, "abc" * 10: -9.0})
    words = ["ab" * 20 + end for end in ("a", "b", "c", "abc", "é")] + ["abc" * 11]
    assert UnigramCounter(pieces)(words) == {w: -best_division(w, PIECES | pieces)[1] for w in words}
    assert pieces.lookups < 2 * sum(map(len, words))


def test_short_words_are_divided_together():
    """Far fewer calls of Python functions than there are words, which are made up."""
    words = ["".join(letters) for n in range(1, 7) for letters in product("abcü", repeat=n)]
    counter, calls = UnigramCounter(PIECES), Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        counts = counter(words)
    finally:
        sys.setprofile(None)
    assert counts == {w: -best_division(w, PIECES)[1] for w in words}
    assert calls["call"] < len(words) / 4


def test_pieces_of_short_and_long_words():
    """Made-up words around the length from which they are divided one by one."""
    pieces = {p: -1 - math.sqrt(i + 2) for i, p in enumerate(PIECES)}
    words = {("abbüca" * 9)[:n]: n for n in (1, 2, 5, 31, 32, 33, 34, 50)}
    expected = Counter()
    for word, n in words.items():
        for piece in best_division(word, pieces)[2]:
            expected[piece] += n
    assert UnigramCounter(pieces).piece_counts(words) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, fit_pieces(docs, PIECES)).count() == 0
