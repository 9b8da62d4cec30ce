"""Phrases whose words stand together more often than chance, per language.

A phrase is a run of words without punctuation between them. Its score compares how often
it occurs with how often its two parts would meet if they were independent; the weakest
cut into two parts counts.

Phrases are counted in counting quotient filters (``quotient_filter``): each task fills
filters with the phrases of its own texts, cuts them into slices of the quotient range and
sends the slices out; the slices of one range are merged and counted together. A slice
holds each phrase once, so the commonest phrase of a corpus weighs no more than others.

Three passes over the texts count words, pairs, and longer phrases. A phrase can only be
frequent if its words and pairs are, which two bitmaps of fixed size tell. They may let
others through, which then are counted for nothing; they never keep a frequent one out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.quotient_filter import QuotientFilter, permute
from casework.llm.storage import stored
from casework.llm.workers import worker_state
from casework.plans.jobrun import new_run_id

NO_LANGUAGE = "und"
# A byte that no UTF-8 text holds stands for the end of a piece.
_END = b"\xff"
_TABLE = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ",
                         _END * 10 + b" abcdefghijklmnopqrstuvwxyz")
TEXT_BYTES = 1 << 22
HELD_ENTRIES = 1 << 19
HELD_WORDS = 1 << 18
SLICE_WORDS = 1 << 21
# A bitmap has 2^20 words of 64 bits.
BITMAP_BITS = 20


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages with words of their texts, in runs of bounded size.

    Runs begin and end between pieces; within them ``_END`` stands between pieces.
    """
    for batch in batches:
        by_language = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(),
                              strict=True):
            by_language[lang].append(text)
        for lang, texts in by_language.items():
            data = "\n".join(texts).encode().translate(_TABLE)
            start = 0
            while start < len(data):
                end = data.find(_END, start + TEXT_BYTES)
                end = len(data) if end < 0 else end
                yield lang, data[start:end].replace(_END, b" " + _END + b" ").split()
                start = end


def _word_id(lang: str, word: bytes, seed: int) -> int:
    """The id of a language's word: a hash, never 0."""
    return xxhash.xxh3_64_intdigest(lang.encode() + _END + word, seed) or 1


def _count_words(seed: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def emptied() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                del words[_END]
                ids = np.array([_word_id(lang, w, seed) for w in words], np.uint64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids.view(np.int64)), pa.array([lang] * len(words), pa.string()),
                    pa.array(list(words), pa.binary()).cast(pa.string()),
                    pa.array(list(words.values()), pa.int64())], ["id", "lang", "word", "n"])
            held.clear()

        for lang, words in _texts(batches):
            held[lang].update(words)
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from emptied()
        yield from emptied()
    return counted


def _vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """id, lang, word and n of all words, and the seed under which no two share an id."""
    for seed in count():
        words = stored(
            texts.mapInArrow(_count_words(seed), "id long, lang string, word string, n long")
            .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "words")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks every value of ``key``."""
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    bit = F.shiftrightunsigned("key", 58 - BITMAP_BITS).bitwiseAND(63).cast("int")
    marks = keys.groupBy(place.alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITMAP_BITS, np.uint64)
    bitmap[marks.column("place").to_numpy()] = marks.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = bitmap[keys >> np.uint64(64 - BITMAP_BITS)]
    return (bits >> (keys >> np.uint64(58 - BITMAP_BITS) & np.uint64(63)) & np.uint64(1)) == 1


class WordIds(dict):
    """Ids of one language's words; 0 for those that cannot be frequent."""

    def __init__(self, lang: str, seed: int, frequent: np.ndarray):
        super().__init__()
        self._lang, self._seed, self._frequent = lang, seed, frequent

    def __missing__(self, word: bytes) -> int:
        found = 0 if word == _END else _word_id(self._lang, word, self._seed)
        if found and not _marked(self._frequent, np.array([found], np.uint64))[0]:
            found = 0
        self[word] = found
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > HELD_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _count_phrases(texts: DataFrame, lengths: range, minimum: int, seed: int, bits: int,
                   frequent: np.ndarray, frequent_pairs: np.ndarray | None) -> DataFrame:
    """ids, key and a (occurrences) of the phrases that occur ``minimum`` times or more."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent, frequent_pairs))
    job = new_run_id()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, pairs_known = shared.value
        ids_of = worker_state(job, dict)
        held: dict[int, list[QuotientFilter]] = {n: [] for n in lengths}

        def emptied(n: int) -> Iterator[pa.RecordBatch]:
            rows = [(n, at, *part.packed())
                    for at, part in QuotientFilter.merged(held[n]).slices(bits)]
            held[n] = []
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(),
                                                          pa.binary()), strict=True)],
                ["words", "quotient", "keys", "counts"])

        for lang, words in _texts(batches):
            if lang not in ids_of:
                ids_of[lang] = WordIds(lang, seed, words_known)
            ids = ids_of[lang].of(words)
            together = (ids[1:] != 0) & (ids[:-1] != 0)
            if pairs_known is not None:
                at = np.flatnonzero(together)
                pairs = permute(np.stack([ids[at], ids[at + 1]], axis=1))
                together[at] = _marked(pairs_known, pairs[:, 0])
            for n in lengths:
                whole = together[:max(len(ids) - n + 1, 0)].copy()
                for step in range(1, n - 1):
                    whole &= together[step:step + len(whole)]
                at = np.flatnonzero(whole)
                if len(at):
                    held[n].append(QuotientFilter.of(
                        np.stack([ids[at + step] for step in range(n)], axis=1)))
                if sum(map(len, held[n])) > HELD_ENTRIES:
                    held[n] = [QuotientFilter.merged(held[n])]
                    if len(held[n][0]) > HELD_ENTRIES // 2:
                        yield from emptied(n)
        for n in lengths:
            if held[n]:
                yield from emptied(n)

    def merge(slices: pa.Table) -> pa.Table:
        counted = QuotientFilter.merged([
            QuotientFilter.unpacked(keys, counts) for keys, counts in
            zip(slices.column("keys").to_pylist(), slices.column("counts").to_pylist(),
                strict=True)])
        often = counted.counts >= minimum
        keys = counted.keys[often]
        ids = permute(keys).view(np.int64)
        ends = np.arange(len(ids) + 1, dtype=np.int32) * keys.shape[1]
        return pa.table({"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.ravel())),
                         "key": pa.array(keys[:, 0].view(np.int64)),
                         "a": pa.array(counted.counts[often])})

    return texts.mapInArrow(fill, "words int, quotient long, keys binary, counts binary") \
        .groupBy("words", "quotient").applyInArrow(merge, "ids array<long>, key long, a long")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases with the counts of their lowest-scoring cut into two parts."""
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    single = words.select(F.array("id").alias("ids"), F.col("n").alias("a"))
    parts = single.unionByName(phrases.select("ids", "a"))
    named = phrases.select("ids", F.posexplode("ids").alias("place", "id")) \
        .join(words.select("id", "lang", "word"), "id").groupBy("ids").agg(
        F.first("lang").alias("lang"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))),
                                 lambda w: w["word"]), " ").alias("phrase"))
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")) \
        .withColumn("head", F.slice("ids", F.lit(1), F.col("k"))) \
        .withColumn("tail", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")))
    cuts = cuts.join(parts.select(F.col("ids").alias("head"), F.col("a").alias("l")), "head") \
        .join(parts.select(F.col("ids").alias("tail"), F.col("a").alias("r")), "tail") \
        .join(named, "ids").join(totals, "lang")
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n")}
    above = (wide["a"] * F.lit(1000).cast("decimal(4,0)") * wide["n"]).cast("decimal(38,0)")
    below = (wide["l"] * wide["r"]).cast("decimal(38,0)")
    cuts = cuts.withColumn("score", F.call_function("div", above, below))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("ids", "lang", "phrase", "a", "n").agg(lowest).select(
        "ids", "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(docs: DataFrame, minimum: int = 100, longest: int = 5,
                      most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language of ``docs`` (lang, text).

    Words are runs of characters other than space and tab, with A-Z in lower case; phrases
    of 2 to ``longest`` words (at least 2) do not reach over ``.,;:!?`` or a line's end.
    Only phrases that occur ``minimum`` times or more count. A phrase that never occurs
    outside a longer one is left out.

    Returns lang, rank from 1, phrase, a (its occurrences), l and r (those of the two parts
    at its weakest cut), n (all words of the language) and score, a thousand times the
    occurrences over those expected by chance, rounded down. Equal scores go by a, then by
    the phrase's bytes.

    A NULL lang is ``und``; NULL and empty texts have no words; repeated rows count each
    time; other columns are ignored. An empty table gives no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text") \
        .where(F.col("text").isNotNull())
    words, seed = _vocabulary(texts)
    total = words.agg(F.sum("n")).first()[0] or 0
    bits = max(total // SLICE_WORDS, 1).bit_length()
    often = words.where(F.col("n") >= minimum)
    frequent = _bitmap(often.select(F.col("id").alias("key")))
    phrases = stored(_count_phrases(texts, range(2, 3), minimum, seed, bits, frequent, None),
                     "pairs")
    if longest > 2:
        phrases = phrases.unionByName(stored(
            _count_phrases(texts, range(3, longest + 1), minimum, seed, bits, frequent,
                           _bitmap(phrases.select("key"))), "phrases"))
    # Wherever a longer phrase holds this one each time, so does one that is a word longer.
    inner = F.array(F.slice("ids", F.lit(1), F.size("ids") - 1),
                    F.slice("ids", F.lit(2), F.size("ids") - 1))
    within = phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "a").distinct()
    scored = _scored(phrases, words).join(within, ["ids", "a"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
