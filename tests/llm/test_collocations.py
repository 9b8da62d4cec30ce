"""Phrase mining against plain counting, and the filters that it counts with."""

import re
from collections import Counter

import numpy as np

from casework.llm.collocations import mine_collocations
from casework.llm.quotient_filter import QuotientFilter, permute


def counted(rows, minimum, longest, most):
    """All phrases by plain counting."""
    found, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update((lang, tuple(words[i:i + n])) for n in range(1, longest + 1)
                         for i in range(len(words) - n + 1))
    phrases = {p: a for p, a in found.items() if a >= minimum and len(p[1]) > 1}
    inside = {(lang, words[i:j]) for (lang, words), a in phrases.items()
              for i in range(len(words)) for j in range(i + 2, len(words) + 1)
              if j - i < len(words) and 100 * a >= 100 * found[lang, words[i:j]]}
    result = []
    for lang in totals:
        scored = []
        for (of, words), a in phrases.items():
            if of == lang and (of, words) not in inside:
                parts = [(found[lang, words[:k]], found[lang, words[k:]])
                         for k in range(1, len(words))]
                score, k = min((1000 * a * totals[lang] // (left * right), k)
                               for k, (left, right) in enumerate(parts))
                scored.append((-score, -a, " ".join(words).encode(), *parts[k]))
        result += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


def mined(spark, rows, **options):
    docs = spark.createDataFrame(rows, "lang string, text string")
    return sorted(map(tuple, mine_collocations(docs, **options).collect()))


def test_equals_plain_counting_on_documents(spark, data_root):
    for folder, minimum in (("odd", 6), ("sf0.001", 3)):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
        got = sorted(map(tuple, mine_collocations(docs, minimum=minimum).collect()))
        assert got == counted(rows, minimum, 5, 2000)
        assert got


def test_odd_texts(spark):
    # Made-up texts: repeated words, every kind of break, no language, nothing to count.
    rows = [("en", "New York new york\tNEW YORK, new. york"), ("en", "a a a a a a\na a"),
            (None, "über\x00 alles über\x00 alles\x85x"), ("en", None), ("en", ""), ("de", " \t"),
            ("en", "x" * 100_000 + " new york"), ("en", "new york " * 3000)] * 2
    for longest in (2, 3, 5):
        assert mined(spark, rows, minimum=2, longest=longest, most=4) == \
            counted(rows, 2, longest, 4)


def test_empty_table(spark):
    assert mined(spark, []) == []


def test_filters_keep_every_count():
    random = np.random.default_rng(1)
    ids = random.integers(1, 6, (5000, 3)).astype(np.uint64)
    assert (permute(permute(ids)) == ids).all()
    merged = QuotientFilter.merged([QuotientFilter.of(part) for part in np.array_split(ids, 7)])
    parts = [part for _, part in merged.slices(4)]
    found = Counter()
    for part in parts:
        part = QuotientFilter.unpacked(*part.packed())
        found.update(dict(zip(map(tuple, permute(part.keys).tolist()), part.counts.tolist(),
                              strict=True)))
    assert found == Counter(map(tuple, ids.tolist()))
    assert sum(map(len, parts)) == len(found)


def test_keys_that_share_a_quotient_and_first_remainder_stay_apart():
    keys = np.array([[7, 1], [7, 2], [7, 1], [3, 9]], np.uint64)
    merged = QuotientFilter.merged([QuotientFilter(keys[:2], np.array([1, 1])),
                                    QuotientFilter(keys[2:], np.array([5, 1]))])
    assert merged.keys.tolist() == [[3, 9], [7, 1], [7, 2]]
    assert merged.counts.tolist() == [1, 6, 1]
