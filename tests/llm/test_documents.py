"""Operators on documents against brute-force versions over small rows."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.llm import mixing, near_duplicates, quality, repeated_passages, sharding
from casework.llm.storage import stored

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def test_shards_are_even_and_slots_gapless(odd_documents):
    rows = sharding.shard_documents(odd_documents, shards=4).collect()
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
                    for r in odd_documents.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == texts
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    sizes = [len(found) for found in slots.values()]
    assert max(sizes) - min(sizes) <= 1


def test_only_overflow_leaves_the_plain_ring():
    nodes = sharding.ring_nodes(8)
    counts = {cell: 1 for cell in range(sharding.RING_CELLS)}
    places = sharding.fill_ring(counts, nodes, 8)
    owner = {cell: next((s for c, s in nodes if c >= cell), nodes[0][1]) for cell in counts}
    natural = Counter(owner.values())
    moved = sum(owner[cell] != shard for cell, _, _, shard, _ in places)
    assert moved == sum(max(0, n - sharding.RING_CELLS // 8) for n in natural.values())


def test_quality_counts_equal_a_plain_count(odd_documents):
    def count(text):
        text = text or ""
        words = SPACE.findall(text)
        lines = [x for x in text.split("\n") if SPACE.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered))

    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                  for r in quality.judge_quality(odd_documents).collect())
    assert got == Counter((r.doc_id, *count(r.text)) for r in odd_documents.collect())


def test_symbols_among_prose_diverge(spark):
    # Made-up texts: plain sentences, and the same with symbols behind every word.
    word = "the river of stones and hills to a house in that valley is old".split()
    prose = [" ".join(word[(i * 7 + j * j) % len(word)] + str(j) for j in range(150))
             .translate(str.maketrans("0123456789", "abcdefghij")) for i in range(20)]
    junk = " ".join(w + "###" for w in prose[0].split())
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, junk])],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.judge_quality(docs).where("not kept").collect()] == [20]


def test_copies_do_not_bend_the_language_reference(spark):
    # Made-up texts: sentences with common words, and many copies of a list without any.
    word = "the river of stones and hills to a house in that valley is old".split()
    prose = [" ".join(word[(i * 7 + j * j + j // 14) % len(word)] + ("" if j % 3 else chr(97 + i))
                      for j in range(150)) for i in range(20)]
    listing = " ".join(f"item{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(150))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, *[listing] * 30])],
                                 "doc_id long, text string, lang string")
    kept = [r.doc_id for r in quality.judge_quality(docs).where("kept").collect()]
    assert sorted(kept) == list(range(20))


def _sets(docs, words):
    found = {}
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        found[r.doc_id] = frozenset(tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))) \
            if w else frozenset()
    return found


def test_pairs_of_a_large_group_and_strays_miss_no_link(spark):
    # Made-up shingle sets: edits of one set in one group, and edits that stand alone.
    random = np.random.default_rng(7)
    base = np.arange(100)
    rows = []
    for node in range(240):
        kept = random.permutation(base)[:random.integers(75, 101)]
        own = 1000 + node % 60 * 100 + np.arange(random.integers(0, 20))
        rows.append((node, 0 if node < 120 else node, [*map(int, kept), *map(int, own)]))
    open_sets = spark.createDataFrame(rows, "node long, root long, shingles array<long>")
    found = {frozenset(r) for r in near_duplicates._rare_pairs(open_sets, 80).collect()}
    links = {frozenset((a, b)) for a, root_a, x in rows for b, root_b, y in rows
             if root_a < root_b and 100 * len({*x} & {*y}) >= 80 * len({*x} | {*y})}
    assert links and links <= found


def test_near_duplicate_groups_equal_all_pairs(spark, odd_documents):
    base = [f"t{i * i % 101}" for i in range(200)]
    # Chains of edits: neighbours are similar, the ends are not.
    chain = [(100 + k, " ".join(["new"] * 0 + [f"e{k}x{i}" if i < 8 * k else w
                                              for i, w in enumerate(base)])) for k in range(9)]
    docs = spark.createDataFrame(chain, "doc_id long, text string").unionByName(
        odd_documents.select("doc_id", "text").where("doc_id is not null"))
    sets = _sets(docs, 4)
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_groups(docs, words=4).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        d: (len(sets[d]), root[d]) for d in sets}


@pytest.fixture(scope="module")
def shared_ids(spark):
    """Made-up documents: doc_id 1 has two unlike texts, and each has a near copy."""
    long, short = ([f"{c}{i}" for i in range(n)] for c, n in (("a", 200), ("b", 100)))
    rows = [(1, long), (1, short), (2, [*long, "end"]), (3, [*short, "end"]), (1, long)]
    return spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")


def test_every_text_of_a_doc_id_links_its_near_copies(shared_ids):
    rows = near_duplicates.near_duplicate_groups(shared_ids).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(1, 1)] * 3 + [(2, 1), (3, 1)]


def test_unlike_texts_of_a_doc_id_all_stay(shared_ids):
    rows = near_duplicates.drop_near_duplicates(shared_ids).collect()
    assert sorted((r.doc_id, r.text[:2]) for r in rows) == [(1, "a0"), (1, "b0")]


def test_signatures_estimate_similarity():
    random = np.random.default_rng(3)
    a = random.integers(0, 2**63, 600).astype(np.uint64)
    b = np.concatenate([a[:500], random.integers(0, 2**63, 25).astype(np.uint64)])
    one, other = near_duplicates.super_min_hash([a, b], 400)
    assert abs((one == other).mean() - 500 / 625) < 0.07


def scan_for_repeats(docs):
    """Removed bytes and the rest of each document, from a set of all strings seen before."""
    seen, want = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        text = (r.text or "").encode()
        gone = set()
        for p in range(len(text) - 99):
            string = text[p:p + 100]
            if string in seen:
                gone.update(range(p, p + 100))
            seen.add(string)
        want[r.doc_id] = (len(gone), bytes(c for i, c in enumerate(text) if i not in gone))
    return want


def test_repeated_passages_equal_a_scan(odd_documents):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    want = scan_for_repeats(docs)
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in got} == want
    assert sum(n for n, _ in want.values()) > 3000


def test_two_places_always_have_samples_at_one_distance():
    period, cover = repeated_passages.PERIOD, set(repeated_passages.COVER.tolist())
    for a in range(period):
        for b in range(period):
            assert any((a + d) % period in cover and (b + d) % period in cover
                       for d in range(period))


def test_a_passage_is_found_at_any_distance(spark):
    """Made-up random letters around passages that start at every place of a period."""
    rng = np.random.default_rng(1)

    def letters(n):
        return "".join(map(chr, rng.integers(97, 123, n)))

    passages = [letters(n) for n in (99, 100, 101, 156, 157, 400)]
    docs = spark.createDataFrame(
        [(i * 10 + k, letters(i) + passage + letters(i * 7 % 90))
         for k, passage in enumerate(passages) for i in range(repeated_passages.PERIOD + 3)],
        "doc_id long, text string").repartition(4, "doc_id")
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in got} == scan_for_repeats(docs)


def test_long_texts_go_in_pieces_without_loss(monkeypatch):
    text = np.random.default_rng(3).integers(0, 255, 5000).astype(np.uint8)
    places, names = repeated_passages.sample_names(text)
    contexts = repeated_passages.sample_contexts(text, places)
    monkeypatch.setattr(repeated_passages, "PIECE", repeated_passages.PERIOD * 3)
    for whole, parts in zip((places, names, *contexts),
                            (*repeated_passages.sample_names(text),
                             *repeated_passages.sample_contexts(text, places)), strict=True):
        assert np.array_equal(whole, parts)


def test_strings_are_compared_when_texts_have_left_the_disk(spark, capsys):
    """Made-up letters in two equal texts."""
    text = "".join(map(chr, np.random.default_rng(5).integers(97, 123, 200)))
    rows = repeated_passages._keyed(spark.createDataFrame(
        [(1, text), (2, text)], "doc_id long, text string"))
    places = rows.select("doc_id", "version", F.lit(0).alias("first"), F.lit(9).alias("more"),
                         F.lit(False).alias("repeats"))
    found = repeated_passages._edge_strings(rows, places)
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert Counter(r.start for r in found.collect()) == dict.fromkeys(range(10), 2)


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
        F.repeat(F.lit("w "), (F.xxhash64("id") % 50 + 60).cast("int")).alias("text"))
    rows = mixing.mix_sources(docs).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"),
        F.max("copies").alias("most")).collect()
    assert len(rows) == 3 and all(abs(r.taken - r.target) < 60 and r.most <= 3 for r in rows)


def test_mix_decides_every_odd_row(odd_documents):
    rows = mixing.mix_sources(odd_documents).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_documents.collect())
    assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 3 for r in rows)


def test_rows_without_doc_id_are_mixed_one_by_one(spark):
    docs = spark.range(900).select(
        F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
        F.repeat(F.lit("w "), (F.xxhash64("id") % 50 + 60).cast("int")).alias("text"))
    want = mixing.mix_sources(docs).groupBy("source").agg(F.sum("taken")).collect()
    words = F.sum(F.length("text") / 2).cast("long")
    assert sorted(mixing.apply_mix(docs).groupBy("source").agg(words).collect()) == sorted(want)


def test_rows_without_doc_id_are_judged_one_by_one(spark):
    prose = " ".join(f"the w{chr(97 + i)} of" for i in range(20))
    docs = spark.createDataFrame([(None, prose, "en"), (None, "too short", "en")],
                                 "doc_id long, text string, lang string")
    assert [r.text for r in quality.keep_prose(docs).collect()] == [prose]


@pytest.mark.parametrize("apply", [
    sharding.shard_documents, quality.judge_quality, near_duplicates.near_duplicate_groups,
    near_duplicates.drop_near_duplicates, mixing.mix_sources, mixing.apply_mix,
    repeated_passages.remove_repeats, repeated_passages.drop_repeated_passages])
def test_an_empty_table_gives_an_empty_result(odd_documents, apply):
    assert apply(odd_documents.limit(0)).count() == 0


def test_intermediate_tables_are_packed_well(spark):
    table = stored(spark.range(3), "numbers")
    assert sorted(r.id for r in table.collect()) == [0, 1, 2]
    assert all(".zstd." in file for file in table.inputFiles())
