"""Token operators against the public libraries; urls and neighbours against plain scans."""

import hashlib
import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from casework.llm import byte_pairs, neighbours, token_counts, token_files, url_rules


def test_byte_pairs_equal_the_library_and_decode_back(odd_documents, vocabulary_dir):
    ranks = byte_pairs.load_ranks(os.path.join(vocabulary_dir, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    encoded = byte_pairs.encode_documents(odd_documents, ranks)
    rows = byte_pairs.decode_documents(encoded, ranks).collect()
    texts = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    assert sorted((str(r.doc_id), bytes(r.decoded).decode(),
                   np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == sorted(
        (str(d), t, library.encode_ordinary(t)) for d, t in texts)


def test_token_files_hold_every_document_in_order(spark, odd_documents, vocabulary_dir, tmp_path):
    file = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    path = str(tmp_path / "tokens")
    docs = odd_documents.where("doc_id is not null")
    token_files.write_token_files(docs, path, file, end_id=2)
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    ids = [library.encode(t, add_special_tokens=False).ids + [2] for _, t in texts]
    index = token_files.token_index(spark, path).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in index] == [
        (d, sum(map(len, ids[:i])), len(ids[i])) for i, (d, _) in enumerate(texts)]
    one = token_files.read_tokens(spark, path, [8]).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in one] == [ids[[d for d, _ in texts].index(8)]]


def test_unigram_counts_equal_a_search_over_all_divisions():
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -3.0, "ba": -4.0, "▁ab": -3.5}

    def best(text):
        if not text:
            return (0.0, 0)
        return max((best(text[:-n])[0] + pieces[text[-n:]], best(text[:-n])[1] - 1)
                   for n in (1, 2, 3) if text[-n:] in pieces)

    words = ["a", "ab", "aba", "abab", "b", "ba", "bbaab"]
    assert token_counts.UnigramCounter(pieces)(words) == {w: -best("▁" + w)[1] for w in words}
    assert token_counts.UnigramCounter(pieces)(["aé"]) == {"aé": 3}


def test_digests_and_ids_equal_the_libraries(spark, vocabulary_dir, odd_documents, tmp_path):
    ranks = byte_pairs.load_ranks(f"{vocabulary_dir}/byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    texts = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    texts += [(100, "a  b \n c\u2003 d "), (101, " <|endoftext|> x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    expected = []
    for doc_id, text in texts:
        ids = np.array(known.encode_ordinary(text), "<u4").tobytes()
        expected.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in byte_pairs.encoding_digests(docs, ranks).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    token_files.write_token_files(docs, str(tmp_path / "files"),
                                  f"{vocabulary_dir}/byte_bpe_50k.json", 2)
    index = token_files.token_index(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in index] == sorted((d for d, _ in texts), key=lambda d: (d is not None, d))
    ends = np.cumsum([r.n_tokens for r in index]).tolist()
    assert [r.start for r in index] == [0, *ends[:-1]]
    crcs = sorted(zlib.crc32(np.array([*known.encode_ordinary(t), 2], "<u4").tobytes()) for _, t in texts)
    assert sorted(r.ids_crc32 for r in index) == crcs


def test_longest_site_rule_decides_then_words(spark):
    rules = (url_rules.site_rule("allow", "com/"), url_rules.site_rule("block", "example.com/en/"),
             url_rules.site_rule("block", "net/e"), url_rules.word_rule("block", "pills"))
    urls = {"https://A.Example.com/en/1?x": ("com/example", "block"), "http://example.com": (None, "allow"),
            "http://notexample.com/en/": ("com/", "allow"), "http://a.net/es/": ("net/e", "block"),
            "http://cheap-pills.org/": (None, "block"), "http://pillsbury.org/": (None, "allow"),
            "mailto:x": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    urls["https://A.Example.com/en/1?x"] = ("example.com/en/", "block")
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_neighbours_reach_the_recall_and_rank_ties(spark):
    random = np.random.default_rng(5)
    matrix = random.normal(size=(3000, 16))
    matrix[1000:2000] = matrix[0]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, k=10, every=50).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 3000, 50):
        scores = (matrix * matrix[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != query][:10]
        hits += len(set(order) & set(found[query]))
        assert len(found[query]) == 10
    assert hits >= 0.9 * 600
    assert found[0][:3] == [1000, 1001, 1002]
    few = neighbours.nearest_neighbours(table.where("vec_id < 4 or vec_id > 4000"), 10, 1).collect()
    assert len(few) == 12
    assert neighbours.nearest_neighbours(table.limit(0)).count() == 0


def test_blocks_of_leaves_are_bounded():
    full = neighbours.BLOCK_VECTORS
    first, number = neighbours.share_blocks([10, full - 10, 1, 3 * full + 1, 5, 0, full])
    assert first == [0, 0, 1, 2, 6, 6, 7]
    assert number == [1, 1, 1, 4, 1, 1, 1]


def test_repeated_ids_and_other_columns(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x"), (1, [0.9, 0.0], "y"), (1, [0.9, 0.0], "y"),
            (2, [-1.0, 0.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest_neighbours(table, k=3, every=2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        (0, 1, 1, 0.9), (0, 2, 2, -1.0), (2, 1, 1, -0.5), (2, 2, 0, -1.0)]
