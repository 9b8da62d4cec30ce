"""Cases that are rare in data and once went wrong, and plain versions to compare with."""

from random import Random

import numpy as np
from pyspark.sql import functions as F

from casework.llm import mixing, sharding, url_rules


def test_chances_next_to_a_whole_number_are_decided(spark):
    chance = np.array([1e-12, 1 - 1e-12, 0.5, 1e-12, 1e-12])
    assert mixing.flight(np.arange(1, 6), chance, 2, Random(0)).tolist() == [0, 1, 0.5, 0, 0]
    rows = spark.range(2 * mixing.BLOCK_DOCUMENTS + 5).select(
        F.lit("s").alias("source"), (F.col("id") % 7 + 1).alias("size"), F.lit(1e-12).alias("chance"),
        F.xxhash64("id").alias("place"))
    decided = mixing._draw_copies(rows)
    assert decided.count() == rows.count() and decided.where("chance <> 0").isEmpty()


def test_targets_equal_a_plain_filling_up(spark):
    pick = Random(4)
    for weights in ((1, 2, 3), (5, 1)):
        sizes = {name: pick.randint(1, 10 ** pick.randint(1, 6)) for name in "abcdefgh"}
        limit = {s: 3 * n for s, n in sizes.items()}
        weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
        target, open_ = {}, set(sizes)
        left = sum(sizes.values())
        while open_:
            share = left / sum(weight[s] for s in open_)
            full = {s for s in open_ if share * weight[s] > limit[s]}
            for s in full or open_:
                target[s] = limit[s] if full else share * weight[s]
                left -= target[s] if full else 0
            open_ -= full or open_
        found = mixing.source_targets(
            spark.createDataFrame(list(sizes.items()), "source string, size long"), weights)
        for r in found.collect():
            assert abs(r.target - target[r.source]) < 1e-6 * target[r.source]


def test_many_texts_of_one_doc_id_spread_over_the_ring(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"),
                                    F.col("id").cast("string").alias("text"))
    # Some 4,000 texts without a doc_id: every shard takes its part of them.
    rows = sharding.shard_documents(docs, shards=8).groupBy("shard").agg(
        F.count("*").alias("n"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last"))
    assert [(r.n, r.slots, r["last"]) for r in rows.collect()] == [(500, 500, 499)] * 8


def test_rules_without_ascii_tokens(spark):
    rules = (url_rules.site_rule("block", "пример.рф/"), url_rules.site_rule("allow", "com/"))
    pages = spark.createDataFrame(
        [(1, "http://пример.рф/a"), (2, "http://www.пример.рф/"), (3, "http://x.com/"), (None, None),
         (3, "http://x.com/")], "page_id long, url string")
    found = sorted(((r.page_id or 0, r.verdict, r.rule or "") for r in
                    url_rules.judge_urls(pages, rules).collect()))
    assert found == [(0, "allow", ""), (1, "block", "пример.рф/"), (2, "block", "пример.рф/"),
                     (3, "allow", "com/"), (3, "allow", "com/")]


def test_site_rules_equal_a_plain_search(spark, data_root):
    names = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block", "org/e": "block"}
    for folder in ("odd", "sf0.01"):
        pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url")
        expected = []
        for page_id, url in pages.collect():
            host, path = url_rules.split_url(url)
            fitting = []
            for name in names:
                site, slash, start = name.partition("/")
                if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
                    fitting.append(name)
            rule = max(fitting, key=len, default=None)
            expected.append((page_id, rule, names.get(rule, "allow")))
        rules = [url_rules.site_rule(action, name) for name, action in names.items()]
        found = [(r.page_id, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()]
        assert sorted(found, key=repr) == sorted(expected, key=repr)
