"""Jobs that apply the operators to the tables of a data folder.

Every job takes the session and the folder that holds ``<table>.parquet`` and covers
the whole table. Jobs with a vocabulary read it from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import (
    byte_pairs,
    collocations,
    license_scan,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeated_passages,
    sharding,
    token_counts,
    token_files,
    url_rules,
)
from casework.plans.jobrun import new_run_id
from casework.session import output_path
from casework.sources.tables import read_table

SITE_RULES = (
    url_rules.site_rule("allow", "com/"),
    url_rules.site_rule("block", "example.com/en/"),
    url_rules.site_rule("allow", "www.example.com/en/"),
    url_rules.site_rule("block", "net/es/"),
    url_rules.site_rule("block", "net/fr/"),
)
DOCUMENT_END = 2

# Notices that are reported apart from the others, and their licences.
MAIN_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2",
                "cc by nc": "cc-by-nc"}


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the documents whose row counts differ by one at most."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), k=20, every=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbols, repeats and the verdict of the quality rules on every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of sources weighted 1, 2 and 3 in turn."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(1, 2, 3)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words=4, percent=80)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the site and word rules let in."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"),
                                (*SITE_RULES, *url_rules.SPAM_RULES))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to files; return the index read back from them."""
    path = output_path(spark, "token_files", new_run_id())
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  vocabulary_file("byte_bpe_50k.json"), DOCUMENT_END)
    return token_files.token_index(spark, path)


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return byte_pairs.encoding_digests(
        read_table(spark, data_dir, "documents"),
        byte_pairs.load_ranks(vocabulary_file("byte_bpe_50k.tiktoken")))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, with pieces fitted to all of them."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_counts.load_pieces(vocabulary_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(docs, token_counts.fit_pieces(docs, pieces))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages that occur earlier are cut."""
    return repeated_passages.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, and how far the strictest restricts reuse."""
    found = license_scan.find_notices(read_table(spark, data_dir, "documents"),
                                      {**license_scan.PHRASES, **MAIN_NOTICES})
    main = F.filter("notices", lambda n: n["phrase"].isin(*MAIN_NOTICES))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.flatten(
            F.transform(notices, lambda n: n["labels"])))), ",")

    return found.withColumn("main", main).select(
        "doc_id", "n_words", F.size("main").cast("long").alias("n_base"),
        F.array_min("main.word").alias("first_word"), F.array_max("main.word").alias("last_word"),
        labels(F.col("main")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.restriction"), F.lit(0.0)).alias("score"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
