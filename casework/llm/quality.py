"""Quality rules: text that is built unlike the prose of its language is rejected.

Two histograms describe a document: its characters by class, and its words by the
common words of its language. Each is compared with the language's reference by
Jensen-Shannon distance (0 equal, 1 disjoint). The references are the medians of
the language's distinct texts: copies of an odd document count once, however many
there are. Short documents have noisy histograms; a minimum length guards each
comparison.

Everything runs as built-in expressions over the arrays of one row; the only
shuffles are the aggregates behind the references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.storage import stored

# The most frequent words of running text, by language code.
COMMON_WORDS = {
    "de": ["der", "die", "und", "das", "von", "zu", "mit", "den", "ist", "ein"],
    "en": ["the", "of", "and", "to", "in", "that", "is", "was", "for", "on"],
    "es": ["de", "la", "el", "que", "en", "los", "y", "las", "una", "con"],
    "fr": ["de", "le", "la", "les", "et", "en", "un", "que", "pour", "pas"],
}
OTHER = "other"

UPPER = "[A-Z]"
DIGIT = "[0-9]"
PUNCTUATION = "[.,;:!?'\"()-]"
SYMBOL = "[#*$%&|<>@=+/_~^{}\\[\\]\\\\`]"
NON_ASCII = "[^\\x00-\\x7F]"

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

MAX_CLASS_DISTANCE = 0.3
MAX_COMMON_DISTANCE = 0.25
MIN_CLASS_CHARS = 100
MIN_COMMON_WORDS = 100


def text_words(text: Column) -> Column:
    """The runs of characters other than space, tab, LF, VT, FF and CR."""
    return F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words, the words inside windows that occur twice or more.

    Each step is a column of its own: an array that a lambda looks into must
    exist before it, or it would be rebuilt for every element.
    """
    size = REPEAT_WINDOW
    hashes = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # The last windows are short; they differ in length and so equal no other.
    windows = hashes.withColumn("windows", F.when(
        F.size("hashes") > size,
        F.transform("hashes", lambda h, i: F.xxhash64(
            h, *[F.get("hashes", i + k) for k in range(1, size)]))))
    # Most texts repeat no window; only the others are sorted.
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(
            h.alias("hash"), i.alias("at"))))))
    repeated = F.filter("ordered", lambda x, i: (
        F.coalesce(F.get("ordered", i - 1)["hash"] == x["hash"], F.lit(False))
        | F.coalesce(F.get("ordered", i + 1)["hash"] == x["hash"], F.lit(False))))
    starts = ordered.withColumn("starts", F.when(
        F.size("ordered") > 0, F.array_sort(F.transform(repeated, lambda x: x["at"]))))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, p: F.struct(
            (p + size).alias("end"),
            (a["n"] + p + size - F.greatest(p, a["end"])).alias("n")),
        lambda a: a["n"])
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")) \
        .drop("hashes", "windows", "ordered", "starts")


def document_features(docs: DataFrame, *carried: str) -> DataFrame:
    """Counts of each document's words, lines and repeats, and its two histograms.

    A NULL text has no words. Languages without a list of common words, and NULL,
    share the profile ``other``, whose words are all uncommon. Columns named in
    ``carried`` stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", text.alias("text"),
        F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise(OTHER)
        .alias("profile"),
        F.xxhash64(text).alias("text_hash"), text_words(text).alias("words"), *carried)
    # A line holds a word when some character of it is no white space.
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))

    def common(rank: int) -> Column:
        word = reduce(lambda c, lang: F.when(F.col("profile") == lang, COMMON_WORDS[lang][rank])
                      .otherwise(c), COMMON_WORDS, F.lit(""))
        return F.size("common") - F.size(F.array_remove("common", word))

    listed = {word for words in COMMON_WORDS.values() for word in words}
    common_only = F.filter("words", lambda w: w.isin(*sorted(listed)))
    counted = rows.withColumn("lines", lines).withColumn("common", common_only).select(
        "doc_id", "profile", "text_hash", "words", *carried,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").cast("long").alias("n_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array(*[F.regexp_count("text", F.lit(c)).cast("double") for c in
                  (UPPER, DIGIT, PUNCTUATION, SYMBOL, NON_ASCII)]).alias("class_counts"),
        F.array(*[common(r).cast("double") for r in range(10)]).alias("common_counts"))
    return _repeat_words(counted).drop("words").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _shares(counts: Column, total: Column) -> Column:
    """Shares of the total, what is not counted last."""
    rest = total - F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(F.concat(counts, F.array(F.greatest(rest, F.lit(0.0)))),
                       lambda x: x / F.greatest(total, F.lit(1.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of equal length, from 0 to 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)),
                        F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def language_references(shares: DataFrame, n_classes: int, n_common: int) -> DataFrame:
    """The median histograms of each profile, scaled to add up to 1.

    ``shares`` has profile, text_hash, class_shares and common_shares; rows of equal
    texts count once. Returns at most one row for each listed language and one for the
    rest.
    """
    def medians(name: str, n: int) -> Column:
        return F.array(*[F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(n)])

    def scaled(name: str) -> Column:
        total = F.aggregate(name, F.lit(0.0), lambda a, x: a + x)
        return F.transform(name, lambda x: x / F.greatest(total, F.lit(1e-9)))

    texts = shares.select("profile", "text_hash", "class_shares", "common_shares").distinct()
    found = texts.groupBy("profile").agg(
        medians("class_shares", n_classes).alias("classes"),
        medians("common_shares", n_common).alias("common"))
    return found.select("profile", scaled("classes").alias("class_reference"),
                        scaled("common").alias("common_reference"))


def judge_quality(docs: DataFrame, *carried: str) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, and the two distances (NULL below their minimum lengths).
    ``base_failed`` documents have under 20 words or more than 30% of them in
    repeated 8-word windows; they are not kept. Others are kept unless a distance
    exceeds its limit. References are made from the distinct texts that pass the base
    rules; a language with none judges by those rules alone.

    Repeated rows are judged each by itself; of other columns, those named in
    ``carried`` follow; an empty table gives an empty result.
    """
    features = stored(document_features(docs, *carried).select(
        "doc_id", "profile", "text_hash", "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", *carried,
        _shares(F.concat("class_counts",
                         F.array((F.col("n_chars") - F.col("word_chars")).cast("double"))),
                F.col("n_chars").cast("double")).alias("class_shares"),
        _shares(F.col("common_counts"), F.col("n_words").cast("double")).alias("common_shares")),
        "quality")
    references = language_references(
        features.where(~F.col("base_failed") & (F.col("n_words") >= MIN_COMMON_WORDS)), 7, 11)
    compared = features.join(F.broadcast(references), "profile", "left").select(
        features["*"],
        F.when(F.col("n_chars") >= MIN_CLASS_CHARS,
               jensen_shannon(F.col("class_shares"), F.col("class_reference")))
        .alias("class_distance"),
        F.when(F.col("n_words") >= MIN_COMMON_WORDS,
               jensen_shannon(F.col("common_shares"), F.col("common_reference")))
        .alias("common_distance"))
    divergent = (F.coalesce(F.col("class_distance") > MAX_CLASS_DISTANCE, F.lit(False))
                 | F.coalesce(F.col("common_distance") > MAX_COMMON_DISTANCE, F.lit(False)))
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~divergent).alias("kept"),
        "class_distance", "common_distance", *carried)


def keep_prose(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes every quality rule.

    Each row is judged by itself, also where rows share a doc_id or have none.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return judge_quality(docs.select("doc_id", "text", "lang", row), "row") \
        .where("kept").select("row.*")
