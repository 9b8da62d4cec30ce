"""Verdicts on urls by pattern rules that are found through their rarest token.

Running every rule on every url would cost their product. Each rule is filed instead
under one token that every address it fits must hold: of those, the one that fewest
urls have. A url's own tokens fetch the few rules worth trying, and only those run
their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``action`` (allow or block) for addresses that ``pattern`` matches from the start.

    An address is a url's host and path. ``tokens`` stand whole in every address that
    matches. A rule for a site outranks one for a word, and a longer name a shorter.
    """

    name: str
    action: str
    pattern: str
    tokens: frozenset[str]
    for_site: bool


def site_rule(action: str, name: str) -> UrlRule:
    """A rule for a domain, its subdomains, and the paths that start as the name does."""
    host, slash, path = name.partition("/")
    # At its end the name can stop inside a longer token of the path.
    whole = re.findall(TOKEN, host) + re.findall(f"{TOKEN}(?=[^a-z0-9])", path.lower())
    return UrlRule(name, action, rf"(?:[^/]*\.)?{re.escape(host + slash + path)}",
                   frozenset(whole), True)


def word_rule(action: str, word: str) -> UrlRule:
    """A rule for hosts that hold a word between dots, hyphens or their ends."""
    return UrlRule(word, action, rf"(?:[^/]*[^a-z0-9/])?{re.escape(word)}(?![a-z0-9])",
                   frozenset([word]), False)


# Words in the host names of spam, pharmacy, gambling and piracy sites.
SPAM_RULES = tuple(word_rule("block", word) for word in (
    "casino", "gambling", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    return host.encode().lower().decode(), path


def file_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> dict[str, list[UrlRule]]:
    """The rules by their rarest token, as counted over the urls of all ``pages``.

    A rule without a token, as for a name without ASCII letters and digits, stands under
    the empty text and is tried on every url.
    """
    tokens = sorted(set().union(*(rule.tokens for rule in rules)))
    found = F.array_intersect(F.regexp_extract_all(F.lower("url"), F.lit(TOKEN), F.lit(0)),
                              F.array(*map(F.lit, tokens)))
    counts = {r["token"]: r["count"] for r in
              pages.select(F.explode(found).alias("token")).groupBy("token").count().collect()}
    filed = defaultdict(list)
    for rule in rules:
        filed[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(filed)


def judge_address(address: str, filed: dict[str, list[UrlRule]]) -> UrlRule | None:
    """The rule that decides about an address."""
    fitting = [rule for token in {"", *re.findall(TOKEN, address.lower())}
               for rule in filed.get(token, ()) if re.match(rule.pattern, address)]
    return max(fitting, key=lambda r: (r.for_site, len(r.name), r.name), default=None)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the site rule that decided, else NULL), verdict
    and word (the word rule that decided, else NULL). A url that no rule fits is
    allowed, and so is a NULL or a text without ``://``. Repeated rows and NULL
    page_ids are kept, other columns ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(file_rules(pages, rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            found = [judge_address(host + path, shared.value) for host, path in parts]
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"),
                pa.array([host for host, _ in parts], pa.string()),
                pa.array([path for _, path in parts], pa.string()),
                pa.array([r.name if r and r.for_site else None for r in found], pa.string()),
                pa.array([r.action if r else "allow" for r in found], pa.string()),
                pa.array([r.name if r and not r.for_site else None for r in found],
                         pa.string())],
                ["page_id", "host", "path", "rule", "verdict", "word"])

    return pages.select("page_id", "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, word string")
