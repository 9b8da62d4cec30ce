"""Licence notices and expressions."""

import re

import pytest

from casework.llm.license_scan import PHRASES, evaluate_expression, find_notices


@pytest.mark.parametrize(("text", "labels", "restriction"), [
    ("MIT", {"mit"}, 0.2),
    ("Apache-2.0", {"apache-2"}, 0.2),
    ("GPL-3.0-or-later OR MIT", {"gpl-3", "mit"}, 0.2),
    ("GPL-2.0-only AND MIT", {"gpl-2", "mit"}, 0.7),
    ("MIT AND GPL-2.0 OR Apache-2.0", {"mit", "gpl-2", "apache-2"}, 0.2),
    ("MIT AND (GPL-2.0 OR AGPL-3.0)", {"mit", "gpl-2", "agpl-3"}, 0.7),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", {"gpl-2", "mit"}, 0.5),
    ("((CC-BY-NC-4.0) or (MIT)) */", {"cc-by-nc", "mit"}, 0.2),
    ("MIT and the rest of this line", {"mit"}, 0.2),
    ("(MIT OR (", {"mit"}, 0.2),
    ("LicenseRef-own AND MIT", {"licenseref-own", "mit"}, 0.5),
    ("MIT) AND GPL-3.0", {"mit"}, 0.2),
])
def test_expressions(text, labels, restriction):
    terms = evaluate_expression(text)
    assert (terms.labels, terms.restriction) == (labels, restriction)


@pytest.mark.parametrize("text", ["", "()", "OR MIT", "* /", "(("])
def test_no_expression(text):
    assert evaluate_expression(text) is None


def scanned(spark, texts, **options):
    docs = spark.createDataFrame([(i, "other", t) for i, t in enumerate(texts)],
                                 "doc_id long, notices string, text string")
    return {r.doc_id: r for r in find_notices(docs, **options).collect()}


def test_notices_and_tags(spark):
    found = scanned(spark, [
        "Released under the MIT\nLicense; (c) Licensed under CC BY-NC 4.0",
        "é\n// SPDX-License-Identifier: (MIT OR GPL-3.0)\nnothing else",
        "spdx license identifier", None, "", "mitlicense mit licenses"])
    assert [(n.word, n.phrase, n.labels) for n in found[0].notices] == [
        (3, "mit license", ["mit"]), (8, "cc by", ["cc-by"])]
    assert [(n.word, n.labels, n.restriction) for n in found[1].notices] == [
        (1, ["gpl-3", "mit"], 0.2)]
    assert [found[i].notices for i in (2, 3, 4, 5)] == [[]] * 4
    assert [found[i].n_words for i in range(6)] == [13, 11, 3, 0, 0, 3]


def test_places_equal_a_plain_search(spark, data_root):
    phrases = {"the the": "x", "the": "y", "mit license": "mit", "the in the": "z", "é über": "w"}
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(None, "The-the THE in the é über")], docs.schema))
    got = sorted((r.doc_id or -1, r.n_words, [(n.word, n.phrase) for n in r.notices])
                 for r in find_notices(docs, phrases).collect())
    expected = []
    for row in docs.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, p) for i in range(len(words)) for p in phrases
                  if words[i:i + p.count(" ") + 1] == p.split(" ")]
        spans = [(i, i + p.count(" ") + 1) for i, p in places]
        outer = [place for place, (a, b) in zip(places, spans, strict=True)
                 if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in spans)]
        expected.append((row.doc_id or -1, len(words), sorted(outer)))
    assert got == sorted(expected)
    assert "mit license" in PHRASES


def test_empty_table(spark):
    assert scanned(spark, []) == {}
