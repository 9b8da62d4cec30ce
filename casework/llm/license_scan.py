"""Licence notices in documents and what they allow.

An Aho-Corasick automaton over words finds notice phrases ("under the MIT license") and
identifier tags ("SPDX-License-Identifier:") in one pass. The licence expression behind a
tag, such as ``(MIT OR Apache-2.0) AND CC-BY-4.0``, is evaluated by a shunting-yard parser.

Every notice gets a restriction from 0 to 1: how far it limits the reuse of the text. With
``or`` the reader may choose, so the milder side counts; with ``and`` the stricter one;
``with`` names an exception, which makes a copyleft licence as mild as one for libraries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Restrictions of licence families, by the first parts of their identifiers.
RESTRICTIONS = {
    "0bsd": 0.1, "cc0": 0.1, "unlicense": 0.1, "wtfpl": 0.1,
    "mit": 0.2, "isc": 0.2, "bsd": 0.2, "zlib": 0.2, "bsl": 0.2, "apache": 0.2, "cc-by": 0.3,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.5
EXCEPTION_RESTRICTION = 0.5

# Notice phrases, as words in lower case, and the licence that they name.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}
# Words before a licence expression.
TAGS = ("spdx license identifier", "license expression")

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
               else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_TOKEN = re.compile(r"[A-Za-z0-9][A-Za-z0-9.+:-]*|[()]|\S")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@dataclass(frozen=True)
class Terms:
    """The licences that a statement names and how far it restricts reuse."""

    labels: frozenset[str]
    restriction: float


def restriction_of(label: str) -> float | None:
    """The restriction of the licence's family; None for an unknown one."""
    parts = label.split("-")
    return next((RESTRICTIONS[family] for n in range(len(parts), 0, -1)
                 if (family := "-".join(parts[:n])) in RESTRICTIONS), None)


def label_of(identifier: str) -> str:
    """A short label of a licence identifier: ``GPL-3.0-or-later`` is ``gpl-3``."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    if label.startswith("cc-by"):
        return re.sub(r"-\d.*$", "", label)
    return re.sub(r"(\.0)+$", "", label)


def _combined(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":
        return Terms(left.labels, min(left.restriction, EXCEPTION_RESTRICTION))
    choose = min if operator == "or" else max
    return Terms(left.labels | right.labels, choose(left.restriction, right.restriction))


def evaluate_expression(text: str) -> Terms | None:
    """The terms of the licence expression at the start of ``text``.

    The expression ends where the grammar does not allow the next token, or where a
    licence that nobody knows follows an operator, as in running text; an operator without
    a right side is left out and an open parenthesis is closed. None if there is none.
    """
    values: list[Terms] = []
    operators: list[str] = []
    open_ended = 0

    def apply() -> None:
        operator = operators.pop()
        if operator != "(":
            right = values.pop()
            values.append(_combined(operator, values.pop(), right))

    operand_next = True
    for token in _TOKEN.findall(text):
        word = token.lower()
        if operand_next:
            if token == "(":
                operators.append(token)
                open_ended += 1
                continue
            if word in _PRECEDENCE or not token[0].isalnum():
                break
            label = label_of(token)
            known = restriction_of(label)
            after_exception = bool(operators) and operators[-1] == "with"
            if known is None and values and not after_exception \
                    and not label.startswith("licenseref"):
                break
            values.append(Terms(frozenset([label]), UNKNOWN_RESTRICTION if known is None else known))
            operand_next, open_ended = False, 0
        elif token == ")":
            if "(" not in operators:
                break
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif word in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            operand_next, open_ended = True, 1
        else:
            break
    del operators[len(operators) - open_ended:]
    while operators:
        apply()
    return values[0] if values else None


class NoticeFinder:
    """Finds notice phrases and tags in texts."""

    def __init__(self, phrases: Mapping[str, str]):
        self._terms = {p: Terms(frozenset([label]), known if (known := restriction_of(label))
                                is not None else UNKNOWN_RESTRICTION)
                       for p, label in phrases.items()}
        self._automaton = ahocorasick.Automaton()
        for phrase in (*phrases, *TAGS):
            # One character a byte, as in the texts.
            self._automaton.add_word(f" {phrase.encode().decode('latin-1')} ", phrase)
        self._automaton.make_automaton()

    def __call__(self, text: str | None) -> tuple[int, list[tuple[int, str, Terms]]]:
        """The text's number of words, and first word, phrase and terms of each notice."""
        data = (text or "").encode()
        spaced = data.translate(_WORDS)
        words = spaced.split()
        line = f" {b' '.join(words).decode('latin-1')} "
        found, tags = [], []
        word = seen = 0
        matches = sorted((end - len(phrase.encode()) - 1, -end, phrase)
                         for end, phrase in self._automaton.iter(line))
        covered = 0
        for start, end, phrase in matches:
            if -end <= covered:
                continue
            covered = -end
            word += line.count(" ", seen, start)
            seen = start
            if phrase in self._terms:
                found.append((word, phrase, self._terms[phrase]))
            else:
                tags.append((word, phrase))
        if tags:
            ends = {}
            last = {at + phrase.count(" ") for at, phrase in tags}
            for at, match in enumerate(_WORD.finditer(spaced)):
                if at in last:
                    ends[at] = match.end()
            for at, phrase in tags:
                behind = data[ends[at + phrase.count(" ")]:].split(b"\n", 1)[0].decode(errors="replace")
                terms = evaluate_expression(behind.lstrip(" \t\"':="))
                if terms:
                    found.append((at, phrase, terms))
        return len(words), sorted(found, key=lambda notice: notice[:2])


_SCHEMA = ("doc_id long, n_words long, "
           "notices array<struct<word: long, phrase: string, labels: array<string>, restriction: double>>")


def find_notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words and the licence notices of every whole text of ``docs``.

    ``phrases`` maps words in lower case, with single spaces, to the licence they name.
    ``notices`` holds the first word of each place (from 0), the phrase or tag found there,
    the licences that it names and their restriction, in the order of the text. A phrase
    inside a longer one is not a place of its own.

    Every row gives a row: a NULL or empty text has no words and no notices, NULL doc_ids
    and repeated rows stay. Other columns are ignored.
    """
    known = dict(phrases)
    notice = pa.struct([("word", pa.int64()), ("phrase", pa.string()),
                        ("labels", pa.list_(pa.string())), ("restriction", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(known)
        for batch in batches:
            counts, notices = [], []
            for text in batch.column("text"):
                n_words, found = finder(text.as_py())
                counts.append(n_words)
                notices.append([{"word": word, "phrase": phrase, "labels": sorted(terms.labels),
                                 "restriction": terms.restriction} for word, phrase, terms in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(notices, pa.list_(notice))], ["doc_id", "n_words", "notices"])

    return docs.select("doc_id", "text").mapInArrow(scan, _SCHEMA)
