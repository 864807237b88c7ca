"""Licence notices and licence expressions in documents.

One Aho-Corasick automaton finds all notice phrases, and the tag that precedes a
licence expression, in a text's words.  The expression after a tag is read with
a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from stockpulse.llm import texts as tx
from stockpulse.llm.spdx import IDENTIFIERS

#: Phrases that are counted, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Phrases that only add a label.
NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "bsd license": "bsd", "isc license": "isc", "public domain": "public-domain",
    "creative commons attribution": "cc-by", "all rights reserved": "all-rights-reserved",
}
#: How much a licence family restricts reuse, by the start of its identifier; anything else unknown.
RESTRICTS = {
    "all-rights-reserved": 1.0, "agpl": 0.9, "gpl": 0.8, "cc-by-nc": 0.8, "cc-by-sa": 0.6, "lgpl": 0.5, "mpl": 0.5,
    "epl": 0.5, "cc-by": 0.2, "apache": 0.2, "bsd": 0.2, "isc": 0.2, "mit": 0.2, "zlib": 0.2, "0bsd": 0.1, "cc0": 0.1,
    "unlicense": 0.1, "public-domain": 0.1,
}
UNKNOWN = 0.7
_TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
#: What ends an expression, or goes on with it, after an identifier.
_FOLLOWS = re.compile(r"\s*($|[()]|\*/|-->|(and|or|with)\s)", re.I)
#: Say that there is no licence, or that none is named.
_NOTHING = ("none", "noassertion")
_BINDS = {"or": 1, "and": 2, "with": 3}
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _families(label: str) -> list[str]:
    """The known families that an identifier starts with, up to a hyphen, a plus sign or its end."""
    return [name for name in RESTRICTS if label == name or label.startswith((name + "-", name + "+"))]


def restriction(label: str) -> float:
    """From 0 (free) to 1 (no reuse), by the longest known family of the identifier."""
    known = _families(label)
    return RESTRICTS[max(known, key=len)] if known else UNKNOWN


def _is_licence(token: str) -> bool:
    return (token.removesuffix("+") in IDENTIFIERS or token.startswith("licenseref-")
            or bool(_families(token)))


def evaluate(expression: str) -> tuple[set[str], float]:
    """The identifiers and the restriction of the licence expression that ``expression`` starts with.

    ``and`` restricts as its stricter side, ``or`` as its freer one, and an exception
    after ``with`` takes a quarter off.  Identifiers outside the SPDX list are unknown
    licences after an operator in upper case, and at the start unless they are a word
    in lower case; but only if the expression ends there or goes on with an operator or a
    bracket, as prose doesn't.  NONE and NOASSERTION are no licence.  Reading ends where the text no longer fits the grammar; an operator
    without a right side is dropped, as is an open bracket.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        if operator == "(":
            return
        (more, right), (labels, left) = values.pop(), values.pop()
        value = {"and": max(left, right), "or": min(left, right), "with": left * 0.75}[operator]
        values.append((labels | more, value))

    want_value, at, before = True, 0, ""
    while found := _TOKEN.match(expression, at):
        token, at = found[1].lower(), found.end()
        unlisted = ((before.isupper() or not before and not (found[1].isalpha() and found[1].islower()))
                    and _FOLLOWS.match(expression, at))
        if token == "(" and want_value:
            operators.append(token)
        elif token == ")" and not want_value and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif token in _BINDS and not want_value:
            while operators and operators[-1] != "(" and _BINDS[operators[-1]] >= _BINDS[token]:
                apply()
            operators.append(token)
            want_value, before = True, found[1]
        elif want_value and token in _NOTHING:
            values.append((set(), 0.0))
            want_value = False
        elif want_value and token not in ("(", ")") and (
                unlisted or _is_licence(token) or operators and operators[-1] == "with"):
            values.append(({token}, restriction(token)))
            want_value = False
        else:
            break
    while want_value and operators:
        want_value = operators.pop() == "("
    while operators:
        apply()
    return values[0] if values else (set(), 0.0)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, *NOTICES, _TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str, automaton: ahocorasick.Automaton) -> dict:
    """The notices and expressions of one text."""
    raw = text.encode()
    words = raw.translate(_WORDS).split()
    plain = b" " + b" ".join(words) + b" "
    places, base, labels, score = [], set(), set(), 0.0
    for end, phrase in automaton.iter(plain.decode("latin-1")):
        if phrase == _TAG:
            continue
        if phrase in PHRASES:
            places.append(end - len(phrase) - 1)
            base.add(PHRASES[phrase])
        else:
            labels.add(NOTICES[phrase])
    if _TAG.encode() in plain:
        for expression in _EXPRESSION.findall(text):
            found, value = evaluate(expression)
            labels |= found
            score = max(score, value)
    # a word's number is that of the spaces before it
    first, last = (plain.count(b" ", 0, at) if places else None for at in (min(places, default=0), max(places, default=0)))
    noticed = base | (labels & set(NOTICES.values()))
    return {"n_words": len(words), "n_base": len(places), "first_word": first, "last_word": last,
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | labels)), "score": max([score, *map(restriction, noticed)])}


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for part in tx.slices(batches):
        rows = [scan(text or "", automaton) for text in part["text"].to_pylist()]
        columns = [pa.array([row[f.name] for row in rows], f.type) for f in _SCHEMA if f.name != "doc_id"]
        yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], schema=_SCHEMA)


def licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case.  Returns, per row: ``doc_id``; ``n_words``; ``n_base``, the number of
    places where a phrase of ``PHRASES`` stands; ``first_word`` and ``last_word``,
    the first and last of these, by word; ``base_labels``, their labels;
    ``labels``, with those of other notices and of tagged expressions; ``score``,
    the strictest restriction found, from 0 (no licence) to 1.  A null text is
    empty.  Rows are independent, so repeated rows and null ids come out as they are.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
               "base_labels string, labels string, score double")
