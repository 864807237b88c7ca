"""Licence phrases against a plain search, and the evaluation of expressions."""

import random
import re

import pytest

from stockpulse.llm import licences


def brute_force(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places, labels = [], set()
    for phrase, label in licences.PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_equals_plain_search(spark):
    rng = random.Random(2)
    parts = ["MIT", "mit", "license", "License:", "apache", "CC", "BY", "cc-by", "by", "GNU General", "Public", "é", "x1",
             "gnu", "general", "public", "license\n", "--", "Ünit"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.choice([0, 3, 40, 300])))) for i in range(80)]
    rows += [(900, None), (901, ""), (None, "MIT License"), (900, "MIT License")]
    out = licences.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels))) for r in out
                  ) == sorted((str(i), str(brute_force(t))) for i, t in rows)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} for r in out)


@pytest.mark.parametrize("text,labels,value", [
    ("MIT", {"mit"}, 0.2),
    ("MIT OR GPL-3.0-only AND Apache-2.0", {"mit", "gpl-3.0-only", "apache-2.0"}, 0.2),
    ("(MIT OR GPL-3.0-only) AND LGPL-2.1", {"mit", "gpl-3.0-only", "lgpl-2.1"}, 0.5),
    ("GPL-2.0-only WITH Classpath-exception-2.0 */", {"gpl-2.0-only", "classpath-exception-2.0"}, 0.8 * 0.75),
    ("MIT and the other files", {"mit"}, 0.2),
    ("((MIT", {"mit"}, 0.2), ("MIT OR (", {"mit"}, 0.2), (") MIT", set(), 0.0), ("", set(), 0.0), ("whatever", set(), 0.0),
    ("BSL-1.0 OR MIT", {"bsl-1.0", "mit"}, 0.2), ("Artistic-2.0", {"artistic-2.0"}, licences.UNKNOWN),
    ("MIT AND SSPL-1.0", {"mit", "sspl-1.0"}, licences.UNKNOWN), ("mit or ofl-1.1", {"mit", "ofl-1.1"}, 0.2),
    ("(Own-2.0 AND MIT)", {"own-2.0", "mit"}, licences.UNKNOWN), ("MIT AND house", {"mit", "house"}, licences.UNKNOWN),
])
def test_expressions(text, labels, value):
    found, restricts = licences.evaluate(text)
    assert found == labels and restricts == pytest.approx(value)


def test_tagged_expression_adds_labels():
    found = licences.scan("// SPDX-License-Identifier: BSD-3-Clause OR MIT\nMIT License", licences._automaton())
    assert found["base_labels"] == "mit" and found["labels"] == "bsd-3-clause,mit" and found["n_base"] == 1


def test_prose_after_a_tag_is_no_licence():
    # invented lines after the tag
    for line in ("See LICENSE file", "mitigated by law", "NONE", "NOASSERTION", "The usual terms apply", ""):
        assert licences.evaluate(line) == (set(), 0.0)
    assert licences.evaluate("MIT, see LICENSE") == ({"mit"}, 0.2)
    assert licences.evaluate("Acme-1.0 */")[0] == {"acme-1.0"}
    assert licences.evaluate("NONE OR MIT")[0] == {"mit"}
