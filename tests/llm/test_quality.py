"""Quality counts against a plain count, and the removal of boilerplate lines."""

import re
from collections import Counter

from stockpulse.llm import quality
from tests.llm.cases import SCHEMA, documents, words


def brute_force(text):
    text, w = text or "", words(text)
    seen, same = set(), 0
    for line in text.split("\n"):
        if words(line):
            same += line in seen
            seen.add(line)
    uses = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    again = {i + k for i in range(len(w) - 4) if uses[tuple(w[i:i + 5])] > 1 for k in range(5)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), same, len(again)


def test_counts_equal_plain_counts(spark):
    rows = documents(1, 80)
    rows += [(9001, "a | b\na | b\n\n \n é#é\r\na | b", None, None, 0), (None, "x " * 30, None, None, 0), rows[20], rows[20]]
    out = quality.quality(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out)
    assert got == sorted((str(i), *brute_force(t)) for i, t, *_ in rows)
    for r in out:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_boilerplate_goes_from_all_but_the_first(spark):
    def body(i):
        return " ".join(f"w{i}x{k}" for k in range(30))

    menu = "Home about us 2024 contact and a few more menu words here"
    rows = [(i, f"{body(i)}\n {menu.upper()} \n\n{'x' * (i + 1)}", "en", "a", 0) for i in range(30)]
    rows += [(100 + i, menu, "en", "a", 0) for i in range(5)]
    rows += [(200 + i, f"{menu}\n{body(i)}", "en", "b", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id for r in quality.quality(docs).collect() if not r.kept} == set(range(100, 105))
    left = {r.doc_id: r for r in quality.kept_documents(docs).collect()}
    assert set(left) == {r[0] for r in rows if not 100 <= r[0] < 200}
    assert left[0].text == rows[0][1] and left[7].text == f"{body(7)}\n\n{'x' * 8}" and left[205].text == rows[40][1]
    assert left[7].n_chars == len(left[7].text) and left[7].source == "a"


def test_repeated_rows_lose_boilerplate_once(spark):
    menu = "Home about us and a few more menu words here"
    rows = [(i, "\n".join([menu, " ".join(f"w{i}x{k}" for k in range(20))]), "en", "a", 0) for i in range(30)]
    docs = spark.createDataFrame([*rows, rows[7], rows[7], (*rows[7][:3], "b", 0)], SCHEMA)
    out = [r for r in quality.quality(docs).collect() if r.doc_id == 7]
    assert sorted(r.n_common_words for r in out) == [0, 10, 10, 10] and all(r.kept for r in out)
    assert sum(r.doc_id == 7 for r in quality.kept_documents(docs).collect()) == 4


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.quality(docs).collect() == [] and quality.kept_documents(docs).collect() == []
