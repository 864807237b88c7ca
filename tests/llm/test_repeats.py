"""Removal of repeated passages against a search of every window."""

import pytest

from stockpulse.llm import repeats
from tests.llm.cases import SCHEMA, documents, words


def brute_force(rows, window):
    first = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, text, *_ in rows:
        w = words(text)
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    return sorted(out)


@pytest.mark.parametrize("window,seed,share", [(50, 1, 1 / 5000), (50, 2, 1), (20, 3, 1 / 50), (7, 4, 1 / 5000)])
def test_equals_search_of_every_window(spark, monkeypatch, window, seed, share):
    monkeypatch.setattr(repeats, "LARGE_BLOCK", share)
    rows = documents(seed, 60)
    out = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), window)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "n_removed"]
    got = sorted((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in out.collect())
    assert got == brute_force(rows, window)
    assert any(r[2] for r in got)


def test_kept_text_is_unchanged(spark):
    """White space, columns with the names used inside, null ids and null texts stay as they are."""
    passage = " ".join(f"p{i}" for i in range(6))
    rows = [(1, f"a\n{passage}\tb ", 7, None), (2, f" x  {passage}\n\ny", 8, 1), (None, passage, 9, 2), (3, None, 1, 3)]
    out = repeats.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string, mark long, spans long"), 5)
    got = {r.doc_id: (r.text, r.mark, r.spans, r.n_removed) for r in out.collect()}
    assert got == {1: (rows[0][1], 7, None, 0), 2: (" x  y", 8, 1, 6), None: ("", 9, 2, 6), 3: (None, 1, 3, 0)}


def test_no_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
