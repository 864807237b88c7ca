"""Segmentation into pieces: round trips, best paths and sampled shares."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockpulse.llm import pieces
from stockpulse.llm.texts import Texts
from tests.llm.cases import SCHEMA, documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(pieces.default_model())


def odd_rows():
    rows = [(i, t) for i, t, *_ in documents(2, 20)]
    return rows + [(9000, "▁a ▁  b\n\n 東京 \U0001f600 \x00\t"), (9001, "é" * 5000), (None, "no id"), rows[14]]


def test_round_trip_is_lossless_and_repeatable(spark, vocabulary):
    docs = spark.createDataFrame(odd_rows(), "doc_id long, text string")
    out = pieces.decode(pieces.encode(docs, vocabulary, seed=3), vocabulary).collect()
    assert sorted((str(r.doc_id), r.text) for r in out) == sorted((str(i), t or "") for i, t in odd_rows())
    again = pieces.encode(docs.repartition(5), vocabulary, seed=3).collect()
    assert sorted((str(r.doc_id), r.pieces) for r in out) == sorted((str(r.doc_id), r.pieces) for r in again)
    other = pieces.encode(docs, vocabulary, seed=4).collect()
    assert sorted((str(r.doc_id), r.pieces) for r in out) != sorted((str(r.doc_id), r.pieces) for r in other)
    assert pieces.encode(spark.createDataFrame([], SCHEMA), vocabulary).collect() == []


def segmentations(word, scores):
    if not word:
        yield (), 0.0
    for n in range(1, len(word) + 1):
        if word[:n] in scores:
            for rest, score in segmentations(word[n:], scores):
                yield (word[:n], *rest), score + scores[word[:n]]


def score_table(vocabulary):
    data, b = vocabulary.data.tobytes(), vocabulary.bounds
    return {data[b[i]:b[i + 1]]: s for i, s in zip(vocabulary.ids, vocabulary.scores)}


def test_counts_follow_the_best_path(spark, vocabulary):
    scores = score_table(vocabulary)
    rng = random.Random(6)
    words = [" " + "".join(rng.choices("etaoiné", k=rng.randrange(1, 8))) for _ in range(60)]
    out = pieces.token_counts(spark.createDataFrame([(i, w) for i, w in enumerate(words)], "doc_id long, text string"), vocabulary)
    for r in out.collect():
        ways = list(segmentations(words[r.doc_id].encode(), scores))
        top = max(s for _, s in ways)
        assert r.n_tokens in {len(w) for w, s in ways if s > top - 1e-9} and r.n_pretokens == 1
    all_rows = spark.createDataFrame(odd_rows(), "doc_id long, text string")
    assert sorted(r.n_bytes for r in pieces.token_counts(all_rows, vocabulary).collect()) == sorted(
        len((t or "").encode()) for _, t in odd_rows())


def best_count(text, vocabulary, scores):
    """The fewest and most pieces of the best paths through the whole text."""
    best = [(0.0, {0})] + [(-math.inf, set())] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - vocabulary.longest), end):
            if text[start:end] in scores:
                score, counts = best[start][0] + scores[text[start:end]], {n + 1 for n in best[start][1]}
                if score > best[end][0] + 1e-9:
                    best[end] = score, counts
                elif score > best[end][0] - 1e-9:
                    best[end] = best[end][0], best[end][1] | counts
    return best[-1][1]


def test_pieces_cross_long_words_and_runs_of_spaces(spark, vocabulary):
    texts = ["東京都の天気は晴れです" * 12, "def f():\n        return 1\n                x  y", "https://example.org/" + "path/of/things-" * 30,
             "   ", "été" * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = score_table(vocabulary)
    for r in pieces.token_counts(docs, vocabulary).collect():
        assert r.n_tokens in best_count(texts[r.doc_id].encode(), vocabulary, scores)


def test_samples_follow_the_probabilities(vocabulary):
    scores, word, n = score_table(vocabulary), b" then", 40_000
    ways = {w: math.exp(s) for w, s in segmentations(word, scores)}
    total = sum(ways.values())
    ids, bounds = pieces.sample(Texts(pa.array([word.decode()] * n)), np.arange(n), vocabulary, 1)
    data, b = vocabulary.data.tobytes(), vocabulary.bounds
    seen = Counter(tuple(data[b[i]:b[i + 1]] for i in ids[x:y]) for x, y in zip(bounds, bounds[1:]))
    for way, weight in ways.items():
        share = weight / total
        assert abs(seen[way] / n - share) < 5 * math.sqrt(share / n) + 1e-4
