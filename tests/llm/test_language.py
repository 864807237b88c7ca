"""Text scores: the unigram part against plain counts, the model by its normalisation and on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from stockpulse.llm import jobs, language
from stockpulse.llm.texts import Texts
from tests.llm.cases import SCHEMA, documents


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_counts_and_unigram_scores(spark, tmp_path):
    rows = documents(9, 50) + [(7_000_001, "Été", None, None, 3), (7_000_001, "Été", None, None, 3)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, *_ in rows}
    count = Counter(t for i, text, *_ in rows if not held[i] for t in tokens(text))
    total, distinct = sum(count.values()), len(count)
    want = sorted((i, held[i], len(tokens(text)), sum(count[t] > 0 for t in tokens(text)), total,
                   sum(math.log10((count[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(text))) for i, text, *_ in rows)
    out = sorted(jobs.text_scores(spark, str(tmp_path)).collect())
    assert [tuple(r)[:5] for r in out] == [w[:5] for w in want]
    assert np.allclose([r.base_score for r in out], [w[5] for w in want], rtol=1e-12)
    assert all(r.score < 0 for r in out)


def test_probabilities_after_any_two_symbols_add_up_to_one():
    symbols = language.Symbols(np.arange(300, dtype=np.uint64) << np.uint64(8), np.ones(556), 300, 300)
    model = language.Model(symbols)
    model.vectors += np.random.default_rng(3).normal(0, 1, model.vectors.shape)
    first, other, norm = model.tables()
    for last, second in [(0, 0), (5, 300), (555, 2)]:
        assert abs(np.exp(first[last] + other[second] - norm[last, second]).sum() - 1) < 1e-9


def test_contexts_start_anew_with_each_text():
    last, second = language.contexts(np.array([1, 2, 9, 9, 3, 9]), np.array([3, 1, 2]), 9)
    assert last.tolist() == [9, 1, 2, 9, 9, 3] and second.tolist() == [9, 9, 1, 9, 9, 9]


def test_class_of_a_word_is_that_of_its_last_letters():
    words = Texts(pa.array(["walking TALKING g", "x"])).words(language.tx.lookup(b" "))
    a, b, c, d = language.word_keys(words) & np.uint64(255)
    assert a == b and len({int(a), int(c), int(d)}) == 3


def test_learns_which_words_follow(spark):
    rng = random.Random(1)
    # invented texts in two "languages" that share no words
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(60)}" for _ in range(60))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = language.scored(docs, docs["doc_id"] % 5 == 0).where("held_out").collect()
    gained = sum(r.score - r.base_score for r in out) / sum(r.n_tokens for r in out)
    assert gained > 0.15  # half of log10(2), which is all that the languages tell


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (None, None, 2)], "doc_id long, text string, n long")
    assert language.scored(docs.limit(0), docs["doc_id"] > 0).collect() == []
    assert [(r.n_known, r.train_tokens) for r in language.scored(docs, docs["n"] > 0).collect()] == [(0, 0), (0, 0)]
