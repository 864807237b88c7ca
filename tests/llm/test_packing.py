"""Packed sequences hold every token once, in full windows."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockpulse.llm import packing
from stockpulse.llm.texts import Texts
from tests.llm.cases import SCHEMA, documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_chunks_encode_as_the_whole_text(plain):
    texts = ["a  b\n\nc \n d\te", " x", "x ", "été  à la　 x  y", "it's 12 o'clock, isn't it ?!", "\n", " \n ", "a\r\nb c",
             "<|endoftext|> a <|endoftext|>", "東京 \U0001f600 b", "a \x85b", "\x1c a\x1fb c", None, "", "a  b", "don 't", "x\n'll y"]
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    for _ in range(2):
        ids, bounds = encoder.encode(Texts(pa.array(texts)))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain(t) + [0] for t in texts]


def test_a_task_encodes_on_its_own_core(monkeypatch):
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()
    # set first, so that the variable is put back after the test
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    packing.Encoder(tokenizer)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "true"  # a user's own choice stays
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    packing.Encoder(tokenizer)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_every_token_has_one_place(spark, monkeypatch, plain):
    monkeypatch.setattr(packing, "SHARD_DOCS", 50)
    rows = documents(4, 60)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    out = packing.packed(docs, packing.default_tokenizer(), 256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in out:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        own = sorted(by_doc.pop(i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(bytes(r.tokens) for r in own), "<u4").tolist() == plain(text) + [0]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.doc_tokens == len(plain(text)) + 1 and r.length * 4 == len(r.tokens) for r in own)
    assert not by_doc
    sizes = []
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        sizes.append(sum(n for _, n in places))
    assert max(sizes) <= 256 and sum(size < 256 for size in sizes) <= 2


def test_related_documents_share_a_window():
    rng = np.random.default_rng(1)
    topics = [rng.integers(1000 * k, 1000 * k + 60, (10, 50)).astype(np.uint32) for k in range(1, 9)]
    docs = [topics[k % 8][k // 8] for k in range(80)]
    order = list(packing.ordered(docs, 500, 0))
    assert sorted(order) == list(range(80))
    assert sum(a % 8 == b % 8 for a, b in zip(order, order[1:])) >= 70


def test_related_documents_meet_across_partitions(spark):
    rng = np.random.default_rng(2)
    # invented words: 40 topics of 5 documents, one in each input partition
    rows = [(40 * k + topic, " ".join(f"t{topic}w{w}" if w % 2 else f"common{w}" for w in rng.integers(0, 60, 60)))
            for k in range(5) for topic in range(40)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 5), "doc_id long, text string")
    out = packing.packed(docs, packing.default_tokenizer(), 1024).collect()
    windows = defaultdict(set)
    for r in out:
        windows[r.sequence_id].add(r.doc_id)
    beside = {d for held in windows.values() for d in held if any(e != d and e % 40 == d % 40 for e in held)}
    assert len(beside) >= 180


def test_no_rows(spark):
    assert packing.packed(spark.createDataFrame([], SCHEMA), packing.default_tokenizer()).collect() == []


def test_new_chunks_are_encoded_together(monkeypatch):
    """Many words need few calls, and texts that end in blanks or start without one keep their own tokens."""
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    texts = ["alpha  ", " beta", "gamma\n", "\ndelta", "don", "'t", "  ", "é ", " é", "12", "34 "]
    texts += [" ".join(f"word{i}" for i in range(2000))]
    plain = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    asked, fresh = [], encoder.fresh
    monkeypatch.setattr(encoder, "fresh", lambda some: asked.extend(some) or fresh(some))
    tokens, bounds = encoder.tokens(Texts(pa.array(texts)))
    assert [tokens[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == plain
    assert len(asked) < 50
