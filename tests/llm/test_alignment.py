"""Aligned tokens against plain loops over each text."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockpulse.llm import alignment, jobs, lookups
from tests.llm.cases import SCHEMA, documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
ODD = ["a  b\n\nc \n d\te", " x", "x ", " ", "   ", "\n", "été à la x", "<|endoftext|> <s> <0x41> </s>", "東京 \U0001f600b 東京東京",
       "a▁b ▁", "\x00\x01", "=" * 3000, "aaaa" * 500 + " b", "don't 'll 12345", "ａ ﬁ é", "x\r\ny"]


@pytest.fixture(scope="module")
def encoded():
    """The token bytes and ids of both tokenizers, from their own encoders over the whole text."""
    first, second = alignment.default_tokenizers()
    a, b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    names = alignment._byte_level(alignment.Encoder(a.to_str()))

    def run(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        pieces = [b.id_to_piece(i) for i in ids[1]]
        return ids, ([names.spell(np.array([i])).tobytes() for i in ids[0]],
                     [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids[1], pieces)])
    return run


def groups_of(text, encoded):
    if not text:
        return []
    ids, spelled = encoded(text)
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return []
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
    out, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(end) + 1 for e in ends]
        out.append([ids[k][at[k]:to[k]] for k in (0, 1)])
        at = to
    return out


def plain(rows, encoded):
    aligned = [(i, groups_of(text, encoded)) for i, text in rows]
    links = [Counter((a, b) for one, two in groups for a in one for b in two) for _, groups in aligned]
    count = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for (i, groups), own in zip(aligned, links):
        line = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        yield (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
               sum(n for pair, n in own.items() if count[pair] == most[pair[0]]), sum(n * count[pair] for pair, n in own.items()),
               hashlib.sha256(line.encode()).hexdigest() if groups else "")


def test_common_ends_of_any_lists():
    rng = np.random.default_rng(5)
    for n in [0, 1, 2, 5, 30, 400]:
        for m in [0, 1, 3, 50, 900]:
            a, b = (np.sort(rng.choice(2000, size, replace=False)) for size in (n, m))
            i, j = alignment.common_ends(a, b)
            assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_equals_plain_loops(spark, monkeypatch, tmp_path, encoded):
    monkeypatch.setattr(lookups, "BUCKET_KEYS", 500)
    rows = [(i, text) for i, text, *_ in documents(3)]
    rows += [(100_000 + i, text) for i, text in enumerate(ODD)] + [(None, "x y"), (None, None), rows[40], rows[40]]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    out = jobs.token_alignment(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, out))) == sorted(map(str, plain(rows, encoded)))


def test_no_rows(spark):
    assert alignment.aligned_tokens(spark.createDataFrame([], SCHEMA), *alignment.default_tokenizers()).collect() == []
