"""Packing of documents into token sequences, related documents together.

Related documents of the whole corpus are first brought together (see ``related``).
Each partition is then packed in shards of bounded size.  A shard has an
inverted index over its documents' tokens.  The document at the start of a window
is its seed: the unused documents with the highest BM25 scores for the seed's most
telling tokens follow it, until the window is full.  The last one is cut there,
and its rest starts the next window and is its seed.  Only a partition's last
sequence can fall short of the window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockpulse.llm import related
from stockpulse.llm import texts as tx

#: Tokens of a shard, and documents; a longer document is a shard of its own.
SHARD_TOKENS = 1_500_000
SHARD_DOCS = 3_000
#: Tokens of a seed that are looked up.
QUERY_TOKENS = 24
#: A token in a larger share of a shard's documents tells nothing.
COMMON = 0.1
#: Chunks whose tokens a worker remembers.
REMEMBERED = 1_000_000
#: Bytes of chunks that are encoded as one text.
JOINED = 4096
K1, B = 1.2, 0.75
END = 0


def default_tokenizer() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chunks(texts: tx.Texts, breaks: bytes = b" \n") -> tx.Words:
    """Spans that cover each text and that byte-level BPE encodes independently.

    The pre-tokenizer always starts a token at a single space or line break between
    two other characters; ``breaks`` says which of them to cut at.  White space outside
    ASCII is left within a chunk.
    """
    data = np.r_[np.zeros(3, np.uint8), texts.bytes, np.zeros(1, np.uint8)]
    blank = (data == 32) | ((data >= 9) & (data <= 13)) | ((data >= 28) & (data <= 31))
    lead = (data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3)
    # a character that may be white space ends before, or starts after
    odd = blank | lead
    before = blank[2:-2] | lead[1:-3] | lead[:-4]
    here = ~tx.lookup(breaks)[texts.bytes]
    cut = np.zeros(len(texts.bytes) + 1, bool)
    cut[:-1] = here & ~before & ~odd[4:]
    cut[texts.bounds] = True
    starts = np.flatnonzero(cut[:-1])
    return tx.Words(texts, starts, np.r_[starts[1:], len(texts.bytes)][:len(starts)])


class Encoder:
    """Token ids of texts, with those of chunks seen before kept by hash."""

    def __init__(self, tokenizer: str):
        # a task has one core, and a pool of threads in each costs more than it saves
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes of each token, as byte-level BPE writes every byte as one character; None if chunks can't be joined.
        self.widths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = [np.zeros(0, np.uint32)]
        self.held = 0

    def chunks(self, texts: tx.Texts) -> tx.Words:
        return chunks(texts)

    def fresh(self, some: list[str]) -> list[list[int]]:
        """The token ids of chunks that weren't seen before."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]

    def encode_chunks(self, texts: tx.Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of chunks, and how many each has.

        Chunks are joined, as one call for each costs more than its tokens.  Where a text
        begins or ends, there may be no break that keeps two chunks apart.
        """
        bounds = np.r_[0, np.cumsum(ends - starts)]
        raw = texts.bytes[tx.ranges(starts, ends - starts)].tobytes()

        def encoded(cuts: list[int]) -> tuple[np.ndarray, np.ndarray]:
            found = self.fresh([raw[a:b].decode() for a, b in zip(cuts, cuts[1:])])
            return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(ids) for ids in found])

        if self.widths is not None:
            edge = np.zeros(len(texts.bytes) + 1, bool)
            edge[texts.bounds] = True
            apart = edge[starts[1:]] | edge[ends[:-1]] | (np.diff(bounds[:-1] // JOINED) > 0)
            ids, _ = encoded([0, *bounds[1:-1][apart].tolist(), len(raw)])
            after = np.r_[0, np.cumsum(self.widths[ids])]
            at = np.searchsorted(after, bounds)
            if after[-1] == len(raw) and (after[at] == bounds).all():
                return ids, np.diff(at)
        return encoded(bounds.tolist())

    def encode(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, each text's with ``END`` after them, and the texts' bounds."""
        tokens, bounds = self.tokens(texts)
        return np.insert(tokens, bounds[1:], END), bounds + np.arange(len(bounds))

    def tokens(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the texts' bounds."""
        words = self.chunks(texts)
        keys, first, which = np.unique(words.hashes(tx.byte_codes()), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            ids, sizes = self.encode_chunks(texts, words.starts[first[new]], words.ends[first[new]])
            self.ids = [np.concatenate([*self.ids, ids])]
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.starts = np.insert(self.starts, at[new], self.held + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.held += int(sizes.sum())
            at = np.searchsorted(self.keys, keys)
        at = at[which]
        sizes = self.sizes[at]
        return self.ids[0][tx.ranges(self.starts[at], sizes)], np.r_[0, np.cumsum(sizes)][words.bounds]


@lru_cache(1)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


class Index:
    """A BM25 index over the tokens of a shard's documents."""

    def __init__(self, docs: list[np.ndarray]):
        sizes = np.array([len(d) for d in docs])
        pairs, uses = np.unique((np.repeat(np.arange(len(docs)), sizes).astype(np.int64) << 32)
                                | np.concatenate(docs).astype(np.int64), return_counts=True)
        doc, token = pairs >> 32, pairs & 0xFFFFFFFF
        order = np.argsort(token, kind="stable")
        self.doc = doc[order]
        self.bounds = np.searchsorted(token[order], np.arange(int(token.max()) + 2))
        holders = np.diff(self.bounds)
        idf = np.log(1 + (len(docs) - holders + 0.5) / (holders + 0.5))
        idf[holders > max(2, COMMON * len(docs))] = 0
        weight = idf[token] * uses * (K1 + 1) / (uses + K1 * (1 - B + B * sizes[doc] / sizes.mean()))
        self.weight = weight[order]
        # the tokens that tell most about each document
        telling = np.lexsort((-weight, doc))
        starts = np.searchsorted(doc, np.arange(len(docs) + 1))
        self.query = [token[telling[a:min(a + QUERY_TOKENS, b)]] for a, b in zip(starts, starts[1:])]
        self.unused = np.ones(len(docs), bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share telling tokens with the seed, the best first."""
        starts = self.bounds[self.query[seed]]
        at = tx.ranges(starts, self.bounds[self.query[seed] + 1] - starts)
        scores = np.bincount(self.doc[at], self.weight[at], len(self.unused)) * self.unused
        near = np.flatnonzero(scores)
        return near[np.argsort(-scores[near], kind="stable")]


def ordered(docs: list[np.ndarray], window: int, filled: int) -> Iterator[int]:
    """The documents in the order in which they fill windows, the first of which holds ``filled`` tokens."""
    index, following = Index(docs), 0
    near: Iterator[int] = iter(())
    for _ in docs:
        doc = next((int(d) for d in near if index.unused[d]), None)
        if doc is None:
            while not index.unused[following]:
                following += 1
            doc = following
        index.unused[doc] = False
        yield doc
        before, filled = filled, filled + len(docs[doc])
        if before == 0 or filled >= window:
            near = iter(index.neighbours(doc))
        filled %= window


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _pack(tokenizer: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer), TaskContext.get()
        sequence, filled = (task.partitionId() if task else 0) << 40, 0

        def shard(ids: list, docs: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence, filled
            rows = []
            for k in ordered(docs, window, filled):
                tokens, start = docs[k], 0
                while start < len(tokens):
                    length = min(len(tokens) - start, window - filled)
                    rows.append((ids[k], start, length, tokens[start:start + length].tobytes(), len(tokens), sequence, filled))
                    start, filled = start + length, filled + length
                    if filled == window:
                        sequence, filled = sequence + 1, 0
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)

        ids, docs, held = [], [], 0
        for part in tx.slices(batches):
            tokens, bounds = encoder.encode(tx.Texts(part["text"]))
            for doc_id, a, b in zip(part["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                if docs and (held + b - a > SHARD_TOKENS or len(docs) == SHARD_DOCS):
                    yield shard(ids, docs)
                    ids, docs, held = [], [], 0
                ids.append(doc_id)
                docs.append(tokens[a:b])
                held += b - a
        if docs:
            yield shard(ids, docs)
    return run


def packed(docs: DataFrame, tokenizer_path: str, window: int = 1024) -> DataFrame:
    """Every document's tokens in sequences of ``window`` tokens.

    Returns a row for each piece of a document: ``doc_id``; ``start``, the tokens
    of the document before it; ``length``; ``tokens``, its ids as little-endian
    unsigned 32-bit numbers; ``doc_tokens``, all of the document's, with the id 0
    that ends it; ``sequence_id`` and ``offset``, its place.  Sequences have no gaps;
    the last one of each partition may be shorter than the window.

    A null or empty text is one token, the end.  Repeated rows are packed each time,
    and a null ``doc_id`` stays null.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    return related.together(docs).mapInArrow(
        _pack(tokenizer, window), "doc_id long, start long, length long, tokens binary, doc_tokens long, "
                                  "sequence_id long, offset long")
