"""Unigram segmentation of texts into the pieces of a SentencePiece vocabulary.

A text falls into pre-tokens, each a run of spaces or a line break with what follows
it.  No piece of the vocabulary goes on from another character to a space or line break.
The distinct pre-tokens of a slice go into a trie of their prefixes; a node's
forward score joins the scores of all pieces that end there with those of the
nodes where they start, and is found once for all pre-tokens that share the prefix.

* Token counts follow the best path to each pre-token's last node.
* Sampled encoding sums over all paths, then walks back from the last node and
  draws each piece by its share of the node's score.

A piece's probability follows Zipf's law over its rank in the vocabulary.  Every
byte is a piece as well, so any text has a path and decodes to itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm import texts as tx

#: Prefixes whose pieces are looked up together, at least.
LOOKED_UP = 100_000
#: A byte's log probability below that of the rarest piece.
BYTE_PENALTY = 5.0
SLICE = 1_000_000


@dataclass
class Vocabulary:
    """Pieces by id, as bytes with a plain space for the word mark, and their log probabilities."""

    data: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """Read a SentencePiece model with byte pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        pieces, scores, rank = [], np.full(n, -np.inf), 0
        for i in range(n):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                pieces.append(bytes([int(text[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces.append(b"")
            else:
                rank += 1
                pieces.append(text.replace("▁", " ").encode())
                scores[i] = -np.log(rank)
        scores -= np.log(np.exp(scores).sum())
        of_bytes = [i for i in range(n) if model.is_byte(i)]
        scores[of_bytes] = scores[np.isfinite(scores)].min() - BYTE_PENALTY
        data = np.frombuffer(b"".join(pieces), np.uint8)
        bounds = np.r_[0, np.cumsum([len(p) for p in pieces])]
        keys = tx.span_hashes(data, bounds[:-1], bounds[1:], tx.byte_codes())
        usable = np.flatnonzero(np.isfinite(scores))
        # of equal pieces, such as a letter and its byte, the likelier one counts
        order = usable[np.lexsort((-scores[usable], keys[usable]))]
        order = order[np.r_[True, keys[order][1:] != keys[order][:-1]]]
        return Vocabulary(data, bounds, keys[order], order.astype(np.int32), scores[order], int(np.diff(bounds).max()))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the pieces, joined."""
        starts = self.bounds[ids]
        return self.data[tx.ranges(starts, self.bounds[ids + 1] - starts)]


def pretokens(texts: tx.Texts) -> tx.Words:
    """Spans that cover each text, cut before line breaks and runs of spaces."""
    data = texts.bytes
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = (data == 32) | (data == 10)
    cut[1:-1] &= (data[1:] != 32) | (data[:-1] != 32)
    cut[texts.bounds] = True
    starts = np.flatnonzero(cut[:-1])
    return tx.Words(texts, starts, np.r_[starts[1:], len(data)][:len(starts)])


class Trie:
    """The prefixes of some spans, by depth, with the pieces that end at each."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary):
        codes, sizes = tx.byte_codes(), ends - starts
        depth = tx.ranges(np.ones(len(sizes), np.int64), sizes)
        begin = np.repeat(starts, sizes)
        prefix = tx.mix(tx.span_hashes(data, begin, begin + depth, codes) + depth.astype(np.uint64))
        _, place, node = np.unique(prefix, return_index=True, return_inverse=True)
        by_depth = np.argsort(depth[place], kind="stable")
        number = np.empty(len(place), np.int64)
        number[by_depth] = np.arange(len(place))
        place, node = place[by_depth], number[node]
        self.last = node[np.cumsum(sizes) - 1]
        self.depth = depth[place]
        reach, edges = np.minimum(self.depth, vocabulary.longest), []
        step = max(LOOKED_UP, len(data) // 10)
        for first in range(0, len(place), step):
            some = reach[first:first + step]
            of = first + np.repeat(np.arange(len(some)), some)
            size = reach[of] - tx.ranges(np.zeros(len(some), np.int64), some)  # the longest piece first
            end = begin[place[of]] + self.depth[of]
            keys = tx.span_hashes(data, end - size, end, codes)
            at = np.minimum(np.searchsorted(vocabulary.keys, keys), len(vocabulary.keys) - 1)
            known = vocabulary.keys[at] == keys
            edges.append((of[known], size[known], at[known]))
        #: For each edge: its node, the node before its piece (the root comes last), and the piece.
        self.node, size, at = (np.concatenate(part) for part in zip(*edges))
        self.before = np.where(self.depth[self.node] == size, len(place), node[place[self.node] - size])
        self.piece, self.score = vocabulary.ids[at], vocabulary.scores[at]
        self.first = np.searchsorted(self.node, np.arange(len(place) + 1))
        levels = np.searchsorted(self.depth, np.arange(1, self.depth[-1] + 2)) if len(place) else np.zeros(1, int)
        self.levels = list(zip(levels[:-1].tolist(), levels[1:].tolist()))

    def best_counts(self) -> np.ndarray:
        """The number of pieces on the best path to each span's end; of equal paths, the one with longer last pieces."""
        best, count = np.zeros(len(self.depth) + 1), np.zeros(len(self.depth) + 1, np.int64)
        for a, b in self.levels:
            edges = slice(self.first[a], self.first[b])
            scores, starts = best[self.before[edges]] + self.score[edges], self.first[a:b] - self.first[a]
            best[a:b] = np.maximum.reduceat(scores, starts)
            top = np.flatnonzero(scores == np.repeat(best[a:b], np.diff(self.first[a:b + 1])))
            chosen = top[np.searchsorted(top, starts)]
            count[a:b] = count[self.before[edges][chosen]] + 1
        return count[self.last]

    def shares(self) -> np.ndarray:
        """For each edge, the node's number plus the summed probability of its edges up to this one."""
        total, upto = np.zeros(len(self.depth) + 1), np.zeros(len(self.node))
        for a, b in self.levels:
            edges = slice(self.first[a], self.first[b])
            scores, starts = total[self.before[edges]] + self.score[edges], self.first[a:b] - self.first[a]
            fan = np.diff(self.first[a:b + 1])
            most = np.maximum.reduceat(scores, starts)
            weight = np.exp(scores - np.repeat(most, fan))
            sums = np.add.reduceat(weight, starts)
            total[a:b] = most + np.log(sums)
            weight /= np.repeat(sums, fan)
            run = np.cumsum(weight)
            upto[edges] = run - np.repeat(run[starts] - weight[starts], fan)
        upto[self.first[1:] - 1] = 1.0
        return upto + self.node


def _distinct(words: tx.Words, vocabulary: Vocabulary) -> tuple[Trie, np.ndarray]:
    _, first, which = np.unique(words.hashes(tx.byte_codes()), return_index=True, return_inverse=True)
    return Trie(words.texts.bytes, words.starts[first], words.ends[first], vocabulary), which


def sample(texts: tx.Texts, keys: np.ndarray, vocabulary: Vocabulary, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of a random segmentation of each text, and the texts' bounds among them."""
    words = pretokens(texts)
    if not len(words):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    trie, which = _distinct(words, vocabulary)
    shares, node = trie.shares(), trie.last[which]
    place = tx.ranges(np.zeros(len(texts), np.int64), words.counts).astype(np.uint64)
    state = tx.mix(tx.mix(keys.astype(np.int64).view(np.uint64) + np.uint64(seed))[words.rows()] + place)
    live, steps = np.arange(len(words)), []
    while len(live):
        state = tx.mix(state + np.uint64(0x9E3779B97F4A7C15))
        drawn = (state >> np.uint64(11)).astype(np.float64) * 2.0**-53
        edge = np.searchsorted(shares, node + drawn, "right")
        edge = np.clip(edge, trie.first[node], trie.first[node + 1] - 1)
        steps.append((live, trie.piece[edge]))
        node = trie.before[edge]
        more = node < len(trie.depth)
        live, node, state = live[more], node[more], state[more]
    counts = np.zeros(len(words), np.int64)
    for live, _ in steps:
        counts[live] += 1
    end = np.cumsum(counts)
    out = np.empty(end[-1], np.int32)
    for k, (live, piece) in enumerate(steps):
        out[end[live] - 1 - k] = piece
    return out, np.r_[0, end][words.bounds]


def default_model() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encode(vocabulary: Vocabulary, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, most=SLICE):
            ids, bounds = sample(tx.Texts(part["text"]), part["key"].to_numpy(), vocabulary, seed)
            yield pa.record_batch({"doc_id": part["doc_id"],
                                   "pieces": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))})
    return run


def _decode(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part["pieces"].flatten().to_numpy()
                counts = part["pieces"].value_lengths().fill_null(0).to_numpy()
                sizes = np.r_[0, np.cumsum(vocabulary.bounds[ids + 1] - vocabulary.bounds[ids])]
                offsets = sizes[np.r_[0, np.cumsum(counts)]].astype(np.int64)
                text = pa.Array.from_buffers(pa.large_string(), len(counts), [
                    None, pa.py_buffer(offsets), pa.py_buffer(vocabulary.decode(ids))]).cast(pa.string())
                yield pa.record_batch({"doc_id": part["doc_id"], "pieces": part["pieces"], "text": text})
    return run


def encode(docs: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> DataFrame:
    """A sampled segmentation of every text: ``doc_id`` and ``pieces``, an array of piece ids.

    The sample depends on ``doc_id``, the text and ``seed`` alone.  A null or empty
    text has no pieces; a null ``doc_id`` samples as the largest and stays null.
    """
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(tx.LAST_ID)).alias("key"))
    return keyed.mapInArrow(_encode(vocabulary, seed), "doc_id long, pieces array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``text``, exactly as it was encoded; null pieces give an empty text."""
    return encoded.select("doc_id", "pieces").mapInArrow(
        _decode(vocabulary), "doc_id long, pieces array<int>, text string")


def _count(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, most=SLICE):
            words = pretokens(tx.Texts(part["text"]))
            sums = np.zeros(len(words) + 1, np.int64)
            if len(words):
                trie, which = _distinct(words, vocabulary)
                np.cumsum(trie.best_counts()[which], out=sums[1:])
            yield pa.record_batch({"doc_id": part["doc_id"], "n_bytes": np.diff(words.texts.bounds),
                                   "n_pretokens": words.counts, "n_tokens": np.diff(sums[words.bounds])})
    return run


def token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The length of every text in bytes, pre-tokens and pieces of its best segmentation.

    Rows are independent: repeated rows and null ids come out as they are, and a
    null text counts as empty.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _count(vocabulary), "doc_id long, n_bytes long, n_pretokens long, n_tokens long")
