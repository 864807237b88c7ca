"""Alignment of the tokens that two tokenizers cut the same text into.

The places where tokens of both end cut a text into groups, and all tokens of a group
belong together.  The two sorted lists of token ends are merged in pieces of equal
work: a binary search on each diagonal of the merge grid finds where a piece begins, so
that no piece waits for another.  A piece gives the ends that both lists have; a group
that goes over the border of pieces ends where the next common end is found.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stockpulse.llm import texts as tx
from stockpulse.llm.lookups import GROUP_SLICES, Lookup, numbers, one_list, slice_number
from stockpulse.llm.packing import Encoder, chunks
from stockpulse.llm.shared import write_once

SLICE_BYTES = 1_000_000
#: Token ends that a piece of the merge takes.
PIECE = 128
#: Links of a group that are listed one by one.
SHORT = 256
#: A pair's key has these bits for each token id, then free ones for the text.
_ID, _TEXT = 20, 24
_IDS = np.uint64(2 ** _ID - 1)
#: Ids of the first tokenizer are multiplied by it, so that the leading bits of keys are spread evenly.
_SPREAD = np.uint64(0x9E375)


def default_tokenizers() -> tuple[str, str]:
    """The byte-level and the piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


class PieceEncoder(Encoder):
    """Piece ids of texts that start with a space, which the model adds itself.

    No piece goes on after a word into the next space, so chunks can be encoded alone.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.widths = None
        self.forget()

    def chunks(self, texts: tx.Texts) -> tx.Words:
        return chunks(texts, b" ")

    def fresh(self, some: list[str]) -> list[list[int]]:
        found = self.model.encode([text[1:] for text in some], num_threads=1)
        # a space at a text's end stands alone, and the model adds none to nothing
        return [ids or [self.model.piece_to_id("▁")] for ids in found]


class TokenBytes:
    """The bytes that each token stands for."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[tx.ranges(self.starts[ids], self.sizes[ids])]


def _byte_level(encoder: Encoder) -> TokenBytes:
    """Tokens are written with a printable character for each byte; those outside ASCII and Latin-1 follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
    names = {i: token for token, i in encoder.tokenizer.get_vocab().items()}
    return TokenBytes([bytes(byte.get(c, 63) for c in names.get(i, "")) for i in range(max(names) + 1)])


def _pieces(encoder: PieceEncoder) -> TokenBytes:
    model = encoder.model
    return TokenBytes([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                       else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())])


@lru_cache(1)
def _tokenizers(first: str, second: bytes):
    a, b = Encoder(first), PieceEncoder(second)
    spellings = _byte_level(a), _pieces(b)
    return (a, b), spellings, _digits(max(len(s.sizes) for s in spellings))


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of all numbers that both have; each is strictly rising."""
    diagonal = np.arange(0, len(a) + len(b), PIECE)
    # how many of the first ``diagonal`` numbers of the merged list come from ``a``, which goes first where both have one
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    last = np.iinfo(np.int64).max
    a, b = np.r_[a, last], np.r_[b, last]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        more = open_ & (a[middle] <= b[diagonal - middle - 1])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    i, j = low, diagonal - low
    found = np.zeros((PIECE, len(diagonal)), bool)
    places = np.zeros((2, PIECE, len(diagonal)), np.int32)
    for step in range(PIECE):
        from_a = a[i] <= b[j]
        # ``a`` has just given the same number, maybe at the end of the piece before
        found[step] = ~from_a & (i > 0) & (a[i - 1] == b[j])
        places[0, step], places[1, step] = i - 1, j
        i, j = np.minimum(i + from_a, len(a) - 1), j + ~from_a
    return places[0].T[found.T].astype(np.int64), places[1].T[found.T].astype(np.int64)


class Aligned:
    """The groups of texts' tokens, and the pairs of ids that each text's groups link.

    ``keys`` are the distinct pairs, ``uses`` the number of texts that link each; ``text``
    and ``times`` say which texts these are, pair by pair, and how often each links it.
    """

    def __init__(self, ids: list[np.ndarray], sizes: list[np.ndarray], counts: list[np.ndarray]):
        self.ids, self.counts = ids, counts
        ends = common_ends(*[np.cumsum(s) for s in sizes])
        self.held = [np.diff(np.r_[-1, e]) for e in ends]
        text_ends = np.cumsum(counts[0])
        text = np.searchsorted(text_ends, ends[0], "right")
        links = self.held[0] * self.held[1]
        self.groups = np.bincount(text, minlength=len(text_ends))
        self.links = np.zeros(len(text_ends), np.int64)
        np.add.at(self.links, text, links)
        a = (ids[0].astype(np.uint64) * _SPREAD & _IDS) << np.uint64(64 - _ID)
        b = ids[1].astype(np.uint64) << np.uint64(_TEXT)
        short = links <= SHORT
        codes, times = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for some in (short, ~short):
            groups = np.flatnonzero(some)
            if not len(groups):
                continue
            first, second = ((e[groups] + 1 - h[groups], h[groups]) for e, h in zip(ends, self.held))
            own = tx.ranges(*first)
            own_a, own_b, n_a, n_b = a[own], b, 1, np.ones(1, np.int64)
            start, size = np.repeat(second[0], first[1]), np.repeat(second[1], first[1])
            of = np.repeat(text[groups], first[1])
            if some is not short:
                # equal ids of a long group are linked together
                group, other = np.repeat(groups, first[1]), tx.ranges(*second)
                (_, at, n_a), (of_b, at_b, n_b) = (
                    np.unique(np.stack([g.astype(np.uint64), x]), axis=1, return_index=True, return_counts=True)
                    for g, x in ((group, own_a), (np.repeat(groups, second[1]), b[other])))
                own_a, own_b, of = own_a[at], b[other][at_b], of[at]
                start, stop = (np.searchsorted(of_b[0], group[at].astype(np.uint64), side) for side in ("left", "right"))
                size = stop - start
            at = tx.ranges(start, size)
            code = np.repeat(own_a | of.astype(np.uint64), size) | own_b[at]
            if some is short:
                code.sort()
                new = np.flatnonzero(np.r_[True, code[1:] != code[:-1]][:len(code)])
                codes.append(code[new])
                times.append(np.diff(np.r_[new, len(code)]))
            else:
                codes.append(code)
                times.append(np.repeat(n_a, size) * n_b[at])
        code, which = np.unique(np.concatenate(codes), return_inverse=True)
        self.times = np.zeros(len(code), np.int64)
        np.add.at(self.times, which, np.concatenate(times))
        self.text = (code & np.uint64(2 ** _TEXT - 1)).astype(np.int32)
        self.keys, self.uses = np.unique(code >> np.uint64(_TEXT) << np.uint64(_TEXT), return_counts=True)

    def spelled(self, digits: np.ndarray) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``digits`` has a row for each id, with a last column for the mark."""
        ends = [np.cumsum(h) for h in self.held]
        ids = np.empty(sum(map(len, self.ids)), np.int64)
        for own, held, before in zip(self.ids, self.held, (ends[1] - self.held[1], ends[0])):
            ids[np.arange(len(own)) + np.repeat(before, held)] = own
        out = digits[ids]
        out[:, -1] = ord(",")
        out[ends[0] + ends[1] - self.held[1] - 1, -1] = ord("|")
        out[ends[0] + ends[1] - 1, -1] = ord(";")
        shown = out > 0
        ends = np.r_[0, np.cumsum(shown.sum(1))][np.cumsum(self.counts[0] + self.counts[1])]
        raw = out[shown].tobytes()
        return [raw[a:b - 1] if b > a else b"" for a, b in zip(np.r_[0, ends].tolist(), ends.tolist())]


def _digits(n: int) -> np.ndarray:
    """The decimal digits of the first ``n`` numbers, after zeros, and an empty column."""
    width = len(str(n))
    return np.frombuffer("".join(f"{i:>{width}}\0" for i in range(n)).replace(" ", "\0").encode(), np.uint8).reshape(n, width + 1)


_LISTS = ["keys", "uses", "doc_id", "n_a", "n_b", "n_groups", "n_links"]
_SLICE = f"slice long, {', '.join(f'{c} array<long>' for c in _LISTS)}, groups_sha256 array<string>, text array<int>, times array<long>"


def _align(first: str, second: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, spellings, digits = _tokenizers(first, second)
        for n, part in enumerate(tx.slices(batches, most=SLICE_BYTES)):
            text = pc.fill_null(part["text"], "").cast(pa.large_string())
            texts = tx.Texts(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), text, pa.scalar("", pa.large_string())))
            sizes = np.diff(texts.bounds)
            good = sizes > 1
            ids, counts = [], []
            for encoder, spelling in zip(encoders, spellings):
                found, bounds = encoder.tokens(texts)
                ends = np.r_[0, np.cumsum(spelling.sizes[found])][bounds]
                same = np.diff(ends) == sizes
                own = np.repeat(same, np.diff(bounds))
                differs = spelling.spell(found[own]) != texts.bytes[np.repeat(same, sizes)]
                wrong = np.searchsorted(np.cumsum(sizes * same), np.flatnonzero(differs), "right")
                same[wrong] = False
                good &= same
                ids.append(found.astype(np.int64))
                counts.append(np.diff(bounds))
            ids = [i[np.repeat(good, c)] for i, c in zip(ids, counts)]
            counts = [c * good for c in counts]
            done = Aligned(ids, [s.sizes[i] for s, i in zip(spellings, ids)], counts)
            digests = ["" if not ok else hashlib.sha256(line).hexdigest() for ok, line in zip(good.tolist(), done.spelled(digits))]
            yield pa.record_batch({
                "slice": [slice_number(n)], "keys": one_list(done.keys.view(np.int64)),
                "uses": one_list(done.uses),
                "doc_id": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["doc_id"]),
                "n_a": one_list(counts[0]), "n_b": one_list(counts[1]), "n_groups": one_list(done.groups),
                "n_links": one_list(done.links), "groups_sha256": pa.array([digests], pa.list_(pa.string())),
                "text": one_list(done.text), "times": one_list(done.times)})
    return run


def _best(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Twice each pair's number of documents, plus one where its first id has no pair with more."""
    of = keys >> np.uint64(64 - _ID)
    new = np.r_[True, of[1:] != of[:-1]]
    most = np.maximum.reduceat(documents, np.flatnonzero(new))
    return 2 * documents + (documents == most[np.cumsum(new) - 1])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            sums = np.zeros((2, len(batch["doc_id"][row])), np.int64)
            if batch["values"][row].is_valid:
                text, times, uses, values = (numbers(batch[c], row) for c in ("text", "times", "uses", "values"))
                for k, value in enumerate((values & 1, values >> 1)):
                    np.add.at(sums[k], text, times * np.repeat(value, uses))
            columns = {c: batch[c][row].values for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
            yield pa.record_batch(columns | {"n_best": sums[0], "count_sum": sums[1]})


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a piece model (B) lie over each text.

    Both cut the text with a space before it.  A link is a token of A and one of B in the
    same group; the count of two ids is the number of documents that link them.  Returns,
    for each row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``;
    ``n_links``; ``n_best``, the links whose count is the highest of their A id;
    ``count_sum``, the counts of all links; and ``groups_sha256``, a digest of the ids by group.

    A text that is null or empty, or that either tokenizer doesn't give back to the byte,
    has no tokens: zeros and an empty digest.  Repeated rows count as documents of their own.
    """
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        run = _align(a.read(), b.read())
    slices = write_once(docs.select("doc_id", "text").mapInArrow(run, _SLICE), "aligned", GROUP_SLICES)
    values = Lookup(slices, _best).values()
    return slices.drop("keys").join(values.hint("shuffle_hash"), "slice", "left").mapInArrow(
        _counted, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
