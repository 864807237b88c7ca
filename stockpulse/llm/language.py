"""Log-probabilities of texts from a log-bilinear model of their words.

The corpus is read once into slices of word numbers.  The counts of all training words
give a smoothed unigram model.  The neural model predicts symbols: the most frequent
words, and classes of all other words by their last letters; a word of a class has its share
of the class by count, so every word has a probability, and all of them add up to one.

The two symbols before a word give a vector, the sum of a context vector for each, whose
products with all symbols' vectors are their scores.  The vectors are learned by
noise-contrastive estimation: tell the word that follows from words drawn by frequency.
Each task learns from its own slices, and the tasks' results are averaged after each
round.  For scoring, the sums over all symbols that normalise the scores come from one
matrix product for all pairs of symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm import texts as tx
from stockpulse.llm.lookups import GROUP_SLICES, Lookup, numbers, one_list, slice_number
from stockpulse.llm.shared import write_once

SLICE_BYTES = 2_000_000
#: Words that are symbols of their own; the rest falls into 256 classes.
WORDS = 768
_CLASSES = 256
#: The key of the token that ends each text.
END = 2**63 + 0xE0D00
SMOOTH = 0.1
WIDTH = 24
ROUNDS = 2
BATCH = 2048
NOISE = 48
RATE = 0.05


def word_keys(words: tx.Words) -> np.ndarray:
    """A hash of each word, with A-Z in lower case, whose last byte is the class of the word's last letters."""
    small = np.arange(256, dtype=np.uint8)
    small[65:91] += 32
    data = np.r_[np.uint8(0), small[words.texts.bytes]]
    before = np.where(words.ends - words.starts > 1, data[words.ends - 1], 0)
    ending = tx.mix((data[words.ends].astype(np.uint64) << np.uint64(8)) + before.astype(np.uint64) + np.uint64(1))
    return (words.hashes(tx.byte_codes(lower=True)) & ~np.uint64(_CLASSES - 1)) | (ending & np.uint64(_CLASSES - 1))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for n, part in enumerate(tx.slices(batches, most=SLICE_BYTES)):
        words = tx.Texts(part["text"]).words(tx.lookup(tx.WHITESPACE))
        keys, tokens = np.unique(np.insert(word_keys(words), words.bounds[1:], np.uint64(END)), return_inverse=True)
        counts = words.counts + 1
        learned = np.repeat(~part["held_out"].to_numpy(zero_copy_only=False), counts)
        yield pa.record_batch({
            "slice": [slice_number(n)], "keys": one_list(keys.view(np.int64)),
            "uses": one_list(np.bincount(tokens[learned], minlength=len(keys)).astype(np.int64)),
            "doc_id": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["doc_id"]),
            "held_out": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["held_out"]),
            "counts": one_list(counts.astype(np.int64)), "tokens": one_list(tokens.astype(np.int32))})


@dataclass
class Symbols:
    """What the model predicts: frequent words, then classes; with the smoothed count of each."""

    words: np.ndarray
    mass: np.ndarray
    #: Training tokens, and distinct ones.
    total: int
    distinct: int

    @staticmethod
    def of(lookup: Lookup) -> "Symbols":
        each = (lookup.totals().select(F.explode(F.arrays_zip("distinct", "totals")).alias("w"))
                .select(F.col("w.distinct").alias("key"), F.col("w.totals").alias("n")).where("n > 0"))
        most = each.orderBy(F.desc("n"), "key").limit(WORDS).collect()
        classes = each.groupBy(F.col("key").bitwiseAND(_CLASSES - 1).alias("class")).agg(
            F.sum("n").alias("n"), F.count("*").alias("words")).collect()
        own = np.array([row.key for row in most], np.int64).view(np.uint64)
        order = np.argsort(own)
        counts = np.array([row.n for row in most], np.int64)
        rest = np.full(_CLASSES, SMOOTH)
        for row in classes:
            rest[row["class"]] += row.n + SMOOTH * row.words
        np.subtract.at(rest, (own & np.uint64(_CLASSES - 1)).astype(np.int64), counts + SMOOTH)
        # of a class whose words are all symbols, unseen words are left
        mass = np.r_[counts[order] + SMOOTH, np.maximum(rest, SMOOTH)]
        return Symbols(own[order], mass, sum(row.n for row in classes), sum(row.words for row in classes))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The symbol of each key."""
        other = len(self.words) + (keys & np.uint64(_CLASSES - 1)).astype(np.int64)
        if not len(self.words):
            return other
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at, other)


def contexts(symbols: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The last and the second last symbol before each one; ``end`` stands before a text."""
    start = np.cumsum(counts) - counts
    last, second = np.r_[end, symbols[:-1]], np.r_[end, end, symbols[:-2]][:len(symbols)]
    last[start] = second[start] = end
    second[(start + 1)[counts > 1]] = end
    return last, second


class Model:
    """Vectors of symbols, as one array: after the last symbol, after the second last one, as the next one with its bias."""

    def __init__(self, symbols: Symbols):
        n = len(symbols.mass)
        self.vectors = np.zeros((3, n, WIDTH + 1), np.float32)
        self.vectors[2, :, :WIDTH] = np.random.default_rng(1).normal(0, 0.3, (n, WIDTH))
        self.share = (symbols.mass / symbols.mass.sum()).astype(np.float32)
        self.vectors[2, :, WIDTH] = np.log(self.share)

    def learn(self, last: np.ndarray, second: np.ndarray, following: np.ndarray, rng: np.random.Generator, speed: np.ndarray, rate: float) -> None:
        """One step of noise-contrastive estimation; ``speed`` sums up squared gradients and slows steps down."""
        one, two, out = self.vectors
        noise = rng.choice(len(self.share), NOISE, p=self.share / self.share.sum(dtype=np.float64))
        odds = np.log(NOISE * self.share)
        context = one[last] + two[second]
        context[:, WIDTH] = 1
        target, other = out[following], out[noise]
        wrong = 1 / (1 + np.exp((context * target).sum(1) - odds[following]))
        taken = -1 / (1 + np.exp(odds[noise] - context @ other.T))
        to_context = wrong[:, None] * target + taken @ other
        to_context[:, WIDTH] = 0
        step = np.zeros_like(self.vectors)
        for k, (rows, values) in enumerate(((last, to_context), (second, to_context), (following, wrong[:, None] * context))):
            order = np.argsort(rows.astype(np.uint16), kind="stable")
            rows = rows[order]
            starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            step[k, rows[starts]] = np.add.reduceat(values[order], starts)
        np.add.at(step[2], noise, taken.T @ context)
        speed += step * step
        self.vectors += rate * step / np.sqrt(speed + 1e-6)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log-scores of all symbols after each last and each second last one, and of both the log-sum over all symbols."""
        one, two, out = self.vectors.astype(np.float64)
        first, other = one[:, :WIDTH] @ out[:, :WIDTH].T, two[:, :WIDTH] @ out[:, :WIDTH].T + out[:, WIDTH]
        tops = first.max(1, keepdims=True), other.max(1, keepdims=True)
        total = np.exp(first - tops[0]) @ np.exp(other - tops[1]).T
        return first, other, np.log(total) + tops[0] + tops[1].T


def _learn(symbols: Symbols, model: Model, turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, speed, seen = np.random.default_rng(turn), np.zeros_like(model.vectors), 0
        end = int(symbols(np.array([END], np.uint64))[0])
        for batch in batches:
            for row in range(batch.num_rows):
                counts = numbers(batch["counts"], row)
                found = symbols(numbers(batch["keys"], row).view(np.uint64))[numbers(batch["tokens"], row)]
                learned = np.flatnonzero(np.repeat(~numbers(batch["held_out"], row), counts))
                last, second = contexts(found, counts, end)
                rng.shuffle(learned)
                for at in np.array_split(learned, -(-len(learned) // BATCH)) if len(learned) else ():
                    model.learn(last[at], second[at], found[at], rng, speed, RATE / 4 ** turn)
                seen += len(learned)
        if seen:
            kind, symbol = np.indices(model.vectors.shape[:2]).reshape(2, -1)
            yield pa.record_batch({"kind": kind.astype(np.int32), "symbol": symbol.astype(np.int32), "seen": np.full(len(kind), seen),
                                   "vector": pa.array(list(model.vectors.reshape(len(kind), -1)), pa.list_(pa.float32()))})
    return run


def _score(symbols: Symbols, model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, other, norm = model.tables()
        end, log_mass = int(symbols(np.array([END], np.uint64))[0]), np.log10(symbols.mass)
        everything = np.log10(symbols.total + SMOOTH * (symbols.distinct + 1))
        for batch in batches:
            for row in range(batch.num_rows):
                counts, tokens, uses = (numbers(batch[c], row) for c in ("counts", "tokens", "values"))
                found = symbols(numbers(batch["keys"], row).view(np.uint64))[tokens]
                last, second = contexts(found, counts, end)
                own = np.log10(uses + SMOOTH)[tokens]
                chance = (first[last, found] + other[second, found] - norm[last, second]) / np.log(10) - log_mass[found] + own
                starts = np.cumsum(counts) - counts
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][row].values, "held_out": batch["held_out"][row].values, "n_tokens": counts,
                    "n_known": np.add.reduceat((uses > 0)[tokens].astype(np.int64), starts),
                    "base_score": np.add.reduceat(own - everything, starts), "score": np.add.reduceat(chance, starts)})
    return run


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every text, learned from the rows where ``held_out`` is false.

    Reads ``doc_id`` and ``text``.  Tokens are runs of anything but white space, with A-Z
    in lower case, and one end for each text.  Returns, per row: ``doc_id``; ``held_out``;
    ``n_tokens``; ``n_known``, those that training texts hold; ``train_tokens``, the number
    of tokens learned from; ``base_score``, by the smoothed unigram model; and ``score``, by
    the neural one.

    A null or empty text is its end alone.  Where ``held_out`` is null, the row is held out.
    Repeated rows are learned from and scored each time.
    """
    slices = write_once(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out")).mapInArrow(
        _read, "slice long, keys array<long>, uses array<long>, doc_id array<long>, held_out array<boolean>, "
               "counts array<long>, tokens array<int>"), "word-slices", GROUP_SLICES)
    lookup = Lookup(slices, lambda keys, totals: totals)
    symbols = Symbols.of(lookup)
    model = Model(symbols)
    sums = [F.sum(F.col("vector")[k] * F.col("seen")) / F.sum("seen") for k in range(WIDTH + 1)]
    for turn in range(ROUNDS):
        learned = slices.select("keys", "counts", "held_out", "tokens").mapInArrow(
            _learn(symbols, model, turn), "kind int, symbol int, seen long, vector array<float>")
        for kind, symbol, vector in learned.groupBy("kind", "symbol").agg(F.array(*sums)).collect():
            model.vectors[kind, symbol] = vector
    return (slices.drop("uses").join(lookup.values().hint("shuffle_hash"), "slice")
            .mapInArrow(_score(symbols, model), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(symbols.total).cast("long")))
