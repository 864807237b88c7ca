"""Removal of long passages that an earlier document already holds.

Every window of ``window`` words is looked up by its hash among those of all
documents before it, and neighbouring hits join to a repeated span.  This stands in
for a relative Lempel-Ziv parse, whose greedy longest match against one document can
miss a window that another one holds.

The windows are indexed in blocks.  A window's block is named by its minimizer,
the smallest hash among its 16-word sequences, so that equal windows always
meet, and a run of neighbouring windows travels together as one row.  Within a
block every window is looked up, so spans are exact.  A block that holds many of the corpus's runs, such as one of a
notice on every page, is dealt out by single windows instead, of which each
slice of the input passes on only its first; what the slice itself shows to be
repeated travels as whole spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.llm import texts as tx

SEQUENCE = 16
#: A block with more than this share of all runs is dealt out by window; so there are fewer than 5,000.
LARGE_BLOCK = 1 / 5000


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of each ``n`` consecutive values, by doubling."""
    total, width = len(values) - n + 1, 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:total], values[n - width:n - width + total])


class _Runs:
    """The runs of windows with one minimizer, over a slice of texts."""

    def __init__(self, texts: tx.Texts, window: int):
        words = texts.words(tx.lookup(tx.WHITESPACE))
        whole = np.maximum(words.counts - window + 1, 0)
        at = tx.ranges(words.bounds[:-1], whole)
        row = np.repeat(np.arange(len(texts)), whole)
        if not len(at):
            self.windows = self.blocks = np.zeros(0, np.uint64)
            self.first = self.row = self.start = np.zeros(0, np.int64)
            return
        hashes = words.hashes(tx.byte_codes())
        self.windows = tx.windows(hashes, window)[at]
        sequence = min(SEQUENCE, window)
        blocks = _least(tx.windows(hashes, sequence), window - sequence + 1)[at]
        self.first = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]) | (row[1:] != row[:-1])])
        self.blocks, self.row = blocks[self.first], row[self.first]
        self.start = at[self.first] - words.bounds[self.row]


def _blocks(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            block, runs = np.unique(_Runs(tx.Texts(part["text"]), window).blocks, return_counts=True)
            yield pa.record_batch({"block": block.view(np.int64), "runs": runs})
    return run


def _stretches(row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last of each run of neighbouring windows, which come by row and place."""
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] - start[:-1] > 1)][:len(row)])
    return first, np.r_[first[1:], len(row)][:len(first)] - 1


def _runs(window: int, large: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            runs = _Runs(tx.Texts(part["text"]), window)
            doc, mark = part["doc_id"].to_numpy(), part["mark"].to_numpy()
            ends = np.r_[runs.first[1:], len(runs.windows)]
            hot = np.isin(runs.blocks, large)
            counts = (ends - runs.first)[~hot]
            row = runs.row[~hot]
            yield pa.record_batch({
                "block": runs.blocks[~hot].view(np.int64), "doc_id": doc[row], "mark": mark[row],
                "start": runs.start[~hot].astype(np.int32), "end": pa.nulls(len(row), pa.int32()),
                "windows": tx.pack(runs.windows[tx.ranges(runs.first[~hot], counts)], np.r_[0, np.cumsum(counts)])})
            if not hot.any():
                continue
            counts = (ends - runs.first)[hot]
            at, row = tx.ranges(runs.first[hot], counts), np.repeat(runs.row[hot], counts)
            start = tx.ranges(runs.start[hot], counts).astype(np.int32)
            order = np.lexsort((doc[row], runs.windows[at]))
            at, row, start = at[order], row[order], start[order]
            found = runs.windows[at]
            new = np.r_[True, found[1:] != found[:-1]]
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            known = doc[row] != doc[row[first]]
            # a window of the slice's first document goes on; later ones are repeats already
            once = ~known & (new | (row != np.r_[-1, row[:-1]]) | (start != np.r_[-1, start[:-1]]))
            yield pa.record_batch({
                "block": found[once].view(np.int64), "doc_id": doc[row[once]], "mark": mark[row[once]], "start": start[once],
                "end": pa.nulls(int(once.sum()), pa.int32()), "windows": tx.pack(found[once], np.arange(once.sum() + 1))})
            row, start = row[known], start[known]
            order = np.lexsort((start, row))
            row, start = row[order], start[order]
            first, last = _stretches(row, start)
            yield pa.record_batch({
                "block": tx.mix((doc[row[first]] ^ mark[row[first]]).view(np.uint64)).view(np.int64), "doc_id": doc[row[first]],
                "mark": mark[row[first]], "start": start[first], "end": start[last] + np.int32(window),
                "windows": pa.nulls(len(first), pa.binary())})
    return run


def _repeats(window: int):
    """Spans whose windows an earlier document of the same block holds; rows come sorted by block."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        held = table["windows"].combine_chunks()
        values, bounds = tx.unpack(held)
        doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        counts = np.diff(bounds)
        row = np.repeat(np.arange(len(counts)), counts)
        block = table["block"].to_numpy()
        group = np.cumsum(np.r_[False, block[1:] != block[:-1]])
        values = values ^ tx.mix(group[row].astype(np.uint64))
        order = np.lexsort((doc[row], values))
        sorted_values, sorted_doc = values[order], doc[row[order]]
        new = np.r_[True, sorted_values[1:] != sorted_values[:-1]] if len(order) else np.zeros(0, bool)
        repeated = np.zeros(len(order), bool)
        if len(order):
            repeated[order] = sorted_doc != sorted_doc[np.flatnonzero(new)[np.cumsum(new) - 1]]
        place = tx.ranges(start.astype(np.int64), counts)
        hit = np.flatnonzero(repeated)
        first, last = (hit[at] for at in _stretches(row[hit], place[hit]))
        known = np.flatnonzero(held.is_null().to_numpy(zero_copy_only=False))
        rows, ends = np.r_[row[first], known], table["end"].combine_chunks().take(pa.array(known)).to_numpy(zero_copy_only=False)
        return pa.record_batch({
            "doc_id": doc[rows], "mark": table["mark"].to_numpy()[rows],
            "start": np.r_[place[first], start[known]].astype(np.int32),
            "end": np.r_[place[last] + window, ends].astype(np.int32)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch["block"].to_numpy()
            last = int(np.searchsorted(block, block[-1]))
            if last or rest and rest[-1]["block"][0].as_py() != block[-1]:
                yield spans(pa.Table.from_batches([*rest, batch.slice(0, last)]))
                rest = []
            rest.append(batch.slice(last))
        if rest:
            yield spans(pa.Table.from_batches(rest))
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans' words out of each text, each with the white space after it."""
    for part in tx.slices(batches):
        texts = tx.Texts(part["text"])
        words = texts.words(tx.lookup(tx.WHITESPACE))
        removed, kept, spans = np.zeros(len(part), np.int64), part["text"], part["spans"]
        cut = np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False))
        if len(cut):
            kept = kept.to_pylist()
        for i in cut.tolist():
            gone = np.zeros(words.counts[i] + 1, np.int64)
            for span in spans[i].as_py():
                gone[span["start"]] += 1
                gone[span["end"]] -= 1
            stays = np.cumsum(gone)[:-1] == 0
            removed[i] = len(stays) - stays.sum()
            starts = np.r_[texts.bounds[i], words.starts[words.bounds[i] + 1:words.bounds[i + 1]], texts.bounds[i + 1]]
            left = texts.bytes[starts[0]:starts[-1]][np.repeat(stays, np.diff(starts))]
            kept[i] = left.tobytes().decode("utf-8")
        yield pa.record_batch({"rest": part["rest"], "text": pa.array(kept, pa.string()),
                               "n_words": words.counts, "n_removed": removed})


def _large_blocks(marked: DataFrame, window: int) -> np.ndarray:
    """The blocks with more than ``LARGE_BLOCK`` of all runs; that share bounds their number."""
    seen = Observation()
    most = (marked.mapInArrow(_blocks(window), "block long, runs long").groupBy("block")
            .agg(F.sum("runs").alias("runs")).observe(seen, F.sum("runs").alias("total"))
            .orderBy(F.desc("runs")).limit(int(1 / LARGE_BLOCK)).collect())
    total = seen.get["total"] or 0
    return np.array([row.block for row in most if row.runs > LARGE_BLOCK * total], np.int64).view(np.uint64)


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with the words removed that repeat an earlier document, and their numbers.

    A window is ``window`` consecutive words (runs of anything but white space) of
    one text.  A word goes if a window that covers it also stands in a document
    with a smaller ``doc_id``; all windows are judged on the input.  The columns
    of ``docs`` stay, with the shortened ``text``; long columns ``n_words`` and
    ``n_removed`` are added, or take the place of columns of these names.

    A null text stays null and has no words.  Repeats within one document stay.
    Rows that share a ``doc_id`` count as one document, whatever their texts; a
    null ``doc_id`` counts as the largest.
    """
    doc_id = F.coalesce("doc_id", F.lit(tx.LAST_ID))
    marked = docs.select(doc_id.alias("doc_id"), "text", F.xxhash64("text").alias("mark"))
    large = _large_blocks(marked, window)
    runs = (marked.mapInArrow(_runs(window, large), "block long, doc_id long, mark long, start int, end int, windows binary")
            .repartition("block").sortWithinPartitions("block"))
    spans = (runs.mapInArrow(_repeats(window), "doc_id long, mark long, start int, end int")
             .groupBy(F.col("doc_id").alias("of_doc"), F.col("mark").alias("of_mark"))
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    rest = [f for f in docs.schema if f.name not in ("text", "n_words", "n_removed")]
    whole = docs.select(F.struct(*[F.col(f"`{f.name}`") for f in rest]).alias("rest"), "text",
                        doc_id.alias("of_doc"), F.xxhash64("text").alias("of_mark"))
    schema = (T.StructType().add("rest", T.StructType(rest)).add("text", "string")
              .add("n_words", "long").add("n_removed", "long"))
    cut = (whole.join(spans.hint("shuffle_hash"), ["of_doc", "of_mark"], "left")
           .select("rest", "text", "spans").mapInArrow(_cut, schema))
    order = [F.col(c) if c == "text" else F.col("rest")[c].alias(c)
             for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*order, "n_words", "n_removed")


def distinct_text(docs: DataFrame, window: int = 50) -> DataFrame:
    """``without_repeats`` with the columns of ``docs`` alone, and without documents that it empties.

    ``n_chars``, where there is one, is the new text's length.
    """
    left = without_repeats(docs, window).where("n_words > n_removed or n_removed = 0")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])
