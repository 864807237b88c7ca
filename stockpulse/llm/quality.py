"""Quality rules for documents: counts within each text, and lines common to a host.

A line that stands in many documents of one host is boilerplate.  Lines are
hashed, and the documents that hold each one are counted per host.  Boilerplate
goes from all documents but the first that holds it, and a document that
mostly consists of it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.llm import texts as tx

#: A line is boilerplate in more than this many documents of a host,
LEAST_DOCS = 20
#: and in more than this share of them.
SHARE = 0.01
#: A document with a larger share of boilerplate words is rejected.
DEPLETED = 0.5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

_SYMBOLS = ~tx.lookup(b"#*$%&|<>")
_COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _lines(texts: tx.Texts, words: tx.Words) -> tuple[tx.Words, np.ndarray, np.ndarray]:
    """Lines that hold a word, with the first word of each and the one after its last."""
    lines = texts.words(tx.lookup(b"\n"))
    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    filled = last > first
    return tx.Words(texts, lines.starts[filled], lines.ends[filled]), first[filled], last[filled]


def text_counts(texts: tx.Texts) -> dict[str, np.ndarray]:
    """The counts of ``quality`` that need one text alone."""
    words = texts.words(tx.lookup(tx.WHITESPACE))
    lines, _, _ = _lines(texts, words)
    inside = tx.lookup(tx.WHITESPACE)[texts.bytes] & ((texts.bytes & 0xC0) != 0x80)
    own = lines.hashes(tx.byte_codes()) ^ tx.mix(lines.rows().astype(np.uint64))
    _, first = np.unique(own, return_index=True)
    distinct = np.bincount(lines.rows()[first], minlength=len(texts))
    whole = np.maximum(words.counts - WINDOW + 1, 0)
    at, row = tx.ranges(words.bounds[:-1], whole), np.repeat(np.arange(len(texts)), whole)
    repeated = np.zeros(len(words) + 1, np.int64)
    if len(at):
        windows = tx.windows(words.hashes(tx.byte_codes()), WINDOW)[at] ^ tx.mix(row.astype(np.uint64))
        _, which, uses = np.unique(windows, return_inverse=True, return_counts=True)
        again = at[uses[which] > 1]
        repeated[again] += 1
        repeated[again + WINDOW] -= 1
    return {"n_words": words.counts, "word_chars": _per_row(inside, texts.bounds),
            "n_symbols": _per_row(_SYMBOLS[texts.bytes], texts.bounds), "n_dup_lines": lines.counts - distinct,
            "n_repeat_words": _per_row(np.cumsum(repeated)[:-1] > 0, words.bounds)}


def _line_keys(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each filled line's row, hash and number of words.

    Lines count as equal whatever the case of A-Z, the digits and the white space around.
    """
    words = texts.words(tx.lookup(tx.WHITESPACE))
    lines, first, last = _lines(texts, words)
    codes = tx.byte_codes(lower=True)
    codes[48:58] = codes[48]
    keys = tx.mix(tx.span_hashes(texts.bytes, words.starts[first], words.ends[last - 1], codes)) if len(first) else \
        np.zeros(0, np.uint64)
    return lines.rows(), keys, last - first


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.slices(batches):
        yield pa.record_batch({"doc_id": part["doc_id"], "mark": part["mark"], **text_counts(tx.Texts(part["text"]))})


def _held_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line of a host in a slice: its documents there, and the first."""
    for part in tx.slices(batches):
        row, keys, _ = _line_keys(tx.Texts(part["text"]))
        host, doc = part["host"].to_numpy(), part["doc_id"].to_numpy()
        keys = tx.mix(keys ^ host[row].view(np.uint64))
        order = np.lexsort((doc[row], keys))
        keys, row = keys[order], row[order]
        new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
        once = new | np.r_[True, row[1:] != row[:-1]][:len(keys)]
        starts = np.flatnonzero(new)
        docs = np.add.reduceat(once.astype(np.int64), starts) if len(starts) else starts
        yield pa.record_batch({"line": keys[starts].view(np.int64), "host": host[row[starts]], "docs": docs,
                               "first": doc[row[starts]]})


def _own_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's distinct lines, with the words of all places where they stand."""
    for part in tx.slices(batches):
        row, keys, words = _line_keys(tx.Texts(part["text"]))
        keys = tx.mix(keys ^ part["host"].to_numpy()[row].view(np.uint64))
        order = np.lexsort((keys, row))
        keys, row, words = keys[order], row[order], words[order]
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])][:len(keys)])
        words = np.add.reduceat(words, first) if len(first) else words
        row = row[first]
        yield pa.record_batch({"line": keys[first].view(np.int64), "doc_id": part["doc_id"].to_numpy()[row],
                               "mark": part["mark"].to_numpy()[row], "words": words.astype(np.int32)})


def _marked(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(tx.LAST_ID)).alias("doc_id"), F.xxhash64("text", "source").alias("mark"),
                       F.xxhash64("source").alias("host"), "text")


def _boilerplate(marked: DataFrame) -> DataFrame:
    """Per document, the boilerplate lines that it loses and their words."""
    common = (marked.select("host", "doc_id", "text")
              .mapInArrow(_held_lines, "line long, host long, docs long, first long")
              .groupBy("line").agg(F.sum("docs").alias("docs"), F.min("first").alias("first"), F.min("host").alias("host"))
              .where(F.col("docs") > LEAST_DOCS))
    hosts = marked.groupBy("host").agg(F.count("*").alias("host_docs"))
    common = common.join(hosts, "host").where(F.col("docs") > SHARE * F.col("host_docs")).select("line", "first")
    own = marked.mapInArrow(_own_lines, "line long, doc_id long, mark long, words int")
    # a set, as a document that stands in the table twice loses each line once
    held = (own.join(common, "line").where("doc_id != first").groupBy("doc_id", "mark")
            .agg(F.collect_set(F.struct("line", "words")).alias("held")))
    words = F.aggregate("held", F.lit(0).cast("long"), lambda total, line: total + line["words"])
    return held.select("doc_id", "mark", words.alias("common_words"), F.col("held.line").alias("lines"))


def _judged(marked: DataFrame) -> DataFrame:
    counts = marked.select("doc_id", "mark", "text").mapInArrow(
        _counted, "doc_id long, mark long, " + ", ".join(f"{c} long" for c in _COUNTS))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    common = F.coalesce("common_words", F.lit(0))
    return (counts.join(_boilerplate(marked), ["doc_id", "mark"], "left")
            .withColumns({"base_failed": failed, "n_common_words": common,
                          "kept": ~failed & (common <= DEPLETED * F.col("n_words"))}))


def quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``doc_id, text, source``.

    Words are runs of anything but white space.  Returns ``doc_id``; ``n_words``;
    ``word_chars``, the characters in words; ``n_symbols``, those among
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in 5-word sequences that the text holds twice or
    more; ``base_failed``, for under 10 words or over 20 % repeated ones;
    ``kept``; and ``n_common_words``, the words of boilerplate lines.

    A null text has no words.  A null source is a host of its own.  A null
    ``doc_id`` counts as the largest and stays null.
    """
    return _judged(_marked(docs)).select(
        F.nullif("doc_id", F.lit(tx.LAST_ID)).alias("doc_id"), *_COUNTS, "base_failed", "kept", "n_common_words")


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.slices(batches):
        kept = part["text"].to_pylist()
        cut = np.flatnonzero(part["lines"].is_valid().to_numpy(zero_copy_only=False)).tolist()
        if cut:
            texts = tx.Texts(part["text"])
            row, keys, _ = _line_keys(texts)
            keys = tx.mix(keys ^ part["host"].to_numpy()[row].view(np.uint64)).view(np.int64)
            starts = np.searchsorted(row, np.arange(len(part) + 1))
            for i in cut:
                gone = np.isin(keys[starts[i]:starts[i + 1]], part["lines"][i].values.to_numpy()).tolist()
                filled = iter(gone)
                kept[i] = "\n".join(line for line in kept[i].split("\n")
                                    if not line.strip(" \t\r\v\f") or not next(filled))
        yield pa.record_batch({"rest": part["rest"], "text": pa.array(kept, pa.string())})


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``quality`` keeps, without their boilerplate lines.

    The columns stay; ``n_chars``, where there is one, is the new text's length.
    """
    marked = _marked(docs)
    verdict = (_judged(marked).where("kept").select(F.col("doc_id").alias("of_doc"), F.col("mark").alias("of_mark"), "lines")
               .dropDuplicates(["of_doc", "of_mark"]))
    rest = [f for f in docs.schema if f.name != "text"]
    whole = docs.select(F.struct(*[F.col(f"`{f.name}`") for f in rest]).alias("rest"), "text",
                        F.xxhash64("source").alias("host"), F.coalesce("doc_id", F.lit(tx.LAST_ID)).alias("of_doc"),
                        F.xxhash64("text", "source").alias("of_mark"))
    left = (whole.join(verdict.hint("shuffle_hash"), ["of_doc", "of_mark"]).select("rest", "text", "host", "lines")
            .mapInArrow(_strip, T.StructType().add("rest", T.StructType(rest)).add("text", "string")))
    out = left.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
