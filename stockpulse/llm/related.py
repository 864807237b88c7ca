"""An order of documents in which related ones follow each other, over the whole corpus.

Each text is known by its words with the smallest hashes, so that texts with many words
in common are known by the same ones.  The texts known by each word are counted over the
corpus.  A text's home is one of its words that few others are known by, as such a word
tells most about it; of these, the one with most texts, on which related texts agree.
Texts with the same home stand together, by their next such words.  A home of many texts
is dealt out in groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm import texts as tx
from stockpulse.llm.shared import Stage

#: Words by which a text is known.
KNOWN_BY = 24
#: A word by which a larger share of all texts is known is frequent; there are fewer than ``KNOWN_BY / FREQUENT``.
FREQUENT = 1 / 1000
#: A word by which up to so many texts are known tells about them.
TELLING = 16
#: Texts of one home that stand together.
GROUP = 1000
#: Words that make up a text's place.
PLACES = 3

_SEPARATORS = tx.lookup(bytes(c for c in range(128) if not chr(c).isalnum()))
_ROW = np.uint64(48)


def known_by(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The rows and hashes of the terms by which each text is known.

    Terms are words, whatever the case of A-Z, and pairs of neighbouring characters
    in scripts that are written without spaces.
    """
    words, codes = texts.words(_SEPARATORS), tx.byte_codes(lower=True)
    wide = (texts.bytes >= 0xE3) & (texts.bytes <= 0xED)
    pairs = np.flatnonzero(wide[:-5] & wide[3:-2])
    row = np.searchsorted(texts.bounds, pairs, "right") - 1
    inside = pairs + 6 <= texts.bounds[row + 1]
    pairs, row = pairs[inside], row[inside]
    hashes = np.r_[words.hashes(codes), tx.mix(tx.span_hashes(texts.bytes, pairs, pairs + 6, codes))]
    found = (np.r_[words.rows(), row].astype(np.uint64) << _ROW) | (hashes >> np.uint64(16))
    found.sort()
    found = found[np.r_[True, found[1:] != found[:-1]][:len(found)]]
    row = (found >> _ROW).astype(np.int64)
    kept = np.arange(len(row)) - np.searchsorted(row, np.arange(len(texts)))[row] < KNOWN_BY
    return row[kept], (found[kept] & np.uint64(2**48 - 1)).astype(np.int64)


def _known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.slices(batches):
        row, term = known_by(tx.Texts(part["text"]))
        yield pa.record_batch({"node": part["node"].to_numpy()[row], "term": term})


def homes(docs: DataFrame) -> DataFrame:
    """For each ``node`` of ``docs`` that shares a term with others: ``home``, its group there and its ``place``."""
    known = Stage(docs.select("node", "text").mapInArrow(_known, "node long, term long"), "known-by").df
    counts = Stage(known.groupBy("term").agg(F.count("*").alias("n")).where("n > 1"), "terms").df
    most = FREQUENT * docs.count()
    # few enough for every task; the rest has no term with many rows
    frequent = F.broadcast(counts.where(F.col("n") > most).withColumnRenamed("n", "many"))
    split = known.join(frequent, "term", "left")
    rare = split.where("many is null").join(counts.where(F.col("n") <= most), "term").select("node", "term", "n")
    each = rare.unionByName(split.where("many is not null").select("node", "term", F.col("many").alias("n")))
    order = F.when(F.col("n") <= TELLING, -F.col("n")).otherwise(F.col("n")).alias("n")
    terms = F.slice(F.array_sort(F.collect_set(F.struct(order, "term"))), 1, PLACES)
    groups = F.greatest(F.ceil(F.col("terms")[0]["n"] / GROUP), F.lit(1))
    return each.groupBy("node").agg(terms.alias("terms")).select(
        "node", F.col("terms")[0]["term"].alias("home"), F.pmod(F.xxhash64("node"), groups).alias("group"),
        F.transform("terms", lambda t: t["term"]).alias("place"))


def together(docs: DataFrame) -> DataFrame:
    """The rows of ``doc_id, text``, with related documents beside each other in the same partition.

    Repeated rows stay, and texts that share no term with others stand anywhere.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("node"))
    found = keyed.join(homes(keyed).hint("shuffle_hash"), "node", "left").withColumn("home", F.coalesce("home", "node"))
    return found.repartition("home", "group").sortWithinPartitions("home", "group", "place", "node").select("doc_id", "text")
