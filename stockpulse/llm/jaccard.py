"""Exact near-duplicate join of documents on the Jaccard similarity of word n-grams.

Sets whose similarity reaches a threshold differ in few elements, and their
sizes are close.  Sizes fall into bands so that two similar sets lie in the
same or in neighbouring bands.  For each pair of bands, the universe of n-gram
hashes is cut into more segments than two similar sets can have differences:
at least one segment, and usually many, then hold the same subset of both sets.

* Every set is indexed by its subset in each segment.  Of these it needs to
  probe only one more than the possible differences, and probes those whose rarest
  n-gram is in the fewest texts; empty ones are probed only if nothing else is left.
  So texts that share a passage with many others, and nothing else, don't meet.
* Where one difference is possible, one segment is cheapest: a set is then
  indexed by the whole and by its one-deletion neighbourhood.

Sets that share a probed signature form families.  Within a family all sets are
compared exactly, in blocks of bounded size.  A family of many blocks is first
split by size bands.  If that leaves it with many blocks, each block also holds
a few sets of the others; what these don't already link to the family's largest
class is then compared with the other blocks.  Most sets of such a family only share a
passage, so their element counts by hash are compared first: no two sets have more in
common than these counts have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm import texts as tx
from stockpulse.llm.components import components
from stockpulse.llm.shared import Stage, write_once

_ROW = np.uint64(48)
_LOW = np.uint64(2**48 - 1)
_MOST_WORDS = 2**40
BLOCK_SETS = 400
BLOCK_SHINGLES = 500_000
HUBS = 40
#: Element counts by which sets of large families are compared first.
COUNTS = 1024
#: Counters that tell common n-grams from rare ones; those of one number are summed up together.
COUNTERS = 2**20
_CHUNKS = 64
#: Signatures that a task collects before it deals them out to buckets, and n-grams of all texts for each bucket.
DEALT = 500_000
BUCKET_SHINGLES = 500_000


def shingle_sets(texts: tx.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text as 48-bit hashes, and each row's bounds.

    Words are runs of anything but white space, with A-Z in lower case.  A text
    of fewer words has its whole sequence as one shingle, one without words none.
    """
    words = texts.words(tx.lookup(tx.WHITESPACE))
    hashes = words.hashes(tx.byte_codes(lower=True))
    whole = np.maximum(words.counts - size + 1, 0)
    rows = [np.repeat(np.arange(len(texts)), whole)]
    found = [tx.windows(hashes, size)[tx.ranges(words.bounds[:-1], whole)]]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        rows.append(short)
        found.append(tx.windows(hashes, n)[words.bounds[short]] if len(short) else found[0][:0])
    keys = (np.concatenate(rows).astype(np.uint64) << _ROW) | (np.concatenate(found) >> np.uint64(16))
    keys.sort()
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1).astype(np.uint64) << _ROW)
    return keys & _LOW, bounds


def set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row's set."""
    return tx.mix(_sums(tx.mix(values), bounds) + np.diff(bounds).astype(np.uint64))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 of the values between neighbouring bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


class Bands:
    """Size bands for a similarity of ``percent``, and each band pair's number of differences."""

    def __init__(self, percent: int):
        edges = [1]
        while edges[-1] < _MOST_WORDS:
            edges.append(edges[-1] * 100 // percent + 1)
        self.edges = np.array(edges)
        largest = (self.edges[1:-1] - 1) + (self.edges[2:] - 1)
        #: Most elements in one set only, of a set in the band and one in it or the next.
        self.differences = (100 - percent) * largest // (100 + percent)


def _counter(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(COUNTERS)).astype(np.int64)


def _count(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(COUNTERS, np.int64)
        for part in tx.slices(batches):
            uses += np.bincount(_counter(shingle_sets(tx.Texts(part["text"]), size)[0]), minlength=COUNTERS)
        yield pa.record_batch({"chunk": np.arange(_CHUNKS), "uses": pa.array(list(uses.reshape(_CHUNKS, -1)), pa.list_(pa.int64()))})
    return run


def _summed(table: pa.Table) -> pa.Table:
    uses = table["uses"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).sum(0)
    return pa.table({"chunk": table["chunk"][:1], "uses": pa.array([uses], pa.list_(pa.int64()))})


def commonness(docs: DataFrame, size: int) -> np.ndarray:
    """How common the n-grams of each counter are, from 0 to 254, in steps of a ninth.

    All texts are counted.  The counters are of fixed number, so a rare n-gram may share that of a common one.
    """
    chunks = (docs.select("text").mapInArrow(_count(size), "chunk long, uses array<long>")
              .groupBy("chunk").applyInArrow(_summed, "chunk long, uses array<long>").collect())
    uses = np.zeros((_CHUNKS, COUNTERS // _CHUNKS))
    for chunk, found in chunks:
        uses[chunk] = found
    return np.minimum(8 * np.log2(1 + uses.ravel()), 254).astype(np.uint8)


def signatures(values: np.ndarray, bounds: np.ndarray, bands: Bands,
               common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The rows and signatures of all sets; an even signature is probed, an odd one only indexed.

    ``common`` comes from ``commonness``; without it the largest subsets count as the rarest.  It decides
    which signatures are probed, not whether two similar sets meet.
    """
    sizes = np.diff(bounds)
    band = np.searchsorted(bands.edges, sizes, "right") - 1
    codes = tx.mix(values + np.uint64(1))
    common = np.zeros(len(values), np.uint8) if common is None else common[_counter(values)]
    rows, found = [], []
    for scheme in np.unique(np.r_[band, band - 1]):
        if scheme < 0 or not bands.differences[scheme]:
            continue  # only equal sets are similar here
        own = np.flatnonzero((band == scheme) | (band == scheme + 1))
        of, sig = (_neighbourhoods if bands.differences[scheme] == 1 else _segments)(
            values, codes, common, bounds, own, int(bands.differences[scheme]))
        probed = sig & np.uint64(1)
        rows.append(own[of])
        found.append((tx.mix((sig >> np.uint64(1)) + np.uint64(int(scheme) * 0x9E3779B97F4A7C15 % 2**64))
                      & ~np.uint64(1)) | probed)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(found)


def _neighbourhoods(values, codes, common, bounds, own, differences):
    """The whole set and the set less each element."""
    counts = bounds[own + 1] - bounds[own]
    at, of = tx.ranges(bounds[own], counts), np.repeat(np.arange(len(own)), counts)
    sums = _sums(codes[at], np.r_[0, np.cumsum(counts)])
    return np.r_[np.arange(len(own)), of], np.r_[sums, sums[of] - codes[at]] & ~np.uint64(1)


def _segments(values, codes, common, bounds, own, differences):
    """The subset in each segment of the universe; the rarest are probed."""
    need = differences + 1
    n = need + need // 10 + 24
    counts = bounds[own + 1] - bounds[own]
    at, of = tx.ranges(bounds[own], counts), np.repeat(np.arange(len(own)), counts)
    # the hashes are in order, so the elements of a segment stand together
    segment = of * n + ((values[at] >> np.uint64(16)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    segment, ends = segment[starts], np.r_[starts, len(at)]
    size, sums = np.diff(ends), _sums(codes[at], ends)
    rarest = np.minimum.reduceat(common[at], starts)
    filled = np.bincount(segment // n, minlength=len(own))
    # a set that is similar to one with too few filled segments has few itself
    few = np.flatnonzero(filled <= 2 * differences)
    if len(few):
        every = (few[:, None] * n + np.arange(n)).ravel()
        empty = np.setdiff1d(every, segment, assume_unique=True)
        segment, size = np.r_[segment, empty], np.r_[size, np.zeros(len(empty), np.int64)]
        sums = np.r_[sums, np.zeros(len(empty), np.uint64)]
        rarest = np.r_[rarest, np.full(len(empty), 255, np.uint8)]
    row = segment // n
    order = np.lexsort((-size, rarest, row))
    first = np.searchsorted(row[order], np.arange(len(own)))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - first[row[order]]
    sig = tx.mix(sums + tx.mix((segment % n).astype(np.uint64) + np.uint64(7)))
    return row, (sig & ~np.uint64(1)) | (rank >= need).astype(np.uint64)


def _keys(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            values, bounds = shingle_sets(tx.Texts(part["text"]), size)
            yield pa.record_batch({"doc_id": part["doc_id"], "n_shingles": np.diff(bounds),
                                   "key": set_keys(values, bounds).view(np.int64)})
    return run


def _dealt(sig: np.ndarray, key: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Signatures and their sets, in one row for each bucket's probed ones and one for its others."""
    order = np.argsort((sig >> np.uint64(1)) | (sig << np.uint64(63)))
    sig, key = sig[order], key[order]
    bucket, indexed = (sig >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), sig & np.uint64(1)
    place = bucket * np.uint64(2) + indexed
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    bounds = np.r_[starts, len(sig)]
    return pa.record_batch({"bucket": bucket[starts].astype(np.int64), "indexed": indexed[starts].astype(np.int64),
                            "signatures": tx.pack(sig >> np.uint64(1), bounds), "keys": tx.pack(key, bounds)})


def _signature_rows(size: int, percent: int, common: np.ndarray, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, sigs, sets, held = Bands(percent), [], [], 0
        for part in tx.slices(batches):
            values, bounds = shingle_sets(tx.Texts(part["text"]), size)
            keys, first = np.unique(set_keys(values, bounds), return_index=True)
            counts = np.diff(bounds)[first]
            own = tx.ranges(bounds[first], counts)
            rows, sig = signatures(values[own], np.r_[0, np.cumsum(counts)], bands, common)
            sigs.append(sig)
            sets.append(keys[rows])
            held += len(sig)
            if held >= DEALT:
                yield _dealt(np.concatenate(sigs), np.concatenate(sets), buckets)
                sigs, sets, held = [], [], 0
        if held:
            yield _dealt(np.concatenate(sigs), np.concatenate(sets), buckets)
    return run


def _links_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every set to the first one that probes the same signature.

    Rows come bucket by bucket, probed signatures first.  Only these are remembered, each
    once, so a signature of very many sets takes no more memory than another.
    """
    none = np.zeros(0, np.uint64)
    last, known, hubs = None, none, none
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, indexed = batch["bucket"].to_numpy(), batch["indexed"].to_numpy()
        (sigs, bounds), (keys, _) = tx.unpack(batch["signatures"]), tx.unpack(batch["keys"])
        starts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (indexed[1:] != indexed[:-1])])
        a, b = [none], [none]
        for i, end in zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)]):
            if bucket[i] != last:
                last, known, hubs = bucket[i], none, none
            sig, key = sigs[bounds[i]:bounds[end]], keys[bounds[i]:bounds[end]]
            if not indexed[i]:
                both = np.r_[hubs, key]
                known, first = np.unique(np.r_[known, sig], return_index=True)
                hubs = both[first]
            if len(known):
                at = np.minimum(np.searchsorted(known, sig), len(known) - 1)
                linked = (known[at] == sig) & (hubs[at] != key)
                a.append(key[linked])
                b.append(hubs[at[linked]])
        a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)]
        yield pa.record_batch({"a": a[new], "b": b[new]})


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """All pairs of sets with a similarity of at least ``percent``, as two rows of indices."""
    sizes = np.array([len(s) for s in sets])
    _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[codes] > 1
    order = np.cumsum(uses > 1) - 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], order[codes[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, min(int((uses > 1).sum()), 4_000_000 // len(sets)))
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), width), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common.astype(np.int64)
    return np.stack(np.nonzero(np.triu(100 * common.astype(np.int64) >= percent * union, 1)))


def spanning(pairs: np.ndarray, n: int) -> list[int]:
    """The smallest index that each of ``n`` nodes reaches over the pairs."""
    root = list(range(n))
    for a, b in pairs.T.tolist():
        while root[a] != a:
            root[a] = a = root[root[a]]
        while root[b] != b:
            root[b] = b = root[root[b]]
        root[max(a, b)] = min(a, b)
    for i in range(n):
        root[i] = root[root[i]]
    return root


def _compare(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        for part in tx.slices(table.to_batches()):
            values, bounds = shingle_sets(tx.Texts(part["text"]), size)
            found = set_keys(values, bounds).view(np.int64)
            # another text under the same doc_id isn't the set's own
            for i in np.flatnonzero(found == part["key"].to_numpy()).tolist():
                sets.setdefault(int(found[i]), values[bounds[i]:bounds[i + 1]].copy())
        keys = np.array(sorted(sets), np.int64)
        if len(keys) < 2:
            return pa.table({"a": keys[:0], "b": keys[:0]})
        pairs = similar_pairs([sets[key] for key in keys.tolist()], percent)
        root = np.array(spanning(pairs, len(keys)))
        linked = root != np.arange(len(keys))
        return pa.table({"a": keys[linked], "b": keys[root[linked]]})
    return run


def _element_counts(size: int):
    """How many elements of each set fall to each of ``COUNTS`` hashes, up to 255."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            values, bounds = shingle_sets(tx.Texts(part["text"]), size)
            own = np.flatnonzero(set_keys(values, bounds).view(np.int64) == part["key"].to_numpy())
            counts = [np.bincount((values[bounds[i]:bounds[i + 1]] % np.uint64(COUNTS)).astype(np.int64), minlength=COUNTS)
                      for i in own]
            yield pa.record_batch({"key": part["key"].take(pa.array(own)), "family": part["family"].take(pa.array(own)),
                                   "counts": pa.array([np.minimum(c, 255).astype(np.uint8).tobytes() for c in counts], pa.binary())})
    return run


def _most_common(some: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each two rows of element counts, the sum of the smaller counts: two sets share no more elements."""
    common = np.zeros((len(some), len(counts)), np.float32)
    most = np.minimum(some.max(0), counts.max(0))
    for least in range(1, int(most.max()) + 1):
        columns = most >= least
        common += (some[:, columns] >= least).astype(np.float32) @ (counts[:, columns] >= least).astype(np.float32).T
    return common.astype(np.int64)


def _possible(percent: int):
    """The sets that may be similar to an ``asked`` one of the same group, and these."""
    def run(table: pa.Table) -> pa.Table:
        asked, n, key = table["asked"].to_numpy(), table["n"].to_numpy(), table["key"].to_numpy()
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8).reshape(-1, COUNTS)
        own, found, full = np.flatnonzero(asked), np.zeros(len(n), bool), counts.max(1) == 255
        for start in range(0, len(own), BLOCK_SETS):
            some = own[start:start + BLOCK_SETS]
            near = (100 + percent) * _most_common(counts[some], counts) >= percent * (n[some, None] + n)
            near |= full[some, None] & full
            near &= key[some, None] != key
            found |= near.any(0)
            found[some] |= near.any(1)
        return table.select(["key", "family", "block", "part"]).filter(pa.array(found))
    return run


def _every(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _needed() -> Column:
    """How many blocks the sets of a group need."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES))


def _sized(members: DataFrame) -> DataFrame:
    """Each family's number of blocks, where there are more than one."""
    return members.groupBy("family").agg(_needed().alias("blocks")).where("blocks > 1")


def _in_blocks(keys: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """The sets of all families: ``key``, one document that has it, ``family``, its ``blocks`` and the set's ``block``.

    A family of many blocks falls apart into one for each pair of neighbouring
    size bands, as sets of other sizes can't be similar.
    """
    root = F.col("root").alias("family")
    members = families.select(F.col("node").alias("key"), root).unionByName(
        families.select(F.col("root").alias("key"), root).distinct())
    one = keys.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    members = members.join(one, "key")
    band = F.size(F.filter(F.lit(Bands(percent).edges.tolist()), lambda edge: edge <= F.col("n")))
    bands = F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.array(band, band - 1))
    members = write_once(
        members.join(_sized(members), "family", "left").withColumn("band", F.explode(bands))
        .withColumn("family", F.when(F.col("band").isNull(), F.col("family")).otherwise(F.xxhash64("family", "band")))
        .select("key", "doc_id", "n", "family"), "members")
    return (members.join(_sized(members), "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .select("key", "doc_id", "n", "family", "blocks", F.pmod(F.xxhash64("key"), F.col("blocks")).alias("block")))


def _family_links(texts: DataFrame, sets: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Exact links within families, enough of them to connect every class."""
    compare, links = _compare(shingle, percent), "a long, b long"
    # about HUBS sets of a large family, chosen by their keys, stand in each of its blocks
    hubs = (texts.where("blocks > 1").where(F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks") * BLOCK_SETS) < HUBS)
            .withColumn("block", _every("blocks")))
    near = write_once(texts.unionByName(hubs).repartition("family", "block").groupBy("family", "block")
                      .applyInArrow(compare, links), "near")
    large = sets.where("blocks > 1").drop("doc_id")
    if large.isEmpty():
        return near
    labelled = (large.join(components(near).withColumnRenamed("node", "key"), "key", "left")
                .withColumn("root", F.coalesce("root", "key")))
    main = (labelled.groupBy("family", "root").count().groupBy("family")
            .agg(F.max(F.struct("count", "root")).alias("most")).select("family", F.col("most.root").alias("main")))
    rest = labelled.join(main, "family").where("root != main").drop("root", "main")
    parts = rest.groupBy("family").agg(_needed().alias("parts"))
    asked = (rest.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("key", F.lit(2)), F.col("parts")))
             .withColumn("block", _every("blocks")))
    against = large.join(parts, "family").withColumn("part", _every("parts"))
    counts = write_once(texts.where("blocks > 1").mapInArrow(
        _element_counts(shingle), "key long, family long, counts binary").dropDuplicates(["key", "family"]), "element-counts")
    columns = ["key", "family", "n", "block", "part"]
    places = asked.select(*columns, F.lit(True).alias("asked")).unionByName(against.select(*columns, F.lit(False).alias("asked")))
    possible = write_once(
        places.join(counts, ["key", "family"]).groupBy("family", "block", "part")
        .applyInArrow(_possible(percent), "key long, family long, block long, part long").distinct(), "possible")
    far = (possible.join(texts.select("key", "family", "text"), ["key", "family"]).repartition("family", "block", "part")
           .groupBy("family", "block", "part").applyInArrow(compare, links))
    return near.unionByName(far)


def similar_documents(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Reads ``doc_id`` and ``text``; other columns don't matter.  Returns one row
    for each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct word shingles)
    and ``component_id``, the smallest doc_id that is reachable over links.  A
    null or empty text, or one of white space, has no shingles and no links.
    Equal texts are linked; repeated rows come out repeated.  A null ``doc_id``
    counts as the largest and stays null.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(tx.LAST_ID)).alias("doc_id"), "text")
    keys = write_once(docs.mapInArrow(_keys(shingle), "doc_id long, n_shingles long, key long"), "set-keys")
    buckets = 1 + (keys.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES
    rows = docs.mapInArrow(_signature_rows(shingle, percent, commonness(docs, shingle), buckets),
                           "bucket long, indexed long, signatures binary, keys binary")
    shared = (rows.repartition("bucket").sortWithinPartitions("bucket", "indexed")
              .mapInArrow(_links_to_first, "a long, b long"))
    families = components(shared)
    sets = write_once(_in_blocks(keys, families, percent), "families")
    texts = Stage(docs.join(sets.hint("shuffle_hash"), "doc_id").drop("doc_id", "n"), "family-texts")
    roots = components(_family_links(texts.df, sets, percent, shingle))
    texts.drop()
    named = (keys.join(roots.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    doc_id = F.nullif("doc_id", F.lit(tx.LAST_ID))
    return named.join(least, "root", "left").select(
        doc_id.alias("doc_id"), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.nullif("least", F.lit(tx.LAST_ID))).otherwise(doc_id).alias("component_id"))


def first_of_each_class(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest ``doc_id`` of its class.

    Of rows that repeat a ``doc_id``, those with equal texts are kept once; columns stay.
    """
    classes = similar_documents(docs, percent, shingle)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.coalesce("doc_id", F.lit(tx.LAST_ID)).alias("of_doc")).distinct()
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.coalesce("doc_id", F.lit(tx.LAST_ID)).alias("of_doc"), F.xxhash64("text").alias("of_text"))
    return (whole.join(first.hint("shuffle_hash"), "of_doc").dropDuplicates(["of_doc", "of_text"]).select("row.*"))
