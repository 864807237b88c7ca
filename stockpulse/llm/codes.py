"""Short integer codes for vectors, by codebooks for each part of a vector.

Every component becomes an integer, a vector is cut into equal parts, and each part
is replaced by the number of its nearest codebook entry.  Distances are compared
after an integer Walsh-Hadamard transform, which multiplies every squared distance
by the padded width.  The transform gathers most of a difference in its coefficients
of low sequency, so squared differences are summed up in that order, and an entry is
left out as soon as its sum exceeds the distance of one that was measured in full.
All of it is exact, without floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.shared import write_once
from stockpulse.llm.texts import pack, unpack
from stockpulse.llm.vectors import matrix

SCALE = 1024
#: Vectors that are compared with all entries at once.
ROWS = 1024


def padded(width: int) -> int:
    """The smallest power of two that is not below ``width``."""
    return 1 << max(width - 1, 0).bit_length()


def transformed(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of the last axis, filled up with zeros, in sequency order."""
    width = padded(parts.shape[-1])
    out = np.zeros((*parts.shape[:-1], width), np.int64)
    out[..., :parts.shape[-1]] = parts
    signs, step = np.ones((1, 1), np.int64), 1
    while step < width:
        pairs = out.reshape(*parts.shape[:-1], width // (2 * step), 2, step)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2)
        signs, step = np.block([[signs, signs], [signs, -signs]]), 2 * step
    changes = (signs[:, 1:] != signs[:, :-1]).sum(1)
    return out.reshape(*parts.shape[:-1], width)[..., np.argsort(changes)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of equally near ones, and its squared distance.

    Both sides are transformed; distances are those of the transforms.
    """
    width = rows.shape[1]
    first = max(1, width // 4)
    index, distance = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    for start in range(0, len(rows), ROWS):
        some = rows[start:start + ROWS]
        sums = np.zeros((len(some), len(entries)), np.int64)
        for k in range(first):
            gap = some[:, k, None] - entries[:, k]
            sums += gap * gap
        bound = ((some - entries[sums.argmin(1)]) ** 2).sum(1)
        row, entry = np.nonzero(sums <= bound[:, None])
        left = sums[row, entry]
        for k in range(first, width):
            left = left + (some[row, k] - entries[entry, k]) ** 2
            stays = left <= bound[row]
            row, entry, left = row[stays], entry[stays], left[stays]
        # what is left lies by row, then by entry
        starts = np.searchsorted(row, np.arange(len(some)))
        least = np.minimum.reduceat(left, starts)
        hits = np.flatnonzero(left == least[row])
        index[start:start + ROWS] = entry[hits[np.searchsorted(row[hits], np.arange(len(some)))]]
        distance[start:start + ROWS] = least
    return index, distance


def _integers(width: int, parts: int):
    """Whole components of the vectors, within bounds that keep all sums below 2**63."""
    each = width // parts
    most = isqrt(2**60 // (padded(each) * each))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = np.clip(np.floor(matrix(batch["embedding"], width) * SCALE), -most, most).astype(np.int64)
                yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"],
                                       "whole": pack(whole.view(np.uint64).ravel(), np.arange(len(whole) + 1) * width)})
    return run


def _cut(column: pa.Array, shape: tuple[int, ...]) -> np.ndarray:
    return unpack(column)[0].view(np.int64).reshape(-1, shape[0], shape[2])


def _sums(books: np.ndarray):
    """For each part and entry, the number and the sum of the parts nearest to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = transformed(books)
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            cut = _cut(batch["whole"], books.shape)
            for part, rows in enumerate(np.swapaxes(cut, 0, 1)):
                index, _ = nearest(transformed(rows), entries[part])
                order = np.argsort(index, kind="stable")
                used, starts = np.unique(index[order], return_index=True)
                if len(used):
                    counts[part] += np.bincount(index, minlength=books.shape[1])
                    totals[part, used] += np.add.reduceat(rows[order], starts)
        part, entry = np.nonzero(counts)
        yield pa.record_batch({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry],
                               "total": pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))})
    return run


def _codes(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = transformed(books)
        for batch in batches:
            cut = _cut(batch["whole"], books.shape)
            found = [nearest(transformed(cut[:, part]), entries[part]) for part in range(len(books))]
            code = np.stack([index for index, _ in found], 1).astype(np.uint8)
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "label": batch["label"],
                "code": pa.array([row.tobytes() for row in code], pa.binary()),
                "error": sum(distance for _, distance in found) // entries.shape[2]})
    return run


def compressed(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array over part, entry and component.

    Reads ``vec_id``, ``embedding`` and ``label``.  A codebook starts as the parts of the
    vectors with the smallest ids.  In each round, every entry becomes the mean, rounded
    down, of the parts that it is nearest to; one that is nearest to none stays.  Returns
    ``vec_id``, ``label``, ``code`` (a byte for each part) and ``error``, the squared
    distance between the scaled vector and its entries.

    A vector that is null, or holds a null or a number that isn't finite, is left out.
    Short vectors count as filled up with zeros, and the width as rounded up to whole
    parts.  Very large components are limited, for vectors of width 64 at 32,768.
    Repeated rows get the same code; a null ``vec_id`` counts as the largest.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    good = vectors.where(usable).select("vec_id", "embedding", "label")
    width = -(-max(good.agg(F.max(F.size("embedding"))).first()[0] or 0, 1) // parts) * parts
    label = good.schema["label"].dataType.simpleString()
    rows = write_once(good.mapInArrow(_integers(width, parts), f"vec_id long, label {label}, whole binary"), "integer-vectors")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).select("whole").toArrow()["whole"].combine_chunks()
    books = np.swapaxes(_cut(first, (parts, 0, width // parts)), 0, 1).copy()
    for _ in range(rounds if len(first) else 0):
        sums = [F.sum(F.col("total")[k]).alias(f"s{k}") for k in range(width // parts)]
        for part, entry, n, *total in (rows.mapInArrow(_sums(books), "part int, entry int, n long, total array<long>")
                                       .groupBy("part", "entry").agg(F.sum("n"), *sums).collect()):
            books[part, entry] = np.array(total) // n
    return rows.mapInArrow(_codes(books), f"vec_id long, label {label}, code binary, error long"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors of its label summed up; null labels count as one.

    A label may hold most rows, so each one's rows are dealt over the shuffle partitions.
    """
    spread = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    codes = write_once(codes.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(spread))), "vector-codes")
    shares = codes.groupBy("label", "share").agg(F.sum("error").alias("error"))
    totals = shares.groupBy("label").agg(F.sum("error").alias("label_error"))
    each = (shares.alias("a").join(totals.alias("b"), F.col("a.label").eqNullSafe(F.col("b.label")))
            .select(F.col("a.label").alias("of_label"), F.col("a.share").alias("of_share"), "label_error"))
    return (codes.join(each, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("share") == F.col("of_share")))
            .drop("share", "of_label", "of_share"))
