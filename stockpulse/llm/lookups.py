"""Corpus-wide values for the keys that occur in each slice of a corpus.

A slice is a set of documents that one task read together, kept as a row with its
distinct keys.  The keys of all slices are dealt into buckets by their leading bits;
each bucket sums up its keys and answers every slice that asked.  So a key costs one
entry for each slice, however often it occurs in it, and nothing is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.shared import write_once

#: Keys of all slices that a bucket holds on average.
BUCKET_KEYS = 500_000
_LEAD = 20
#: Slices that a reader holds at once.
GROUP_SLICES = 4


def slice_number(n: int) -> int:
    """An id for the ``n``-th slice of this task."""
    task = TaskContext.get()
    return ((task.partitionId() if task else 0) << 32) + n


def one_list(values: np.ndarray) -> pa.Array:
    """A column with one row, which holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def numbers(column: pa.Array, row: int = 0) -> np.ndarray:
    """The numbers of one row of a column of lists."""
    return column[row].values.to_numpy(zero_copy_only=False)


def _split(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, uses = numbers(batch["keys"], row), numbers(batch["uses"], row)
                if not len(keys):
                    continue
                bucket = ((keys.view(np.uint64) >> np.uint64(64 - _LEAD)) * np.uint64(buckets) >> np.uint64(_LEAD)).astype(np.int64)
                starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
                bounds = pa.array(np.r_[starts, len(keys)].astype(np.int32))
                yield pa.record_batch({
                    "bucket": bucket[starts], "slice": np.repeat(batch["slice"][row].as_py(), len(starts)),
                    "keys": pa.ListArray.from_arrays(bounds, pa.array(keys)),
                    "uses": pa.ListArray.from_arrays(bounds, pa.array(uses))})
    return run


def _answers(value: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    def run(table: pa.Table) -> pa.Table:
        keys, uses = (table[c].combine_chunks() for c in ("keys", "uses"))
        distinct, which = np.unique(keys.flatten().to_numpy().view(np.uint64), return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, which, uses.flatten().to_numpy())
        bounds = pa.array(np.r_[0, np.cumsum(keys.value_lengths().to_numpy())].astype(np.int32))
        once = pa.array(np.r_[0, np.full(len(table), len(distinct))].astype(np.int32))
        return pa.table({
            "slice": table["slice"], "bucket": table["bucket"],
            "values": pa.ListArray.from_arrays(bounds, pa.array(value(distinct, totals)[which])),
            "distinct": pa.ListArray.from_arrays(once, pa.array(distinct.view(np.int64))),
            "totals": pa.ListArray.from_arrays(once, pa.array(totals))})
    return run


class Lookup:
    """Sums over the corpus for the keys of slices.

    ``slices`` has a row for each slice, with ``slice``, its id; ``keys``, its distinct
    keys in unsigned order, whose leading bits are spread evenly; and ``uses``, a
    number for each.  ``value`` gets the distinct keys of a bucket in order with the sums
    of their numbers, and gives a whole number for each.  Keys with the same 20 leading bits share a bucket.
    """

    def __init__(self, slices: DataFrame, value: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        total = slices.agg(F.sum(F.size("keys"))).first()[0] or 0
        least = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = min(max(least, total // BUCKET_KEYS), 2 ** _LEAD)
        numbers = "array<long>"
        asked = slices.select("slice", "keys", "uses").mapInArrow(
            _split(buckets), f"bucket long, slice long, keys {numbers}, uses {numbers}")
        self.answers = write_once(asked.groupBy("bucket").applyInArrow(
            _answers(value), f"slice long, bucket long, values {numbers}, distinct {numbers}, totals {numbers}"), "answers")

    def totals(self) -> DataFrame:
        """Every distinct key of the corpus with its sum, as rows of the lists ``distinct`` and ``totals``."""
        return self.answers.where(F.size("distinct") > 0).select("distinct", "totals")

    def values(self) -> DataFrame:
        """For each ``slice`` with keys, its ``values`` in the order of its keys."""
        parts = F.sort_array(F.collect_list(F.struct("bucket", "values")))
        return self.answers.groupBy("slice").agg(F.flatten(F.transform(parts, lambda part: part["values"])).alias("values"))
