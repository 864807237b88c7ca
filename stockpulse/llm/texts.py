"""Whole-column text work on Arrow batches: slices, words and hashes.

A string column of an Arrow batch is one run of UTF-8 bytes with row bounds.
The helpers here find and hash all words of a slice of rows at once with
numpy, so no Python code runs per word.  A hash of a span is a polynomial
over its bytes modulo 2**64 with random coefficients, followed by a mixer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands for a null document id in comparisons.
LAST_ID = 2**63 - 1
SLICE_BYTES = 500_000
SLICE_ROWS = 50_000

#: Separators of plain words: space and the control characters 9 to 13.
WHITESPACE = bytes(range(9, 14)) + b" "

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def lookup(separators: bytes) -> np.ndarray:
    """A table of 256 booleans that is false for each separator byte."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def byte_codes(lower: bool = False) -> np.ndarray:
    """The hash coefficient of each byte; with ``lower``, A-Z count as a-z."""
    codes = _BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(_BASE, -1, 2**64)
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers, _inverses = tables
    return _powers, _inverses


class Texts:
    """The bytes of a string column; a null counts as an empty text."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = pc.fill_null(column, b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
            if len(column) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.bytes = raw[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, keep: np.ndarray) -> "Words":
        """Longest runs of bytes that ``keep`` allows, none across two rows."""
        inside = np.zeros(len(self.bytes) + 2, bool)
        inside[1:-1] = keep[self.bytes]
        edge = np.zeros(len(self.bytes) + 1, bool)
        edge[self.bounds] = True
        here, before = inside[1:], inside[:-1]
        starts = np.flatnonzero(here & (~before | edge))
        ends = np.flatnonzero(before & (~here | edge))
        return Words(self, starts, ends)


class Words:
    """Spans of a slice of texts, in order, with the bounds of each row's spans."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts, self.starts, self.ends = texts, starts, ends
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.bounds[-1] = len(starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """The row of each span."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        return mix(span_hashes(self.texts.bytes, self.starts, self.ends, codes))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``data[start:end]`` for any spans, overlapping or not."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[:len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive values, by doubling; ``len - n + 1`` of them."""
    total = len(hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    power, width, done, out = hashes, 1, 0, None
    factor = int(_STEP)
    while n:
        if n & 1:
            part = power[done:done + total]
            out = part.copy() if out is None else out * np.uint64(factor) + part
            done += width
        n >>= 1
        if n:
            power = power[:-width] * np.uint64(factor) + power[width:]
            factor = factor * factor % 2**64
            width *= 2
    return mix(out)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of at most ``most`` bytes of ``column``; a longer row stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
            last = min(last, first + SLICE_ROWS)
            yield batch.slice(first, last - first)
            first = last


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenated ``arange(start, start + count)`` of all pairs."""
    total = int(counts.sum())
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return shift + np.arange(total)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary value for each pair of neighbouring bounds, holding its 64-bit numbers."""
    offsets = (np.asarray(bounds, np.int64) * 8).astype(np.int32 if bounds[-1] < 2**28 else np.int64)
    kind = pa.binary() if offsets.dtype == np.int32 else pa.large_binary()
    return pa.Array.from_buffers(kind, len(bounds) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and bounds of a column that ``pack`` made."""
    held = Texts(column)
    return np.frombuffer(held.bytes.tobytes(), np.uint64), held.bounds // 8
