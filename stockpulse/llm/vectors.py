"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``cosine`` lie within a distance epsilon.
They are turned onto their principal axes and sorted by the cells of a grid of
width epsilon over the leading ones, into a sequence of blocks.  Blocks meet if
they have neighbouring cells.  Two blocks are then joined recursively by halves,
and intervals whose boxes are over epsilon apart are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import components
from stockpulse.llm.shared import write_once
from stockpulse.llm.texts import LAST_ID, pack, unpack

#: Vectors that the axes are fitted on; the axes matter for speed alone.
FITTED = 5_000
GRID_AXES = 3
BOX_AXES = 12
BLOCK = 4096
LEAF = 256


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists as rows, in double precision; short ones end in zeros."""
    counts = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy().astype(np.float64)
    if (counts == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(counts), width))
    out[np.arange(width) < counts[:, None]] = flat
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _axes(good: DataFrame, width: int) -> np.ndarray:
    sample = good.orderBy(F.xxhash64("vec_id")).limit(FITTED).select("embedding").toArrow()
    unit = _unit(matrix(sample["embedding"].combine_chunks(), width))
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1][:, :BOX_AXES].copy()


def _cells(width: int, axes: np.ndarray, epsilon: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(matrix(batch["embedding"], width))
                cell = np.floor(unit @ axes[:, :GRID_AXES] / epsilon).astype(np.int32)
                cells = {f"c{k}": cell[:, k] if k < cell.shape[1] else np.zeros(len(cell), np.int32)
                         for k in range(GRID_AXES)}
                yield pa.record_batch({"vec_id": batch["vec_id"], "copies": batch["copies"], **cells,
                                       "unit": pack(unit.view(np.uint64).ravel(), np.arange(len(unit) + 1) * width)})
    return run


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted vectors into blocks of ``BLOCK`` at most, with the cells that each one touches."""
    def block(rows: pa.Table) -> pa.RecordBatch:
        cells = np.unique(np.stack([rows[f"c{k}"].to_numpy() for k in range(GRID_AXES)], 1), axis=0)
        units, _ = unpack(rows["unit"].combine_chunks())
        ids = rows["vec_id"].to_numpy()
        return pa.record_batch({
            "block": ids[:1], "cells": pa.array([cells.tolist()], pa.list_(pa.list_(pa.int32()))),
            "ids": [ids.tobytes()], "copies": [rows["copies"].to_numpy().tobytes()], "units": [units.tobytes()]})

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rest.append(batch)
        if sum(b.num_rows for b in rest) >= BLOCK:
            rows = pa.Table.from_batches(rest)
            whole = len(rows) // BLOCK * BLOCK
            for start in range(0, whole, BLOCK):
                yield block(rows.slice(start, BLOCK))
            rest = rows.slice(whole).to_batches()
    if sum(b.num_rows for b in rest):
        yield block(pa.Table.from_batches(rest))


class _Join:
    """Links between two blocks: the number for each vector, and a forest that spans them."""

    def __init__(self, left, right, axes, cosine, epsilon, same):
        self.left, self.right, self.cosine, self.epsilon, self.same = left, right, cosine, epsilon, same
        self.boxes = left["units"] @ axes, right["units"] @ axes
        self.counts = np.zeros(len(left["ids"]), np.int64), np.zeros(len(right["ids"]), np.int64)
        self.root = np.arange(len(left["ids"]) + (0 if same else len(right["ids"])))
        self.visit(0, len(left["ids"]), 0, len(right["ids"]))

    def visit(self, a: int, b: int, c: int, d: int) -> None:
        if self.same and c < a:
            return  # the mirror image of an interval pair that is visited
        one, two = self.boxes[0][a:b], self.boxes[1][c:d]
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        if (gap * gap).sum() > self.epsilon ** 2:
            return
        if max(b - a, d - c) <= LEAF:
            self.leaf(a, b, c, d)
        elif self.same and a == c:
            middle = (a + b) // 2
            for x, y in ((a, middle), (middle, b)):
                for z, w in ((a, middle), (middle, b)):
                    self.visit(x, y, z, w)
        elif b - a >= d - c:
            self.visit(a, (a + b) // 2, c, d)
            self.visit((a + b) // 2, b, c, d)
        else:
            self.visit(a, b, c, (c + d) // 2)
            self.visit(a, b, (c + d) // 2, d)

    def leaf(self, a: int, b: int, c: int, d: int) -> None:
        near = self.left["units"][a:b] @ self.right["units"][c:d].T >= self.cosine
        if self.same and a == c:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.counts[0][a:b] += near @ self.right["copies"][c:d]
        if not (self.same and a == c):
            self.counts[0 if self.same else 1][c:d] += near.T @ self.left["copies"][a:b]
        i, j = np.nonzero(near)
        i, j = i + a, j + c + (0 if self.same else len(self.left["ids"]))
        root = self.root
        while True:
            x, y = root[i], root[j]
            if (x == y).all():
                return
            low, high = np.minimum(x, y), np.maximum(x, y)
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root[:] = root[root]


def _join(width: int, axes: np.ndarray, cosine: float, epsilon: float):
    def held(row: dict, side: str) -> dict:
        return {"ids": np.frombuffer(row["ids" + side], np.int64), "copies": np.frombuffer(row["copies" + side], np.int64),
                "units": np.frombuffer(row["units" + side]).reshape(-1, width)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                same = row["block"] == row["other"]
                left, right = held(row, ""), held(row, "_other")
                done = _Join(left, right, axes, cosine, epsilon, same)
                ids = left["ids"] if same else np.r_[left["ids"], right["ids"]]
                counts = done.counts[0] if same else np.r_[done.counts[0], done.counts[1]]
                hit = counts > 0
                yield pa.record_batch({"vec_id": ids[hit], "links": counts[hit], "peer": ids[done.root[hit]]})
    return run


def linked_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links between all vectors with a cosine of at least ``cosine``, in double precision.

    Reads ``vec_id`` and ``embedding``, an array of numbers.  Returns, per row,
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest vec_id reachable over links, itself included) and ``kept`` (the row
    has its component's id).  A vector that is null, empty or all zero, or holds a
    null or a number that isn't finite, has no links.  A short vector counts as
    filled up with zeros.  Equal vectors are compared once.  A null ``vec_id``
    counts as the largest and stays null.
    """
    epsilon = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    rows = vectors.select(F.coalesce("vec_id", F.lit(LAST_ID)).alias("vec_id"), "embedding")
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    good = write_once(rows.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    width = good.agg(F.max(F.size("embedding"))).first()[0]
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    if not width:
        return _named(alone)
    axes = _axes(good, width)
    order = [f"c{k}" for k in range(GRID_AXES)] + ["vec_id"]
    cells = good.mapInArrow(_cells(width, axes, epsilon),
                            "vec_id long, copies long, c0 int, c1 int, c2 int, unit binary")
    blocks = write_once(cells.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _to_blocks, "block long, cells array<array<int>>, ids binary, copies binary, units binary"), "blocks")
    cell = blocks.select("block", F.explode("cells").alias("cell"))
    steps = F.array(*[F.array(F.lit(x), F.lit(y), F.lit(z)) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    around = (cell.withColumn("step", F.explode(steps))
              .select(F.col("block").alias("other"), F.zip_with("cell", "step", lambda x, y: x + y).alias("cell")))
    pairs = cell.join(around, "cell").where("block <= other").select("block", "other").distinct()
    second = blocks.select(F.col("block").alias("other"), *[F.col(c).alias(c + "_other") for c in ("ids", "copies", "units")])
    links = write_once(
        pairs.join(blocks.drop("cells"), "block").join(second, "other")
        .mapInArrow(_join(width, axes, cosine, epsilon), "vec_id long, links long, peer long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("vec_id").alias("a"), F.col("peer").alias("b")))
    found = (good.join(counts, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "vec_id").alias("component_id")))
    return _named(rows.where(usable).join(found, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone))


def _named(rows: DataFrame) -> DataFrame:
    return rows.select(F.nullif("vec_id", F.lit(LAST_ID)).alias("vec_id"), "n_links",
                       F.nullif("component_id", F.lit(LAST_ID)).alias("component_id"),
                       (F.col("vec_id") == F.col("component_id")).alias("kept"))
