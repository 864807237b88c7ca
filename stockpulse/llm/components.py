"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.shared import Stage


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that a link touches.

    ``links`` has long columns ``a`` and ``b``; order, repeats, nulls and loops
    don't matter.  Returns ``node`` and ``root``, without the roots themselves:
    a node that is missing is its own root.

    Each round points every node's larger neighbours, then its smaller ones, to
    its smallest neighbour.  The links shrink to stars in a number of rounds
    that grows with the logarithm of the graph's size.  A node's neighbours are
    only reduced to a minimum and joined back, never gathered.
    """
    a, b = F.col("a"), F.col("b")
    stage = Stage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .distinct(), "links")
    mark = _mark(stage.df)
    while mark[0]:
        stars = Stage(_to_smaller(_to_larger(stage.df)), "stars")
        stage.drop()
        stage, before, mark = stars, mark, _mark(stars.df)
        if mark == before:
            break
    return stage.df


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node beside or at it."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    others = (links.join(least, "node").where("root != least")
              .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return others.unionByName(least.withColumnRenamed("least", "root")).distinct()
