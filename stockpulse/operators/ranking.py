"""Ranks and running totals over one order of all rows, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dealt_in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` in ranges of ``order``, with the number of each row's range as ``part``.

    Write the result before it is used: ranges may be cut anew when it is computed again.
    """
    return rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id())


def running_totals(dealt: DataFrame, amount: str, *order: Column) -> DataFrame:
    """The ``rank`` of each row from 1, and ``running_amount``, the sum of ``amount`` up to it.

    Each range is numbered and summed up on its own; only the ranges' totals, one row
    for each, are brought into one order.
    """
    kind = dealt.schema[amount].dataType
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("part").agg(F.count("*").alias("n"), F.sum(amount).cast(kind).alias("total")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).cast(kind).alias("amount_before"))
    own = Window.partitionBy("part").orderBy(*order)
    so_far = F.sum(amount).over(own.rowsBetween(Window.unboundedPreceding, 0)).cast(kind)
    return (dealt.join(F.broadcast(totals), "part")
            .withColumn("rank", (F.row_number().over(own) + F.col("n_before")).cast("long"))
            .withColumn("running_amount", (so_far + F.col("amount_before")).cast(kind))
            .drop("part", "n_before", "amount_before"))
