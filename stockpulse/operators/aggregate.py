"""Daily sums and the filters the series are built from.

Each is a grouped aggregation keyed by the day (and a dimension), planned by
Spark as a partial aggregation before the shuffle and a final one after it,
so a hot day or dimension value sends one row per task over the network.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import columns as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def daily_sum_by(df: DataFrame, measure: Column | str, dimensions: Sequence[str] = (),
                 alias: str = "total") -> DataFrame:
    """Exact sum of ``measure`` per day and dimensions (NULL terms skipped, NULL groups kept)."""
    return df.groupBy("date", *dimensions).agg(F.sum(_col(measure)).alias(alias))


def daily_sum(df: DataFrame, measure: Column | str, alias: str = "total") -> DataFrame:
    """Exact sum of ``measure`` per day."""
    return daily_sum_by(df, measure, (), alias)


def daily_sum_if(df: DataFrame, measure: Column | str, condition: Column,
                 dimensions: Sequence[str] = (), alias: str = "total") -> DataFrame:
    """Sum of ``measure`` over rows meeting ``condition``; other rows add 0, so their day stays."""
    term = F.when(condition, _col(measure)).otherwise(F.lit(0))
    return daily_sum_by(df, term, dimensions, alias)


def daily_count_if(df: DataFrame, condition: Column, dimensions: Sequence[str] = (),
                   alias: str = "total") -> DataFrame:
    """Rows meeting ``condition`` per day (0 for a day where none does)."""
    return df.groupBy("date", *dimensions).agg(F.count_if(condition).cast("bigint").alias(alias))


def closed_only(sales_lines: DataFrame) -> DataFrame:
    """Lines of orders whose ``closed`` is true (NULL and false excluded)."""
    return sales_lines.where(C.is_true("closed"))


def in_categories(df: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Rows whose ``category`` is one of ``categories`` (exact match)."""
    return df.where(F.col("category").isin(list(categories)))
