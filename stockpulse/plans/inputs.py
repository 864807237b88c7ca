"""The flat tables of one landing folder, built lazily and at most once.

``Landed(spark, root)`` reads the landed tables of ``root`` and exposes the
five flat tables as DataFrames.  Nothing runs until a job asks for a result;
each table's plan is built once per ``Landed`` so that jobs composing several
series share the same plan objects (and any checkpoint made of them).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import flatten, metrics
from stockpulse.sources import landed


class Landed:
    """Readers and flat tables over one landing folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    FLAT_TABLES = ("build_lines", "items", "sales_lines", "shipment_lines", "work_orders")

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "Landed":
        """Flat tables that were already built (for example read back after publishing).

        The given DataFrames take the place of the lazily built ones; the
        landed documents are not read again.
        """
        src = cls(spark, "")
        for name in cls.FLAT_TABLES:
            src.__dict__[name] = tables[name]
        return src

    def table(self, name: str) -> DataFrame:
        return landed.read_table(self.spark, self.root, name)

    @cached_property
    def sales_lines(self) -> DataFrame:
        return flatten.flatten_sales(self.table("sales_orders"))

    @cached_property
    def build_lines(self) -> DataFrame:
        return flatten.flatten_builds(self.table("builds"))

    @cached_property
    def shipment_lines(self) -> DataFrame:
        return flatten.flatten_shipments(self.table("shipments"))

    @cached_property
    def items(self) -> DataFrame:
        return flatten.flatten_items(self.table("item_catalog"))

    @cached_property
    def work_orders(self) -> DataFrame:
        return flatten.flatten_work_orders(self.table("workorder_pages"))

    def lines(self, source: str) -> DataFrame:
        return {
            "sales": self.sales_lines,
            "builds": self.build_lines,
            "shipments": self.shipment_lines,
            "work_orders": self.work_orders,
        }[source]
