"""Extraction jobs: landed documents to the five flat tables.

Each job reads the landed documents with their declared schema, refuses to
run when a page of its entity ended on a failed fetch (the table would
silently miss that page's documents), flattens, and publishes the result as
the current version of its table.  The returned DataFrame reads the
published table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import pages as page_ops
from stockpulse.plans import storage
from stockpulse.plans.flat_sql import (
    BUILD_LINES_SQL,
    ITEMS_SQL,
    SALES_LINES_SQL,
    SHIPMENT_LINES_SQL,
    WORK_ORDERS_SQL,
    with_ctes,
)
from stockpulse.plans.inputs import Landed
from stockpulse.sources import landed
from stockpulse.sources import pages as page_src


def require_entity_pages_ok(spark: SparkSession, root: str, entity: str) -> None:
    """Fail when any page of ``entity`` ended on a failed attempt."""
    if entity == "workorder":
        attempts = page_src.work_order_attempts(landed.workorder_pages(spark, root))
    else:
        attempts = page_src.all_attempts(landed.page_log(spark, root))
    page_ops.require_pages_ok(page_ops.check_pages(attempts), entity)


def _extract(spark: SparkSession, root: str, entity: str, table: str, lines: DataFrame,
             out: str | None) -> DataFrame:
    require_entity_pages_ok(spark, root, entity)
    return storage.replace_table(spark, lines, table, out or storage.tables_dir(spark, root))


def extract_sales_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flat order lines, published as table ``sales_lines``."""
    return _extract(spark, root, "salesorder", "sales_lines", Landed(spark, root).sales_lines,
                    out)


def extract_build_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build outputs, published as table ``build_lines``."""
    return _extract(spark, root, "build", "build_lines", Landed(spark, root).build_lines, out)


def extract_shipment_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shipment lines, published as table ``shipment_lines``."""
    return _extract(spark, root, "shipment", "shipment_lines",
                    Landed(spark, root).shipment_lines, out)


def extract_item_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The item dimension, published as table ``items``."""
    return _extract(spark, root, "item", "items", Landed(spark, root).items, out)


def extract_work_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Work orders of the latest page attempts, published as table ``work_orders``."""
    return _extract(spark, root, "workorder", "work_orders", Landed(spark, root).work_orders,
                    out)


EXTRACT_SALES_LINES_SQL = with_ctes(SALES_LINES_SQL) + "SELECT * FROM sales_lines"
EXTRACT_BUILD_LINES_SQL = with_ctes(BUILD_LINES_SQL) + "SELECT * FROM build_lines"
EXTRACT_SHIPMENT_LINES_SQL = with_ctes(SHIPMENT_LINES_SQL) + "SELECT * FROM shipment_lines"
EXTRACT_ITEM_DIMENSION_SQL = with_ctes(ITEMS_SQL) + "SELECT * FROM items"
EXTRACT_WORK_ORDERS_SQL = with_ctes(WORK_ORDERS_SQL) + (
    "SELECT date, work_order_id, is_open FROM work_orders"
)
