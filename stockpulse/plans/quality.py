"""Data-quality jobs over a landing folder, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import flatten, quality
from stockpulse.plans import storage
from stockpulse.plans.flat_sql import (
    BUILD_LINES_SQL,
    DAY_OF_DATE_SQL,
    ITEMS_SQL,
    SALES_LINES_SQL,
    SHIPMENT_LINES_SQL,
    WORK_ORDER_DOCS_SQL,
    with_ctes,
)
from stockpulse.plans.inputs import Landed


def _headers(src: Landed, with_work_orders: bool = True, with_items: bool = False):
    return quality.document_headers(
        src.table("builds"), src.table("sales_orders"), src.table("shipments"),
        flatten.work_order_documents(src.table("workorder_pages")) if with_work_orders else None,
        src.table("item_catalog") if with_items else None,
    )


def archive_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Documents landed in both the active and the archived sweep."""
    return quality.archive_overlap(_headers(Landed(spark, root), with_items=True))


def malformed_dates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Documents without a valid day, published as quarantine table ``malformed_dates``."""
    rows = quality.malformed_dates(_headers(Landed(spark, root)))
    return storage.replace_table(spark, rows, "malformed_dates",
                                 out or storage.tables_dir(spark, root))


def documents_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Build, shipment and sales order documents with no lines."""
    return quality.documents_without_lines(_headers(Landed(spark, root), with_work_orders=False))


def duplicate_item_ids(spark: SparkSession, root: str) -> DataFrame:
    """Item ids with more than one row in the item dimension."""
    return quality.duplicate_item_ids(Landed(spark, root).items)


def overshipped_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines shipped beyond their ordered quantity."""
    return quality.overshipped_lines(quality.order_lines(Landed(spark, root).table("sales_orders")))


def quarantine_sales_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order lines with a missing item or number, published as table ``quarantine_sales_lines``."""
    lines = quality.order_lines(Landed(spark, root).table("sales_orders"))
    return storage.replace_table(spark, quality.quarantine_sales_lines(lines),
                                 "quarantine_sales_lines", out or storage.tables_dir(spark, root))


def dimension_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Department and category names differing only in case or blanks."""
    src = Landed(spark, root)
    return quality.dimension_name_variants(src.table("sales_orders"), src.table("item_catalog"))


def _lines(src: Landed) -> DataFrame:
    return quality.entity_lines(src.build_lines, src.shipment_lines, src.sales_lines)


def item_name_drift(spark: SparkSession, root: str) -> DataFrame:
    """Line item names that match no catalog name of their id."""
    src = Landed(spark, root)
    return quality.item_name_drift(_lines(src), src.table("item_catalog"))


def unknown_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and day, lines whose item is missing or not in the catalog."""
    src = Landed(spark, root)
    return quality.unknown_item_lines(_lines(src), src.table("item_catalog"))


_HEADERS = WORK_ORDER_DOCS_SQL + """,
headers AS (
  SELECT DISTINCT ON (entity, pass_id, start, pos) * FROM (
    SELECT 'build' AS entity, pass_id, archived, start, pos, id, date, len(outputs) AS n_lines
    FROM builds
    UNION ALL SELECT 'salesorder', pass_id, archived, start, pos, id, date, len(lines) FROM sales_orders
    UNION ALL SELECT 'shipment', pass_id, archived, start, pos, id, date, len(lines) FROM shipments
    UNION ALL SELECT 'workorder', pass_id, archived, start, pos, id, date, NULL FROM wo_docs
    UNION ALL SELECT 'item', pass_id, archived, start, pos, id, NULL, NULL FROM item_catalog
  ) u
)"""

ARCHIVE_OVERLAP_SQL = with_ctes(_HEADERS) + """
SELECT entity, id, count(*)::BIGINT AS n_rows FROM headers GROUP BY entity, id
HAVING bool_or(archived = 'no') AND bool_or(archived = 'yes')"""

MALFORMED_DATES_SQL = with_ctes(_HEADERS) + f"""
SELECT entity, pass_id, start, pos, id, date AS raw_date FROM headers
WHERE entity <> 'item' AND ({DAY_OF_DATE_SQL}) IS NULL"""

DOCUMENTS_WITHOUT_LINES_SQL = with_ctes(_HEADERS) + f"""
SELECT entity, pass_id, start, pos, id, {DAY_OF_DATE_SQL} AS date FROM headers
WHERE n_lines = 0"""

DUPLICATE_ITEM_IDS_SQL = with_ctes(ITEMS_SQL) + """
SELECT item_id, count(*)::BIGINT AS n_rows, count(DISTINCT item_name)::BIGINT AS n_names,
       count(DISTINCT category)::BIGINT AS n_categories
FROM items GROUP BY item_id HAVING count(*) >= 2"""

_ORDER_LINES = f"""
so_docs AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY pass_id, start, pos) = 1
),
order_lines AS (
  SELECT id AS order_id, pass_id, l.linenumber AS linenumber, {DAY_OF_DATE_SQL} AS date, closed,
         l.item AS item, l.item.id AS item_id, l.quantity AS quantity, l.shipped AS shipped,
         l.unitprice AS unit_price
  FROM (SELECT id, pass_id, date, closed, unnest(lines) AS l FROM so_docs) x
)"""

OVERSHIPPED_LINES_SQL = with_ctes(_ORDER_LINES) + """
SELECT DISTINCT ON (order_id, pass_id, linenumber) order_id, pass_id, linenumber, date, closed,
       item_id, quantity, shipped, (shipped - quantity)::DECIMAL(19,6) AS excess
FROM order_lines WHERE shipped IS NOT NULL AND quantity IS NOT NULL AND shipped > quantity"""

QUARANTINE_SALES_LINES_SQL = with_ctes(_ORDER_LINES) + """
SELECT DISTINCT ON (order_id, pass_id, linenumber) * FROM (
  SELECT order_id, pass_id, linenumber, date, closed,
         CASE WHEN item IS NULL THEN 'null_item'
              WHEN quantity IS NULL THEN 'null_quantity'
              WHEN shipped IS NULL AND closed IS NOT TRUE THEN 'null_shipped'
              WHEN unit_price IS NULL AND closed IS NOT TRUE THEN 'null_price' END AS reason
  FROM order_lines) t
WHERE reason IS NOT NULL"""

DIMENSION_NAME_VARIANTS_SQL = """
WITH so AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY pass_id, start, pos) = 1
), ic AS (
  SELECT * FROM item_catalog QUALIFY row_number() OVER (PARTITION BY pass_id, start, pos) = 1
), vals AS (
  SELECT 'Department' AS dimension, department.name AS variant FROM so
  UNION ALL SELECT 'Category', category.name FROM ic
), counted AS (
  SELECT dimension, lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS normalized, variant,
         count(*)::BIGINT AS n_rows
  FROM vals WHERE variant IS NOT NULL GROUP BY ALL
)
SELECT dimension, normalized, variant, n_rows FROM counted
QUALIFY count(*) OVER (PARTITION BY dimension, normalized) >= 2"""

_ENTITY_LINES = with_ctes(BUILD_LINES_SQL, SHIPMENT_LINES_SQL, SALES_LINES_SQL) + """,
lines AS (
  SELECT 'build' AS entity, date, item_id, item_name, quantity FROM build_lines
  UNION ALL SELECT 'shipment', date, item_id, item_name, quantity FROM shipment_lines
  UNION ALL SELECT 'salesorder', date, item_id, item_name, quantity FROM sales_lines
)"""

ITEM_NAME_DRIFT_SQL = _ENTITY_LINES + """
SELECT l.item_id, l.item_name AS line_name, count(*)::BIGINT AS n_lines
FROM lines l
WHERE l.item_name IS NOT NULL AND l.item_id IN (SELECT id FROM item_catalog)
  AND NOT EXISTS (SELECT 1 FROM item_catalog c WHERE c.id = l.item_id AND c.name = l.item_name)
GROUP BY l.item_id, l.item_name"""

UNKNOWN_ITEM_LINES_SQL = _ENTITY_LINES + """
SELECT entity, date, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE item_id IS NULL)::BIGINT AS n_null_item,
       sum(quantity)::DECIMAL(38,6) AS quantity
FROM lines
WHERE item_id IS NULL OR item_id NOT IN (SELECT id FROM item_catalog WHERE id IS NOT NULL)
GROUP BY entity, date"""
