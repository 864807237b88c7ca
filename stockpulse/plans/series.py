"""Jobs computing one dashboard series over a landing folder.

Each function takes a Spark session and the landing folder and returns the
series as ``date, [dimension], metric``.  The SQL constants beside them state
the same result in plain SQL over the landed tables; the tests compare both.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import metrics
from stockpulse.plans.flat_sql import (
    BUILD_LINES_SQL,
    ITEMS_SQL,
    SALES_LINES_SQL,
    SHIPMENT_LINES_SQL,
    WORK_ORDERS_SQL,
    with_ctes,
)
from stockpulse.plans.inputs import Landed


def open_sales_amount(spark: SparkSession, root: str) -> DataFrame:
    """Daily unshipped value of open orders (``$Open_Sales_Orders_Amount``)."""
    return metrics.open_sales_amount(Landed(spark, root).sales_lines)


def open_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of open work orders (``$Open_Work_Orders``)."""
    return metrics.open_work_orders(Landed(spark, root).work_orders)


def closed_sales_amount(spark: SparkSession, root: str) -> DataFrame:
    """Daily amount of closed orders (always 0) and their gross order value."""
    return metrics.closed_sales_amount(Landed(spark, root).sales_lines)


def sales_amount_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Daily unshipped value per department (``$Sales_Orders_Amount`` by Department)."""
    return metrics.sales_amount_by_department(Landed(spark, root).sales_lines)


def sales_amount_by_item(spark: SparkSession, root: str,
                         categories: Sequence[str] = metrics.DEFAULT_CATEGORIES) -> DataFrame:
    """Daily unshipped value per line item name, allowed categories only."""
    src = Landed(spark, root)
    return metrics.sales_amount_by_item(src.sales_lines, src.items, categories)


def units_built(spark: SparkSession, root: str) -> DataFrame:
    """Daily units produced by builds (``$Units_Built``)."""
    return metrics.units_built(Landed(spark, root).build_lines)


def units_built_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Daily units produced per item category."""
    src = Landed(spark, root)
    return metrics.units_built_by_category(src.build_lines, src.items)


def units_shipped(spark: SparkSession, root: str) -> DataFrame:
    """Daily units shipped (``$Units_Shipped``)."""
    return metrics.units_shipped(Landed(spark, root).shipment_lines)


def units_shipped_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Daily units shipped per item category."""
    src = Landed(spark, root)
    return metrics.units_shipped_by_category(src.shipment_lines, src.items)


def units_sold(spark: SparkSession, root: str) -> DataFrame:
    """Daily units ordered, open and closed orders alike (``$Units_Sold``)."""
    return metrics.units_sold(Landed(spark, root).sales_lines)


def units_sold_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Daily units ordered per item category."""
    src = Landed(spark, root)
    return metrics.units_sold_by_category(src.sales_lines, src.items)


def units_sold_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Daily units ordered per department."""
    return metrics.units_sold_by_department(Landed(spark, root).sales_lines)


def units_sold_by_item(spark: SparkSession, root: str,
                       categories: Sequence[str] = metrics.DEFAULT_CATEGORIES) -> DataFrame:
    """Daily units ordered per line item name, allowed categories only."""
    src = Landed(spark, root)
    return metrics.units_sold_by_item(src.sales_lines, src.items, categories)


_ALLOWED = "('DOME KITS', 'FRAME ASSEMBLY')"

OPEN_SALES_AMOUNT_SQL = with_ctes(SALES_LINES_SQL) + """
SELECT date, round(sum(open_amount), 6)::DECIMAL(38,6) AS metric FROM sales_lines GROUP BY date"""

OPEN_WORK_ORDERS_SQL = with_ctes(WORK_ORDERS_SQL) + """
SELECT date, sum(is_open)::BIGINT AS metric FROM work_orders GROUP BY date"""

CLOSED_SALES_AMOUNT_SQL = with_ctes(SALES_LINES_SQL) + """
SELECT date, round(sum(open_amount), 2)::DECIMAL(38,2) AS metric,
       round(sum(quantity::DECIMAL(38,6) * unit_price), 2)::DECIMAL(38,2) AS order_value
FROM sales_lines WHERE closed IS TRUE GROUP BY date"""

SALES_AMOUNT_BY_DEPARTMENT_SQL = with_ctes(SALES_LINES_SQL) + """
SELECT date, department, round(sum(open_amount), 2)::DECIMAL(38,2) AS metric
FROM sales_lines GROUP BY date, department"""

SALES_AMOUNT_BY_ITEM_SQL = with_ctes(SALES_LINES_SQL, ITEMS_SQL) + f"""
SELECT s.date, s.item_name, round(sum(s.open_amount), 2)::DECIMAL(38,2) AS metric
FROM sales_lines s JOIN items i ON i.item_id = s.item_id
WHERE i.category IN {_ALLOWED}
GROUP BY s.date, s.item_name"""

UNITS_BUILT_SQL = with_ctes(BUILD_LINES_SQL) + """
SELECT date, round(sum(quantity), 2)::DECIMAL(38,2) AS metric FROM build_lines GROUP BY date"""

UNITS_BUILT_BY_CATEGORY_SQL = with_ctes(BUILD_LINES_SQL, ITEMS_SQL) + """
SELECT b.date, i.category, round(sum(b.quantity), 2)::DECIMAL(38,2) AS metric
FROM build_lines b JOIN items i ON i.item_id = b.item_id GROUP BY b.date, i.category"""

UNITS_SHIPPED_SQL = with_ctes(SHIPMENT_LINES_SQL) + """
SELECT date, round(sum(quantity), 2)::DECIMAL(38,2) AS metric FROM shipment_lines GROUP BY date"""

UNITS_SHIPPED_BY_CATEGORY_SQL = with_ctes(SHIPMENT_LINES_SQL, ITEMS_SQL) + """
SELECT s.date, i.category, round(sum(s.quantity), 2)::DECIMAL(38,2) AS metric
FROM shipment_lines s JOIN items i ON i.item_id = s.item_id GROUP BY s.date, i.category"""

UNITS_SOLD_SQL = with_ctes(SALES_LINES_SQL) + """
SELECT date, round(sum(quantity), 2)::DECIMAL(38,2) AS metric FROM sales_lines GROUP BY date"""

UNITS_SOLD_BY_CATEGORY_SQL = with_ctes(SALES_LINES_SQL, ITEMS_SQL) + """
SELECT s.date, i.category, round(sum(s.quantity), 2)::DECIMAL(38,2) AS metric
FROM sales_lines s JOIN items i ON i.item_id = s.item_id GROUP BY s.date, i.category"""

UNITS_SOLD_BY_DEPARTMENT_SQL = with_ctes(SALES_LINES_SQL) + """
SELECT date, department, round(sum(quantity), 2)::DECIMAL(38,2) AS metric
FROM sales_lines GROUP BY date, department"""

UNITS_SOLD_BY_ITEM_SQL = with_ctes(SALES_LINES_SQL, ITEMS_SQL) + f"""
SELECT s.date, s.item_name, round(sum(s.quantity), 2)::DECIMAL(38,2) AS metric
FROM sales_lines s JOIN items i ON i.item_id = s.item_id
WHERE i.category IN {_ALLOWED}
GROUP BY s.date, s.item_name"""
