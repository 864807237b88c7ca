"""Report jobs over a landing folder, with SQL statements where the result is exact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import flatten, ranking, reports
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


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per day: backlog, open work orders, units built, shipped and sold."""
    src = Landed(spark, root)
    return reports.daily_kpis(src.sales_lines, src.work_orders, src.build_lines,
                              src.shipment_lines)


def category_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per day and category: units built, shipped and sold."""
    src = Landed(spark, root)
    return reports.category_kpis(src.build_lines, src.shipment_lines, src.sales_lines,
                                 src.items)


def department_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per day and department: unshipped value and units ordered."""
    return reports.department_kpis(Landed(spark, root).sales_lines)


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month totals for trend reporting."""
    src = Landed(spark, root)
    return reports.monthly_kpis(src.build_lines, src.shipment_lines, src.sales_lines)


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Day totals and department rows of backlog and units from one pass."""
    return reports.sales_rollup(Landed(spark, root).sales_lines)


def metric_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Per day, whether breakdowns add up to their totals."""
    src = Landed(spark, root)
    return reports.metric_consistency_check(src.sales_lines, src.items)


def lines_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Build, shipment and order lines enriched with the item category."""
    src = Landed(spark, root)
    return reports.lines_with_category(src.build_lines, src.shipment_lines, src.sales_lines,
                                       src.items)


def backlog_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Open quantity and value per item id over all days."""
    return reports.backlog_by_item(Landed(spark, root).sales_lines)


def item_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per item and day: units built, shipped and ordered."""
    src = Landed(spark, root)
    return reports.item_daily_flow(src.build_lines, src.shipment_lines, src.sales_lines)


def top_items_by_units_sold(spark: SparkSession, root: str) -> DataFrame:
    """The twenty items with the most units ordered."""
    return reports.top_items_by_units_sold(Landed(spark, root).sales_lines)


def work_orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Per day: open, closed and unknown-status work orders."""
    src = Landed(spark, root)
    return reports.work_orders_by_status(flatten.work_order_documents(src.table("workorder_pages")))


def approx_distinct_items_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, an estimate of the number of distinct items ordered."""
    return reports.approx_distinct_items_daily(Landed(spark, root).sales_lines)


def heavy_hitter_items(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Items on at least one percent of all order lines.

    The per-item counts (one row per item id) are written once; the total is
    summed from them and the threshold applied as a literal filter.
    """
    per_item = storage.materialize(reports.item_line_counts(Landed(spark, root).sales_lines),
                                   "item-line-counts")
    total = per_item.agg(F.sum("n")).first()[0] or 0
    return reports.heavy_hitter_items(per_item, total, share)


def forecast_units_sold(spark: SparkSession, root: str, horizon_days: int = 28,
                        weeks: int = 8) -> DataFrame:
    """Daily units per category for the weeks after the last ordered day."""
    src = Landed(spark, root)
    history = reports.daily_category_units(src.sales_lines, src.items)
    history = storage.materialize(history, "category-history")
    last_day = history.agg(F.max("date")).first()[0]
    if last_day is None:
        return spark.createDataFrame(
            [], "category string, date date, units_forecast double, history_days bigint")
    return reports.forecast_units_sold(history, last_day, horizon_days, weeks)


DAILY_KPIS_SQL = with_ctes(SALES_LINES_SQL, WORK_ORDERS_SQL, BUILD_LINES_SQL,
                           SHIPMENT_LINES_SQL) + """,
s AS (SELECT date, round(sum(open_amount), 6)::DECIMAL(38,6) AS open_sales_amount,
             round(sum(quantity), 2)::DECIMAL(38,2) AS units_sold
      FROM sales_lines WHERE date IS NOT NULL GROUP BY date),
w AS (SELECT date, sum(is_open)::BIGINT AS open_work_orders FROM work_orders
      WHERE date IS NOT NULL GROUP BY date),
b AS (SELECT date, round(sum(quantity), 2)::DECIMAL(38,2) AS units_built FROM build_lines
      WHERE date IS NOT NULL GROUP BY date),
h AS (SELECT date, round(sum(quantity), 2)::DECIMAL(38,2) AS units_shipped FROM shipment_lines
      WHERE date IS NOT NULL GROUP BY date),
d AS (SELECT date FROM s UNION SELECT date FROM w UNION SELECT date FROM b
      UNION SELECT date FROM h)
SELECT d.date, s.open_sales_amount, w.open_work_orders, b.units_built, h.units_shipped,
       s.units_sold
FROM d LEFT JOIN s USING (date) LEFT JOIN w USING (date) LEFT JOIN b USING (date)
LEFT JOIN h USING (date)"""

CATEGORY_KPIS_SQL = with_ctes(SALES_LINES_SQL, BUILD_LINES_SQL, SHIPMENT_LINES_SQL,
                              ITEMS_SQL) + """,
b AS (SELECT l.date, i.category, round(sum(l.quantity), 2)::DECIMAL(38,2) AS units_built
      FROM build_lines l JOIN items i USING (item_id) GROUP BY ALL),
h AS (SELECT l.date, i.category, round(sum(l.quantity), 2)::DECIMAL(38,2) AS units_shipped
      FROM shipment_lines l JOIN items i USING (item_id) GROUP BY ALL),
s AS (SELECT l.date, i.category, round(sum(l.quantity), 2)::DECIMAL(38,2) AS units_sold
      FROM sales_lines l JOIN items i USING (item_id) GROUP BY ALL),
k AS (SELECT date, category FROM b UNION SELECT date, category FROM h
      UNION SELECT date, category FROM s)
SELECT k.date, k.category, b.units_built, h.units_shipped, s.units_sold
FROM k LEFT JOIN b ON b.date IS NOT DISTINCT FROM k.date AND b.category = k.category
LEFT JOIN h ON h.date IS NOT DISTINCT FROM k.date AND h.category = k.category
LEFT JOIN s ON s.date IS NOT DISTINCT FROM k.date AND s.category = k.category"""

DEPARTMENT_KPIS_SQL = with_ctes(SALES_LINES_SQL) + """
SELECT date, department, round(sum(open_amount), 2)::DECIMAL(38,2) AS open_amount,
       round(sum(quantity), 2)::DECIMAL(38,2) AS units_sold
FROM sales_lines GROUP BY date, department"""

MONTHLY_KPIS_SQL = with_ctes(SALES_LINES_SQL, BUILD_LINES_SQL, SHIPMENT_LINES_SQL) + """,
lines AS (
  SELECT date_trunc('month', date)::DATE AS month, 'b' AS e, quantity, NULL::DECIMAL(38,12) AS a
  FROM build_lines WHERE date IS NOT NULL
  UNION ALL SELECT date_trunc('month', date)::DATE, 'h', quantity, NULL FROM shipment_lines
  WHERE date IS NOT NULL
  UNION ALL SELECT date_trunc('month', date)::DATE, 's', quantity, open_amount FROM sales_lines
  WHERE date IS NOT NULL
)
SELECT month,
       round(sum(quantity) FILTER (WHERE e = 'b'), 2)::DECIMAL(38,2) AS units_built,
       round(sum(quantity) FILTER (WHERE e = 'h'), 2)::DECIMAL(38,2) AS units_shipped,
       round(sum(quantity) FILTER (WHERE e = 's'), 2)::DECIMAL(38,2) AS units_sold,
       round(sum(a) FILTER (WHERE e = 's'), 2)::DECIMAL(38,2) AS open_amount
FROM lines GROUP BY month"""

SALES_ROLLUP_SQL = with_ctes(SALES_LINES_SQL) + """
SELECT date, NULL::VARCHAR AS department, true AS is_total,
       sum(open_amount)::DECIMAL(38,12) AS open_amount, sum(quantity)::DECIMAL(38,6) AS units
FROM sales_lines GROUP BY date
UNION ALL
SELECT date, department, false, sum(open_amount)::DECIMAL(38,12), sum(quantity)::DECIMAL(38,6)
FROM sales_lines GROUP BY date, department"""

METRIC_CONSISTENCY_CHECK_SQL = with_ctes(SALES_LINES_SQL, ITEMS_SQL) + """,
dated AS (SELECT * FROM sales_lines WHERE date IS NOT NULL),
dept AS (SELECT date, department, sum(quantity) AS q, sum(open_amount) AS a FROM dated
         GROUP BY ALL),
dept_sum AS (SELECT date, sum(q) AS q_left, sum(a) AS a_left FROM dept GROUP BY date),
tot AS (SELECT date, sum(quantity) AS q_right, sum(open_amount) AS a_right FROM dated
        GROUP BY date),
cat AS (SELECT l.date, i.category, sum(l.quantity) AS q FROM dated l JOIN items i USING (item_id)
        GROUP BY ALL),
cat_left AS (SELECT date, sum(q) AS c_left FROM cat GROUP BY date),
k AS (SELECT item_id, count(*) AS k FROM items GROUP BY item_id),
reach AS (SELECT l.date, sum(l.quantity * k.k) AS c_right
          FROM dated l JOIN k USING (item_id) GROUP BY l.date),
days AS (SELECT * FROM tot LEFT JOIN dept_sum USING (date) LEFT JOIN cat_left USING (date)
         LEFT JOIN reach USING (date))
SELECT 'units_by_department' AS check_name, date, q_left::DECIMAL(38,12) AS left_value,
       q_right::DECIMAL(38,12) AS right_value, q_left IS NOT DISTINCT FROM q_right AS ok
FROM days
UNION ALL SELECT 'amount_by_department', date, a_left::DECIMAL(38,12), a_right::DECIMAL(38,12),
       a_left IS NOT DISTINCT FROM a_right FROM days
UNION ALL SELECT 'units_by_category', date, c_left::DECIMAL(38,12), c_right::DECIMAL(38,12),
       c_left IS NOT DISTINCT FROM c_right FROM days"""

LINES_WITH_CATEGORY_SQL = with_ctes(SALES_LINES_SQL, BUILD_LINES_SQL, SHIPMENT_LINES_SQL,
                                    ITEMS_SQL) + """,
lines AS (
  SELECT 'build' AS entity, date, item_id, item_name, quantity, NULL::DECIMAL(38,12) AS open_amount
  FROM build_lines
  UNION ALL SELECT 'shipment', date, item_id, item_name, quantity, NULL FROM shipment_lines
  UNION ALL SELECT 'salesorder', date, item_id, item_name, quantity, open_amount FROM sales_lines
)
SELECT l.entity, l.date, l.item_id, l.item_name, i.category, l.quantity, l.open_amount
FROM lines l JOIN items i ON i.item_id = l.item_id"""

BACKLOG_BY_ITEM_SQL = with_ctes(SALES_LINES_SQL) + """
SELECT item_id, sum(quantity - shipped)::DECIMAL(38,6) AS open_quantity,
       sum(open_amount)::DECIMAL(38,12) AS open_amount, count(*)::BIGINT AS n_lines
FROM sales_lines WHERE closed IS NOT TRUE GROUP BY item_id"""

ITEM_DAILY_FLOW_SQL = with_ctes(SALES_LINES_SQL, BUILD_LINES_SQL, SHIPMENT_LINES_SQL) + """,
lines AS (
  SELECT 'b' AS e, item_id, date, quantity FROM build_lines
  UNION ALL SELECT 'h', item_id, date, quantity FROM shipment_lines
  UNION ALL SELECT 's', item_id, date, quantity FROM sales_lines
)
SELECT item_id, date,
       sum(quantity) FILTER (WHERE e = 'b')::DECIMAL(38,6) AS units_built,
       sum(quantity) FILTER (WHERE e = 'h')::DECIMAL(38,6) AS units_shipped,
       sum(quantity) FILTER (WHERE e = 's')::DECIMAL(38,6) AS units_sold
FROM lines GROUP BY item_id, date"""

TOP_ITEMS_BY_UNITS_SOLD_SQL = with_ctes(SALES_LINES_SQL) + """,
per_item AS (SELECT item_id, sum(quantity)::DECIMAL(38,6) AS units FROM sales_lines
             WHERE item_id IS NOT NULL GROUP BY item_id HAVING sum(quantity) IS NOT NULL)
SELECT rank, item_id, units FROM (
  SELECT row_number() OVER (ORDER BY units DESC, item_id ASC)::INTEGER AS rank, item_id, units
  FROM per_item) t
WHERE rank <= 20"""

WORK_ORDERS_BY_STATUS_SQL = with_ctes(WORK_ORDERS_SQL) + """
SELECT date, count(*) FILTER (WHERE closed IS NOT TRUE)::BIGINT AS n_open,
       count(*) FILTER (WHERE closed IS TRUE)::BIGINT AS n_closed,
       count(*) FILTER (WHERE closed IS NULL)::BIGINT AS n_unknown
FROM work_orders GROUP BY date"""


def backlog_concentration(spark: SparkSession, root: str, share: str = "0.8") -> DataFrame:
    """The largest open orders that together make up ``share`` of the backlog value.

    Shipping these first clears most of the backlog.  An order counts in its latest
    landed version.
    """
    orders = storage.materialize(ranking.dealt_in_order(
        reports.open_order_amounts(landed.sales_orders(spark, root)), F.desc("open_amount"), F.asc("order_id")), "open-orders")
    total = orders.agg(F.sum("open_amount").alias("total")).first().total or 0
    ranked = ranking.running_totals(orders, "open_amount", F.desc("open_amount"), F.asc("order_id"))
    enough = F.lit(Decimal(share) * total)
    return ranked.where(F.col("running_amount") - F.col("open_amount") < enough).select(
        "rank", "order_id", "customer_id", "open_amount", "running_amount")


# The open orders that make up 80 % of the backlog value, in plain SQL.
BACKLOG_CONCENTRATION_SQL = """
WITH latest AS (
  SELECT id, customer.id AS customer_id, closed, lines FROM sales_orders
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY fetched_at DESC, (archived = 'yes') DESC, pass_id DESC, start DESC, pos DESC) = 1),
lines AS (SELECT id, customer_id, unnest(lines) AS l FROM latest WHERE closed IS NOT TRUE),
amounts AS (
  SELECT id AS order_id, customer_id, sum((l.quantity - l.shipped) * l.unitprice)::DECIMAL(38, 12) AS open_amount
  FROM lines GROUP BY ALL),
ranked AS (
  SELECT row_number() OVER w AS rank, *, (sum(open_amount) OVER w)::DECIMAL(38, 12) AS running_amount,
         (sum(open_amount) OVER ())::DECIMAL(38, 12) AS total
  FROM amounts WHERE open_amount > 0 WINDOW w AS (ORDER BY open_amount DESC, order_id))
SELECT rank, order_id, customer_id, open_amount, running_amount FROM ranked
WHERE (running_amount - open_amount) * 5 < total * 4"""
