"""The dashboard's daily metric series.

Every series has one shape: take a line table, optionally pair each line
with the item rows of its id (to attach a category, or to keep only items
whose category is in an allow-list), sum one measure per day and optional
dimension, and round.  The shapes are written down once, as ``Series``
descriptions, and evaluated by ``evaluate``; the named functions below are
thin entry points over it.

Sums are exact decimals, rounded half away from zero after summing.  Totals
never come from a joined breakdown: lines whose item is missing or unknown
count in ``units_sold`` but drop out of ``units_sold_by_category``.

Scale notes
-----------
* The aggregation is a partial (map-side) plus final hash aggregate, so a hot
  day or a hot item only ever sends one partial row per task over the wire.
* Lines are reduced to one row per ``(date, item_id, dimension)`` before they
  are joined to the item dimension, which keeps a hot item from landing as raw
  lines in one task; Spark picks the join.
* The same ``evaluate`` accepts pre-aggregated lines (``preaggregate_*``),
  because a sum of partial sums is the sum: ``metric_points`` reduces each
  line table once and derives all of its series from that small table.
* ``sales_points`` computes the seven sales series in two grouping-sets
  passes (unjoined totals and departments; joined categories and items).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions import columns as C
from stockpulse.operators import aggregate as A

# Category allow-list of the two item-level series (matched exactly).
DEFAULT_CATEGORIES = ("DOME KITS", "FRAME ASSEMBLY")


@dataclass(frozen=True)
class Series:
    """How one dashboard series is computed and labelled."""

    series_id: str
    metric_key: str
    source: str  # 'sales', 'builds', 'shipments' or 'work_orders'
    measure: str  # 'open_amount', 'quantity' or 'is_open'
    scale: int  # decimals after rounding; 0 means an integer count
    dimension: str | None = None  # grouping column besides the day
    dimension_name: str | None = None  # its key in the exported record
    join: str | None = None  # None, 'category' or 'allow_list'


# The series in the order the dashboard payload lists them.
SERIES: tuple[Series, ...] = (
    Series("open_sales_amount", "$Open_Sales_Orders_Amount", "sales", "open_amount", 6),
    Series("open_work_orders", "$Open_Work_Orders", "work_orders", "is_open", 0),
    Series("sales_amount_by_department", "$Sales_Orders_Amount", "sales", "open_amount", 2,
           "department", "Department"),
    Series("sales_amount_by_item", "$Sales_Orders_Amount", "sales", "open_amount", 2,
           "item_name", "Item", "allow_list"),
    Series("units_built", "$Units_Built", "builds", "quantity", 2),
    Series("units_built_by_category", "$Units_Built", "builds", "quantity", 2,
           "category", "Category", "category"),
    Series("units_shipped", "$Units_Shipped", "shipments", "quantity", 2),
    Series("units_shipped_by_category", "$Units_Shipped", "shipments", "quantity", 2,
           "category", "Category", "category"),
    Series("units_sold", "$Units_Sold", "sales", "quantity", 2),
    Series("units_sold_by_category", "$Units_Sold", "sales", "quantity", 2,
           "category", "Category", "category"),
    Series("units_sold_by_department", "$Units_Sold", "sales", "quantity", 2,
           "department", "Department"),
    Series("units_sold_by_item", "$Units_Sold", "sales", "quantity", 2,
           "item_name", "Item", "allow_list"),
)

# The closed-orders total is degenerate (always 0) and is exported only on request.
CLOSED_SALES_AMOUNT = Series("closed_sales_amount", "$Sales_Orders_Amount", "sales",
                             "open_amount", 2)

SERIES_BY_ID = {s.series_id: s for s in SERIES + (CLOSED_SALES_AMOUNT,)}
SERIES_ORDER = [s.series_id for s in SERIES]

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("metric_key", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("dimension_name", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("value", T.DecimalType(38, 6)),
    ]
)


def item_categories(items: DataFrame, categories: Iterable[str] | None = None) -> DataFrame:
    """``item_id, category`` of the item rows, optionally only allowed categories."""
    dim = items.select("item_id", "category")
    return dim if categories is None else A.in_categories(dim, categories)


def with_category(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Pair each line with every item row of its id (inner equi-join).

    Lines with a NULL or unknown id drop out; an id with k item rows yields
    the line k times, each with that row's category.
    """
    return lines.join(items.select("item_id", "category"), "item_id", "inner")


def _round(series: Series, total: F.Column) -> F.Column:
    if series.scale == 0:
        return total.cast("bigint")
    return C.round_half_up(total, series.scale)


def evaluate(
    series: Series,
    lines: DataFrame,
    items: DataFrame | None = None,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
) -> DataFrame:
    """Compute one series as ``date, [dimension], metric`` from its line table.

    ``lines`` may be raw lines or a pre-aggregate with the same columns.
    """
    keys = ["date"] + ([series.dimension] if series.dimension else [])
    if series.join:
        if items is None:
            raise ValueError(f"{series.series_id} needs the item dimension")
        allowed = categories if series.join == "allow_list" else None
        dim = item_categories(items, allowed)
        line_keys = ["date", "item_id"] + (
            [series.dimension] if series.dimension not in (None, "category") else []
        )
        lines = lines.groupBy(*line_keys).agg(F.sum(series.measure).alias(series.measure))
        lines = with_category(lines, dim)
    summed = A.daily_sum_by(lines, series.measure, keys[1:], "total")
    return summed.select(*keys, _round(series, F.col("total")).alias("metric"))


def closed_sales_amount(sales_lines: DataFrame) -> DataFrame:
    """Closed orders per day: ``metric`` (always 0) and the gross ``order_value``."""
    closed = A.closed_only(sales_lines)
    return closed.groupBy("date").agg(
        C.round_half_up(F.sum("open_amount"), 2).alias("metric"),
        C.round_half_up(F.sum(F.col("quantity") * F.col("unit_price")), 2).alias("order_value"),
    )


def open_sales_amount(sales_lines: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["open_sales_amount"], sales_lines)


def open_work_orders(work_orders: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["open_work_orders"], work_orders)


def sales_amount_by_department(sales_lines: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["sales_amount_by_department"], sales_lines)


def sales_amount_by_item(sales_lines: DataFrame, items: DataFrame,
                         categories: Sequence[str] = DEFAULT_CATEGORIES) -> DataFrame:
    return evaluate(SERIES_BY_ID["sales_amount_by_item"], sales_lines, items, categories)


def units_built(build_lines: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["units_built"], build_lines)


def units_built_by_category(build_lines: DataFrame, items: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["units_built_by_category"], build_lines, items)


def units_shipped(shipment_lines: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["units_shipped"], shipment_lines)


def units_shipped_by_category(shipment_lines: DataFrame, items: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["units_shipped_by_category"], shipment_lines, items)


def units_sold(sales_lines: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["units_sold"], sales_lines)


def units_sold_by_category(sales_lines: DataFrame, items: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["units_sold_by_category"], sales_lines, items)


def units_sold_by_department(sales_lines: DataFrame) -> DataFrame:
    return evaluate(SERIES_BY_ID["units_sold_by_department"], sales_lines)


def units_sold_by_item(sales_lines: DataFrame, items: DataFrame,
                       categories: Sequence[str] = DEFAULT_CATEGORIES) -> DataFrame:
    return evaluate(SERIES_BY_ID["units_sold_by_item"], sales_lines, items, categories)


def preaggregate_sales(sales_lines: DataFrame) -> DataFrame:
    """Sales lines reduced to one row per ``(date, department, item_id, item_name)``.

    Keeps the columns every sales series reads (``quantity`` and
    ``open_amount`` become their sums), so ``evaluate`` gives the same result
    on it as on the raw lines.  Its size is bounded by days x departments x
    items, not by the number of orders.
    """
    return sales_lines.groupBy("date", "department", "item_id", "item_name").agg(
        F.sum("quantity").alias("quantity"), F.sum("open_amount").alias("open_amount")
    )


def preaggregate_item_lines(lines: DataFrame) -> DataFrame:
    """Build or shipment lines reduced to one row per ``(date, item_id)``."""
    return lines.groupBy("date", "item_id").agg(F.sum("quantity").alias("quantity"))


def preaggregate_work_orders(work_orders: DataFrame) -> DataFrame:
    """Work orders reduced to one row per day."""
    return work_orders.groupBy("date").agg(F.sum("is_open").alias("is_open"))


def to_points(series: Series, rows: DataFrame) -> DataFrame:
    """A series' rows in the long ``points`` layout shared by all series."""
    dim_value = (F.col(series.dimension).cast("string") if series.dimension
                 else F.lit(None).cast("string"))
    return rows.select(
        F.lit(series.series_id).alias("series_id"),
        F.lit(series.metric_key).alias("metric_key"),
        F.col("date"),
        F.lit(series.dimension_name).cast("string").alias("dimension_name"),
        dim_value.alias("dimension_value"),
        F.col("metric").cast(T.DecimalType(38, 6)).alias("value"),
    )


def _point(series: Series, value: F.Column, dimension: F.Column | None) -> F.Column:
    """One point of ``series`` as a struct in the ``points`` layout (without its date)."""
    scaled = value.cast("bigint") if series.scale == 0 else C.round_half_up(value, series.scale)
    dim_value = dimension.cast("string") if dimension is not None else F.lit(None).cast("string")
    return F.struct(
        F.lit(series.series_id).alias("series_id"),
        F.lit(series.metric_key).alias("metric_key"),
        F.lit(series.dimension_name).cast("string").alias("dimension_name"),
        dim_value.alias("dimension_value"),
        scaled.cast(T.DecimalType(38, 6)).alias("value"),
    )


def _emit(grouped: DataFrame, candidates: list[F.Column]) -> DataFrame:
    """Turn each grouped row into the points whose condition holds (NULL candidates dropped)."""
    exploded = grouped.select("date", F.explode(F.array(*candidates)).alias("p"))
    return exploded.where(F.col("p").isNotNull()).select(
        "p.series_id", "p.metric_key", "date", "p.dimension_name", "p.dimension_value",
        "p.value")


def sales_points(sales: DataFrame, items: DataFrame,
                 categories: Sequence[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """The seven sales series as points, from two grouping-sets aggregations.

    Day totals and day-by-department rows come from one pass over the lines;
    day-by-category and day-by-item rows from one pass over the lines paired
    with the item rows (the item series sum only pairs in an allowed category
    and exist only where such a pair exists).  ``sales`` may be raw lines or
    ``preaggregate_sales`` output.
    """
    s = SERIES_BY_ID
    plain = sales.groupingSets([["date"], ["date", "department"]], "date", "department").agg(
        F.sum("quantity").alias("q"), F.sum("open_amount").alias("a"),
        (F.grouping("department") == 1).alias("total"))
    total, by_dept = F.col("total"), ~F.col("total")
    dept = F.col("department")
    plain_points = _emit(plain, [
        F.when(total, _point(s["open_sales_amount"], F.col("a"), None)),
        F.when(by_dept, _point(s["sales_amount_by_department"], F.col("a"), dept)),
        F.when(total, _point(s["units_sold"], F.col("q"), None)),
        F.when(by_dept, _point(s["units_sold_by_department"], F.col("q"), dept)),
    ])
    sales = sales.groupBy("date", "item_id", "item_name").agg(
        F.sum("quantity").alias("quantity"), F.sum("open_amount").alias("open_amount"))
    paired = with_category(sales, items).withColumn(
        "allowed", F.col("category").isin(list(categories)))
    allowed = F.col("allowed")
    joined = paired.groupingSets([["date", "category"], ["date", "item_name"]],
                                 "date", "category", "item_name").agg(
        F.sum("quantity").alias("q"),
        F.sum(F.when(allowed, F.col("quantity"))).alias("q_allowed"),
        F.sum(F.when(allowed, F.col("open_amount"))).alias("a_allowed"),
        F.max(allowed.cast("int")).alias("any_allowed"),
        (F.grouping("category") == 1).alias("by_item"))
    by_cat = ~F.col("by_item")
    by_item = F.col("by_item") & (F.col("any_allowed") == 1)
    item = F.col("item_name")
    joined_points = _emit(joined, [
        F.when(by_item, _point(s["sales_amount_by_item"], F.col("a_allowed"), item)),
        F.when(by_cat, _point(s["units_sold_by_category"], F.col("q"), F.col("category"))),
        F.when(by_item, _point(s["units_sold_by_item"], F.col("q_allowed"), item)),
    ])
    return plain_points.unionByName(joined_points)


def all_points(
    lines_by_source: dict[str, DataFrame],
    items: DataFrame,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    include_closed: bool = False,
    closed_lines: DataFrame | None = None,
) -> DataFrame:
    """Union of every series as points.

    ``lines_by_source`` maps ``sales``, ``builds``, ``shipments`` and
    ``work_orders`` to their line tables (raw or pre-aggregated).  The seven
    sales series come from ``sales_points`` (two passes); the others are
    evaluated one by one.  The closed orders' series is added only when
    ``include_closed`` is set; it needs the raw ``closed_lines``.
    """
    parts = [sales_points(lines_by_source["sales"], items, categories)]
    parts += [
        to_points(s, evaluate(s, lines_by_source[s.source], items, categories))
        for s in SERIES if s.source != "sales"
    ]
    if include_closed:
        if closed_lines is None:
            raise ValueError("closed_sales_amount needs the raw sales lines")
        parts.append(to_points(CLOSED_SALES_AMOUNT, closed_sales_amount(closed_lines)))
    points = parts[0]
    for part in parts[1:]:
        points = points.unionByName(part)
    return points
