"""Reports built on the flat tables: KPI views, roll-ups, checks, rankings and sketches.

Wide views (``daily_kpis``, ``category_kpis``, ``monthly_kpis``) are built as
a union of narrow daily aggregates followed by one grouped pivot, rather
than a chain of full outer joins: one shuffle of small rows, and no join
key can be skewed.  Anything that meets the item dimension goes through
``metrics.with_category``.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions import columns as C
from stockpulse.operators import metrics


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _pivot(parts: Sequence[DataFrame], keys: list[str], columns: dict[str, T.DataType]
           ) -> DataFrame:
    """Combine narrow per-key tables (each with some of ``columns``) into one wide row per key."""
    merged = _union(parts).groupBy(*keys).agg(
        *[F.first(name, ignorenulls=True).cast(dtype).alias(name)
          for name, dtype in columns.items()])
    return merged


def daily_kpis(sales_lines: DataFrame, work_orders: DataFrame, build_lines: DataFrame,
               shipment_lines: DataFrame) -> DataFrame:
    """One row per day with the five headline totals, each as its series defines it."""
    sales = sales_lines.groupBy("date").agg(
        C.round_half_up(F.sum("open_amount"), 6).alias("open_sales_amount"),
        C.round_half_up(F.sum("quantity"), 2).alias("units_sold"))
    wo = metrics.open_work_orders(work_orders).withColumnRenamed("metric", "open_work_orders")
    built = metrics.units_built(build_lines).withColumnRenamed("metric", "units_built")
    shipped = metrics.units_shipped(shipment_lines).withColumnRenamed("metric", "units_shipped")
    parts = [p.where(F.col("date").isNotNull()) for p in (sales, wo, built, shipped)]
    return _pivot(parts, ["date"], {
        "open_sales_amount": T.DecimalType(38, 6), "open_work_orders": T.LongType(),
        "units_built": T.DecimalType(38, 2), "units_shipped": T.DecimalType(38, 2),
        "units_sold": T.DecimalType(38, 2)})


def category_kpis(build_lines: DataFrame, shipment_lines: DataFrame, sales_lines: DataFrame,
                  items: DataFrame) -> DataFrame:
    """Per day and category, the three category breakdowns side by side."""
    built = metrics.units_built_by_category(build_lines, items)
    shipped = metrics.units_shipped_by_category(shipment_lines, items)
    sold = metrics.units_sold_by_category(sales_lines, items)
    parts = [built.withColumnRenamed("metric", "units_built"),
             shipped.withColumnRenamed("metric", "units_shipped"),
             sold.withColumnRenamed("metric", "units_sold")]
    return _pivot(parts, ["date", "category"], {
        "units_built": T.DecimalType(38, 2), "units_shipped": T.DecimalType(38, 2),
        "units_sold": T.DecimalType(38, 2)})


def department_kpis(sales_lines: DataFrame) -> DataFrame:
    """Per day and department, unshipped value and units ordered, in one pass."""
    return sales_lines.groupBy("date", "department").agg(
        C.round_half_up(F.sum("open_amount"), 2).alias("open_amount"),
        C.round_half_up(F.sum("quantity"), 2).alias("units_sold"))


def monthly_kpis(build_lines: DataFrame, shipment_lines: DataFrame, sales_lines: DataFrame
                 ) -> DataFrame:
    """Calendar-month totals of units built, shipped and sold and of open backlog."""
    def monthly(df: DataFrame, aggs: dict[str, str]) -> DataFrame:
        dated = df.where(F.col("date").isNotNull())
        return dated.groupBy(F.trunc("date", "month").cast("date").alias("month")).agg(
            *[C.round_half_up(F.sum(src), 2).alias(name) for name, src in aggs.items()])
    parts = [
        monthly(build_lines, {"units_built": "quantity"}),
        monthly(shipment_lines, {"units_shipped": "quantity"}),
        monthly(sales_lines, {"units_sold": "quantity", "open_amount": "open_amount"}),
    ]
    dec = T.DecimalType(38, 2)
    return _pivot(parts, ["month"], {"units_built": dec, "units_shipped": dec,
                                     "units_sold": dec, "open_amount": dec})


def sales_rollup(sales_lines: DataFrame) -> DataFrame:
    """Day totals and day-by-department rows of backlog and units, from one grouping-sets pass."""
    grouped = sales_lines.groupingSets([["date", "department"], ["date"]], "date", "department")
    out = grouped.agg(
        F.sum("open_amount").cast(T.DecimalType(38, 12)).alias("open_amount"),
        F.sum("quantity").cast(T.DecimalType(38, 6)).alias("units"),
        (F.grouping("department") == 1).alias("is_total"),
    )
    return out.select("date", "department", "is_total", "open_amount", "units")


def metric_consistency_check(sales_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Per day: department breakdowns add up to totals; category sums match the join's reach."""
    dated = sales_lines.where(F.col("date").isNotNull())
    amount = T.DecimalType(38, 12)
    by_dept = dated.groupBy("date", "department").agg(
        F.sum("quantity").alias("q"), F.sum("open_amount").alias("a"))
    dept_sum = by_dept.groupBy("date").agg(F.sum("q").alias("q_left"), F.sum("a").alias("a_left"))
    totals = dated.groupBy("date").agg(F.sum("quantity").alias("q_right"),
                                       F.sum("open_amount").alias("a_right"))
    per_item = dated.groupBy("date", "item_id").agg(F.sum("quantity").alias("q"))
    by_cat = metrics.with_category(per_item, items).groupBy(
        "date", "category").agg(F.sum("q").alias("q"))
    cat_left = by_cat.groupBy("date").agg(F.sum("q").alias("c_left"))
    rows_per_id = items.groupBy("item_id").agg(F.count("*").alias("k"))
    reach = per_item.join(rows_per_id, "item_id").groupBy("date").agg(F.sum(F.col("q") * F.col("k")).alias("c_right"))
    days = totals.join(dept_sum, "date", "left").join(cat_left, "date", "left").join(
        reach, "date", "left")

    def check(name: str, left: str, right: str) -> DataFrame:
        lv, rv = F.col(left).cast(amount), F.col(right).cast(amount)
        return days.select(
            F.lit(name).alias("check_name"), "date", lv.alias("left_value"),
            rv.alias("right_value"),
            F.coalesce(lv == rv, lv.isNull() & rv.isNull()).alias("ok"))
    return _union([
        check("units_by_department", "q_left", "q_right"),
        check("amount_by_department", "a_left", "a_right"),
        check("units_by_category", "c_left", "c_right"),
    ])


def lines_with_category(build_lines: DataFrame, shipment_lines: DataFrame,
                        sales_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Every line paired with every item row of its id, in one long table."""
    cols = ["date", "item_id", "item_name", "quantity"]
    no_amount = F.lit(None).cast(C.AMOUNT).alias("open_amount")
    lines = _union([
        build_lines.select(F.lit("build").alias("entity"), *cols, no_amount),
        shipment_lines.select(F.lit("shipment").alias("entity"), *cols, no_amount),
        sales_lines.select(F.lit("salesorder").alias("entity"), *cols, "open_amount"),
    ])
    joined = metrics.with_category(lines, items)
    return joined.select("entity", "date", "item_id", "item_name", "category", "quantity",
                         "open_amount")


def backlog_by_item(sales_lines: DataFrame) -> DataFrame:
    """Unshipped quantity and value of open order lines per item id, over all days."""
    open_lines = sales_lines.where(~C.is_true("closed"))
    return open_lines.groupBy("item_id").agg(
        F.sum(F.col("quantity") - F.col("shipped")).cast(T.DecimalType(38, 6))
        .alias("open_quantity"),
        F.sum("open_amount").cast(C.AMOUNT).alias("open_amount"),
        F.count("*").cast("bigint").alias("n_lines"))


def item_daily_flow(build_lines: DataFrame, shipment_lines: DataFrame, sales_lines: DataFrame
                    ) -> DataFrame:
    """Per item id and day, units built, shipped and ordered side by side."""
    cols = ["item_id", "date", "quantity"]
    lines = _union([
        build_lines.select(F.lit("b").alias("e"), *cols),
        shipment_lines.select(F.lit("s").alias("e"), *cols),
        sales_lines.select(F.lit("o").alias("e"), *cols),
    ])
    dec = T.DecimalType(38, 6)

    def units(tag: str) -> F.Column:
        return F.sum(F.when(F.col("e") == tag, F.col("quantity"))).cast(dec)
    return lines.groupBy("item_id", "date").agg(
        units("b").alias("units_built"), units("s").alias("units_shipped"),
        units("o").alias("units_sold"))


def top_items_by_units_sold(sales_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the most units ordered, ranked (ties by item id)."""
    per_item = sales_lines.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.sum("quantity").cast(T.DecimalType(38, 6)).alias("units"))
    top = per_item.where(F.col("units").isNotNull()).orderBy(
        F.col("units").desc(), F.col("item_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("item_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "item_id", "units")


def work_orders_by_status(work_order_docs: DataFrame) -> DataFrame:
    """Per day, open (closed not true), closed and unknown-status work orders."""
    docs = work_order_docs.select(C.day_of("date").alias("date"), "closed")
    return docs.groupBy("date").agg(
        F.sum(F.when(C.is_true("closed"), 0).otherwise(1)).cast("bigint").alias("n_open"),
        F.sum(F.when(C.is_true("closed"), 1).otherwise(0)).cast("bigint").alias("n_closed"),
        F.sum(F.when(F.col("closed").isNull(), 1).otherwise(0)).cast("bigint")
        .alias("n_unknown"))


def approx_distinct_items_daily(sales_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of the number of distinct items ordered."""
    known = sales_lines.where(F.col("date").isNotNull() & F.col("item_id").isNotNull())
    return known.groupBy("date").agg(
        F.approx_count_distinct("item_id", rsd).cast("double").alias("est_items"))


def item_line_counts(sales_lines: DataFrame) -> DataFrame:
    """Order lines per known item id (map-side combined, one row per item)."""
    known = sales_lines.where(F.col("item_id").isNotNull())
    return known.groupBy("item_id").agg(F.count("*").alias("n"))


def heavy_hitter_items(per_item: DataFrame, total: int, share: float = 0.01) -> DataFrame:
    """Items on at least ``share`` of all ``total`` lines with a known item, with their counts.

    ``per_item`` is ``item_line_counts``; the counts are exact, so any error
    bound on the estimate holds trivially.
    """
    return per_item.where(F.col("n") >= F.lit(total * share)).select(
        "item_id", F.col("n").cast("double").alias("est_lines"))


def daily_category_units(sales_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Unrounded units ordered per day and category (dated lines only)."""
    per_item = sales_lines.where(F.col("date").isNotNull()).groupBy("date", "item_id").agg(
        F.sum("quantity").alias("quantity"))
    joined = metrics.with_category(per_item, items)
    return joined.groupBy("date", "category").agg(F.sum("quantity").alias("units"))


def forecast_units_sold(history: DataFrame, last_day: dt.date, horizon_days: int = 28,
                        half_life_weeks: int = 4) -> DataFrame:
    """Seasonal-median forecast of daily units per category for the next ``horizon_days``.

    ``history`` is ``date, category, units``.  For each category and weekday
    the forecast is the weighted median of that weekday's units over the whole
    history up to ``last_day``, days without orders counting as 0.  A day's
    weight halves every ``half_life_weeks``.  The median keeps one-off spikes
    (a promotion day, a mistyped huge quantity) from leaking into every future
    week.  Columns: ``category, date, units_forecast, history_days``.
    """
    known = history.where(F.col("date") <= F.lit(last_day))
    categories = history.select("category").distinct()
    spine = known.groupBy("category").agg(F.min("date").alias("first")).select(
        "category", F.explode(F.sequence("first", F.lit(last_day))).alias("date"))
    age = F.date_diff(F.lit(last_day), F.col("date")) / F.lit(7.0 * half_life_weeks)
    filled = spine.join(known, ["category", "date"], "left").select(
        "category", F.dayofweek("date").alias("dow"),
        F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("units"),
        F.greatest(F.lit(1), F.round(1_000_000 * F.pow(F.lit(0.5), age))).cast("long").alias("weight"))
    profile = filled.groupBy("category", "dow").agg(
        F.percentile("units", 0.5, F.col("weight")).alias("units_forecast"), F.count("*").alias("history_days"))
    horizon = categories.select(
        "category",
        F.explode(F.sequence(F.lit(last_day + dt.timedelta(days=1)),
                             F.lit(last_day + dt.timedelta(days=horizon_days)))).alias("date"))
    out = horizon.withColumn("dow", F.dayofweek("date")).join(profile, ["category", "dow"], "left")
    return out.select("category", "date",
                      F.coalesce("units_forecast", F.lit(0.0)).alias("units_forecast"),
                      F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"))


def open_order_amounts(sales_orders: DataFrame) -> DataFrame:
    """The unshipped value of every order that is open in its latest landed version, if above 0.

    Lines without a quantity, a shipped quantity or a price don't count.  The lines are
    summed up where they are read, so only one number of each document is shuffled.
    """
    kind = "decimal(38,12)"
    values = F.filter(F.transform("lines", lambda x: ((x["quantity"] - x["shipped"]) * x["unitprice"]).cast(kind)),
                      lambda value: value.isNotNull())
    amount = F.aggregate(values, F.lit(0).cast(kind), lambda total, value: (total + value).cast(kind))
    version = F.struct("fetched_at", F.col("archived") == "yes", "pass_id", "start", "pos")
    latest = sales_orders.groupBy(F.col("id").alias("order_id")).agg(F.max_by(
        F.struct(F.col("customer.id").alias("customer_id"), "closed", amount.alias("open_amount")), version).alias("v"))
    return latest.select("order_id", "v.*").where("closed is not true and open_amount > 0").drop("closed")
