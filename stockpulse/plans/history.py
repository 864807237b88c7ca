"""Jobs on what changed between sweeps, and on documents that two sweeps deliver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import flatten, history, metrics
from stockpulse.plans import storage
from stockpulse.plans.inputs import Landed
from stockpulse.sources import landed


def item_category_history(spark: SparkSession, root: str) -> DataFrame:
    """Each item's category changes, to explain shifts in the category breakdowns."""
    return history.category_changes(landed.read_table(spark, root, "item_sweeps"))


def category_shift_impact(spark: SparkSession, root: str) -> DataFrame:
    """Ordered units that each recategorisation moves between category breakdowns."""
    return history.shift_impact(item_category_history(spark, root), Landed(spark, root).sales_lines)


def double_count_impact(spark: SparkSession, root: str) -> DataFrame:
    """By how much documents delivered in both sweeps inflate the daily totals.

    Lines are read with only the columns that the totals need.  Order lines serve two
    series, so they are summed up per day once.
    """
    src = Landed(spark, root)
    amounts, units = ["date", "quantity", "open_amount"], ["date", "quantity"]

    def order_totals(orders: DataFrame) -> DataFrame:
        lines = flatten.flatten_sales(orders, amounts)
        return storage.materialize(lines.groupBy("date").agg(*[F.sum(c).alias(c) for c in amounts[1:]]), "order-totals")

    orders, shipments, builds = (src.table(name) for name in ("sales_orders", "shipments", "builds"))
    totals = storage.run_concurrently({"published": lambda: order_totals(orders),
                                       "once": lambda: order_totals(history.latest_versions(orders))})
    published, once = totals["published"], totals["once"]
    work_orders = flatten.work_order_documents(src.table("workorder_pages"))

    def both(total: Callable, flattened: Callable, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        return total(flattened(documents)), total(flattened(history.latest_versions(documents)))

    return (
        history.excess("open_sales_amount", metrics.open_sales_amount(published), metrics.open_sales_amount(once))
        .unionByName(history.excess("open_work_orders", *both(metrics.open_work_orders, flatten.work_order_rows, work_orders)))
        .unionByName(history.excess("units_built", *both(
            metrics.units_built, lambda documents: flatten.flatten_builds(documents, units), builds)))
        .unionByName(history.excess("units_shipped", *both(
            metrics.units_shipped, lambda documents: flatten.flatten_shipments(documents, units), shipments)))
        .unionByName(history.excess("units_sold", metrics.units_sold(published), metrics.units_sold(once))))


def category_units_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Units ordered per category as each dashboard run had to count them, to audit what it published.

    Every run counts all history again, under the item master known when it was made.
    """
    src = Landed(spark, root)
    columns = ["id", "category", *landed.DOCUMENT_KEY, "fetched_at"]
    items = src.table("item_catalog").select(*columns).unionByName(src.table("item_sweeps").select(*columns))
    runs = storage.materialize(history.numbered_runs(src.table("outbox_bodies")), "runs")
    return history.category_units(items, runs, src.sales_lines, runs.count())
