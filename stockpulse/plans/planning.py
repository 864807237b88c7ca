"""Jobs for fulfilment, order analysis over periods, and the completion of sweeps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import allocation, baskets, history, profile, refetch
from stockpulse.operators import pages as page_ops
from stockpulse.plans import storage
from stockpulse.sources import landed
from stockpulse.sources.schemas import LANDED_TABLES


def shipment_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Which shipment filled which order, first in first out per item.

    Shipments don't name their order.  The dates on both sides give waiting times;
    rows without a shipment are open demand, rows without an order are surplus.
    Each document counts once, in its latest landed version.
    """
    sides = storage.run_concurrently({
        table: (lambda table=table: storage.materialize(allocation.item_quantities(
            history.latest_versions(landed.read_table(spark, root, table))), f"quantities-{table}"))
        for table in ("sales_orders", "shipments")})
    orders, shipments = sides["sales_orders"], sides["shipments"]
    days = storage.materialize(allocation.day_levels(orders, shipments), "day-levels")
    return allocation.allocate(orders, shipments, days)


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The page requests still needed to complete every sweep.

    A refresh that runs before they are made publishes totals with missing documents.
    """
    bodies = landed.read_table(spark, root, "page_bodies").unionByName(
        landed.workorder_pages(spark, root).withColumn("entity", F.lit("workorder")))
    positions = page_ops.landed_positions({name: landed.read_table(spark, root, name) for name in LANDED_TABLES})
    pages = refetch.last_logged(landed.page_log(spark, root), positions).unionByName(refetch.last_answered(bodies))
    return refetch.pages_to_request(storage.materialize(pages, "last-fetches"))


def order_profile(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row of estimates for the days from ``first`` to ``last``, from stored summaries alone."""
    return profile.profiles(summaries.where(F.col("date").between(first, last)))


def period_order_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customers, items and price levels of each month and of all time (``month`` NULL).

    Publishes one summary per day as table ``daily_order_profile``; ``order_profile``
    answers any other range of days from it.
    """
    summaries = storage.replace_table(spark, profile.daily_summaries(landed.sales_orders(spark, root)),
                                      "daily_order_profile", out or storage.tables_dir(spark, root))
    months = profile.profiles(summaries, F.trunc("date", "month").alias("month"))
    return months.unionByName(profile.profiles(summaries).withColumn("month", F.lit(None).cast("date")))


def items_ordered_together(spark: SparkSession, root: str, min_share: str = "0.0001", min_orders: int = 20) -> DataFrame:
    """Sets of items, of any size, that are often ordered together, for kits and joint stock."""
    orders = baskets.baskets(history.latest_versions(landed.sales_orders(spark, root)))
    return baskets.frequent_sets(storage.materialize(orders, "baskets"), min_share, min_orders)
