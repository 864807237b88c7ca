"""Shipments matched to the orders they fill, first in first out for each item.

Per item, all ordered quantities are laid end to end on a line, oldest first, and
every shipment fills the next stretch of it.  A shipment can't fill orders dated
after it, so the line is filled at day ``d`` up to

    shipped(d) + min(0, ordered(j) - shipped(j) over all days j up to d)

with running totals ``ordered`` and ``shipped``.  Nothing has to be replayed one
shipment after the other: running totals and running minima are windows.

Totals of whole days are matched first, one row per item and day.  Single documents
are then placed and matched within one item and order day, so that no task holds all
lines of a hot item.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import columns as C
from stockpulse.operators import flatten

AMOUNT = "decimal(38,6)"
#: Quantities that a task sorts, so that its memory doesn't grow with the input.
TASK_ROWS = 400_000


def _zero() -> Column:
    return F.lit(0).cast(AMOUNT)


def item_quantities(documents: DataFrame) -> DataFrame:
    """``item_id, day, document_id, quantity``: what each order or shipment holds of each item.

    Lines without an item id, a day or a quantity above 0 stay out.
    """
    lines = flatten.unique_lines(documents, "lines", {"day": C.day_of("date"), "document_id": F.col("id")},
                                 {"item_id": "item.id", "quantity": "quantity"})
    usable = lines.where("item_id is not null and day is not null and quantity > 0")
    return usable.groupBy("item_id", "day", "document_id").agg(F.sum("quantity").cast(AMOUNT).alias("quantity"))


def _tasks(orders: DataFrame, shipments: DataFrame) -> int:
    """The number of tasks over which the quantities are dealt."""
    number = orders.count() + shipments.count()
    return max(orders.sparkSession.sparkContext.defaultParallelism, math.ceil(number / TASK_ROWS))


def day_levels(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per item and day, where the day's orders and shipments begin and end.

    ``ordered_from`` to ``ordered`` is the day's stretch of the line of orders, and
    ``filled_from`` to ``filled`` the stretch that its shipments fill.  A shipment's
    place in ``shipped_from`` to ``shipped``, moved by ``shift``, is its place on that line.
    """
    sides = (orders.select("item_id", "day", F.col("quantity").alias("o"), _zero().alias("s"))
             .unionByName(shipments.select("item_id", "day", _zero().alias("o"), F.col("quantity").alias("s"))))
    tasks = _tasks(orders, shipments)
    days = sides.repartition(tasks, "item_id", "day").groupBy("item_id", "day").agg(
        F.sum("o").cast(AMOUNT).alias("o"), F.sum("s").cast(AMOUNT).alias("s")).repartition(tasks, "item_id")
    by_day = Window.partitionBy("item_id").orderBy("day")
    so_far, before = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select("item_id", "day", "o", "s", F.sum("o").over(so_far).cast(AMOUNT).alias("ordered"),
                         F.sum("s").over(so_far).cast(AMOUNT).alias("shipped"))
    lowest = F.min(F.col("ordered") - F.col("shipped")).over(before)
    placed = totals.withColumn("shift", F.least(_zero(), F.coalesce(lowest, _zero())).cast(AMOUNT))
    shipped_from = F.col("shipped") - F.col("s")
    return placed.select(
        "item_id", "day", (F.col("ordered") - F.col("o")).cast(AMOUNT).alias("ordered_from"), "ordered",
        shipped_from.cast(AMOUNT).alias("shipped_from"), "shift",
        (shipped_from + F.col("shift")).cast(AMOUNT).alias("filled_from"),
        F.least(F.col("shipped") + F.col("shift"), F.col("ordered")).cast(AMOUNT).alias("filled"))


def _stretches(ends: DataFrame, line: list[str], base: Column) -> DataFrame:
    """Cut each ``line`` at all ``end`` points and name what covers every stretch.

    A row ends the stretch of one ``wanted`` or one ``given``; each kind leaves no
    gaps.  Rows are read from the far end, where the last name seen is the one that
    covers the stretch below.  Beyond the last ``given`` its name is NULL.
    """
    from_far = Window.partitionBy(*line).orderBy(F.desc("end"))
    seen = from_far.rowsBetween(Window.unboundedPreceding, 0)
    cut = ends.select(
        *line, F.coalesce(F.lead("end").over(from_far), base).alias("start"), "end",
        F.last("wanted", ignorenulls=True).over(seen).alias("wanted"),
        F.last("given", ignorenulls=True).over(seen).alias("given"))
    return cut.where(F.col("end") > F.col("start"))


def _placed(quantities: DataFrame, days: DataFrame) -> DataFrame:
    """The quantities with ``upto``, the running total within their item and day, and the day's levels."""
    in_day = Window.partitionBy("item_id", "day").orderBy("document_id").rowsBetween(Window.unboundedPreceding, 0)
    return quantities.withColumn("upto", F.sum("quantity").over(in_day).cast(AMOUNT)).join(days, ["item_id", "day"])


def allocate(orders: DataFrame, shipments: DataFrame, days: DataFrame) -> DataFrame:
    """One row per item, order and shipment with the quantity that passed between them.

    What a shipment has left over has no order, and what an order still lacks has no
    shipment.  ``orders`` and ``shipments`` come from ``item_quantities``, ``days``
    from ``day_levels`` over both.
    """
    tasks = _tasks(orders, shipments)
    day_ends = days.where("ordered > ordered_from").select(
        "item_id", F.col("ordered").alias("end"), F.struct("day", "ordered_from").alias("wanted"),
        F.lit(None).cast("date").alias("given")
    ).unionByName(days.where("filled > filled_from").select(
        "item_id", F.col("filled").alias("end"), F.lit(None).cast(f"struct<day:date,ordered_from:{AMOUNT}>").alias("wanted"),
        F.col("day").alias("given")))
    day_pairs = _stretches(day_ends.repartition(tasks, "item_id"), ["item_id"], _zero()).where(
        "given is not null and wanted is not null").select(
        "item_id", F.col("given").alias("day"), F.col("wanted.day").alias("order_day"), "wanted.ordered_from", "start", "end")

    sent = _placed(shipments.repartition(tasks, "item_id", "day"), days)
    place = F.col("shipped_from") + F.col("shift") + F.col("upto")
    sent = sent.select(
        "item_id", "day", "document_id", "quantity",
        F.least(place - F.col("quantity"), F.col("ordered")).cast(AMOUNT).alias("since"),
        F.least(place, F.col("ordered")).cast(AMOUNT).alias("until"))
    surplus = sent.where(F.col("until") - F.col("since") < F.col("quantity")).select(
        "item_id", F.lit(None).cast("long").alias("order_id"), F.col("document_id").alias("shipment_id"),
        F.lit(None).cast("date").alias("order_date"), F.col("day").alias("shipment_date"),
        (F.col("quantity") - (F.col("until") - F.col("since"))).cast(AMOUNT).alias("quantity"))

    shipment = F.struct(F.col("document_id").alias("id"), F.col("day").alias("day"))
    wanted = _placed(orders.repartition(tasks, "item_id", "day"), days).select(
        "item_id", F.col("day").alias("order_day"), "ordered_from",
        (F.col("ordered_from") + F.col("upto")).cast(AMOUNT).alias("end"), F.col("document_id").alias("wanted"),
        F.lit(None).cast("struct<id:bigint,day:date>").alias("given"))
    # a shipment that reaches into several order days ends once in each of them
    given = sent.where("until > since").join(day_pairs, ["item_id", "day"]).where("until > start and since < end").select(
        "item_id", "order_day", "ordered_from", F.least("until", "end").alias("end"), F.lit(None).cast("long").alias("wanted"),
        shipment.alias("given"))
    ends = wanted.unionByName(given).repartition(tasks, "item_id", "order_day")
    filled = _stretches(ends, ["item_id", "order_day", "ordered_from"], F.col("ordered_from")).select(
        "item_id", F.col("wanted").alias("order_id"), F.col("given.id").alias("shipment_id"),
        F.col("order_day").alias("order_date"), F.col("given.day").alias("shipment_date"),
        (F.col("end") - F.col("start")).cast(AMOUNT).alias("quantity"))
    return filled.unionByName(surplus)
