"""Changes over time: item categories between sweeps, and the latest version of each document."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import columns as C
from stockpulse.sources.landed import DOCUMENT_KEY

#: Documents whose versions a task compares, so that its memory doesn't grow with the input.
TASK_DOCUMENTS = 150_000


def category_changes(sweeps: DataFrame) -> DataFrame:
    """One row per landed item document whose category differs from the item's document before it.

    A sweep that lacks an item changes nothing.  Each window holds one item's
    documents, one or two for each sweep.
    """
    seen = sweeps.select(F.col("id").alias("item_id"), *DOCUMENT_KEY, "fetched_at",
                         C.name_or("category", C.DEFAULT_CATEGORY).alias("new_category")).distinct()
    order = Window.partitionBy("item_id").orderBy("fetched_at", *DOCUMENT_KEY)
    before = F.lag(F.struct("new_category", "fetched_at")).over(order)
    return (seen.withColumn("before", before).where("before.new_category != new_category")
            .select("item_id", *DOCUMENT_KEY, F.col("before.new_category").alias("old_category"), "new_category",
                    F.col("before.fetched_at").alias("last_seen_at"), F.col("fetched_at").alias("changed_at")))


def shift_impact(changes: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Ordered lines and units that each recategorisation of a sweep moves.

    Lines are reduced to one row per item before they meet the changes.
    """
    key = ["pass_id", "old_category", "new_category"]
    ordered = sales_lines.where("item_id is not null").groupBy("item_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    return (changes.select(*key, "item_id").distinct().join(ordered, "item_id", "left").groupBy(*key)
            .agg(F.count("*").alias("n_items"), F.coalesce(F.sum("lines"), F.lit(0)).alias("n_lines"),
                 F.sum("quantity").cast("decimal(38,6)").alias("units")))


def latest_versions(documents: DataFrame) -> DataFrame:
    """The rows of each ``id`` with its latest version: by fetch time, then archived, then place.

    Copies of the chosen row stay; rows without an ``id`` drop out.  All versions of a document meet
    in one task, in a single shuffle of the columns that the caller reads.
    """
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, math.ceil(documents.count() / TASK_DOCUMENTS))
    place = F.struct("fetched_at", F.coalesce(F.col("archived") == "yes", F.lit(False)).alias("late"), *DOCUMENT_KEY)
    last = documents.where("id is not null").repartition(tasks, "id").withColumn("last", F.max(place).over(Window.partitionBy("id")))
    return last.where(reduce(and_, [F.col(c) == F.col(f"last.{c}") for c in DOCUMENT_KEY])).drop("last")


def excess(series_id: str, published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Both versions of a daily series side by side; a missing or NULL total is 0."""
    right = corrected.select(F.col("date").alias("day"), F.col("metric").alias("once"))
    both = published.join(right, F.col("date").eqNullSafe(F.col("day")), "left")
    left, once = (F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,6)") for c in ("metric", "once"))
    return both.select(F.lit(series_id).alias("series_id"), "date", left.alias("published"), once.alias("corrected"),
                       (left - once).cast("decimal(38,6)").alias("excess"))


def numbered_runs(bodies: DataFrame) -> DataFrame:
    """``run_id, made, number``: the dashboard runs from 0 in the order they were made.

    There is one row for each refresh, so one task can number them.
    """
    runs = bodies.groupBy("run_id").agg(F.min("created_at").alias("made"))
    return runs.withColumn("number", F.row_number().over(Window.orderBy("made", "run_id")) - 1)


def first_run_after(times: DataFrame, runs: DataFrame) -> DataFrame:
    """``fetched_at, number``: the first run made after each distinct fetch time; later times drop out.

    Read from the latest time back, the run seen last is the one that follows.  All
    documents of a page share their time, so these are few.
    """
    both = times.select(F.col("fetched_at").alias("time"), F.lit(None).cast("int").alias("run")).distinct().unionByName(
        runs.select(F.col("made").alias("time"), F.col("number").alias("run")))
    back = Window.orderBy(F.desc("time"), F.desc_nulls_first("run")).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("number", F.last("run", ignorenulls=True).over(back))
    return found.where("run is null and number is not null").select(F.col("time").alias("fetched_at"), "number")


def category_units(items: DataFrame, runs: DataFrame, sales_lines: DataFrame, n_runs: int) -> DataFrame:
    """Ordered lines and units per category, under the categories in force at each run.

    An item's lines are summed up once.  They enter their category at the first run
    that knows it, and leave it at the run that sees another one; running totals over
    these changes are the result, so lines never meet runs.
    """
    zero = F.lit(0).cast("decimal(38,6)")
    ordered = sales_lines.where("item_id is not null").groupBy("item_id").agg(
        F.count("*").alias("lines"), F.count("quantity").alias("valued"),
        F.coalesce(F.sum("quantity"), zero).cast("decimal(38,6)").alias("quantity"))
    place = F.struct("fetched_at", *DOCUMENT_KEY, C.name_or("category", C.DEFAULT_CATEGORY).alias("category"))
    known = items.join(first_run_after(items, runs), "fetched_at").groupBy(F.col("id").alias("item_id"), "number").agg(
        F.max(place).getField("category").alias("category"))
    before = F.lag("category").over(Window.partitionBy("item_id").orderBy("number"))
    moved = known.withColumn("before", before).where("before is null or before != category").join(ordered, "item_id")
    sides = moved.select("number", "lines", "valued", "quantity", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("category")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("category")))).alias("side"))
    signed = [F.sum(F.col("side.sign") * F.col(c)).alias(c) for c in ("lines", "valued", "quantity")]
    changes = sides.where("side.category is not null").groupBy("side.category", "number").agg(*signed)
    order = Window.partitionBy("category").orderBy("number")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "category", "number", F.lead("number", 1, n_runs).over(order).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in ("lines", "valued", "quantity")]).where("lines > 0")
    held = states.withColumn("number", F.explode(F.sequence("number", F.col("until") - 1)))
    return held.join(runs, "number").select(
        "run_id", "category", F.col("lines").alias("n_lines"),
        F.when(F.col("valued") > 0, F.col("quantity")).cast("decimal(38,6)").alias("units"))
