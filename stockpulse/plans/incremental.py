"""Flat tables, metric points and outbox kept up to date page by page.

A run reads only documents of pages that no earlier run has taken in.  Each run has a
folder of its own with

* ``pages``: the pages it took in
* the flat lines of these pages, one folder per flat table
* ``<source>_sums``: these lines summed up per day, as the metric series read them
* ``points``: all metric points of the days that the new pages affect

A small file, written last, names the runs that make up the tables and the run that
holds each day's points.  Until it is there, the run before stays in force, so a
stopped run is simply repeated.  Nothing that an earlier run wrote is changed.

A new line affects its own day.  A new item document also affects every earlier day
that has a line of that item, because breakdowns follow the item's categories.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.operators import flatten, metrics, outbox
from stockpulse.plans import publish, refresh, storage
from stockpulse.sources import landed
from stockpulse.sources.landed import PAGE_KEY

#: Each flat table with its landed table and the way from one to the other.
FLAT = {
    "items": ("item_catalog", flatten.flatten_items),
    "sales_lines": ("sales_orders", flatten.flatten_sales),
    "build_lines": ("builds", flatten.flatten_builds),
    "shipment_lines": ("shipments", flatten.flatten_shipments),
    "work_orders": ("workorder_pages", flatten.flatten_work_orders),
}
#: Each source of the metric series with its flat table and its sums per day.
SUMS = {
    "sales": ("sales_lines", metrics.preaggregate_sales),
    "builds": ("build_lines", metrics.preaggregate_item_lines),
    "shipments": ("shipment_lines", metrics.preaggregate_item_lines),
    "work_orders": ("work_orders", metrics.preaggregate_work_orders),
}
NO_DAY = "none"
_POINTS = T.StructType([*metrics.POINTS_SCHEMA.fields, T.StructField("day", T.StringType())])


@dataclass
class State:
    """The runs whose folders make up the tables, and the run that holds each day's points."""

    runs: list[str] = field(default_factory=list)
    days: dict[str, str] = field(default_factory=dict)


def current_state(spark: SparkSession, folder: str) -> State:
    """What the last complete run left in ``folder``; empty before the first."""
    text = storage.last_text(spark, f"{folder}/state")
    return State(**json.loads(text)) if text else State()


def _table(spark: SparkSession, state: State, name: str) -> DataFrame:
    return spark.read.parquet(*[f"{run}/{name}" for run in state.runs])


def flat_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five flat tables over all pages taken in so far."""
    state = current_state(spark, folder)
    return {name: _table(spark, state, name) for name in FLAT} if state.runs else {}


def points(spark: SparkSession, state: State, years: set[str] | None = None) -> DataFrame:
    """The metric points of ``state``, of some years only if they are given."""
    held: dict[str, list[str]] = {}
    for day, run in state.days.items():
        if years is None or day[:4] in years:
            held.setdefault(run, []).append(day)
    parts = [spark.read.schema(_POINTS).parquet(f"{run}/points").where(F.col("day").isin(days))
             for run, days in held.items()]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], _POINTS)).drop("day")


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """``source, pass_id, start, attempt`` of every page that has rows in a landed table."""
    parts = []
    for source, _ in FLAT.values():
        rows = landed.read_table(spark, root, source)
        attempt = F.col("attempt") if "attempt" in rows.columns else F.lit(1)
        parts.append(rows.select(F.lit(source).alias("source"), *PAGE_KEY, attempt.alias("attempt")))
    return reduce(DataFrame.unionByName, parts).groupBy("source", *PAGE_KEY).agg(F.max("attempt").alias("attempt"))


def all_but_last(pages: DataFrame) -> DataFrame:
    """The pages without the one that has the highest start of its sweep."""
    last = pages.groupBy("source", "pass_id").agg(F.max("start").alias("start"))
    return pages.join(last, ["source", *PAGE_KEY], "left_anti")


def _documents(spark: SparkSession, root: str, source: str, pages: DataFrame) -> DataFrame:
    """The landed rows of the given pages.

    New sweeps have ids of their own, so the limits on ``pass_id`` let the scan skip
    files that hold older sweeps only.
    """
    own = pages.where(F.col("source") == source)
    low, high = own.agg(F.min("pass_id"), F.max("pass_id")).first()
    rows = landed.read_table(spark, root, source)
    within = F.lit(False) if low is None else F.col("pass_id").between(low, high)
    return rows.where(within).join(own.select(*PAGE_KEY), PAGE_KEY, "left_semi")


def _day() -> Column:
    return F.coalesce(F.col("date").cast("string"), F.lit(NO_DAY))


def _affected_days(new: dict[str, DataFrame], stored: dict[str, DataFrame], items: DataFrame) -> list[str]:
    """Days with new lines, and days with any line of an item that has a new document."""
    days = [sums.select(_day().alias("day")) for sums in new.values()]
    ids = items.select("item_id").distinct()
    days += [sums.join(ids, "item_id", "left_semi").select(_day().alias("day"))
             for name, sums in stored.items() if name != "work_orders"]
    return sorted(row.day for row in reduce(DataFrame.unionByName, days).distinct().collect())


def catch_up(spark: SparkSession, root: str, folder: str, pages: DataFrame | None = None) -> State:
    """Take in the pages that no run has taken in yet, and return the state after it.

    ``pages`` limits the run to some of ``landed_pages``.  Fails before anything is
    written if a page's last attempt isn't 'ok'.  Without new pages nothing is written.
    A work-order page that was answered again after it was taken in replaces what it
    held, so then all pages are taken in anew.
    """
    refresh.check_all_pages(spark, root)
    before = current_state(spark, folder)
    found = storage.materialize(pages if pages is not None else landed_pages(spark, root), "pages")
    if before.runs:
        taken = _table(spark, before, "pages").withColumnRenamed("attempt", "taken")
        known = found.join(taken, ["source", *PAGE_KEY], "left")
        if known.where("attempt > taken").take(1):
            before = State()
        else:
            found = known.where("taken is null").drop("taken")
    if not found.take(1):
        return before

    run = f"{folder}/runs/{storage.new_version()}"

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{run}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{run}/{name}")

    new = write("pages", found)
    flat = storage.run_concurrently({
        name: (lambda name=name, source=source, flattened=flattened: write(
            name, flattened(_documents(spark, root, source, new))))
        for name, (source, flattened) in FLAT.items()})
    sums = storage.run_concurrently({
        name: (lambda name=name, table=table, summed=summed: write(f"{name}_sums", summed(flat[table])))
        for name, (table, summed) in SUMS.items()})

    after = State([*before.runs, run], dict(before.days))
    stored = {name: _table(spark, after, f"{name}_sums") for name in SUMS}
    days = _affected_days(sums, stored, flat["items"])
    touched = {name: rows.where(_day().isin(days)) for name, rows in stored.items()}
    fresh = metrics.all_points(touched, _table(spark, after, "items")).withColumn("day", _day())
    write("points", fresh.repartition("day").sortWithinPartitions("day"))
    after.days.update({day: run for day in days})

    _renew_outbox(spark, folder, after, {day[:4] for day in days})
    storage.write_text(spark, f"{folder}/state/{run.rsplit('/', 1)[-1]}", json.dumps(asdict(after)))
    return after


def _renew_outbox(spark: SparkSession, folder: str, state: State, years: set[str]) -> None:
    """Publish an outbox in which only the bodies of ``years`` are made anew."""
    records = storage.materialize(outbox.metric_records(points(spark, state, years)), "records")
    bodies = outbox.outbox_batches(records)
    earlier = publish.latest_outbox(spark, f"{folder}/outbox")
    if earlier is not None and len(state.runs) > 1:
        bodies = bodies.unionByName(earlier.where(~F.col("year").cast("string").isin(list(years))))
    publish.write_outbox(spark, bodies, f"{folder}/outbox")


def compared(new: DataFrame, old: DataFrame) -> DataFrame:
    """Every new point with ``old_value``, its value among the old points (NULL without one)."""
    key = ["series_id", "date", "dimension_value"]
    before = old.select(*[F.col(c).alias(f"old_{c}") for c in [*key, "value"]])
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in key]
    return new.join(before, same, "left").select(*key, "value", "old_value")


def incremental_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What the newest page of every sweep changes in the metric points.

    All other pages are taken in first, as by an earlier run, then the newest ones.
    Both runs keep their tables and outbox in a new folder below ``out``; a folder that
    is to stay up to date is kept by ``catch_up``.
    """
    folder = f"{out or storage.tables_dir(spark, root)}/incremental/{storage.new_version()}"
    pages = storage.materialize(landed_pages(spark, root), "landed-pages")
    old = catch_up(spark, root, folder, all_but_last(pages))
    return compared(points(spark, catch_up(spark, root, folder, pages)), points(spark, old))
