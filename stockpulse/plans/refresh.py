"""The whole job, and SQL over the flat tables.

``full_refresh`` rereads all landed history (no date filter), because closing
or shipping an order changes a past day's backlog: results are recomputed
and republished, never accumulated.  Its steps:

1. classify every fetch attempt; fail before writing anything if a page's
   last attempt failed, and log the number of empty last pages;
2. publish the five flat tables;
3. compute the metric points from the published tables and publish them;
4. pack the records into bodies, validate them against the cap and publish
   the outbox (completion marker last).

Every publication is a new version (see ``storage``), so a rerun after a
stop gives the same tables and outbox as an uninterrupted run.
"""

from __future__ import annotations

import logging
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import flatten, metrics, outbox
from stockpulse.operators import pages as page_ops
from stockpulse.plans import publish, storage
from stockpulse.plans.inputs import Landed
from stockpulse.sources import landed
from stockpulse.sources import pages as page_src

log = logging.getLogger(__name__)

def check_all_pages(spark: SparkSession, root: str) -> None:
    """Fail if any page of any entity ended on a failed attempt; warn on empty pages."""
    attempts = page_src.all_attempts(landed.page_log(spark, root),
                                     landed.workorder_pages(spark, root))
    checked = page_ops.check_pages(attempts).persist()
    try:
        page_ops.require_pages_ok(checked)
        empty = page_ops.warnings(checked)
        number = empty.count()
        if number:
            some = ", ".join(f"{r.entity} pass {r.pass_id} start {r.start}" for r in empty.take(5))
            log.warning("%d empty pages, such as %s", number, some)
    finally:
        checked.unpersist()


def publish_flat_tables(spark: SparkSession, root: str, out: str | None = None
                        ) -> dict[str, DataFrame]:
    """Write the five flat tables of ``root`` and return them read back."""
    src = Landed(spark, root)
    built = {
        "build_lines": src.build_lines, "items": src.items, "sales_lines": src.sales_lines,
        "shipment_lines": src.shipment_lines, "work_orders": src.work_orders,
    }
    folder = out or storage.tables_dir(spark, root)
    return storage.run_concurrently({
        name: (lambda df=df, name=name: storage.replace_table(spark, df, name, folder))
        for name, df in built.items()})


def full_refresh(spark: SparkSession, root: str, out: str | None = None,
                 outbox_folder: str | None = None,
                 categories: Sequence[str] = metrics.DEFAULT_CATEGORIES,
                 include_closed: bool = False,
                 max_bytes: int = outbox.MAX_BODY_BYTES) -> DataFrame:
    """Landed pages to flat tables, metric points and a complete outbox; returns the outbox rows."""
    check_all_pages(spark, root)
    tables = publish_flat_tables(spark, root, out)
    points = publish.compute_points(Landed.from_tables(spark, tables), categories,
                                    include_closed)
    points = storage.replace_table(spark, points, "metric_points",
                                   out or storage.tables_dir(spark, root))
    records = storage.materialize(outbox.metric_records(points), "records")
    batches = outbox.outbox_batches(records, max_bytes)
    return publish.write_outbox(spark, batches, outbox_folder or publish.outbox_dir(spark, root),
                                max_bytes)


DEFAULT_QUERY = """
SELECT s.date, s.department, SUM(s.quantity) AS units, SUM(s.open_amount) AS open_amount,
       COUNT(*) AS n_lines
FROM sales_lines s
GROUP BY s.date, s.department
"""


def register_tables(spark: SparkSession, root: str, out: str | None = None) -> list[str]:
    """Make the published flat tables queryable by name in the session.

    If one was never published, all five are first.
    """
    folder = out or storage.tables_dir(spark, root)
    paths = {name: storage.latest_version(spark, f"{folder}/{name}") for name in flat_table_columns()}
    if None in paths.values():
        tables = publish_flat_tables(spark, root, out)
    else:
        tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def run_sql(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, out: str | None = None) -> DataFrame:
    """Run ``query`` (Spark SQL) over the flat tables of ``root``.

    The tables are those of the last refresh; raw documents are read only if there are none yet.
    """
    register_tables(spark, root, out)
    return spark.sql(query)


def flat_table_columns() -> dict[str, list[str]]:
    """Column names of the five flat tables."""
    return {
        "build_lines": flatten.BUILD_LINES_COLUMNS, "items": flatten.ITEMS_COLUMNS,
        "sales_lines": flatten.SALES_LINES_COLUMNS,
        "shipment_lines": flatten.SHIPMENT_LINES_COLUMNS,
        "work_orders": flatten.WORK_ORDERS_COLUMNS,
    }
