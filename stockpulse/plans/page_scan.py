"""The job that turns raw response pages of all entities into documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import page_scan
from stockpulse.operators import pages as page_ops
from stockpulse.sources import landed

log = logging.getLogger(__name__)


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per document of every page's last attempt.

    Fails if such an attempt isn't valid JSON or its status isn't 'ok', and warns
    of pages without documents.
    """
    bodies = landed.read_table(spark, root, "page_bodies").unionByName(
        landed.workorder_pages(spark, root).withColumn("entity", F.lit("workorder")))
    pages = page_scan.last_bodies(bodies)
    checked = page_ops.check_pages(pages.drop("data"))
    page_ops.require_pages_ok(checked)
    empty = page_ops.warnings(checked)
    number = empty.count()
    if number:
        some = ", ".join(f"{r.entity} pass {r.pass_id} start {r.start}" for r in empty.take(5))
        log.warning("%d pages without documents, such as %s", number, some)
    return page_scan.page_documents(pages)
