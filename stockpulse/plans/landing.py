"""Land JSON-lines response pages as the six landed tables.

A page folder holds one sub-folder per API entity (``build``, ``item``,
``salesorder``, ``shipment``, ``workorder``) with response pages as JSON
lines.  ``land_pages`` writes the landed tables every job reads: the four
document tables, the raw work-order bodies and the fetch log.  Each table is
written once into a new folder under ``landing_root``; nothing there is
overwritten or removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockpulse.sources import landed
from stockpulse.sources import pages as P


def land_pages(spark: SparkSession, pages_root: str, landing_root: str) -> dict[str, DataFrame]:
    """Write the landed tables of ``pages_root`` into ``landing_root``; return them read back."""
    written: dict[str, DataFrame] = {}
    logs = []
    for entity, (table, schema) in P.DOCUMENT_ENTITIES.items():
        scanned = P.scan_pages(spark, os.path.join(pages_root, entity), entity)
        P.pages_to_documents(scanned, entity).write.mode("errorifexists").parquet(
            landed.table_path(landing_root, table))
        logs.append(P.pages_to_log(scanned, entity))
    log = logs[0]
    for part in logs[1:]:
        log = log.unionByName(part)
    log.write.mode("errorifexists").parquet(landed.table_path(landing_root, "page_log"))
    P.scan_work_order_pages(spark, os.path.join(pages_root, "workorder")).write.mode(
        "errorifexists").parquet(landed.table_path(landing_root, "workorder_pages"))
    for table in ("builds", "item_catalog", "sales_orders", "shipments", "page_log",
                  "workorder_pages"):
        written[table] = landed.read_table(spark, landing_root, table)
    return written
