"""Readers for the landed API responses.

A landing folder holds one Parquet table per entity (``builds``,
``item_catalog``, ``sales_orders``, ``shipments``), the fetch log
``page_log`` and the raw work-order response bodies ``workorder_pages``.
Each table is a file or a folder named ``<table>.parquet``.

Nothing is repaired on read.  The one normalisation every consumer needs is
that a page landed twice must count once: rows that share a landing
position ``(pass_id, start, pos)`` are copies of one document, so
``distinct_documents`` keeps one of them.  The same document fetched in both
sweeps has two positions and is kept twice, as the API delivered it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockpulse.sources import schemas

DOCUMENT_KEY = ["pass_id", "start", "pos"]
PAGE_KEY = ["pass_id", "start"]


def table_path(root: str, table: str) -> str:
    """Location of a landed table inside a landing folder."""
    return os.path.join(root, f"{table}.parquet")


def table_schema(table: str):
    """The declared schema of a landed table."""
    return {
        "page_log": schemas.PAGE_LOG,
        "workorder_pages": schemas.WORKORDER_PAGES,
        "page_bodies": schemas.PAGE_BODIES,
        "item_sweeps": schemas.ITEM_SWEEPS,
        "outbox_bodies": schemas.OUTBOX_BODIES,
        "push_responses": schemas.PUSH_RESPONSES,
        **{name: schema for name, (_, schema) in schemas.LANDED_TABLES.items()},
    }[table]


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landed table of ``root`` with its declared schema.

    Files may sit anywhere below the table's folder (one sub-folder per
    delivery, for example); all columns live in the files themselves.
    """
    reader = spark.read.schema(table_schema(table)).option("recursiveFileLookup", "true")
    return reader.parquet(table_path(root, table))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One row per landing position: identical landed copies count once."""
    return documents.dropDuplicates(DOCUMENT_KEY)


def sales_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_orders")


def shipments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipments")


def builds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "builds")


def item_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_catalog")


def page_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_log")


def workorder_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workorder_pages")


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The streaming file source lists a folder (or a glob) for new files.  A
    single landed file is turned into a one-file glob so it can be replayed
    as a stream too.
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?[{"):
        return path
    folder, name = os.path.split(path)
    return os.path.join(folder, "{" + name + "}")


def read_table_stream(
    spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed table as a stream of landed rows, with its declared schema.

    Files are picked up anywhere below the table's folder, so a landing job
    may write each delivery into a sub-folder of its own.
    """
    reader = spark.readStream.schema(table_schema(table)).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(table_path(root, table)))
