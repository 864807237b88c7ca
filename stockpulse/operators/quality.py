"""Data-quality reports over the landed documents and flat tables.

Each report explains a way the dashboard numbers can surprise a reader:
documents counted twice (both sweeps), documents or lines that fall out of
every metric (bad dates, no lines), joins that drop or multiply lines
(unknown or repeated item ids), and groups split by spelling.  All are
aggregations keyed by document or item; where lines meet the catalog they
are first reduced to one row per distinct key, so the join never sees a hot
item as raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import columns as C
from stockpulse.sources.landed import DOCUMENT_KEY, distinct_documents

POSITION = ["entity", "pass_id", "start", "pos"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def document_headers(builds: DataFrame, sales_orders: DataFrame, shipments: DataFrame,
                     work_order_docs: DataFrame | None = None,
                     item_catalog: DataFrame | None = None) -> DataFrame:
    """``entity, pass_id, archived, start, pos, id, date`` (raw text) of landed documents.

    Includes the line-array size as ``n_lines`` (NULL for items and work orders).
    A page landed twice has its documents twice; the reports filter first and then keep one.
    """
    parts = [
        builds.select(F.lit("build").alias("entity"), *DOCUMENT_KEY, "archived", "id",
                      "date", F.size("outputs").alias("n_lines")),
        sales_orders.select(F.lit("salesorder").alias("entity"), *DOCUMENT_KEY, "archived",
                            "id", "date", F.size("lines").alias("n_lines")),
        shipments.select(F.lit("shipment").alias("entity"), *DOCUMENT_KEY, "archived", "id",
                         "date", F.size("lines").alias("n_lines")),
    ]
    if work_order_docs is not None:
        parts.append(work_order_docs.select(F.lit("workorder").alias("entity"), *DOCUMENT_KEY,
                                            "archived", "id", "date",
                                            F.lit(None).cast("int").alias("n_lines")))
    if item_catalog is not None:
        parts.append(item_catalog.select(F.lit("item").alias("entity"), *DOCUMENT_KEY,
                                         "archived", "id", F.lit(None).cast("string").alias("date"),
                                         F.lit(None).cast("int").alias("n_lines")))
    return _union(parts)


def archive_overlap(headers: DataFrame) -> DataFrame:
    """Ids landed in both the active and the archived sweep of their entity."""
    per_id = headers.dropDuplicates(POSITION).groupBy("entity", "id").agg(
        F.count("*").alias("n_rows"),
        F.max((F.col("archived") == "no").cast("int")).alias("in_active"),
        F.max((F.col("archived") == "yes").cast("int")).alias("in_archive"),
    )
    return per_id.where((F.col("in_active") == 1) & (F.col("in_archive") == 1)).select(
        "entity", "id", F.col("n_rows").cast("bigint").alias("n_rows"))


def malformed_dates(headers: DataFrame) -> DataFrame:
    """Documents whose date text has no valid ``yyyy-MM-dd`` day in its first ten characters."""
    bad = headers.where((F.col("entity") != "item") & ~C.is_valid_day("date"))
    return bad.dropDuplicates(POSITION).select(*POSITION, "id", F.col("date").alias("raw_date"))


def documents_without_lines(headers: DataFrame) -> DataFrame:
    """Build, shipment and sales order documents whose line array is empty."""
    empty = headers.where(F.col("n_lines") == 0)
    return empty.dropDuplicates(POSITION).select(*POSITION, "id", C.day_of("date").alias("date"))


def duplicate_item_ids(items: DataFrame) -> DataFrame:
    """Item ids with two or more rows in the item dimension."""
    per_id = items.groupBy("item_id").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.countDistinct("item_name").cast("bigint").alias("n_names"),
        F.countDistinct("category").cast("bigint").alias("n_categories"),
    )
    return per_id.where(F.col("n_rows") >= 2)


def order_lines(sales_orders: DataFrame) -> DataFrame:
    """Sales order lines keyed by ``(order_id, pass_id, linenumber)``.

    A page landed twice has its lines twice; the reports filter first and then keep one.
    """
    docs = sales_orders.select(
        F.col("id").alias("order_id"), "pass_id", C.day_of("date").alias("date"), "closed",
        F.explode("lines").alias("line"))
    return docs.select(
        "order_id", "pass_id", F.col("line.linenumber").alias("linenumber"), "date", "closed",
        F.col("line.item").alias("item"), F.col("line.item.id").alias("item_id"),
        F.col("line.quantity").alias("quantity"), F.col("line.shipped").alias("shipped"),
        F.col("line.unitprice").alias("unit_price"),
    )


def overshipped_lines(lines: DataFrame) -> DataFrame:
    """Order lines shipped beyond their ordered quantity (negative backlog)."""
    over = lines.where(F.col("shipped").isNotNull() & F.col("quantity").isNotNull()
                       & (F.col("shipped") > F.col("quantity")))
    return over.select(
        "order_id", "pass_id", "linenumber", "date", "closed", "item_id", "quantity", "shipped",
        (F.col("shipped") - F.col("quantity")).alias("excess"),
    ).dropDuplicates(["order_id", "pass_id", "linenumber"])


def quarantine_sales_lines(lines: DataFrame) -> DataFrame:
    """Order lines with a missing item, or a missing number on an open order, with the reason."""
    open_order = ~C.is_true("closed")
    reason = (
        F.when(F.col("item").isNull(), F.lit("null_item"))
        .when(F.col("quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("shipped").isNull() & open_order, F.lit("null_shipped"))
        .when(F.col("unit_price").isNull() & open_order, F.lit("null_price"))
    )
    tagged = lines.select("order_id", "pass_id", "linenumber", "date", "closed",
                          reason.alias("reason"))
    return tagged.where(F.col("reason").isNotNull()).dropDuplicates(
        ["order_id", "pass_id", "linenumber"])


def dimension_name_variants(sales_orders: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Department and category spellings that differ only in case or surrounding blanks."""
    values = _union([
        distinct_documents(sales_orders).select(
            F.lit("Department").alias("dimension"), F.col("department.name").alias("variant")),
        distinct_documents(item_catalog).select(
            F.lit("Category").alias("dimension"), F.col("category.name").alias("variant")),
    ]).where(F.col("variant").isNotNull())
    normalized = F.lower(F.regexp_replace("variant", r"(?U)^\s+|\s+$", ""))
    counted = values.groupBy("dimension", normalized.alias("normalized"), "variant").agg(
        F.count("*").cast("bigint").alias("n_rows"))
    spellings = F.count("*").over(Window.partitionBy("dimension", "normalized"))
    return counted.withColumn("n_variants", spellings).where(F.col("n_variants") >= 2).drop(
        "n_variants")


def entity_lines(build_lines: DataFrame, shipment_lines: DataFrame,
                 sales_lines: DataFrame) -> DataFrame:
    """``entity, date, item_id, item_name, quantity`` of the three line tables."""
    cols = ["date", "item_id", "item_name", "quantity"]
    return _union([
        build_lines.select(F.lit("build").alias("entity"), *cols),
        shipment_lines.select(F.lit("shipment").alias("entity"), *cols),
        sales_lines.select(F.lit("salesorder").alias("entity"), *cols),
    ])


def item_name_drift(lines: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Line names matching none of the catalog names of the line's item id."""
    named = lines.where(F.col("item_id").isNotNull() & F.col("item_name").isNotNull())
    pairs = named.groupBy("item_id", F.col("item_name").alias("line_name")).agg(
        F.count("*").cast("bigint").alias("n_lines"))
    catalog = item_catalog.select(F.col("id").alias("item_id"), F.col("name").alias("line_name"))
    known_ids = catalog.select("item_id").distinct()
    known_names = catalog.where(F.col("line_name").isNotNull()).distinct()
    drifting = pairs.join(known_ids, "item_id", "left_semi")
    return drifting.join(known_names, ["item_id", "line_name"], "left_anti")


def unknown_item_lines(lines: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Per entity and day, lines whose item id is NULL or missing from the catalog."""
    per_item = lines.groupBy("entity", "date", "item_id").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("quantity"))
    known = item_catalog.select(F.col("id").alias("item_id")).distinct()
    unknown = per_item.join(known, "item_id", "left_anti")
    return unknown.groupBy("entity", "date").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.sum(F.when(F.col("item_id").isNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("n_null_item"),
        F.sum("quantity").cast("decimal(38,6)").alias("quantity"),
    )
