"""Flatten landed documents into the five flat tables.

* ``build_lines``    - one row per output of a build
* ``items``          - the item dimension, one row per landed item
* ``sales_lines``    - one row per order line, with the order's day,
                       department, status and unshipped value
* ``shipment_lines`` - one row per shipped line
* ``work_orders``    - one row per work order of the latest page attempts

Each flattener takes landed document rows; identical landed copies are
removed first (``distinct_documents``), then the document's line array is
exploded.  A document with no lines gives no row (``explode``, not
``explode_outer``).  Everything is a narrow projection apart from the one
de-duplication shuffle keyed by the landing position, which has no hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import columns as C
from stockpulse.sources import schemas
from stockpulse.sources.landed import DOCUMENT_KEY, PAGE_KEY
from stockpulse.sources.pages import parse_page

BUILD_LINES_COLUMNS = ["date", "item_id", "item_name", "quantity"]
SHIPMENT_LINES_COLUMNS = ["date", "item_id", "item_name", "quantity"]
ITEMS_COLUMNS = ["item_id", "item_name", "category"]
SALES_LINES_COLUMNS = [
    "date", "item_id", "item_name", "quantity", "shipped", "unit_price",
    "department", "closed", "open_amount",
]
WORK_ORDERS_COLUMNS = ["date", "work_order_id", "is_open"]


def unique_lines(documents: DataFrame, array_col: str, header: dict[str, Column],
                  fields: dict[str, str]) -> DataFrame:
    """Explode a document array into flat lines, each landed line once.

    ``fields`` maps output names to paths inside an array element (for
    example ``item.id``).  Each path is read as an array of that field and
    the arrays are zipped back together, so the scan reads only those nested
    fields.  Lines are numbered within their document; identical landed
    copies share ``(pass_id, start, pos, line_no)`` and all values, so a plain
    ``distinct`` over the flat rows removes them, as a hash aggregation on a
    key with no hot value.
    """
    zipped = F.arrays_zip(*[F.col(f"{array_col}.{path}").alias(name)
                            for name, path in fields.items()])
    exploded = documents.select(*DOCUMENT_KEY, *[c.alias(n) for n, c in header.items()],
                                F.posexplode(zipped).alias("line_no", "line"))
    flat = exploded.select(*DOCUMENT_KEY, "line_no", *header,
                           *[F.col(f"line.{name}").alias(name) for name in fields])
    return flat.distinct().drop(*DOCUMENT_KEY, "line_no")


def _item_lines(documents: DataFrame, array_col: str, columns: Sequence[str]) -> DataFrame:
    fields = {"item_id": "item.id", "item_name": "item.name", "quantity": "quantity"}
    return unique_lines(documents, array_col, {"date": C.day_of("date")},
                        {name: path for name, path in fields.items() if name in columns}).select(*columns)


def flatten_builds(builds: DataFrame, columns: Sequence[str] = BUILD_LINES_COLUMNS) -> DataFrame:
    """Build outputs: ``date, item_id, item_name, quantity``, or some of these ``columns``."""
    return _item_lines(builds, "outputs", columns)


def flatten_shipments(shipments: DataFrame, columns: Sequence[str] = SHIPMENT_LINES_COLUMNS) -> DataFrame:
    """Shipment lines: ``date, item_id, item_name, quantity``, or some of these ``columns``."""
    return _item_lines(shipments, "lines", columns)


def flatten_items(item_catalog: DataFrame) -> DataFrame:
    """Item dimension: ``item_id, item_name, category``.

    The category is the category's name, or ``'Not Set'`` when the item has
    no category or the name is NULL.  Ids are not de-duplicated: an item
    landed in both sweeps stays twice, as in the source; only identical
    landed copies (same landing position) count once.
    """
    rows = item_catalog.select(
        *DOCUMENT_KEY,
        F.col("id").alias("item_id"),
        F.col("name").alias("item_name"),
        C.name_or("category", C.DEFAULT_CATEGORY).alias("category"),
    )
    return rows.distinct().drop(*DOCUMENT_KEY)


def flatten_sales(sales_orders: DataFrame, columns: Sequence[str] = SALES_LINES_COLUMNS) -> DataFrame:
    """Sales order lines with the order's day, department and status.

    ``open_amount`` is the unshipped value ``(quantity - shipped) * unit_price``,
    0 for a closed order; it is not clamped, so over-shipping is negative.
    A job that needs few ``columns`` names them: only what they are made of is
    read and sent over the network.
    """
    needed = {*columns, *(("quantity", "shipped", "unit_price", "closed") if "open_amount" in columns else ())}
    header = {"date": C.day_of("date"), "department": C.name_or("department", C.DEFAULT_DEPARTMENT),
              "closed": F.col("closed")}
    fields = {"item_id": "item.id", "item_name": "item.name", "quantity": "quantity",
              "shipped": "shipped", "unit_price": "unitprice"}
    lines = unique_lines(sales_orders, "lines", {name: c for name, c in header.items() if name in needed},
                         {name: path for name, path in fields.items() if name in needed})
    if "open_amount" in columns:
        lines = lines.withColumn("open_amount", C.open_amount("quantity", "shipped", "unit_price", "closed"))
    return lines.select(*columns)


def latest_attempts(pages: DataFrame) -> DataFrame:
    """The highest attempt of each page ``(pass_id, start)``.

    Rows of one page and attempt are copies, so any of them may stand for the
    attempt.  This is a single grouped aggregation with map-side partial
    aggregation, keyed by the page.
    """
    payload = [c for c in pages.columns if c not in PAGE_KEY]
    best = F.max_by(F.struct(*payload), F.col("attempt"))
    return pages.groupBy(*PAGE_KEY).agg(best.alias("best")).select(*PAGE_KEY, "best.*")


def parse_work_order_pages(pages: DataFrame) -> DataFrame:
    """Parse raw work-order bodies into the envelope column ``page`` (NULL if unparsable)."""
    return pages.withColumn("page", parse_page("body", schemas.WORK_ORDER_DOC))


def work_order_documents(workorder_pages: DataFrame) -> DataFrame:
    """Documents of the highest attempt of every work-order page.

    Columns: ``pass_id, archived, start, attempt, fetched_at, pos, id, date, closed``;
    ``pos`` is the document's 0-based place in the page's data.
    """
    latest = parse_work_order_pages(latest_attempts(workorder_pages))
    docs = latest.select(
        "pass_id", "archived", "start", "attempt", "fetched_at",
        F.posexplode("page.data").alias("pos", "doc"),
    )
    return docs.select(
        "pass_id", "archived", "start", "attempt", "fetched_at", "pos",
        F.col("doc.id").alias("id"), F.col("doc.date").alias("date"),
        F.col("doc.closed").alias("closed"),
    )


def flatten_work_orders(workorder_pages: DataFrame) -> DataFrame:
    """Work orders: ``date, work_order_id, is_open``; NULL or absent closed counts as open."""
    return work_order_rows(work_order_documents(workorder_pages))


def work_order_rows(documents: DataFrame) -> DataFrame:
    """``flatten_work_orders`` over documents that were already read from their pages."""
    return documents.select(
        C.day_of("date").alias("date"),
        F.col("id").alias("work_order_id"),
        C.is_open("closed").alias("is_open"),
    )
