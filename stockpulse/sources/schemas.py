"""Declared schemas of the landed tables and of the raw page envelopes.

Every document table is read with an explicit schema, so an entity without
rows still yields a typed (empty) DataFrame and a changed upstream type fails
loudly instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

NUM = T.DecimalType(18, 6)

REF = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

# Landing coordinates carried by every document row: the sweep, the page
# offset the page was requested at, the 0-based place in the page and the
# fetch time.
LANDING_FIELDS = [
    T.StructField("pass_id", T.LongType()),
    T.StructField("archived", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
]

ITEM_LINE = T.StructType(
    [
        T.StructField("item", REF),
        T.StructField("quantity", NUM),
    ]
)

SALES_LINE = T.StructType(
    [
        T.StructField("item", REF),
        T.StructField("quantity", NUM),
        T.StructField("shipped", NUM),
        T.StructField("unitprice", NUM),
        T.StructField("linenumber", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

ITEM_CATALOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("category", REF),
        T.StructField("price", NUM),
        *LANDING_FIELDS,
    ]
)

SALES_ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("number", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("closed", T.BooleanType()),
        T.StructField("customer", REF),
        T.StructField("department", REF),
        T.StructField("lines", T.ArrayType(SALES_LINE)),
        *LANDING_FIELDS,
    ]
)

SHIPMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("number", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("lines", T.ArrayType(ITEM_LINE)),
        *LANDING_FIELDS,
    ]
)

BUILDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("number", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("outputs", T.ArrayType(ITEM_LINE)),
        *LANDING_FIELDS,
    ]
)

PAGE_LOG = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("pass_id", T.LongType()),
        T.StructField("archived", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

WORKORDER_PAGES = T.StructType(
    [
        T.StructField("pass_id", T.LongType()),
        T.StructField("archived", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Raw response bodies of the other entities' sweeps.
PAGE_BODIES = T.StructType([T.StructField("entity", T.StringType()), *WORKORDER_PAGES.fields])

# The item master, swept again and again.
ITEM_SWEEPS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", REF),
        *LANDING_FIELDS,
    ]
)

# Request bodies made for the dashboard, and the attempts to push them.
OUTBOX_BODIES = T.StructType(
    [
        T.StructField("body_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("body_no", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PUSH_RESPONSES = T.StructType(
    [
        T.StructField("body_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("response", T.StringType()),
    ]
)

# A work-order document inside a response body.  Only the fields the job
# uses are declared; the JSON reader skips the rest (memos and the like).
WORK_ORDER_DOC = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("closed", T.BooleanType()),
    ]
)


def envelope(document: T.StructType) -> T.StructType:
    """Schema of one API response page holding ``document`` rows in ``data``."""
    return T.StructType(
        [
            T.StructField("status", T.StringType()),
            T.StructField("message", T.StringType()),
            T.StructField("count", T.IntegerType()),
            T.StructField("data", T.ArrayType(document)),
        ]
    )


WORK_ORDER_PAGE = envelope(WORK_ORDER_DOC)

LANDING_NAMES = frozenset(f.name for f in LANDING_FIELDS)


def document_schema(table: T.StructType) -> T.StructType:
    """The document part of a landed table's schema (landing columns removed)."""
    return T.StructType([f for f in table.fields if f.name not in LANDING_NAMES])


# Landed table name, entity name used by the API and in page_log, and schema.
LANDED_TABLES = {
    "builds": ("build", BUILDS),
    "item_catalog": ("item", ITEM_CATALOG),
    "sales_orders": ("salesorder", SALES_ORDERS),
    "shipments": ("shipment", SHIPMENTS),
}

ENTITY_TABLES = {entity: table for table, (entity, _) in LANDED_TABLES.items()}
