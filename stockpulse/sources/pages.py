"""Raw response pages: parsing envelopes and classifying fetch attempts.

A response page is the JSON envelope ``{"status", "message", "count",
"data": [...]}``.  Spark's JSON reader returns partial results for a body
that was cut off (``status`` may parse while ``data`` is lost), so every
parse carries a corrupt-record column and a page counts as parsed only when
the whole body was valid JSON.

Pages kept as JSON-lines files (one envelope per line, one folder per
entity) are turned into the landed-table layout by ``scan_pages``,
``pages_to_documents`` and ``pages_to_log``; ``plans.landing.land_pages``
writes all six landed tables from such a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.sources import schemas

CORRUPT = "_corrupt_record"
PAGE_SIZE = 200


def parse_page(body: Column | str, document: T.StructType | None = None) -> Column:
    """Parse a response body into its envelope struct, NULL unless the body is valid JSON.

    With ``document`` the envelope's ``data`` holds documents of that schema;
    without it only ``status``, ``message`` and ``count`` are read.  A field of
    another type than the schema's is NULL and leaves the rest as it is.
    """
    fields = [
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ]
    if document is not None:
        fields.append(T.StructField("data", T.ArrayType(document)))
    schema = T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])
    body_col = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(body_col, schema, {"columnNameOfCorruptRecord": CORRUPT})
    names = [f.name for f in fields]
    clean = F.struct(*[parsed.getField(n).alias(n) for n in names])
    # a field of another type is marked as corrupt too, but the body is whole
    whole = parsed.getField(CORRUPT).isNull() | F.try_parse_json(body_col).isNotNull()
    return F.when(parsed.isNotNull() & whole, clean)


def page_level(status: Column | str, count: Column | str) -> Column:
    """'error' unless the status is exactly 'ok'; else 'warning' for an empty page; else 'ok'."""
    status_col = F.col(status) if isinstance(status, str) else status
    count_col = F.col(count) if isinstance(count, str) else count
    return (
        F.when(status_col.isNull() | (status_col != F.lit("ok")), F.lit("error"))
        .when(count_col.isNull() | (count_col == 0), F.lit("warning"))
        .otherwise(F.lit("ok"))
    )


def work_order_attempts(workorder_pages: DataFrame) -> DataFrame:
    """Work-order fetch attempts in the ``page_log`` layout, envelope read from the body.

    Identical repeated rows count once.  A body that does not parse gives
    NULL status, message and count.
    """
    attempts = workorder_pages.dropDuplicates(["pass_id", "start", "attempt"])
    page = parse_page("body")
    return attempts.select(
        F.lit("workorder").alias("entity"), "pass_id", "archived", "start", "attempt",
        page.getField("status").alias("status"), page.getField("message").alias("message"),
        page.getField("count").alias("count"), "fetched_at",
    )


def all_attempts(page_log: DataFrame, workorder_pages: DataFrame | None = None) -> DataFrame:
    """Distinct fetch attempts of every entity, ``page_log`` layout."""
    log = page_log.dropDuplicates(["entity", "pass_id", "start", "attempt"]).select(
        *[f.name for f in schemas.PAGE_LOG.fields]
    )
    if workorder_pages is None:
        return log
    return log.unionByName(work_order_attempts(workorder_pages))


# Entity name -> (landed table, landed schema) for the document entities.
DOCUMENT_ENTITIES = {
    "build": ("builds", schemas.BUILDS),
    "item": ("item_catalog", schemas.ITEM_CATALOG),
    "salesorder": ("sales_orders", schemas.SALES_ORDERS),
    "shipment": ("shipments", schemas.SHIPMENTS),
}

_REQUEST_FIELDS = [
    T.StructField("pass_id", T.LongType()),
    T.StructField("archived", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def _page_file_schema(document: T.StructType | None) -> T.StructType:
    fields = list(_REQUEST_FIELDS) + [
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ]
    if document is not None:
        fields.append(T.StructField("data", T.ArrayType(document)))
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def _request_columns(entity: str) -> list[Column]:
    """Landing coordinates of a page line; a missing sweep id is derived from entity and state."""
    sweep = F.coalesce(F.col("pass_id"),
                       F.abs(F.xxhash64(F.lit(entity), F.col("archived"))))
    return [sweep.alias("pass_id"), F.col("archived"), F.col("start"),
            F.coalesce(F.col("attempt"), F.lit(1)).alias("attempt"), F.col("fetched_at")]


def scan_pages(spark, path: str, entity: str) -> DataFrame:
    """Response pages of ``entity`` stored as JSON lines (one envelope per line).

    Each line carries the request (``archived``, ``start``, optionally
    ``pass_id``, ``attempt`` and ``fetched_at``) next to the response
    envelope.  A line that is not valid JSON (a cut-off response) keeps only
    its entity and gets NULL fields, so its status reads as an error; a
    field of the wrong JSON type (a department sent as text) becomes NULL
    without losing the rest of the document.
    """
    document = (schemas.document_schema(DOCUMENT_ENTITIES[entity][1])
                if entity in DOCUMENT_ENTITIES else None)
    raw = (spark.read.schema(_page_file_schema(document))
           .option("columnNameOfCorruptRecord", CORRUPT)
           .option("recursiveFileLookup", "true").json(path))
    broken = F.col(CORRUPT).isNotNull() & F.try_parse_json(F.col(CORRUPT)).isNull()
    keep = [c for c in raw.columns if c != CORRUPT]
    return raw.select(F.lit(entity).alias("entity"),
                      *[F.when(~broken, F.col(c)).alias(c) for c in keep])


def pages_to_documents(pages: DataFrame, entity: str) -> DataFrame:
    """Documents of scanned pages in the landed-table layout, with their place ``pos``."""
    table_schema = DOCUMENT_ENTITIES[entity][1]
    docs = pages.select(*_request_columns(entity),
                        F.posexplode("data").alias("pos", "doc"))
    cols = []
    for field in table_schema.fields:
        source = F.col(field.name) if field.name in schemas.LANDING_NAMES else F.col(
            f"doc.{field.name}")
        cols.append(source.cast(field.dataType).alias(field.name))
    return docs.select(*cols)


def pages_to_log(pages: DataFrame, entity: str) -> DataFrame:
    """Fetch attempts of scanned pages in the ``page_log`` layout."""
    return pages.select(F.lit(entity).alias("entity"), *_request_columns(entity),
                        "status", "message", "count").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.PAGE_LOG.fields])


def scan_work_order_pages(spark, path: str) -> DataFrame:
    """Work-order response lines in the ``workorder_pages`` layout, bodies kept as text."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    request = T.StructType(list(_REQUEST_FIELDS))
    parsed = lines.select(F.from_json("value", request).alias("r"), F.col("value").alias("body"))
    flat = parsed.select("r.*", "body")
    return flat.select(*_request_columns("workorder"), "body").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.WORKORDER_PAGES.fields])
