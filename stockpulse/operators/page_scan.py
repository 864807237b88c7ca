"""Documents of raw response pages, whatever their entity.

Bodies are read as variants: a field of an unexpected type is told from a
missing one, and costs neither its document nor its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE = ["entity", "pass_id", "start"]
_QUANTITY = "decimal(38,6)"


def last_bodies(bodies: DataFrame) -> DataFrame:
    """The highest attempt of each page, with its envelope.

    Reads ``entity, pass_id, archived, start, attempt, body``.  Adds ``status``,
    ``message``, ``data`` and ``count``, its number of documents.  A body that
    isn't valid JSON has no status.
    """
    best = F.max_by(F.struct("archived", "attempt", "body"), "attempt")
    last = bodies.groupBy(*PAGE).agg(best.alias("best")).select(*PAGE, "best.*")
    page = last.withColumn("page", F.try_parse_json("body"))
    data = F.try_variant_get("page", "$.data", "array<variant>")
    return page.select(
        *PAGE, "archived", "attempt", F.try_variant_get("page", "$.status", "string").alias("status"),
        F.try_variant_get("page", "$.message", "string").alias("message"), data.alias("data"),
        F.coalesce(F.array_size(data), F.lit(0)).alias("count"))


def _name(field: str) -> Column:
    return F.try_variant_get("doc", f"$.{field}.name", "string")


def page_documents(pages: DataFrame) -> DataFrame:
    """One row per document of ``last_bodies``, with its group and the sum over its lines."""
    docs = pages.select(*PAGE, "archived", F.posexplode("data").alias("pos", "doc"))
    entity = F.col("entity")
    lines = (F.when(entity == "build", F.try_variant_get("doc", "$.outputs", "array<variant>"))
             .when(entity.isin("salesorder", "shipment"), F.try_variant_get("doc", "$.lines", "array<variant>")))
    read = docs.withColumn("lines", lines)
    numbers = F.filter(F.transform("lines", lambda line: F.try_variant_get(line, "$.quantity", _QUANTITY)),
                       lambda quantity: quantity.isNotNull())
    total = F.aggregate(numbers, F.lit(0).cast(_QUANTITY), lambda total, quantity: (total + quantity).cast(_QUANTITY))
    closed = F.try_variant_get("doc", "$.closed", "variant")
    return read.select(
        "entity", "pass_id", "archived", "start", "pos", F.try_variant_get("doc", "$.id", "bigint").alias("id"),
        F.try_variant_get("doc", "$.date", "string").alias("date"),
        F.when(F.schema_of_variant(closed) == "BOOLEAN", F.try_variant_get("doc", "$.closed", "boolean")).alias("closed"),
        F.when(entity == "salesorder", _name("department")).when(entity == "item", _name("category")).alias("group_name"),
        F.array_size("lines").alias("n_lines"), F.when(F.size(numbers) > 0, total).alias("total_quantity"))
