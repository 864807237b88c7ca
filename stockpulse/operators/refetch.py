"""Page requests that a sweep still needs before its documents are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.pages import PAGE
from stockpulse.sources import pages as P


def last_logged(page_log: DataFrame, positions: DataFrame) -> DataFrame:
    """The last attempt of each logged page, with ``landed``, its number of landed documents.

    ``positions`` holds ``entity, pass_id, start, pos`` of every landed document.
    """
    last = page_log.groupBy(*PAGE).agg(F.max_by(F.struct("archived", "status", "count"), "attempt").alias("last"))
    landed = positions.distinct().groupBy(*PAGE).agg(F.count("*").alias("landed"))
    return last.join(landed, PAGE, "left").select(
        *PAGE, "last.archived", "last.status", "last.count", F.coalesce("landed", F.lit(0)).alias("landed"))


def last_answered(bodies: DataFrame) -> DataFrame:
    """The last attempt of each page kept as a raw response body, in the layout of ``last_logged``.

    A body that isn't valid JSON has no status.
    """
    last = bodies.groupBy(*PAGE).agg(F.max_by(F.struct("archived", "body"), "attempt").alias("last"))
    read = last.select(*PAGE, "last.archived", F.try_parse_json("last.body").alias("page"))
    documents = F.array_size(F.try_variant_get("page", "$.data", "array<variant>"))
    return read.select(
        *PAGE, "archived", F.try_variant_get("page", "$.status", "string").alias("status"),
        F.try_variant_get("page", "$.count", "int").alias("count"),
        F.coalesce(documents, F.lit(0)).cast("long").alias("landed"))


def pages_to_request(pages: DataFrame, page_size: int = P.PAGE_SIZE) -> DataFrame:
    """One row per page to request, with the reason; a complete sweep has none.

    * ``failed``: its last attempt failed
    * ``incomplete``: fewer documents landed than the attempt reported
    * ``missing``: never requested, though a later page of the sweep was
    * ``next``: the sweep's last page is full, so it doesn't end there

    ``pages`` holds one row per page, as ``last_logged`` and ``last_answered`` give it.
    """
    sweep = ["entity", "pass_id"]
    failed = P.page_level("status", "count") == "error"
    judged = pages.select(*PAGE, "archived", "count", failed.alias("failed"),
                          F.when(failed, "failed").when(F.col("count") > F.col("landed"), "incomplete").alias("reason"))
    sweeps = judged.groupBy(*sweep).agg(
        F.max("archived").alias("archived"), F.max(F.struct("start", "failed", "count")).alias("top"))
    full = ~F.col("top.failed") & (F.col("top.count") == page_size)
    following = sweeps.where(full).select(
        *sweep, "archived", (F.col("top.start") + page_size).alias("start"), F.lit("next").alias("reason"))
    due = sweeps.where("top.start > 1").select(*sweep, "archived", F.explode(F.sequence(
        F.lit(1).cast("long"), F.col("top.start") - 1, F.lit(page_size).cast("long"))).alias("start"))
    missing = due.join(judged.select(*PAGE), PAGE, "left_anti").withColumn("reason", F.lit("missing"))
    columns = ["entity", "pass_id", "archived", "start", "reason"]
    return (judged.where("reason is not null").select(*columns)
            .unionByName(following.select(*columns)).unionByName(missing.select(*columns)))
