"""Checks over the fetch log: attempt classification, sweep completeness, reconciliation.

Pages are small in number next to documents (one per 200 documents), so
these are cheap aggregations; the only per-document work is counting the
landed positions of each page in ``page_document_reconcile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.sources import pages as P
from stockpulse.sources.schemas import LANDED_TABLES

PAGE = ["entity", "pass_id", "start"]


class PageError(RuntimeError):
    """A page's last fetch attempt failed, so its entity cannot be extracted."""


def check_pages(attempts: DataFrame) -> DataFrame:
    """Classify each distinct fetch attempt and flag the page's last attempt.

    ``attempts`` is the output of ``sources.pages.all_attempts``.  Columns:
    ``entity, pass_id, archived, start, attempt, level, message, is_last``.
    """
    last = F.max("attempt").over(Window.partitionBy(*PAGE))
    return attempts.select(
        "entity", "pass_id", "archived", "start", "attempt",
        P.page_level("status", "count").alias("level"),
        "message",
        (F.col("attempt") == last).alias("is_last"),
    )


def failed_last_attempts(checked: DataFrame, entity: str | None = None) -> DataFrame:
    """Pages whose last attempt is an error, optionally of one entity."""
    bad = checked.where(F.col("is_last") & (F.col("level") == "error"))
    if entity is not None:
        bad = bad.where(F.col("entity") == entity)
    return bad


def require_pages_ok(checked: DataFrame, entity: str | None = None) -> None:
    """Raise ``PageError`` if any page (of ``entity``) ended on a failed attempt."""
    bad = failed_last_attempts(checked, entity).take(5)
    if bad:
        where = ", ".join(f"{r.entity} pass {r.pass_id} start {r.start}: {r.message!r}"
                          for r in bad)
        raise PageError(f"pages whose last fetch attempt failed: {where}")


def warnings(checked: DataFrame) -> DataFrame:
    """Last attempts that returned an empty page."""
    return checked.where(F.col("is_last") & (F.col("level") == "warning"))


def last_ok_pages(attempts: DataFrame) -> DataFrame:
    """The highest attempt of each page, kept only when its status is exactly 'ok'."""
    best = F.max_by(F.struct("archived", "status", "count"), F.col("attempt"))
    latest = attempts.groupBy(*PAGE).agg(best.alias("a"))
    return latest.where(F.col("a.status") == "ok").select(
        *PAGE, F.col("a.archived").alias("archived"), F.col("a.count").alias("count")
    )


def audit_pagination(attempts: DataFrame, page_size: int = P.PAGE_SIZE) -> DataFrame:
    """Completeness of each sweep ``(entity, pass_id)``.

    A complete sweep's pages start at 1, 1 + page_size, 1 + 2 * page_size, ...
    with none missing, and it ends on a short page.  ``has_gap`` flags any
    other start sequence; ``is_truncated`` flags a sweep whose last page is
    full.  Only last attempts with status 'ok' count as landed pages.
    """
    sweeps = attempts.groupBy("entity", "pass_id").agg(F.max("archived").alias("archived"))
    ok = last_ok_pages(attempts)
    stats = ok.groupBy("entity", "pass_id").agg(
        F.count("*").alias("n_pages"),
        F.sum("count").alias("n_documents"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.sum(F.when((F.col("start") - 1) % page_size != 0, 1).otherwise(0)).alias("off_grid"),
        F.max_by("count", "start").alias("last_count"),
    )
    joined = sweeps.join(stats, ["entity", "pass_id"], "left")
    n_pages = F.coalesce(F.col("n_pages"), F.lit(0)).cast("bigint")
    complete = (
        (n_pages > 0)
        & (F.col("first_start") == 1)
        & (F.col("off_grid") == 0)
        & (F.col("last_start") == F.lit(1) + (n_pages - 1) * page_size)
    )
    return joined.select(
        "entity", "pass_id", "archived",
        n_pages.alias("n_pages"),
        F.coalesce(F.col("n_documents"), F.lit(0)).cast("bigint").alias("n_documents"),
        (~complete).alias("has_gap"),
        F.coalesce(F.col("last_count") == page_size, F.lit(False)).alias("is_truncated"),
    )


def landed_positions(tables: dict[str, DataFrame]) -> DataFrame:
    """``entity, pass_id, start, pos`` of every landed document row of the given tables."""
    parts = [
        df.select(F.lit(LANDED_TABLES[name][0]).alias("entity"), "pass_id", "start", "pos")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def page_document_reconcile(page_log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Reported versus landed documents of every page whose last attempt is 'ok'.

    ``tables`` maps landed table names (``builds``, ``item_catalog``,
    ``sales_orders``, ``shipments``) to their rows.  Repeated landed rows do
    not raise ``landed``: it counts distinct positions.
    """
    ok = last_ok_pages(P.all_attempts(page_log))
    landed = (
        landed_positions(tables).dropDuplicates(["entity", "pass_id", "start", "pos"])
        .groupBy(*PAGE).agg(F.count("*").alias("landed"))
    )
    joined = ok.join(landed, PAGE, "left")
    landed_col = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    return joined.select(
        *PAGE,
        F.col("count").alias("reported"),
        landed_col.alias("landed"),
        F.coalesce(F.col("count").cast("bigint") == landed_col, F.lit(False)).alias("matches"),
    )
