"""Jobs over the fetch log: attempt checks, sweep audit and page reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import pages as page_ops
from stockpulse.plans.flat_sql import with_ctes
from stockpulse.sources import landed
from stockpulse.sources import pages as page_src


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return page_src.all_attempts(landed.page_log(spark, root),
                                 landed.workorder_pages(spark, root))


def check_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct fetch attempt of the five entities, classified ok / warning / error."""
    return page_ops.check_pages(_attempts(spark, root))


def audit_pagination(spark: SparkSession, root: str) -> DataFrame:
    """Page and document counts, offset gaps and truncation of every sweep."""
    return page_ops.audit_pagination(_attempts(spark, root))


def page_document_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Reported versus landed document counts of every page that ended 'ok'."""
    tables = {name: landed.read_table(spark, root, name)
              for name in ("builds", "item_catalog", "sales_orders", "shipments")}
    return page_ops.page_document_reconcile(landed.page_log(spark, root), tables)


_ATTEMPTS = """
log_attempts AS (
  SELECT entity, pass_id, archived, start, attempt, status, message, count
  FROM page_log
  QUALIFY row_number() OVER (PARTITION BY entity, pass_id, start, attempt) = 1
),
wo_attempts AS (
  SELECT 'workorder' AS entity, pass_id, archived, start, attempt,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.message') END AS message,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.count') AS INTEGER) END
           AS count
  FROM workorder_pages
  QUALIFY row_number() OVER (PARTITION BY pass_id, start, attempt) = 1
),
attempts AS (SELECT * FROM log_attempts UNION ALL SELECT * FROM wo_attempts)"""

CHECK_PAGES_SQL = with_ctes(_ATTEMPTS) + """
SELECT entity, pass_id, archived, start, attempt,
       CASE WHEN status IS NULL OR status <> 'ok' THEN 'error'
            WHEN count IS NULL OR count = 0 THEN 'warning' ELSE 'ok' END AS level,
       message,
       attempt = max(attempt) OVER (PARTITION BY entity, pass_id, start) AS is_last
FROM attempts"""

AUDIT_PAGINATION_SQL = with_ctes(_ATTEMPTS) + """,
latest AS (
  SELECT * FROM attempts
  QUALIFY row_number() OVER (PARTITION BY entity, pass_id, start ORDER BY attempt DESC) = 1
),
ok AS (SELECT * FROM latest WHERE status = 'ok'),
sweeps AS (SELECT entity, pass_id, max(archived) AS archived FROM attempts GROUP BY 1, 2),
numbered AS (
  SELECT entity, pass_id, start, count,
         row_number() OVER (PARTITION BY entity, pass_id ORDER BY start) AS k,
         row_number() OVER (PARTITION BY entity, pass_id ORDER BY start DESC) AS from_end
  FROM ok
),
stats AS (
  SELECT entity, pass_id, count(*) AS n_pages, sum(count) AS n_documents,
         bool_and(start = 1 + 200 * (k - 1)) AS in_sequence,
         bool_or(from_end = 1 AND count = 200) AS truncated
  FROM numbered GROUP BY 1, 2
)
SELECT s.entity, s.pass_id, s.archived, coalesce(t.n_pages, 0)::BIGINT AS n_pages,
       coalesce(t.n_documents, 0)::BIGINT AS n_documents,
       NOT coalesce(t.in_sequence, false) AS has_gap,
       coalesce(t.truncated, false) AS is_truncated
FROM sweeps s LEFT JOIN stats t USING (entity, pass_id)"""

PAGE_DOCUMENT_RECONCILE_SQL = with_ctes(_ATTEMPTS) + """,
latest AS (
  SELECT * FROM log_attempts
  QUALIFY row_number() OVER (PARTITION BY entity, pass_id, start ORDER BY attempt DESC) = 1
),
positions AS (
  SELECT 'build' AS entity, pass_id, start, pos FROM builds
  UNION SELECT 'item', pass_id, start, pos FROM item_catalog
  UNION SELECT 'salesorder', pass_id, start, pos FROM sales_orders
  UNION SELECT 'shipment', pass_id, start, pos FROM shipments
),
landed AS (SELECT entity, pass_id, start, count(*) AS landed FROM positions GROUP BY 1, 2, 3)
SELECT l.entity, l.pass_id, l.start, l.count AS reported,
       coalesce(d.landed, 0)::BIGINT AS landed,
       coalesce(l.count = coalesce(d.landed, 0), false) AS matches
FROM latest l LEFT JOIN landed d USING (entity, pass_id, start)
WHERE l.status = 'ok'"""

# The page-log part of the attempt checks (what the page-check stream converges to).
STREAM_PAGE_CHECK_SQL = CHECK_PAGES_SQL + "\nWHERE entity <> 'workorder'"
