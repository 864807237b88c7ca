"""Each job equals its SQL statement over the same landed tables."""

from __future__ import annotations

import pytest

from stockpulse.operators.pages import PageError
from stockpulse.plans import extract, fetch_checks, publish, quality, reports, series, snapshots
from stockpulse.streaming import pages as stream_pages
from stockpulse.streaming import units as stream_units
from tests.compare import diff, duckdb_over, spark_rows, sql_rows

SERIES = [
    "open_sales_amount", "open_work_orders", "closed_sales_amount",
    "sales_amount_by_department", "sales_amount_by_item", "units_built",
    "units_built_by_category", "units_shipped", "units_shipped_by_category",
    "units_sold", "units_sold_by_category", "units_sold_by_department", "units_sold_by_item",
]

# (job, SQL statement) pairs beyond the thirteen series.
JOBS = {
    "extract_build_lines": (extract.extract_build_lines, extract.EXTRACT_BUILD_LINES_SQL),
    "extract_shipment_lines": (extract.extract_shipment_lines,
                               extract.EXTRACT_SHIPMENT_LINES_SQL),
    "extract_item_dimension": (extract.extract_item_dimension,
                               extract.EXTRACT_ITEM_DIMENSION_SQL),
    "extract_work_orders": (extract.extract_work_orders, extract.EXTRACT_WORK_ORDERS_SQL),
    "check_pages": (fetch_checks.check_pages, fetch_checks.CHECK_PAGES_SQL),
    "audit_pagination": (fetch_checks.audit_pagination, fetch_checks.AUDIT_PAGINATION_SQL),
    "page_document_reconcile": (fetch_checks.page_document_reconcile,
                                fetch_checks.PAGE_DOCUMENT_RECONCILE_SQL),
    "metric_points": (publish.metric_points, publish.METRIC_POINTS_SQL),
    "chunk_records_by_count": (publish.chunk_records_by_count,
                               publish.CHUNK_RECORDS_BY_COUNT_SQL),
    "archive_overlap": (quality.archive_overlap, quality.ARCHIVE_OVERLAP_SQL),
    "malformed_dates": (quality.malformed_dates, quality.MALFORMED_DATES_SQL),
    "documents_without_lines": (quality.documents_without_lines,
                                quality.DOCUMENTS_WITHOUT_LINES_SQL),
    "duplicate_item_ids": (quality.duplicate_item_ids, quality.DUPLICATE_ITEM_IDS_SQL),
    "overshipped_lines": (quality.overshipped_lines, quality.OVERSHIPPED_LINES_SQL),
    "quarantine_sales_lines": (quality.quarantine_sales_lines,
                               quality.QUARANTINE_SALES_LINES_SQL),
    "dimension_name_variants": (quality.dimension_name_variants,
                                quality.DIMENSION_NAME_VARIANTS_SQL),
    "item_name_drift": (quality.item_name_drift, quality.ITEM_NAME_DRIFT_SQL),
    "unknown_item_lines": (quality.unknown_item_lines, quality.UNKNOWN_ITEM_LINES_SQL),
    "daily_kpis": (reports.daily_kpis, reports.DAILY_KPIS_SQL),
    "category_kpis": (reports.category_kpis, reports.CATEGORY_KPIS_SQL),
    "department_kpis": (reports.department_kpis, reports.DEPARTMENT_KPIS_SQL),
    "monthly_kpis": (reports.monthly_kpis, reports.MONTHLY_KPIS_SQL),
    "sales_rollup": (reports.sales_rollup, reports.SALES_ROLLUP_SQL),
    "metric_consistency_check": (reports.metric_consistency_check,
                                 reports.METRIC_CONSISTENCY_CHECK_SQL),
    "lines_with_category": (reports.lines_with_category, reports.LINES_WITH_CATEGORY_SQL),
    "backlog_by_item": (reports.backlog_by_item, reports.BACKLOG_BY_ITEM_SQL),
    "backlog_concentration": (reports.backlog_concentration, reports.BACKLOG_CONCENTRATION_SQL),
    "item_daily_flow": (reports.item_daily_flow, reports.ITEM_DAILY_FLOW_SQL),
    "top_items_by_units_sold": (reports.top_items_by_units_sold,
                                reports.TOP_ITEMS_BY_UNITS_SOLD_SQL),
    "work_orders_by_status": (reports.work_orders_by_status, reports.WORK_ORDERS_BY_STATUS_SQL),
    "sales_order_snapshot": (snapshots.sales_order_snapshot, snapshots.SALES_ORDER_SNAPSHOT_SQL),
    "stream_units_shipped": (stream_units.stream_units_shipped, series.UNITS_SHIPPED_SQL),
    "stream_units_built": (stream_units.stream_units_built, series.UNITS_BUILT_SQL),
    "stream_units_sold_by_category": (stream_units.stream_units_sold_by_category,
                                      series.UNITS_SOLD_BY_CATEGORY_SQL),
    "stream_open_work_orders": (stream_pages.stream_open_work_orders,
                                series.OPEN_WORK_ORDERS_SQL),
    "stream_page_check": (stream_pages.stream_page_check, fetch_checks.STREAM_PAGE_CHECK_SQL),
}


def _check(spark, folder, job, sql):
    got = spark_rows(job(spark, folder))
    want = sql_rows(duckdb_over(folder), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", SERIES)
def test_series_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    _check(spark, folder, getattr(series, name), getattr(series, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job, sql = JOBS[name]
    _check(spark, folder, job, sql)


def test_sales_extract_matches_sql(spark, sf001):
    _check(spark, sf001, extract.extract_sales_lines, extract.EXTRACT_SALES_LINES_SQL)


def test_sales_extract_refuses_a_failed_page(spark, odd):
    # This folder holds a sales-order page whose last fetch returned no status.
    with pytest.raises(PageError, match="salesorder"):
        extract.extract_sales_lines(spark, odd)
