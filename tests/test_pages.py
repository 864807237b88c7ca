"""Fetch-log checks on small hand-made logs."""

from __future__ import annotations

import pytest

from stockpulse.operators import pages as page_ops
from stockpulse.plans import extract, fetch_checks, refresh
from stockpulse.sources import pages as page_src
from stockpulse.sources import schemas
from tests.landing import FETCHED, body, edge_tables, page_log_row, write_landing


def log_df(spark, rows):
    return spark.createDataFrame(
        [tuple(r[f.name] for f in schemas.PAGE_LOG.fields) for r in rows], schemas.PAGE_LOG)


def test_check_pages_levels_and_last_attempt(spark):
    rows = [
        page_log_row("build", 1, "no", 1, attempt=1, status="error", count=None, message="x"),
        page_log_row("build", 1, "no", 1, attempt=2, count=200),
        page_log_row("build", 1, "no", 1, attempt=2, count=200),
        page_log_row("build", 1, "no", 201, count=0),
        page_log_row("build", 1, "no", 401, status=None, count=5, message=None),
    ]
    got = {(r.start, r.attempt): (r.level, r.is_last)
           for r in page_ops.check_pages(page_src.all_attempts(log_df(spark, rows))).collect()}
    assert got == {(1, 1): ("error", False), (1, 2): ("ok", True), (201, 1): ("warning", True),
                   (401, 1): ("error", True)}


def test_empty_pages_are_logged_as_a_number(spark, monkeypatch, caplog):
    log = log_df(spark, [page_log_row("build", 1, "no", 1 + 200 * k, count=0) for k in range(7)])
    attempts = page_src.all_attempts(log)
    monkeypatch.setattr(refresh.landed, "page_log", lambda *_: None)
    monkeypatch.setattr(refresh.landed, "workorder_pages", lambda *_: None)
    monkeypatch.setattr(refresh.page_src, "all_attempts", lambda *_: attempts)
    refresh.check_all_pages(spark, "unused")
    found = [r.getMessage() for r in caplog.records if r.name == refresh.log.name]
    assert len(found) == 1 and found[0].startswith("7 empty pages") and found[0].count("build") == 5


def test_audit_flags_gaps_and_truncation(spark):
    rows = [
        page_log_row("item", 1, "no", 1, count=200), page_log_row("item", 1, "no", 201, count=50),
        page_log_row("item", 2, "yes", 201, count=10),
        page_log_row("shipment", 3, "no", 1, count=200),
        page_log_row("shipment", 3, "no", 201, count=200),
        page_log_row("salesorder", 4, "no", 1, count=200),
        page_log_row("salesorder", 4, "no", 201, count=200),
        page_log_row("salesorder", 4, "no", 401, count=0),
        page_log_row("build", 5, "no", 1, count=200),
        page_log_row("build", 5, "no", 401, count=3),
    ]
    got = {(r.entity, r.pass_id): (r.n_pages, r.n_documents, r.has_gap, r.is_truncated)
           for r in page_ops.audit_pagination(page_src.all_attempts(log_df(spark, rows))).collect()}
    assert got == {
        ("item", 1): (2, 250, False, False),
        ("item", 2): (1, 10, True, False),
        ("shipment", 3): (2, 400, False, True),
        ("salesorder", 4): (3, 400, False, False),
        ("build", 5): (2, 203, True, False),
    }


def test_work_order_bodies_are_checked_from_their_envelope(spark):
    pages = spark.createDataFrame([
        (1, "no", 1, 1, FETCHED, body([], status="error", message="boom")),
        (1, "no", 1, 2, FETCHED, body([{"id": 1, "date": "2024-01-01"}])[:-5]),
    ], schemas.WORKORDER_PAGES)
    got = page_ops.check_pages(page_src.work_order_attempts(pages)).collect()
    assert {(r.attempt, r.level, r.message, r.is_last) for r in got} == {
        (1, "error", "boom", False), (2, "error", None, True)}
    with pytest.raises(page_ops.PageError):
        page_ops.require_pages_ok(page_ops.check_pages(page_src.work_order_attempts(pages)))


def test_jobs_refuse_failed_pages_before_writing(spark, tmp_path):
    tables = edge_tables()
    tables["page_log"] = tables["page_log"] + [
        page_log_row("build", 5, "no", 201, status="error", count=None, message="timeout")]
    folder = write_landing(spark, tables, str(tmp_path / "landing"))
    out = tmp_path / "tables"
    with pytest.raises(page_ops.PageError, match="build"):
        extract.extract_build_lines(spark, folder, str(out))
    assert extract.extract_sales_lines(spark, folder, str(out)).count() == 5
    with pytest.raises(page_ops.PageError):
        refresh.full_refresh(spark, folder, str(tmp_path / "refresh"))
    assert not (tmp_path / "refresh").exists()


def test_reconcile_counts_distinct_positions(spark, tmp_path):
    folder = write_landing(spark, edge_tables(), str(tmp_path / "landing"))
    got = {(r.entity, r.pass_id): (r.reported, r.landed, r.matches)
           for r in fetch_checks.page_document_reconcile(spark, folder).collect()}
    assert got[("item", 1)] == (3, 3, True)
    assert got[("item", 2)] == (0, 0, True)
    assert got[("salesorder", 3)] == (3, 3, True)
