"""Streams converge to the batch result whatever the order and batching of landed rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from stockpulse.plans import fetch_checks, series
from stockpulse.sources import landed, schemas
from stockpulse.streaming import pages as stream_pages
from stockpulse.streaming import units as stream_units
from tests.compare import spark_rows
from tests.landing import FETCHED, body


def shuffled_landing(spark, source, target, tables, parts=4, seed=3, hold_back=None):
    """Copy ``tables`` of ``source`` into ``target`` as several files, rows shuffled.

    Each table becomes a folder of ``parts`` files with rows in random order;
    repeated copies therefore often land in different files.  ``hold_back``
    names a table whose last part is written only by ``release``.
    """
    held = {}
    for name in tables:
        rows = landed.read_table(spark, source, name).collect()
        random.Random(seed).shuffle(rows)
        schema = landed.read_table(spark, source, name).schema
        chunks = [rows[i::parts] for i in range(parts)]
        folder = os.path.join(target, f"{name}.parquet")
        keep = chunks[:-1] if name == hold_back else chunks
        for i, chunk in enumerate(keep):
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(
                os.path.join(folder, f"part{i}"))
        if name == hold_back:
            held[name] = (chunks[-1], schema, os.path.join(folder, f"part{parts - 1}"))
    return held


def release(spark, held):
    for rows, schema, path in held.values():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_units_shipped_stream_with_late_files(spark, tiny, tmp_path):
    target = str(tmp_path / "landing")
    held = shuffled_landing(spark, tiny, target, ["shipments"], hold_back="shipments")
    partial = spark_rows(stream_units.stream_units_shipped(spark, target,
                                                           max_files_per_trigger=1))
    release(spark, held)
    full = spark_rows(stream_units.stream_units_shipped(spark, target, max_files_per_trigger=1))
    assert full == spark_rows(series.units_shipped(spark, tiny))
    assert partial != full
    again = spark_rows(stream_units.stream_units_shipped(spark, target))
    assert again == full


def test_streams_go_on_in_a_new_session(spark, odd, tmp_path):
    """A new session has another checkpoint folder; progress must not depend on it."""
    target = str(tmp_path / "landing")
    held = shuffled_landing(spark, odd, target, ["shipments", "page_log"], hold_back="shipments")
    late = shuffled_landing(spark, odd, str(tmp_path / "log"), ["page_log"], hold_back="page_log")
    log = str(tmp_path / "log")
    stream_units.stream_units_shipped(spark, target, max_files_per_trigger=1)
    stream_pages.stream_page_check(spark, log, max_files_per_trigger=1)
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path / "other-session"))
    try:
        release(spark, held)
        release(spark, late)
        assert spark_rows(stream_units.stream_units_shipped(spark, target)) == spark_rows(series.units_shipped(spark, odd))
        want = fetch_checks.check_pages(spark, odd).where(F.col("entity") != "workorder")
        assert spark_rows(stream_pages.stream_page_check(spark, log)) == spark_rows(want)
        alerts = stream_pages.page_alerts(spark, log).collect()
        assert len({(a.entity, a.pass_id, a.start, a.attempt) for a in alerts}) == len(alerts) > 0
    finally:
        if before:
            spark.sparkContext.setCheckpointDir(before)


def test_items_that_land_after_their_orders_count(spark, tiny, tmp_path):
    target = str(tmp_path / "landing")
    held = shuffled_landing(spark, tiny, target, ["sales_orders", "item_catalog"], hold_back="item_catalog")
    stream_units.stream_units_sold_by_category(spark, target)
    release(spark, held)
    got = spark_rows(stream_units.stream_units_sold_by_category(spark, target))
    assert got == spark_rows(series.units_sold_by_category(spark, tiny))


def test_units_built_stream(spark, tiny, tmp_path):
    target = str(tmp_path / "landing")
    shuffled_landing(spark, tiny, target, ["builds"])
    got = spark_rows(stream_units.stream_units_built(spark, target, max_files_per_trigger=1))
    assert got == spark_rows(series.units_built(spark, tiny))


def test_units_sold_by_category_stream(spark, tiny, tmp_path):
    target = str(tmp_path / "landing")
    shuffled_landing(spark, tiny, target, ["sales_orders", "item_catalog"])
    got = spark_rows(stream_units.stream_units_sold_by_category(spark, target,
                                                                max_files_per_trigger=1))
    assert got == spark_rows(series.units_sold_by_category(spark, tiny))


def test_open_work_orders_stream_retracts_superseded_attempts(spark, odd, tmp_path):
    target = str(tmp_path / "landing")
    shuffled_landing(spark, odd, target, ["workorder_pages"], parts=5, seed=11)
    got = spark_rows(stream_pages.stream_open_work_orders(spark, target,
                                                          max_files_per_trigger=1))
    assert got == spark_rows(series.open_work_orders(spark, odd))


def test_retry_in_a_later_batch_replaces_the_first_attempt(spark, tmp_path):
    folder = tmp_path / "landing" / "workorder_pages.parquet"
    # Work orders made up for the test: attempt 1 lists two open orders, the retry one.
    first = [(1, "no", 1, 1, FETCHED, body([{"id": 1, "date": "2024-01-01", "closed": False},
                                            {"id": 2, "date": "2024-01-02"}]))]
    retry = [(1, "no", 1, 2, FETCHED, body([{"id": 1, "date": "2024-01-01", "closed": True}]))]
    root = str(tmp_path / "landing")
    spark.createDataFrame(first, schemas.WORKORDER_PAGES).write.parquet(str(folder / "a"))
    before = sorted(tuple(r) for r in stream_pages.stream_open_work_orders(spark, root).collect())
    spark.createDataFrame(retry, schemas.WORKORDER_PAGES).write.parquet(str(folder / "b"))
    after = sorted(tuple(r) for r in stream_pages.stream_open_work_orders(spark, root).collect())
    assert before == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 1)]
    assert after == [(dt.date(2024, 1, 1), 0)]


def test_page_check_stream_and_alerts(spark, odd, tmp_path):
    target = str(tmp_path / "landing")
    shuffled_landing(spark, odd, target, ["page_log"], parts=3)
    got = spark_rows(stream_pages.stream_page_check(spark, target, max_files_per_trigger=1))
    want = spark_rows(fetch_checks.check_pages(spark, odd).where(F.col("entity") != "workorder"))
    assert got == want
    alerts = stream_pages.page_alerts(spark, target).collect()
    checked = fetch_checks.check_pages(spark, odd).collect()
    errors = {(r.entity, r.pass_id, r.start, r.attempt) for r in checked if r.level == "error"}
    failed_pages = {(r.entity, r.pass_id, r.start) for r in checked
                    if r.level == "error" and r.is_last}
    # An alert fires whenever a page's latest attempt so far is an error; in a
    # shuffled arrival order that includes failures whose retry came later.
    assert failed_pages == {("salesorder", 6, 401)}
    assert failed_pages <= {(a.entity, a.pass_id, a.start) for a in alerts}
    assert all((a.entity, a.pass_id, a.start, a.attempt) in errors for a in alerts)
    assert len({(a.entity, a.pass_id, a.start, a.attempt) for a in alerts}) == len(alerts)
    stream_pages.stream_page_check(spark, target)
    assert len(stream_pages.page_alerts(spark, target).collect()) == len(alerts)
