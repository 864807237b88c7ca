"""Incremental refresh against a full one, on rows made up for the tests."""

from __future__ import annotations

import json

import pytest

from stockpulse.operators import pages
from stockpulse.plans import incremental, publish, refresh, storage
from tests.compare import spark_rows
from tests.landing import body, edge_tables, item_line, landing, page_log_row, ref, write_landing


def records(bodies):
    return sorted(json.dumps(record, sort_keys=True) for row in bodies.collect() for record in json.loads(row.body)["data"])


def assert_same_as_full_refresh(spark, root, folder, scratch):
    """Flat tables, points and outbox are those that a full refresh of ``root`` gives."""
    full = refresh.full_refresh(spark, root, f"{scratch}/full", f"{scratch}/full-outbox")
    for name, rows in incremental.flat_tables(spark, folder).items():
        columns = refresh.flat_table_columns()[name]
        published = spark.read.parquet(storage.latest_version(spark, f"{scratch}/full/{name}"))
        assert spark_rows(rows.select(*columns)) == spark_rows(published.select(*columns)), name
    points = spark.read.parquet(storage.latest_version(spark, f"{scratch}/full/metric_points"))
    kept = incremental.points(spark, incremental.current_state(spark, folder))
    assert spark_rows(kept.select(*points.columns)) == spark_rows(points)
    outbox = publish.latest_outbox(spark, f"{folder}/outbox")
    assert records(outbox) == records(full)
    assert outbox.select("series_id", "year", "batch_no").distinct().count() == outbox.count()


def with_new_shipment(tables):
    """One more page, with a shipment on a day of its own."""
    shipment = {"id": 301, "number": "SH-2", "date": "2024-06-01", "lines": [item_line(1, "Pod", 4)],
                **landing(7, "no", 201, 0)}
    return tables | {"shipments": tables["shipments"] + [shipment],
                     "page_log": tables["page_log"] + [page_log_row("shipment", 7, "no", 201)]}


def with_new_item(tables):
    """One more page, with another category for an item that was sold, built and shipped before."""
    item = {"id": 1, "name": "Pod", "sku": "P1", "category": ref(12, "DOME KITS"), "price": None, **landing(2, "yes", 201, 0)}
    return tables | {"item_catalog": tables["item_catalog"] + [item],
                     "page_log": tables["page_log"] + [page_log_row("item", 2, "yes", 201)]}


def test_new_pages_redo_only_the_days_they_affect(spark, tmp_path):
    folder, tables = f"{tmp_path}/kept", edge_tables()
    first = incremental.catch_up(spark, write_landing(spark, tables), folder)
    tables = with_new_shipment(tables)
    root = write_landing(spark, tables)
    second = incremental.catch_up(spark, root, folder)
    assert {day for day, run in second.days.items() if run != first.runs[0]} == {"2024-06-01"}
    assert_same_as_full_refresh(spark, root, folder, f"{tmp_path}/a")

    assert incremental.catch_up(spark, root, folder) == second  # nothing new
    tables = with_new_item(tables)
    root = write_landing(spark, tables)
    third = incremental.catch_up(spark, root, folder)
    assert {day for day, run in third.days.items() if run == third.runs[-1]} == {"2023-03-01", "2023-03-02", "2024-06-01"}
    assert_same_as_full_refresh(spark, root, folder, f"{tmp_path}/b")


def test_a_page_answered_again_replaces_its_work_orders(spark, tmp_path):
    folder, tables = f"{tmp_path}/kept", edge_tables()
    incremental.catch_up(spark, write_landing(spark, tables), folder)
    again = tables["workorder_pages"][1] | {"attempt": 3, "body": body([{"id": 400, "date": "2023-03-05", "closed": False}])}
    root = write_landing(spark, tables | {"workorder_pages": tables["workorder_pages"] + [again]})
    incremental.catch_up(spark, root, folder)
    assert_same_as_full_refresh(spark, root, folder, tmp_path)


def test_a_stopped_run_is_repeated(spark, tmp_path, monkeypatch):
    folder, tables = f"{tmp_path}/kept", edge_tables()
    before = incremental.catch_up(spark, write_landing(spark, tables), folder)
    root = write_landing(spark, with_new_shipment(tables))

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_renew_outbox", stop)
        with pytest.raises(InterruptedError):
            incremental.catch_up(spark, root, folder)
    assert incremental.current_state(spark, folder) == before
    incremental.catch_up(spark, root, folder)
    assert_same_as_full_refresh(spark, root, folder, tmp_path)


def test_a_failed_page_stops_the_run_before_it_writes(spark, tmp_path):
    tables = edge_tables()
    tables["page_log"].append(page_log_row("build", 5, "no", 201, status="error", count=None))
    with pytest.raises(pages.PageError):
        incremental.catch_up(spark, write_landing(spark, tables), f"{tmp_path}/kept")
    assert list(tmp_path.iterdir()) == []


def test_old_values_are_those_without_the_newest_pages(spark, tmp_path):
    root = write_landing(spark, with_new_item(with_new_shipment(edge_tables())))
    found = incremental.incremental_refresh(spark, root, str(tmp_path)).collect()
    shipped = {str(r.date): (r.value, r.old_value) for r in found if r.series_id == "units_shipped"}
    assert shipped == {"2023-03-02": (4, 4), "2024-06-01": (4, None)}
