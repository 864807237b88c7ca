"""Build small landing folders from Python rows, in the landed tables' layout."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from stockpulse.sources import schemas

FETCHED = dt.datetime(2025, 1, 6, 2, 0, 0)

TABLE_SCHEMAS = {
    "page_log": schemas.PAGE_LOG,
    "workorder_pages": schemas.WORKORDER_PAGES,
    "item_catalog": schemas.ITEM_CATALOG,
    "sales_orders": schemas.SALES_ORDERS,
    "shipments": schemas.SHIPMENTS,
    "builds": schemas.BUILDS,
}


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def ref(id_, name):
    return {"id": id_, "name": name}


def item_line(id_, name, qty):
    return {"item": None if id_ is None else ref(id_, name), "quantity": d(qty)}


def sales_line(id_, name, qty, shipped, price, n=1):
    return {"item": None if id_ is None else ref(id_, name), "quantity": d(qty),
            "shipped": d(shipped), "unitprice": d(price), "linenumber": n, "description": None}


def landing(pass_id, archived, start, pos, minutes=0):
    return {"pass_id": pass_id, "archived": archived, "start": start, "pos": pos,
            "fetched_at": FETCHED + dt.timedelta(minutes=minutes)}


def body(docs, status="ok", message=None):
    return json.dumps({"status": status, "message": message, "count": len(docs), "data": docs})


def write_landing(spark, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write each table's rows as ``<folder>/<table>.parquet``; missing tables are empty."""
    folder = folder or tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        ordered = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(ordered, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def page_log_row(entity, pass_id, archived, start, attempt=1, status="ok", count=1,
                 message=""):
    return {"entity": entity, "pass_id": pass_id, "archived": archived, "start": start,
            "attempt": attempt, "status": status, "message": message, "count": count,
            "fetched_at": FETCHED}


def edge_tables() -> dict[str, list[dict]]:
    """A hand-checkable landing: every figure of the metric tests below follows from it.

    All names, ids and amounts are made up for the test.
    """
    items = [
        {"id": 1, "name": "Pod (master)", "sku": "P1", "category": ref(10, "PODS"),
         "price": d(100), **landing(1, "no", 1, 0)},
        {"id": 2, "name": "Bolt", "sku": "B1", "category": ref(11, "PARTS"), "price": d(1),
         **landing(1, "no", 1, 1)},
        {"id": 3, "name": "Loose", "sku": "L1", "category": None, "price": d(2),
         **landing(1, "no", 1, 2)},
    ]
    items = items + [dict(r) for r in items]  # the page landed twice
    sales = [
        {"id": 100, "number": "SO-1", "date": "2023-03-01T23:30:00-08:00", "closed": False,
         "customer": ref(7, "Ana"), "department": ref(20, "Retail"),
         "lines": [sales_line(1, "Pod", 5, 2, 100, 1), sales_line(2, "Bolt", 1, 0, 2.675, 2)],
         **landing(3, "no", 1, 0)},
        {"id": 101, "number": "SO-2", "date": "2023-03-02T08:00:00", "closed": False,
         "customer": ref(7, "Ana"), "department": None,
         "lines": [sales_line(3, "Loose", 2, 3, 10, 1), sales_line(9, "Ghost", 7, 0, 1, 2)],
         **landing(3, "no", 1, 1)},
        {"id": 102, "number": "SO-3", "date": "2023-03-03T08:00:00", "closed": False,
         "customer": ref(8, "Bo"), "department": None, "lines": [], **landing(3, "no", 1, 2)},
        {"id": 103, "number": "SO-4", "date": "2023-03-01T09:00:00", "closed": True,
         "customer": ref(8, "Bo"), "department": None,
         "lines": [sales_line(1, "Pod", 4, 1, 100, 1)], **landing(4, "yes", 1, 0)},
    ]
    builds = [
        {"id": 200, "number": "BLD-1", "date": "2023-03-01T10:00:00",
         "outputs": [item_line(1, "Pod", 2), item_line(3, "Loose", 1.5)],
         **landing(5, "no", 1, 0)},
        {"id": 201, "number": "BLD-2", "date": "2023-03-01T11:00:00",
         "outputs": [item_line(1, "Pod", 1)], **landing(6, "yes", 1, 0)},
    ]
    shipments = [
        {"id": 300, "number": "SH-1", "date": "2023-03-02T12:00:00",
         "lines": [item_line(1, "Pod", 3), item_line(9, "Ghost", 1)], **landing(7, "no", 1, 0)},
    ]
    work_orders_active = [{"id": 400, "number": "WO-1", "date": "2023-03-01T07:00:00",
                           "closed": False},
                          {"id": 401, "number": "WO-2", "date": "2023-03-01T07:30:00",
                           "closed": True}]
    work_orders_archived = [{"id": 402, "number": "WO-3", "date": "2023-03-02T07:00:00",
                             "closed": True}]
    pages = [
        {"pass_id": 9, "archived": "no", "start": 1, "attempt": 1, "fetched_at": FETCHED,
         "body": body([], status="error", message="Gateway timeout")},
        {"pass_id": 9, "archived": "no", "start": 1, "attempt": 2, "fetched_at": FETCHED,
         "body": body(work_orders_active)},
        {"pass_id": 10, "archived": "yes", "start": 1, "attempt": 1, "fetched_at": FETCHED,
         "body": body(work_orders_archived)[:-9]},
        {"pass_id": 10, "archived": "yes", "start": 1, "attempt": 2, "fetched_at": FETCHED,
         "body": body(work_orders_archived)},
    ]
    log = [
        page_log_row("item", 1, "no", 1, count=3), page_log_row("item", 1, "no", 1, count=3),
        page_log_row("item", 2, "yes", 1, count=0),
        page_log_row("salesorder", 3, "no", 1, attempt=1, status="error", count=None,
                     message="Gateway timeout"),
        page_log_row("salesorder", 3, "no", 1, attempt=2, count=3),
        page_log_row("salesorder", 4, "yes", 1, count=1),
        page_log_row("build", 5, "no", 1, count=1), page_log_row("build", 6, "yes", 1, count=1),
        page_log_row("shipment", 7, "no", 1, count=1),
        page_log_row("shipment", 8, "yes", 1, count=0),
    ]
    return {"item_catalog": items, "sales_orders": sales, "builds": builds,
            "shipments": shipments, "workorder_pages": pages, "page_log": log}
