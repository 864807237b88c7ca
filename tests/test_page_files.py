"""JSON-lines response pages landed as tables give the hand-computed metrics."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpulse.operators.pages import PageError
from stockpulse.plans import extract, fetch_checks, series
from stockpulse.plans.landing import land_pages

D1, D2 = dt.date(2023, 3, 1), dt.date(2023, 3, 2)

# Response pages made up for the test, one JSON envelope per line and entity.
PAGES = {
    "item": [
        '{"archived":"no","start":1,"status":"ok","count":3,"data":[{"id":1,"name":"Pod (master)","category":{"name":"PODS"}},{"id":2,"name":"Bolt","category":{"name":"PARTS"}},{"id":3,"name":"Loose","category":null}]}',
        '{"archived":"yes","start":1,"status":"ok","count":0,"data":[]}',
    ],
    "salesorder": [
        '{"archived":"no","start":1,"status":"ok","count":3,"data":[{"id":100,"date":"2023-03-01T23:30:00-08:00","closed":false,"department":{"name":"Retail"},"lines":[{"item":{"id":1,"name":"Pod"},"quantity":5,"shipped":2,"unitprice":100},{"item":{"id":2,"name":"Bolt"},"quantity":1,"shipped":0,"unitprice":2.675}]},{"id":101,"date":"2023-03-02T08:00:00","closed":false,"department":"n/a","lines":[{"item":{"id":3,"name":"Loose"},"quantity":2,"shipped":3,"unitprice":10},{"item":{"id":9,"name":"Ghost"},"quantity":7,"shipped":0,"unitprice":1}]},{"id":102,"date":"2023-03-03T08:00:00","closed":false,"department":null,"lines":[]}]}',
        '{"archived":"yes","start":1,"status":"ok","count":1,"data":[{"id":103,"date":"2023-03-01T09:00:00","closed":true,"department":null,"lines":[{"item":{"id":1,"name":"Pod"},"quantity":4,"shipped":1,"unitprice":100}]}]}',
    ],
    "build": [
        '{"archived":"no","start":1,"status":"ok","count":1,"data":[{"id":200,"date":"2023-03-01T10:00:00","outputs":[{"item":{"id":1,"name":"Pod"},"quantity":2},{"item":{"id":3,"name":"Loose"},"quantity":1.5}]}]}',
        '{"archived":"yes","start":1,"status":"ok","count":1,"data":[{"id":201,"date":"2023-03-01T11:00:00","outputs":[{"item":{"id":1,"name":"Pod"},"quantity":1}]}]}',
    ],
    "shipment": [
        '{"archived":"no","start":1,"status":"ok","count":1,"data":[{"id":300,"date":"2023-03-02T12:00:00","lines":[{"item":{"id":1,"name":"Pod"},"quantity":3},{"item":{"id":9,"name":"Ghost"},"quantity":1}]}]}',
        '{"archived":"yes","start":1,"status":"ok","count":0,"data":[]}',
    ],
    "workorder": [
        '{"archived":"no","start":1,"status":"ok","count":2,"data":[{"id":1,"date":"2023-03-01T07:00:00","closed":false},{"id":2,"date":"2023-03-01T07:30:00","closed":true}]}',
        '{"archived":"yes","start":1,"status":"ok","count":1,"data":[{"id":3,"date":"2023-03-02T07:00:00","closed":true}]}',
    ],
}


def write_pages(root, pages):
    for entity, lines in pages.items():
        os.makedirs(os.path.join(root, entity), exist_ok=True)
        with open(os.path.join(root, entity, "part-0.jsonl"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


@pytest.fixture(scope="module")
def landed_pages(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("pages")
    write_pages(str(base / "pages"), PAGES)
    land_pages(spark, str(base / "pages"), str(base / "landing"))
    return str(base / "landing")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_metrics_from_page_files(spark, landed_pages):
    assert rows(series.open_sales_amount(spark, landed_pages)) == [
        (D1, Decimal("302.675000")), (D2, Decimal("-3.000000"))]
    assert rows(series.sales_amount_by_department(spark, landed_pages)) == [
        (D1, "Not set", Decimal("0.00")), (D1, "Retail", Decimal("302.68")),
        (D2, "Not set", Decimal("-3.00"))]
    assert rows(series.units_built_by_category(spark, landed_pages)) == [
        (D1, "Not Set", Decimal("1.50")), (D1, "PODS", Decimal("3.00"))]
    assert rows(series.units_sold_by_item(spark, landed_pages, categories=["PODS"])) == [
        (D1, "Pod", Decimal("9.00"))]
    assert rows(series.open_work_orders(spark, landed_pages)) == [(D1, 1), (D2, 0)]


def test_empty_pages_warn_and_sweeps_are_audited(spark, landed_pages):
    checked = fetch_checks.check_pages(spark, landed_pages)
    warned = {(r.entity, r.archived) for r in checked.where(F.col("level") == "warning").collect()}
    assert warned == {("item", "yes"), ("shipment", "yes")}
    audit = fetch_checks.audit_pagination(spark, landed_pages).collect()
    assert all(not r.has_gap and not r.is_truncated for r in audit)


def test_cut_off_page_is_an_error(spark, tmp_path):
    pages = {k: list(v) for k, v in PAGES.items()}
    pages["shipment"].append(pages["shipment"][0].replace('"start":1', '"start":201')[:60])
    write_pages(str(tmp_path / "pages"), pages)
    land_pages(spark, str(tmp_path / "pages"), str(tmp_path / "landing"))
    with pytest.raises(PageError, match="shipment"):
        extract.extract_shipment_lines(spark, str(tmp_path / "landing"))
    assert extract.extract_build_lines(spark, str(tmp_path / "landing")).count() == 3
