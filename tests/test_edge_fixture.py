"""Every metric series, checked by hand on a ten-document landing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockpulse.operators import metrics
from stockpulse.plans import extract, refresh, series
from stockpulse.plans.inputs import Landed
from tests.landing import edge_tables, write_landing

D1, D2 = dt.date(2023, 3, 1), dt.date(2023, 3, 2)


@pytest.fixture(scope="module")
def edge(spark):
    return write_landing(spark, edge_tables())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def dec(x):
    return Decimal(str(x))


def test_open_sales_amount(spark, edge):
    assert rows(series.open_sales_amount(spark, edge)) == [
        (D1, dec("302.675000")), (D2, dec("-3.000000"))]


def test_open_work_orders_uses_the_last_attempt(spark, edge):
    assert rows(series.open_work_orders(spark, edge)) == [(D1, 1), (D2, 0)]


def test_closed_sales_amount(spark, edge):
    assert rows(series.closed_sales_amount(spark, edge)) == [(D1, dec("0.00"), dec("400.00"))]


def test_sales_amount_by_department(spark, edge):
    assert rows(series.sales_amount_by_department(spark, edge)) == [
        (D1, "Not set", dec("0.00")), (D1, "Retail", dec("302.68")),
        (D2, "Not set", dec("-3.00"))]


def test_sales_amount_by_item_uses_line_names(spark, edge):
    assert rows(series.sales_amount_by_item(spark, edge, categories=["PODS"])) == [
        (D1, "Pod", dec("300.00"))]


def test_units_built(spark, edge):
    assert rows(series.units_built(spark, edge)) == [(D1, dec("4.50"))]


def test_units_built_by_category(spark, edge):
    assert rows(series.units_built_by_category(spark, edge)) == [
        (D1, "Not Set", dec("1.50")), (D1, "PODS", dec("3.00"))]


def test_units_shipped_counts_unknown_items(spark, edge):
    assert rows(series.units_shipped(spark, edge)) == [(D2, dec("4.00"))]


def test_units_shipped_by_category_drops_unknown_items(spark, edge):
    assert rows(series.units_shipped_by_category(spark, edge)) == [(D2, "PODS", dec("3.00"))]


def test_units_sold(spark, edge):
    assert rows(series.units_sold(spark, edge)) == [(D1, dec("10.00")), (D2, dec("9.00"))]


def test_units_sold_by_category(spark, edge):
    assert rows(series.units_sold_by_category(spark, edge)) == [
        (D1, "PARTS", dec("1.00")), (D1, "PODS", dec("9.00")), (D2, "Not Set", dec("2.00"))]


def test_units_sold_by_department(spark, edge):
    assert rows(series.units_sold_by_department(spark, edge)) == [
        (D1, "Not set", dec("4.00")), (D1, "Retail", dec("6.00")), (D2, "Not set", dec("9.00"))]


def test_units_sold_by_item(spark, edge):
    assert rows(series.units_sold_by_item(spark, edge, categories=["PODS"])) == [
        (D1, "Pod", dec("9.00"))]


def test_landed_copies_count_once(spark, edge):
    assert Landed(spark, edge).items.count() == 3


def test_sales_points_agree_with_per_series_evaluation(spark, edge):
    src = Landed(spark, edge)
    reduced = metrics.preaggregate_sales(src.sales_lines)
    combined = rows(metrics.sales_points(reduced, src.items, ["PODS"]))
    single = []
    for spec in metrics.SERIES:
        if spec.source == "sales":
            single += rows(metrics.to_points(
                spec, metrics.evaluate(spec, src.sales_lines, src.items, ["PODS"])))
    assert combined == sorted(single)


def test_item_in_both_sweeps_doubles_joined_sums(spark, tmp_path):
    tables = edge_tables()
    extra = dict(tables["item_catalog"][0], pass_id=2, archived="yes", start=1, pos=0)
    tables["item_catalog"] = tables["item_catalog"] + [extra]
    folder = write_landing(spark, tables, str(tmp_path / "landing"))
    got = dict(((d, c), m) for d, c, m in rows(series.units_sold_by_category(spark, folder)))
    assert got[(D1, "PODS")] == dec("18.00")
    assert rows(series.units_sold(spark, folder)) == [(D1, dec("10.00")), (D2, dec("9.00"))]


def test_extract_jobs_publish_and_read_back(spark, edge):
    lines = extract.extract_sales_lines(spark, edge)
    assert lines.count() == 5
    assert lines.columns == ["date", "item_id", "item_name", "quantity", "shipped",
                             "unit_price", "department", "closed", "open_amount"]
    assert extract.extract_work_orders(spark, edge).count() == 3


def test_empty_entity_gives_typed_empty_tables(spark, tmp_path):
    tables = edge_tables()
    tables["sales_orders"] = []
    tables["page_log"] = [r for r in tables["page_log"] if r["entity"] != "salesorder"]
    folder = write_landing(spark, tables, str(tmp_path / "landing"))
    lines = extract.extract_sales_lines(spark, folder)
    assert lines.count() == 0
    assert dict(lines.dtypes)["open_amount"] == "decimal(38,12)"
    assert series.units_sold(spark, folder).count() == 0


def test_full_refresh_publishes_everything(spark, edge):
    bodies = refresh.full_refresh(spark, edge)
    got = {r.series_id: r.n_records for r in bodies.collect()}
    assert got["units_sold"] == 2 and got["open_work_orders"] == 2
    assert "closed_sales_amount" not in got
    assert all(r.n_bytes <= 500_000 for r in bodies.collect())
