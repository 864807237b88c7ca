"""Upserts: the order snapshot and the metric points table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockpulse.plans import publish, snapshots
from tests.landing import edge_tables, landing, ref, sales_line, write_landing


def test_snapshot_keeps_the_latest_version(spark, tmp_path):
    tables = edge_tables()
    out = str(tmp_path / "tables")
    first = write_landing(spark, tables, str(tmp_path / "a"))
    snap = {r.id: r for r in snapshots.sales_order_snapshot(spark, first, out).collect()}
    assert set(snap) == {100, 101, 102, 103}
    again = {r.id: r for r in snapshots.sales_order_snapshot(spark, first, out).collect()}
    assert again == snap
    # A later fetch closes order 100 and brings a new order; an older copy of 101 loses.
    later = dict(tables["sales_orders"][0], closed=True, **landing(11, "no", 1, 0, minutes=90))
    older = dict(tables["sales_orders"][1], number="SO-2-old",
                 **landing(12, "yes", 1, 0, minutes=-90))
    new = {"id": 104, "number": "SO-5", "date": "2023-03-04", "closed": False,
           "customer": ref(8, "Bo"), "department": ref(21, "Web"),
           "lines": [sales_line(2, "Bolt", 1, 0, 1)], **landing(11, "no", 1, 1, minutes=90)}
    tables["sales_orders"] = [later, older, new]
    second = write_landing(spark, tables, str(tmp_path / "b"))
    merged = {r.id: r for r in snapshots.sales_order_snapshot(spark, second, out).collect()}
    assert set(merged) == {100, 101, 102, 103, 104}
    assert merged[100].closed is True and merged[101].number == "SO-2"
    assert merged[104].department_name == "Web" and merged[104].n_lines == 1


def test_snapshot_ties_go_to_the_archived_sweep(spark, tmp_path):
    tables = edge_tables()
    base = tables["sales_orders"][0]
    tables["sales_orders"] = [dict(base, number="active", **landing(3, "no", 1, 0)),
                              dict(base, number="archived", **landing(4, "yes", 1, 5))]
    folder = write_landing(spark, tables, str(tmp_path / "a"))
    rows = snapshots.sales_order_snapshot(spark, folder, str(tmp_path / "t")).collect()
    assert [(r.id, r.number) for r in rows] == [(100, "archived")]


def test_points_merge_flags_changes_and_drops_stale_points(spark, tmp_path):
    out = str(tmp_path / "tables")
    tables = edge_tables()
    first = write_landing(spark, tables, str(tmp_path / "a"))
    publish.metric_points(spark, first)
    initial = snapshots.merge_metric_points(spark, first, out)
    assert initial.where(~F.col("changed")).count() == 0
    rerun = snapshots.merge_metric_points(spark, first, out)
    assert rerun.where(F.col("changed")).count() == 0
    assert rerun.count() == initial.count()
    tables["shipments"] = []
    tables["sales_orders"][0]["closed"] = True
    second = write_landing(spark, tables, str(tmp_path / "b"))
    merged = snapshots.merge_metric_points(spark, second, out)
    ids = {r.series_id for r in merged.collect()}
    assert "units_shipped" not in ids
    changed = {(r.series_id, r.date) for r in merged.where(F.col("changed")).collect()}
    assert ("open_sales_amount", dt.date(2023, 3, 1)) in changed
    assert ("units_sold", dt.date(2023, 3, 1)) not in changed
