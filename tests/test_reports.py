"""Reports without an exact SQL statement: sketches, the forecast and the free SQL entry point."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from stockpulse.operators import ranking, reports
from stockpulse.plans import refresh
from stockpulse.plans import reports as report_jobs
from stockpulse.plans.inputs import Landed
from tests.landing import edge_tables, landing, ref, sales_line, write_landing


def test_distinct_item_estimates_are_within_five_percent(spark, sf001):
    lines = Landed(spark, sf001).sales_lines
    exact = {r.date: r.n for r in lines.where(F.col("date").isNotNull() & F.col("item_id").isNotNull())
             .groupBy("date").agg(F.countDistinct("item_id").alias("n")).collect()}
    est = {r.date: r.est_items for r in report_jobs.approx_distinct_items_daily(spark, sf001)
           .collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_match_a_brute_force_count(spark, sf001):
    items = [r.item_id for r in Landed(spark, sf001).sales_lines.select("item_id").collect()
             if r.item_id is not None]
    counts, n = Counter(items), len(items)
    got = {r.item_id: r.est_lines for r in report_jobs.heavy_hitter_items(spark, sf001).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[i] >= 0.005 * n for i in got)
    assert all(abs(got[i] - counts[i]) <= 0.05 * counts[i] for i in got)


def test_forecast_beats_a_zero_forecast_on_held_out_weeks(spark, sf001):
    src = Landed(spark, sf001)
    history = reports.daily_category_units(src.sales_lines, src.items).cache()
    last = dt.date(2024, 11, 30)
    train = history.where(F.col("date") <= F.lit(last))
    forecast = reports.forecast_units_sold(train, last, horizon_days=28).collect()
    actual = {(r.category, r.date): float(r.units) for r in history.where(
        (F.col("date") > F.lit(last)) & (F.col("date") <= F.lit(last + dt.timedelta(days=28))))
        .collect()}
    predicted = {(r.category, r.date): r.units_forecast for r in forecast}
    keys = set(predicted)
    assert len(keys) == 28 * train.select("category").distinct().count()
    model_err = sum(abs(predicted[k] - actual.get(k, 0.0)) for k in keys)
    zero_err = sum(abs(actual.get(k, 0.0)) for k in keys)
    assert model_err < zero_err


def test_run_sql_sees_the_flat_tables(spark, tiny):
    out = refresh.run_sql(spark, tiny, "SELECT count(*) AS n FROM sales_lines s "
                                       "JOIN items i ON i.item_id = s.item_id")
    assert out.first().n > 0
    assert set(refresh.flat_table_columns()) == {
        "build_lines", "items", "sales_lines", "shipment_lines", "work_orders"}


def test_sql_reads_the_published_tables(spark, tmp_path):
    folder, out = write_landing(spark, edge_tables(), str(tmp_path / "landing")), str(tmp_path / "tables")
    query = "SELECT s.item_name, i.category FROM sales_lines s LEFT JOIN items i ON i.item_id = s.item_id"
    first = refresh.run_sql(spark, folder, query, out)
    again = refresh.run_sql(spark, folder, query, out)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, first.collect()))
    assert again.inputFiles() and all(str(tmp_path / "tables") in path for path in again.inputFiles())
    assert len(list((tmp_path / "tables" / "sales_lines").iterdir())) == 1


def test_running_totals_equal_a_sorted_loop(spark):
    rows = [(i, (i * 7919) % 40) for i in range(500)]
    order = F.desc("amount"), F.asc("id")
    dealt = ranking.dealt_in_order(spark.createDataFrame(rows, "id long, amount long"), *order).cache()
    total, want = 0, []
    for rank, (i, amount) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        total += amount
        want.append((i, amount, rank, total))
    assert dealt.select("part").distinct().count() > 1
    assert sorted(map(tuple, ranking.running_totals(dealt, "amount", *order).collect()), key=lambda r: r[2]) == want


def test_backlog_concentration_by_hand(spark, tmp_path):
    def order(i, start, lines, closed=None, customer=1, archived="no"):
        return {"id": i, "number": f"SO-{i}", "date": None, "closed": closed, "customer": ref(customer, "c"), "department": None,
                "lines": [sales_line(1, "x", *line) for line in lines], **landing(1, archived, start, 0, start)}

    orders = [
        order(1, 1, [(5, 0, 10)]),                           # 50, ties with order 2
        order(2, 2, [(6, 1, 10), (None, 0, 9), (1, 0, None)]),
        order(3, 3, [(9, 0, 100)]), order(3, 4, [(2, 1, 30)]),  # the later version counts: 30
        order(4, 5, [(1, 3, 10)]), order(5, 6, []),          # shipped beyond the order; no lines
        order(6, 7, [(100, 0, 10)], closed=True), order(7, 8, [(1, 0, 5)], closed=False),
    ]
    folder = write_landing(spark, {**edge_tables(), "sales_orders": orders + orders[:1]}, str(tmp_path / "landing"))
    found = report_jobs.backlog_concentration(spark, folder).collect()
    # 108 of 135 are needed
    assert [(r["rank"], r.order_id, r.customer_id, int(r.open_amount), int(r.running_amount))
            for r in sorted(found)] == [(1, 1, 1, 50, 50), (2, 2, 1, 50, 100), (3, 3, 1, 30, 130)]
    assert len(report_jobs.backlog_concentration(spark, folder, "1").collect()) == 4
    assert report_jobs.backlog_concentration(
        spark, write_landing(spark, {**edge_tables(), "sales_orders": orders[4:6]}, str(tmp_path / "none"))).collect() == []
