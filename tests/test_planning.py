"""Allocation of shipments, pages to request and period profiles, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tests.landing import FETCHED, item_line, landing, page_log_row
from stockpulse.operators import allocation, baskets, history, profile, refetch
from stockpulse.plans import planning
from stockpulse.sources import landed, schemas

DAY = dt.date(2023, 5, 1)
QUANTITIES = "item_id long, day date, document_id long, quantity decimal(38,6)"


def one_after_the_other(orders, shipments):
    """Shipments replayed in order over a list of open orders."""
    found, items = {}, {row[0] for row in orders + shipments}
    for item in items:
        queue = sorted([day, number, quantity] for i, day, number, quantity in orders if i == item)
        for _, day, number, left in sorted(row for row in shipments if row[0] == item):
            for order in queue:
                taken = min(order[2], left) if order[0] <= day else 0
                if taken:
                    found[item, order[1], number, order[0], day] = taken
                    order[2] -= taken
                    left -= taken
            if left:
                found[item, None, number, None, day] = left
        found |= {(item, number, None, day, None): left for day, number, left in queue if left}
    return found


def allocated(spark, orders, shipments):
    ordered, shipped = (spark.createDataFrame(side, QUANTITIES) for side in (orders, shipments))
    result = allocation.allocate(ordered, shipped, allocation.day_levels(ordered, shipped)).collect()
    found = {(r.item_id, r.order_id, r.shipment_id, r.order_date, r.shipment_date): r.quantity for r in result}
    assert len(found) == len(result)
    return found


def test_allocation_equals_a_plain_replay(spark):
    draw = random.Random(5)

    def documents(number, first_id):
        return [(draw.randint(1, 12), DAY + dt.timedelta(days=draw.randint(0, 9)), first_id + i,
                 Decimal(draw.choice([1, 2, 3, 40])) / draw.choice([1, 2])) for i in range(number)]

    orders, shipments = documents(400, 1000), documents(380, 5000)
    assert allocated(spark, orders, shipments) == one_after_the_other(orders, shipments)


def test_early_shipment_is_surplus_and_fills_no_later_order(spark):
    later = DAY + dt.timedelta(days=1)
    found = allocated(spark, [(1, later, 10, Decimal(5))], [(1, DAY, 20, Decimal(4)), (1, later, 21, Decimal(2))])
    assert found == {(1, None, 20, None, DAY): 4, (1, 10, 21, later, later): 2, (1, 10, None, later, None): 3}
    assert allocated(spark, [], []) == {}


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(allocation, "TASK_ROWS", 10)
    monkeypatch.setattr(history, "TASK_DOCUMENTS", 10)
    sides = [spark.createDataFrame([(i, DAY, first + i, Decimal(1)) for i in range(400)], QUANTITIES) for first in (1000, 5000)]
    days = allocation.day_levels(*sides)
    documents = spark.createDataFrame([(i, FETCHED, "no", 1, 1, i) for i in range(400)],
                                      "id long, fetched_at timestamp, archived string, pass_id long, start long, pos int")
    # a task holds about 10 rows, far fewer than with one task for each core
    for rows in (days, allocation.allocate(*sides, days), history.latest_versions(documents)):
        assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 25


def test_quantities_leave_unusable_lines_out(spark):
    def document(number, date, lines, pos):
        row = {"id": number, "date": date, "lines": lines, **landing(1, "no", 1, pos)}
        return tuple(row.get(name) for name in schemas.SHIPMENTS.fieldNames())

    two = document(1, "2023-05-01T08:00:00", [item_line(1, "a", 2), item_line(1, "b", 3), item_line(2, "c", -1),
                                              item_line(2, "c", None), item_line(None, None, 4)], 0)
    rows = spark.createDataFrame([two, two, document(2, "n/a", [item_line(1, "a", 2)], 1)], schemas.SHIPMENTS)
    assert [tuple(r) for r in allocation.item_quantities(rows).collect()] == [(1, DAY, 1, Decimal(5))]


def test_all_reasons_to_request_a_page(spark):
    log = [page_log_row("build", 1, "no", 1, count=2), page_log_row("build", 1, "no", 601, count=200),
           page_log_row("build", 1, "no", 201, status=None, count=None),
           page_log_row("item", 2, "yes", 1, attempt=1, status="error", count=None),
           page_log_row("item", 2, "yes", 1, attempt=2, count=1), page_log_row("item", 3, "no", 1, count=None)]
    log = spark.createDataFrame([tuple(r[f] for f in schemas.PAGE_LOG.fieldNames()) for r in log * 2], schemas.PAGE_LOG)
    positions = spark.createDataFrame(
        [("build", 1, 1, 0), ("build", 1, 1, 0), ("item", 2, 1, 0)] + [("build", 1, 601, i) for i in range(200)],
        "entity string, pass_id long, start long, pos int")

    def body(pass_id, start, attempt, text):
        return "workorder", pass_id, "no", start, attempt, FETCHED, text

    whole = json.dumps({"status": "ok", "count": 1, "data": [{"id": 1}]})
    bodies = spark.createDataFrame(
        [body(7, 1, 1, whole[:-4]), body(7, 1, 2, whole), body(8, 1, 1, whole), body(8, 1, 2, whole[:-4]),
         body(9, 1, 1, whole.replace(": 1,", ": 200,"))],
        "entity string, pass_id long, archived string, start long, attempt int, fetched_at timestamp, body string")
    plan = refetch.pages_to_request(refetch.last_logged(log, positions).unionByName(refetch.last_answered(bodies)))
    assert sorted(tuple(r) for r in plan.collect()) == [
        ("build", 1, "no", 1, "incomplete"), ("build", 1, "no", 201, "failed"), ("build", 1, "no", 401, "missing"),
        ("build", 1, "no", 801, "next"), ("workorder", 8, "no", 1, "failed"), ("workorder", 9, "no", 1, "incomplete"),
        ("workorder", 9, "no", 201, "next")]


def test_profiles_come_from_daily_summaries(spark, tiny, tmp_path):
    months = planning.period_order_profile(spark, tiny, str(tmp_path)).collect()
    orders = landed.distinct_documents(landed.sales_orders(spark, tiny))
    lines = orders.select(F.expr("try_to_date(substr(date, 1, 10), 'yyyy-MM-dd')").alias("day"), "customer.id",
                          F.explode("lines").alias("line")).where("day is not null").collect()
    values = defaultdict(lambda: (set(), set(), []))
    for row in lines:
        for month in (row.day.replace(day=1), None):
            customers, items, prices = values[month]
            customers.add(row.id)
            items.add(row.line.item and row.line.item.id)
            prices.append(row.line.unitprice)
    assert {r.month for r in months} == set(values)
    for row in months:
        customers, items, prices = values[row.month]
        assert abs(row.est_customers - len(customers - {None})) <= 0.05 * len(customers)
        assert abs(row.est_items - len(items - {None})) <= 0.05 * len(items)
        prices = [float(p) for p in prices if p is not None]
        for level, below, above in ((row.est_median_price, 0.49, 0.49), (row.est_p90_price, 0.89, 0.09)):
            assert sum(p <= level for p in prices) >= below * len(prices)
            assert sum(p >= level for p in prices) >= above * len(prices)


def test_profile_of_a_range_without_prices_or_days(spark):
    order = {"id": 1, "date": "2023-05-01", "lines": [{"item": None, "quantity": None, "shipped": None,
             "unitprice": None, "linenumber": 1, "description": None}], **landing(1, "no", 1, 0)}
    orders = spark.createDataFrame([tuple(order.get(f) for f in schemas.SALES_ORDERS.fieldNames())], schemas.SALES_ORDERS)
    summaries = profile.daily_summaries(orders)
    assert [tuple(r) for r in planning.order_profile(summaries, DAY, DAY).collect()] == [(0.0, 0.0, None, None)]
    late = DAY + dt.timedelta(days=1)
    assert planning.order_profile(summaries, late, late).collect() == []


def test_frequent_sets_equal_a_plain_count(spark):
    draw = random.Random(3)
    orders = [sorted(draw.sample(range(1, 9), draw.randint(1, 6))) for _ in range(120)]
    counts = Counter(group for order in orders for size in range(2, 7) for group in combinations(order, size))
    rows = spark.createDataFrame(list(enumerate(orders)), "id long, items array<bigint>")
    for share, least in (("0.0001", 20), ("0.1", 1), ("0.25", 20)):
        limit = max(least, float(share) * len(orders))
        found = baskets.frequent_sets(rows, share, least).collect()
        assert {tuple(r["items"]): r.n_orders for r in found} == {k: n for k, n in counts.items() if n >= limit}
        assert len(found) == len({tuple(r["items"]) for r in found})
    assert baskets.frequent_sets(rows.limit(0)).collect() == []


def test_more_orders_are_spread_over_more_tasks(spark, monkeypatch):
    seen, made = [], baskets.FPGrowth

    class Spy(made):
        def fit(self, dataset):
            seen.append((dataset.rdd.getNumPartitions(), self.getOrDefault("numPartitions")))
            return super().fit(dataset)

    monkeypatch.setattr(baskets, "FPGrowth", Spy)
    monkeypatch.setattr(baskets, "TASK_ORDERS", 5)
    rows = spark.createDataFrame([(i, [1, 2 + i % 3]) for i in range(100)], "id long, items array<bigint>").coalesce(1)
    found = {tuple(r["items"]): r.n_orders for r in baskets.frequent_sets(rows).collect()}
    assert found == {(1, 2): 34, (1, 3): 33, (1, 4): 33}
    assert seen == [(20, 20)]


def test_baskets_hold_each_item_once(spark):
    def order(number, *ids):
        lines = [{"item": i and {"id": i, "name": "n"}, "quantity": None, "shipped": None, "unitprice": None,
                  "linenumber": 1, "description": None} for i in ids]
        row = {"id": number, "lines": lines, **landing(1, "no", 1, number)}
        return tuple(row.get(name) for name in schemas.SALES_ORDERS.fieldNames())

    rows = spark.createDataFrame([order(1, 5, None, 3, 5), order(1, 5, None, 3, 5), order(2, None), order(3)],
                                 schemas.SALES_ORDERS)
    assert [tuple(r) for r in baskets.baskets(rows).collect()] == [(1, [3, 5])]
