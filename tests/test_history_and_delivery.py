"""Category history, double counting, delivery of bodies and the page scan, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from stockpulse.operators import delivery, flatten, history, outbox, page_scan
from stockpulse.operators import pages as page_ops
from stockpulse.plans import history as jobs
from stockpulse.plans import publish
from stockpulse.sources import schemas
from tests.landing import edge_tables, landing, write_landing


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 1, 6, hour)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def changes(spark):
    def item(item_id, category, pass_id, pos, hour):
        return (item_id, "n", None if category is None else (1, category), pass_id, "no", 1, pos, at(hour))

    sweeps = spark.createDataFrame([
        item(1, "A", 1, 0, 1), item(1, "a", 2, 0, 2), item(1, "a", 2, 0, 2), item(1, "A", 4, 0, 4),
        item(2, "A", 1, 1, 1), item(2, None, 4, 1, 4), item(3, "A", 4, 2, 4),
        item(4, "A", 1, 3, 1), item(4, "a", 2, 3, 2)], schemas.ITEM_SWEEPS)
    return history.category_changes(sweeps)


def test_changes_follow_the_last_document_seen(changes):
    assert rows(changes, "item_id", "pass_id", "old_category", "new_category", "last_seen_at") == sorted([
        (1, 2, "A", "a", at(1)), (1, 4, "a", "A", at(2)), (2, 4, "A", "Not Set", at(1)), (4, 2, "A", "a", at(1))], key=repr)


def test_shift_counts_each_line_once(spark, changes):
    lines = spark.createDataFrame([(1, Decimal("2.5")), (1, None), (4, Decimal(3)), (None, Decimal(9))],
                                  "item_id long, quantity decimal(18,6)")
    found = history.shift_impact(changes, lines)
    assert rows(found, "pass_id", "old_category", "n_items", "n_lines", "units") == sorted([
        (2, "A", 2, 3, Decimal("5.5")), (4, "a", 1, 2, Decimal("2.5")), (4, "A", 1, 0, None)], key=repr)


def test_latest_version_and_excess(spark):
    docs = spark.createDataFrame(
        [(1, "no", 1, 1, 0, at(1)), (1, "yes", 2, 1, 0, at(1)), (2, "yes", 2, 1, 1, at(1)), (2, "no", 3, 1, 0, at(2))],
        "id long, archived string, pass_id long, start long, pos int, fetched_at timestamp")
    assert rows(history.latest_versions(docs), "id", "pass_id") == [(1, 2), (2, 3)]
    day = dt.date(2025, 1, 6)
    shape = "date date, metric decimal(38,2)"
    both = spark.createDataFrame([(day, Decimal(5)), (None, Decimal(2))], shape)
    once = spark.createDataFrame([(None, Decimal(3))], shape)
    assert rows(history.excess("s", both, once), "date", "published", "corrected", "excess") == sorted(
        [(day, Decimal(5), Decimal(0), Decimal(5)), (None, Decimal(2), Decimal(3), Decimal(-1))], key=repr)


def test_latest_versions_shuffle_once_and_only_what_is_read(spark):
    orders = spark.read.schema(schemas.SALES_ORDERS).parquet(write_landing(spark, edge_tables()) + "/sales_orders.parquet")
    lines = flatten.flatten_sales(history.latest_versions(orders), ["date", "quantity"])
    assert lines.columns == ["date", "quantity"]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 2
    assert "unitprice" not in plan and "customer" not in plan and "name:" not in plan


def test_double_count_of_an_order_and_a_build_that_moved(spark):
    tables = edge_tables()
    order, build = tables["sales_orders"][0], tables["builds"][0]
    tables["sales_orders"] += [order, order | {"date": "2023-03-05", **landing(4, "yes", 1, 1, minutes=5)}]
    tables["builds"] += [build | landing(6, "yes", 1, 1)]
    found = jobs.double_count_impact(spark, write_landing(spark, tables))
    first, second, fifth = (dt.date(2023, 3, day) for day in (1, 2, 5))
    sold, shipped = Decimal("302.675"), Decimal(4)
    assert rows(found, "series_id", "date", "published", "corrected", "excess") == sorted([
        ("open_sales_amount", first, sold, Decimal(0), sold), ("open_sales_amount", fifth, sold, sold, Decimal(0)),
        ("open_sales_amount", second, Decimal(-3), Decimal(-3), Decimal(0)),
        ("units_sold", first, Decimal(10), Decimal(4), Decimal(6)), ("units_sold", fifth, Decimal(6), Decimal(6), Decimal(0)),
        ("units_sold", second, Decimal(9), Decimal(9), Decimal(0)),
        ("units_built", first, Decimal(8), Decimal("4.5"), Decimal("3.5")),
        ("units_shipped", second, shipped, shipped, Decimal(0)),
        ("open_work_orders", first, Decimal(1), Decimal(1), Decimal(0)),
        ("open_work_orders", second, Decimal(0), Decimal(0), Decimal(0))], key=repr)


@pytest.fixture(scope="module")
def pushes(spark):
    def body(body_id, *records):
        return (body_id, 1, body_id, at(0), '{"data":[' + ",".join(records) + "]}")

    first = '{"$M":12345678901234567890.123456,"date":"2025-01-01"}'
    item = '{"$M":%d,"date":"2025-01-01","Item":%s}'
    bodies = spark.createDataFrame([
        body(1, first, item % (1, '" a\\""'), item % (2, "null")), body(1, first, item % (1, '" a\\""'), item % (2, "null")),
        body(2, item % (3, '" a\\""'), item % (4, '" a\\""')), body(3, item % (9, "null")), body(4, first)],
        schemas.OUTBOX_BODIES)
    responses = spark.createDataFrame([
        (1, 1, at(1), 200, None, None), (1, 2, at(2), 500, None, None), (1, 2, at(2), 500, None, None),
        (2, 1, at(1), 399, None, None), (3, 1, at(3), None, None, None), (3, 2, at(4), 400, None, None),
        (8, 1, at(9), 200, None, None)], schemas.PUSH_RESPONSES)
    return bodies, responses


def test_delivery_log_and_replay(pushes):
    log = delivery.delivery_log(*pushes)
    assert rows(log, "body_id", "accepted", "n_attempts", "last_status_code") == [
        (1, True, 2, 500), (2, True, 1, 399), (3, False, 2, 400), (4, False, 0, None)]
    assert [r[0] for r in rows(delivery.bodies_to_replay(pushes[0], log), "body_id")] == [3, 4]


def test_dashboard_shows_the_latest_accepted_values(pushes):
    state = delivery.dashboard_state(*pushes)
    assert rows(state, "metric_key", "dimension_name", "dimension_value", "value", "body_id") == sorted([
        ("$M", None, None, Decimal("12345678901234567890.123456"), 1), ("$M", "Item", ' a"', Decimal(4), 2),
        ("$M", "Item", None, Decimal(2), 1)], key=repr)


def test_delta_holds_only_what_the_dashboard_lacks(spark, pushes, tmp_path):
    point = '{"$M":%s,"date":"%s","Item":%s}'
    made = [point % ("4.00", "2025-01-01", '" a\\""'), point % (7, "2025-01-01", "null"), point % (5, "2025-01-02", '"b"'),
            point % (6, "2025-01-02", '"b"')]
    late = (9, 2, 0, at(5), '{"data":[' + ",".join(made) + "]}")
    bodies = pushes[0].unionByName(spark.createDataFrame([late, late], schemas.OUTBOX_BODIES))
    found = delivery.outdated_points(delivery.newest_points(bodies), delivery.dashboard_state(*pushes))
    assert rows(found, "date", "dimension_name", "dimension_value", "value", "shown_value") == sorted([
        (dt.date(2025, 1, 1), "Item", None, Decimal(7), Decimal(2)), (dt.date(2025, 1, 2), "Item", "b", Decimal(6), None),
        (dt.date(2025, 1, 1), None, None, None, Decimal("12345678901234567890.123456"))], key=repr)
    sent = publish.write_outbox(spark, outbox.outbox_batches(delivery.records_to_send(found)), str(tmp_path)).collect()
    assert sorted((r["date"], r["$M"], r["Item"]) for row in sent for r in json.loads(row.body)["data"]) == [
        ("2025-01-01", 7, None), ("2025-01-02", 6, "b")]


def test_categories_at_each_run_equal_a_plain_search(spark):
    draw = random.Random(8)
    # made-up item documents and runs that share some of their times
    items = [(draw.randint(1, 6), draw.choice(["A", "B", "a", None]), at(draw.randint(0, 20)), draw.randint(1, 3), 1, i)
             for i in range(60)]
    made = {5: at(0), 3: at(4), 8: at(11), 2: at(11), 9: at(23)}
    lines = [(draw.choice([1, 2, 3, 7, None]), draw.choice([None, Decimal("1.5"), Decimal(-2)])) for _ in range(40)]
    lines += [(4, None)]
    expected = defaultdict(list)
    for run, time in made.items():
        for item, quantity in lines:
            seen = [(d[2], *d[3:], d[1] or "Not Set") for d in items if d[0] == item and d[2] < time]
            if seen:
                expected[run, max(seen)[-1]].append(quantity)
    documents = spark.createDataFrame(
        [(i, c and (1, c), t, *place) for i, c, t, *place in items],
        "id long, category struct<id:long,name:string>, fetched_at timestamp, pass_id long, start long, pos int")
    runs = history.numbered_runs(spark.createDataFrame(
        [(run, time + dt.timedelta(minutes=m)) for run, time in made.items() for m in (0, 5)], "run_id long, created_at timestamp"))
    sold = spark.createDataFrame(lines, "item_id long, quantity decimal(18,6)")
    found = history.category_units(documents, runs, sold, len(made))
    totals = {key: [q for q in group if q is not None] for key, group in expected.items()}
    assert rows(found, "run_id", "category", "n_lines", "units") == sorted(
        [(*key, len(expected[key]), sum(known) if known else None) for key, known in totals.items()], key=lambda r: repr(
            (*r[:3], r[3] if r[3] is None else Decimal(r[3]).quantize(Decimal("0.000001")))))


def _pages(spark, *pages):
    shape = "entity string, pass_id long, archived string, start long, attempt int, body string"
    return page_scan.last_bodies(spark.createDataFrame(
        [(entity, 1, "no", 1, attempt, body) for entity, attempt, body in pages], shape))


def test_page_scan_keeps_documents_with_odd_fields(spark):
    orders = {"status": "ok", "data": [
        {"id": 1, "date": " é", "closed": "true", "department": "", "lines": [{"quantity": 0.1}, {"quantity": None}]},
        {"id": 2, "closed": True, "department": {"name": " D"}, "lines": []}, {"id": 3, "lines": None}]}
    builds = {"status": "ok", "data": [{"id": 4, "outputs": [{"quantity": 2}, {"quantity": -0.5}]}]}
    pages = _pages(spark, ("salesorder", 1, '{"status":"ok","da'), ("salesorder", 2, json.dumps(orders)),
                   ("salesorder", 2, json.dumps(orders)), ("build", 1, json.dumps(builds)),
                   ("item", 1, '{"status":"ok","data":[]}'))
    found = page_scan.page_documents(pages)
    assert rows(found, "id", "pos", "date", "closed", "group_name", "n_lines", "total_quantity") == [
        (1, 0, " é", None, None, 2, Decimal("0.1")), (2, 1, None, True, " D", 0, None),
        (3, 2, None, None, None, None, None), (4, 0, None, None, None, 2, Decimal("1.5"))]


@pytest.mark.parametrize("body", ['{"status":"ok","data":[{"id"', '{"status":"OK","data":[]}', '[1]'])
def test_page_scan_refuses_a_failed_last_attempt(spark, body):
    pages = _pages(spark, ("item", 1, '{"status":"ok","data":[]}'), ("item", 2, body))
    with pytest.raises(page_ops.PageError):
        page_ops.require_pages_ok(page_ops.check_pages(pages.drop("data")))
