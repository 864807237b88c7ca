"""Records, batching laws, size limits, summaries and the written outbox."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import metrics, outbox
from stockpulse.plans import publish
from tests.landing import edge_tables, write_landing


def points_df(spark, rows):
    return spark.createDataFrame(rows, metrics.POINTS_SCHEMA)


def test_record_shape(spark):
    day = dt.date(2024, 3, 1)
    pts = points_df(spark, [
        ("units_sold_by_department", "$Units_Sold", day, "Department", "Retail", Decimal("12.5")),
        ("open_sales_amount", "$Open_Sales_Orders_Amount", day, None, None, Decimal("-3")),
        ("open_work_orders", "$Open_Work_Orders", day, None, None, Decimal("7")),
        ("units_sold_by_item", "$Units_Sold", day, "Item", None, Decimal("1")),
        ("units_sold_by_item", "$Units_Sold", day, "Item", 'Café "Dôme" 6 m', Decimal("2")),
        ("units_sold", "$Units_Sold", None, None, None, Decimal("2")),
        ("units_sold", "$Units_Sold", day, None, None, None),
    ])
    recs = {r.record: r for r in outbox.metric_records(pts).collect()}
    assert '{"$Units_Sold":12.50,"date":"2024-03-01","Department":"Retail"}' in recs
    assert '{"$Open_Sales_Orders_Amount":-3.000000,"date":"2024-03-01"}' in recs
    assert '{"$Open_Work_Orders":7,"date":"2024-03-01"}' in recs
    assert '{"$Units_Sold":1.00,"date":"2024-03-01","Item":null}' in recs
    text = '{"$Units_Sold":2.00,"date":"2024-03-01","Item":"Café \\"Dôme\\" 6 m"}'
    assert text in recs and recs[text].n_bytes == len(text.encode("utf-8"))
    assert len(recs) == 5
    for r in recs:
        json.loads(r)


def random_records(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sid = rnd.choice(["units_sold_by_item", "units_sold", "open_sales_amount"])
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randrange(700))
        dim = None if sid != "units_sold_by_item" else rnd.choice(
            [None, "a", "b" * rnd.randrange(1, 120), f"item-{i}", "Zürich ☃"])
        rows.append((sid, "$K", day, "Item" if dim is not None or sid == "units_sold_by_item"
                     else None, dim, Decimal(rnd.randrange(-10 ** 6, 10 ** 6)) / 100))
    pts = points_df(spark, rows).dropDuplicates(["series_id", "date", "dimension_value"])
    return outbox.metric_records(pts)


def split_body(body):
    """The exact text of each record, found by a JSON decoder."""
    out, i, decoder = [], len('{"data":['), json.JSONDecoder()
    while body[i:] != "]}":
        end = decoder.raw_decode(body, i)[1]
        out.append(body[i:end])
        i = end + (body[end] == ",")
    return out


@pytest.mark.parametrize("cap", [300, 1_000, 20_000, 500_000])
def test_batches_obey_the_laws(spark, cap):
    records = random_records(spark)
    batches = outbox.outbox_batches(records, cap).collect()
    assert all(b.n_bytes <= cap and b.n_records >= 1 for b in batches)
    assert all(len(b.body.encode("utf-8")) == b.n_bytes for b in batches)
    per_key = {}
    for b in batches:
        per_key.setdefault((b.series_id, b.year), []).append(b.batch_no)
    assert all(sorted(v) == list(range(len(v))) for v in per_key.values())
    want = sorted((r.series_id, r.year, r.record) for r in records.collect())
    got = []
    for b in sorted(batches, key=lambda b: (b.series_id, b.year, b.batch_no)):
        assert b.body.startswith('{"data":[') and b.body.endswith("]}")
        elements = split_body(b.body)
        assert len(elements) == b.n_records
        got.extend((b.series_id, b.year, e) for e in elements)
    assert sorted(got) == want
    # within a series and year, bodies follow (date, dimension) order
    order = {(r.series_id, r.year, r.record): (r.date, r.dimension_value is not None,
                                                r.dimension_value or "")
             for r in records.collect()}
    for key in per_key:
        seq = [order[(key[0], key[1], e)] for b in sorted(
            (b for b in batches if (b.series_id, b.year) == key), key=lambda b: b.batch_no)
            for e in split_body(b.body)]
        assert seq == sorted(seq)


def test_exact_cap_is_accepted_and_oversize_raises(spark):
    records = random_records(spark, n=200)
    largest = records.agg(F.max("n_bytes")).first()[0]
    batches = outbox.outbox_batches(records, largest + 11).collect()
    assert max(b.n_bytes for b in batches) <= largest + 11
    with pytest.raises(outbox.RecordTooLarge):
        outbox.outbox_batches(records, largest + 10).collect()


def test_no_records_no_bodies(spark):
    empty = outbox.metric_records(points_df(spark, []))
    assert outbox.outbox_batches(empty).count() == 0
    summary = outbox.outbox_summary(outbox.outbox_batches(empty)).first()
    assert tuple(summary) == (0, 0, 0)


def test_summary_and_roundtrip(spark):
    records = random_records(spark).cache()
    batches = outbox.outbox_batches(records, 5_000).cache()
    s = outbox.outbox_summary(batches).first()
    rec_bytes = records.agg(F.sum("n_bytes")).first()[0]
    assert s.n_records == records.count()
    assert s.n_bytes == rec_bytes + 11 * s.n_batches + (s.n_records - s.n_batches)
    check = outbox.records_roundtrip_check(records, batches).collect()
    assert all(r.n_missing == 0 and r.n_extra == 0 and r.n_in_bodies == r.n_records
               for r in check)
    broken = batches.where(F.col("batch_no") != 0)
    bad = {r.series_id: r for r in outbox.records_roundtrip_check(records, broken).collect()}
    assert any(r.n_missing > 0 for r in bad.values())


def test_count_chunks(spark):
    records = random_records(spark, n=500)
    chunks = outbox.chunk_records_by_count(records, 7).collect()
    positions = sorted(r.position for r in chunks)
    assert positions == list(range(1, len(chunks) + 1))
    assert all(r.chunk_no == (r.position - 1) // 7 for r in chunks)
    rank = {sid: i for i, sid in enumerate(metrics.SERIES_ORDER)}
    ordered = sorted(chunks, key=lambda r: r.position)
    keys = [(rank[r.series_id], r.date, r.dimension_value is not None, r.dimension_value or "")
            for r in ordered]
    assert keys == sorted(keys)


def test_serial_push_plan_fits(spark):
    records = random_records(spark, n=800)
    plan = outbox.serial_push_plan(records, limit=3_000, step=100).collect()
    assert plan[-1].fits and all(not p.fits for p in plan[:-1])
    assert plan[-1].max_body_bytes <= 3_000
    # records without a dimension value count as well
    assert plan[-1].n_chunks == -(-records.count() // plan[-1].chunk_length)
    with pytest.raises(outbox.RecordTooLarge):
        outbox.serial_push_plan(records, limit=20, step=10)


def test_publish_writes_a_complete_outbox(spark, tmp_path):
    folder = write_landing(spark, edge_tables(), str(tmp_path / "landing"))
    outbox_root = str(tmp_path / "outbox")
    first = publish.publish_outbox(spark, folder, outbox_root)
    rows = sorted(tuple(r) for r in first.collect())
    again = publish.publish_outbox(spark, folder, outbox_root)
    assert sorted(tuple(r) for r in again.collect()) == rows
    latest = publish.latest_outbox(spark, outbox_root)
    assert sorted(tuple(r) for r in latest.collect()) == rows
    # what a delivery job reads holds one run's bodies, and a read of the whole folder finds none to send twice
    current = publish.current_outbox(spark, outbox_root)
    plain = spark.read.json(current)
    assert sorted((r.series_id, r.year, r.batch_no, r.n_records, r.n_bytes, r.body) for r in plain.collect()) == rows
    assert spark.read.schema("body string").json(outbox_root).count() == 0
    assert sorted(tuple(r) for r in first.collect()) == rows
