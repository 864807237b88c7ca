"""Column expressions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from stockpulse.functions import columns as C
from stockpulse.sources.pages import page_level, parse_page
from stockpulse.sources import schemas


def test_day_of_cuts_then_parses(spark):
    cases = [
        ("2024-03-01", dt.date(2024, 3, 1)),
        ("2023-03-01T23:30:00-08:00", dt.date(2023, 3, 1)),
        ("2024-03-01T08:00:00Z", dt.date(2024, 3, 1)),
        ("03/01/2024 08:00", None),
        ("", None),
        ("n/a", None),
        ("2024-13-45T00:00:00", None),
        ("2023-02-29", None),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("0000-00-00", None),
        ("2024-3-1", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "text string, want date")
    got = df.select(C.day_of("text").alias("got"), "want", C.is_valid_day("text").alias("ok"))
    for row in got.collect():
        assert row.got == row.want
        assert row.ok == (row.want is not None)


def test_open_amount_rules(spark):
    rows = [
        (Decimal("5"), Decimal("2"), Decimal("100"), False, Decimal("300")),
        (Decimal("2"), Decimal("3"), Decimal("10"), None, Decimal("-10")),
        (Decimal("2"), None, Decimal("10"), False, None),
        (None, None, None, True, Decimal("0")),
        (Decimal("1"), Decimal("0"), Decimal("2.675"), False, Decimal("2.675")),
    ]
    schema = "q decimal(18,6), s decimal(18,6), p decimal(18,6), closed boolean, want decimal(38,12)"
    df = spark.createDataFrame(rows, schema)
    out = df.select(C.open_amount("q", "s", "p", "closed").alias("got"), "want").collect()
    assert [r.got for r in out] == [r.want for r in out]
    assert df.select(C.open_amount("q", "s", "p", "closed")).schema[0].dataType.simpleString() \
        == "decimal(38,12)"


def test_is_open_and_defaults(spark):
    df = spark.createDataFrame(
        [(True, None), (False, ("Retail",)), (None, (None,))],
        "closed boolean, dept struct<name: string>")
    out = df.select(C.is_open("closed").alias("o"),
                    C.name_or("dept", C.DEFAULT_DEPARTMENT).alias("d")).collect()
    assert [(r.o, r.d) for r in out] == [(0, "Not set"), (1, "Retail"), (1, "Not set")]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.675"),), (Decimal("-2.675"),), (Decimal("0.125"),)],
                               "v decimal(38,12)")
    got = [r[0] for r in df.select(C.round_half_up("v", 2)).collect()]
    assert got == [Decimal("2.68"), Decimal("-2.68"), Decimal("0.13")]


def test_json_string_escapes_only_what_json_needs(spark):
    texts = ['plain', 'quo"te', 'back\\slash', 'tab\tnew\nline', 'ctl\x01', 'Café Zürich',
             '☃ snow', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.json_string("t")).collect()]
    want = [json.dumps(t, ensure_ascii=False) for t in texts]
    assert got == want


def test_plain_number_never_uses_exponents(spark):
    df = spark.createDataFrame([(Decimal("0"),), (Decimal("1234567890123.5"),),
                                (Decimal("0.000001"),)], "v decimal(38,6)")
    out = df.select(C.plain_number("v", 6).alias("six"), C.plain_number("v", 2).alias("two"),
                    C.plain_number("v", 0).alias("zero")).collect()
    assert [r.six for r in out] == ["0.000000", "1234567890123.500000", "0.000001"]
    assert [r.two for r in out] == ["0.00", "1234567890123.50", "0.00"]
    assert out[0].zero == "0"


def test_parse_page_rejects_cut_off_bodies(spark):
    # Response bodies made up for the test; the second and third are cut off.
    good = '{"status":"ok","message":null,"count":1,"data":[{"id":1,"date":"2024-01-01"}]}'
    cut = '{"status":"ok","message":null,"count":1,"data":[{"id":1,"da'
    cut2 = '{"status":"ok","count":1,"data":[{"id":1,"closed":tr'
    df = spark.createDataFrame([(good,), (cut,), (cut2,), ("",), (None,)], "body string")
    page = parse_page("body", schemas.WORK_ORDER_DOC)
    out = df.select(page.alias("p"), page_level(page.getField("status"),
                                                page.getField("count")).alias("lvl")).collect()
    assert out[0].p.status == "ok" and len(out[0].p.data) == 1 and out[0].lvl == "ok"
    assert all(r.p is None and r.lvl == "error" for r in out[1:])


def test_a_mistyped_field_leaves_the_rest_of_its_page(spark):
    # A response body made up for the test; one field has the wrong type.
    page = '{"status":"ok","count":2,"data":[{"id":1,"closed":"x","date":"2024-01-01"},{"id":2,"closed":true}]}'
    df = spark.createDataFrame([(page,)], "body string")
    data = df.select(parse_page("body", schemas.WORK_ORDER_DOC).alias("p")).first().p.data
    assert [(d.id, d.closed, d.date) for d in data] == [(1, None, "2024-01-01"), (2, True, None)]


def test_page_level(spark):
    df = spark.createDataFrame([("ok", 5), ("ok", 0), ("ok", None), ("error", 5), (None, 5),
                                ("OK", 5)], "status string, count int")
    got = [r[0] for r in df.select(page_level("status", "count")).collect()]
    assert got == ["ok", "warning", "warning", "error", "error", "error"]


def test_day_of_is_null_safe_inside_aggregates(spark):
    df = spark.createDataFrame([("2024-01-01",), ("bad",)], "d string")
    assert df.groupBy(C.day_of("d")).count().count() == 2
    assert df.select(F.count(C.day_of("d"))).first()[0] == 1
