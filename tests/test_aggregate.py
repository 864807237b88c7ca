"""The daily sum building blocks on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockpulse.operators import aggregate as A

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def lines(spark):
    return spark.createDataFrame(
        [(D1, "a", Decimal("1.5"), True), (D1, "b", Decimal("2"), None),
         (D1, "a", None, False), (D2, "a", Decimal("-1"), True), (None, "a", Decimal("4"), False),
         (D2, "c", None, None)],
        "date date, dept string, q decimal(18,6), closed boolean")


def test_daily_sums(spark):
    df = lines(spark)
    assert {r[0]: r[1] for r in A.daily_sum(df, "q").collect()} == {
        D1: Decimal("3.5"), D2: Decimal("-1"), None: Decimal("4")}
    by = {(r[0], r[1]): r[2] for r in A.daily_sum_by(df, "q", ["dept"]).collect()}
    assert by[(D2, "c")] is None and by[(D1, "a")] == Decimal("1.5")


def test_conditional_sum_keeps_every_day(spark):
    df = lines(spark)
    got = {r[0]: r[1] for r in A.daily_sum_if(df, "q", F.col("closed")).collect()}
    assert got[D1] == Decimal("1.5") and got[D2] == Decimal("-1") and got[None] == 0


def test_count_if_and_filters(spark):
    df = lines(spark)
    got = {r[0]: r[1] for r in A.daily_count_if(df, F.col("closed").eqNullSafe(False)).collect()}
    assert got == {D1: 1, D2: 0, None: 1}
    assert A.closed_only(df).count() == 2
    cats = spark.createDataFrame([(1, "X"), (2, "x"), (3, "Y ")], "item_id long, category string")
    assert [r.item_id for r in A.in_categories(cats, ["X", "Y"]).collect()] == [1]
