"""Distinct customers, distinct items and price levels of any period, from one summary per day.

A summary holds sketches: small, mergeable stand-ins for a day's values.  A customer
or item seen on several days of a period counts once, which no daily number could give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import columns as C
from stockpulse.operators import flatten

#: Size of the distinct-count sketches (2^14 registers: a standard error of 0.8 %).
DISTINCT_SIZE = 14
#: Size of the price sketches (a rank error of about 0.3 %).
PRICE_SIZE = 1000


def daily_summaries(sales_orders: DataFrame) -> DataFrame:
    """``date, customers, items, prices``: one row of sketches per day that has order lines."""
    lines = flatten.unique_lines(
        sales_orders, "lines", {"date": C.day_of("date"), "customer_id": F.col("customer.id")},
        {"item_id": "item.id", "unit_price": "unitprice"})
    return lines.where("date is not null").groupBy("date").agg(
        F.hll_sketch_agg("customer_id", DISTINCT_SIZE).alias("customers"),
        F.hll_sketch_agg("item_id", DISTINCT_SIZE).alias("items"),
        F.kll_sketch_agg_double(F.col("unit_price").cast("double"), PRICE_SIZE).alias("prices"))


def profiles(summaries: DataFrame, *period: Column) -> DataFrame:
    """The merged estimates of each ``period``, or of all given days without one.

    A period without prices has NULL price levels.
    """
    merged = summaries.groupBy(*period).agg(
        F.hll_union_agg("customers").alias("customers"), F.hll_union_agg("items").alias("items"),
        F.kll_merge_agg_double("prices", PRICE_SIZE).alias("prices"), F.count("*").alias("n_days")).where("n_days > 0")
    names = [c for c in merged.columns if c not in ("customers", "items", "prices", "n_days")]

    def level(share: float) -> Column:
        priced = F.kll_sketch_get_n_double("prices") > 0
        return F.when(priced, F.kll_sketch_get_quantile_double("prices", F.lit(share)))

    return merged.select(
        *names, F.hll_sketch_estimate("customers").cast("double").alias("est_customers"),
        F.hll_sketch_estimate("items").cast("double").alias("est_items"),
        level(0.5).alias("est_median_price"), level(0.9).alias("est_p90_price"))
