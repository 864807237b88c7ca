"""Sets of items that often stand in the same order."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Orders that a task takes into its trees.
TASK_ORDERS = 20_000


def baskets(sales_orders: DataFrame) -> DataFrame:
    """``id, items``: the distinct item ids of each order that has any; copies of a document count once."""
    items = F.array_sort(F.array_distinct(F.array_compact("lines.item.id")))
    return sales_orders.select("id", items.alias("items")).where(F.size("items") > 0).distinct()


def frequent_sets(orders: DataFrame, min_share: str = "0.0001", min_orders: int = 20) -> DataFrame:
    """All sets of two or more items that stand together in enough of the ``orders``.

    Enough is at least ``min_orders`` and at least ``min_share`` of all.  FP-growth
    spreads the orders over tasks by item, each with the items more frequent than it.
    Every task builds its trees in memory, so the number of tasks follows that of the orders.
    """
    number = orders.count()
    least = max(min_orders, math.ceil(Decimal(min_share) * number), 1)
    tasks = max(orders.sparkSession.sparkContext.defaultParallelism, math.ceil(number / TASK_ORDERS))
    # half an order less, so that rounding can't raise the limit by one
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(number, 1)),
                     numPartitions=tasks).fit(orders.repartition(tasks))
    return model.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("n_orders"))
