"""Upserts into persistent tables: the sales-order snapshot and the metric points.

Without a transactional table format, an upsert is expressed as a keyed
merge of the stored version with the new rows, published as a new version
(see ``storage``).  Both merges are one shuffle keyed by the table key,
which has no hot value (an order id, or a series-day-dimension point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.plans import publish, storage
from stockpulse.plans.inputs import Landed
from stockpulse.sources import landed
from stockpulse.sources.landed import DOCUMENT_KEY

SNAPSHOT_COLUMNS = ["id", "number", "date", "closed", "archived", "fetched_at", "n_lines",
                    "department_name"]

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("closed", T.BooleanType()),
    T.StructField("archived", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("pass_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])


def _version_key() -> F.Column:
    """Later fetch first; ties to the archived sweep, then the highest landing position."""
    return F.struct(F.col("fetched_at"), (F.col("archived") == "yes"), *DOCUMENT_KEY)


def order_versions(sales_orders: DataFrame) -> DataFrame:
    """Every landed sales order version in the snapshot layout."""
    return sales_orders.select(
        "id", "number", "date", "closed", "archived", "fetched_at",
        F.size("lines").cast("int").alias("n_lines"),
        F.col("department.name").alias("department_name"), *DOCUMENT_KEY)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: its latest version."""
    payload = [c for c in SNAPSHOT_SCHEMA.fieldNames() if c != "id"]
    best = F.max_by(F.struct(*payload), _version_key())
    return versions.groupBy("id").agg(best.alias("v")).select("id", "v.*")


def merge_snapshot(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Insert new ids and replace a stored row only by a later version."""
    merged = incoming if stored is None else stored.unionByName(incoming)
    return latest_versions(merged)


def sales_order_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the landed sales orders into the snapshot table; return its current rows."""
    folder = out or storage.tables_dir(spark, root)
    stored = storage.read_table(spark, "sales_order_snapshot", SNAPSHOT_SCHEMA, folder)
    incoming = order_versions(landed.sales_orders(spark, root))
    merged = merge_snapshot(stored, incoming).select(*SNAPSHOT_SCHEMA.fieldNames())
    table = storage.replace_table(spark, merged, "sales_order_snapshot", folder)
    return table.select(*SNAPSHOT_COLUMNS)


POINT_KEY = ["series_id", "date", "dimension_value"]


def diff_points(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Fresh points flagged ``changed`` when new or when their value differs from the stored one."""
    if stored is None:
        return fresh.withColumn("changed", F.lit(True))
    old = stored.select(*[F.col(k).alias(f"old_{k}") for k in POINT_KEY],
                        F.col("value").alias("old_value"), F.lit(True).alias("found"))
    cond = [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in POINT_KEY]
    joined = fresh.join(old, cond, "left")
    changed = F.col("found").isNull() | ~F.col("value").eqNullSafe(F.col("old_value"))
    return joined.select(*fresh.columns, changed.alias("changed"))


def merge_metric_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the fresh points into the points table; points no longer produced are removed.

    The table is the merge's own, so that no other job's result hides a change.
    """
    fresh = storage.materialize(publish.compute_points(Landed(spark, root)), "points")
    points_schema = fresh.schema
    folder = out or storage.tables_dir(spark, root)
    stored = storage.read_table(spark, "merged_metric_points", points_schema, folder)
    flagged = storage.materialize(diff_points(stored, fresh), "merged-points")
    storage.replace_table(spark, fresh, "merged_metric_points", folder)
    return flagged


# The snapshot after merging the landed orders into an empty table, in plain SQL.
SALES_ORDER_SNAPSHOT_SQL = """
SELECT id, number, date, closed, archived, fetched_at, len(lines)::INTEGER AS n_lines,
       department.name AS department_name
FROM sales_orders
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY fetched_at DESC, (archived = 'yes') DESC, pass_id DESC, start DESC, pos DESC) = 1"""
