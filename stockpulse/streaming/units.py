"""Daily unit totals maintained continuously as documents land.

Landed rows arrive in any order and batching.  A streaming de-duplication
on the landing position keeps identical landed copies from counting twice
even when they arrive in different micro-batches (its state holds one key
per landed document).  The streaming aggregation then keeps one running sum
per day (or per day and category), so a late document simply updates its
old day.  Each micro-batch publishes the complete current result, which is
small: one row per day and dimension value, whatever the number of orders.

Stopping and restarting resumes from the checkpointed offsets and state, so
no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions import columns as C
from stockpulse.operators import flatten
from stockpulse.sources import landed
from stockpulse.sources.landed import DOCUMENT_KEY
from stockpulse.streaming import sink

DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("metric", T.DecimalType(38, 2)),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("units", T.DecimalType(38, 6)),
])

CATEGORY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("metric", T.DecimalType(38, 2)),
])


def stream_lines(documents: DataFrame, array_col: str) -> DataFrame:
    """Lines of a stream of landed documents, each landing position once."""
    docs = documents.dropDuplicates(DOCUMENT_KEY)
    exploded = docs.select(C.day_of("date").alias("date"), F.explode(array_col).alias("line"))
    return exploded.select("date", F.col("line.item.id").alias("item_id"),
                           F.col("line.quantity").alias("quantity"))


def run_to_table(spark: SparkSession, result: DataFrame, name: str, schema: T.StructType,
                 available_now: bool = True, processing_time: str | None = None):
    """Run a complete-mode aggregation, publishing each batch's full result."""
    table = sink.results_dir(spark, name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch.select(*schema.fieldNames()), table, batch_id)

    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", sink.progress_dir(spark, name))
              .foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.queryName(name.replace("-", "_")).start()
    if available_now:
        query.awaitTermination()
    return query, table


def _daily_units(spark: SparkSession, root: str, table: str, array_col: str, job: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    source = landed.table_path(root, table)
    name = sink.stream_name(job, source)
    docs = landed.read_table_stream(spark, root, table, max_files_per_trigger)
    totals = stream_lines(docs, array_col).groupBy("date").agg(
        C.round_half_up(F.sum("quantity"), 2).alias("metric"))
    _, out = run_to_table(spark, totals, name, DAILY_SCHEMA)
    result = sink.current(spark, out, DAILY_SCHEMA)
    return result if result is not None else spark.createDataFrame([], DAILY_SCHEMA)


def stream_units_shipped(spark: SparkSession, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily units shipped, kept current as shipment documents land."""
    return _daily_units(spark, root, "shipments", "lines", "stream_units_shipped",
                        max_files_per_trigger)


def stream_units_built(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily units built, kept current as build documents land."""
    return _daily_units(spark, root, "builds", "outputs", "stream_units_built",
                        max_files_per_trigger)


def stream_units_sold_by_category(spark: SparkSession, root: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily units ordered per category, kept current as sales orders land.

    The stream keeps one sum per day and item.  The item dimension is joined
    when the result is read, so an item that lands after its orders counts.
    """
    source = landed.table_path(root, "sales_orders")
    name = sink.stream_name("stream_units_sold_by_category", source)
    items = flatten.flatten_items(landed.item_catalog(spark, root)).select("item_id", "category")
    docs = landed.read_table_stream(spark, root, "sales_orders", max_files_per_trigger)
    totals = stream_lines(docs, "lines").groupBy("date", "item_id").agg(
        F.sum("quantity").cast(T.DecimalType(38, 6)).alias("units"))
    _, out = run_to_table(spark, totals, name, ITEM_SCHEMA)
    result = sink.current(spark, out, ITEM_SCHEMA)
    if result is None:
        return spark.createDataFrame([], CATEGORY_SCHEMA)
    return result.join(items, "item_id").groupBy("date", "category").agg(
        C.round_half_up(F.sum("units"), 2).cast(T.DecimalType(38, 2)).alias("metric"))
