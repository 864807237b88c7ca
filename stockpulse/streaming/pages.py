"""Streams over fetch attempts: open work orders with retries, and page alerts.

Work orders
    Response pages land as rows of ``workorder_pages``; only a page's highest
    attempt counts.  Bodies are parsed JVM-side into one row per document;
    ``applyInPandasWithState`` keyed by page ``(pass_id, start)`` keeps the
    page's current attempt and its per-day counts, and when a higher attempt
    arrives emits the difference (new counts minus old), which retracts the
    superseded attempt.  Each micro-batch adds its differences to the previous
    batch's totals and publishes the sum; a replayed batch starts again from
    the totals before it, so the totals never count a batch twice.

Page checks
    ``page_log`` rows are de-duplicated per attempt and classified, and the
    classified attempts are appended to a file sink (exactly-once).  A second
    query keyed by page keeps the highest attempt seen and emits an alert when
    it is an error; alerts go to their own file sink, so a restart neither
    repeats nor loses one.  ``is_last`` is computed when the attempts are read.
"""

from __future__ import annotations

import json
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockpulse.functions import columns as C
from stockpulse.operators import pages as page_ops
from stockpulse.sources import landed, schemas
from stockpulse.sources.pages import page_level, parse_page
from stockpulse.streaming import sink

WORK_ORDER_TOTALS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("n_docs", T.LongType()),
    T.StructField("metric", T.LongType()),
])

_DELTA_SCHEMA = "date date, d_docs long, d_open long"
_PAGE_STATE = "attempt int, counts string"


def _page_documents(pages: DataFrame) -> DataFrame:
    """One row per document of each landed page attempt (a row with NULL pos if none)."""
    parsed = pages.select("pass_id", "start", "attempt",
                          parse_page("body", schemas.WORK_ORDER_DOC).alias("page"))
    docs = parsed.select("pass_id", "start", "attempt",
                         F.posexplode_outer("page.data").alias("pos", "doc"))
    return docs.select(
        "pass_id", "start", "attempt", "pos",
        C.day_of("doc.date").alias("date"),
        F.when(F.col("pos").isNull(), F.lit(None).cast("int"))
        .otherwise(C.is_open("doc.closed")).alias("is_open"),
    )


def _counts_of(rows: pd.DataFrame) -> dict[str, list[int]]:
    docs = rows.dropna(subset=["pos"]).drop_duplicates(subset=["pos"])
    out: dict[str, list[int]] = {}
    for date, group in docs.groupby(docs["date"].astype("string").fillna(""), dropna=False):
        out[str(date)] = [int(len(group)), int(group["is_open"].sum())]
    return out


def _page_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                 ) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    best = int(rows["attempt"].max())
    old_attempt, old_counts = -1, {}
    if state.exists:
        old_attempt, raw = state.get
        old_counts = json.loads(raw)
    if best <= old_attempt:
        return
    new_counts = _counts_of(rows[rows["attempt"] == best])
    state.update((best, json.dumps(new_counts)))
    out = []
    for date in set(old_counts) | set(new_counts):
        old_n, old_open = old_counts.get(date, [0, 0])
        new_n, new_open = new_counts.get(date, [0, 0])
        if (new_n - old_n) or (new_open - old_open):
            out.append((pd.Timestamp(date).date() if date else None, new_n - old_n,
                        new_open - old_open))
    if out:
        yield pd.DataFrame(out, columns=["date", "d_docs", "d_open"])


def stream_open_work_orders(spark: SparkSession, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily open work orders, kept current as response pages (and their retries) land."""
    source = landed.table_path(root, "workorder_pages")
    name = sink.stream_name("stream_open_work_orders", source)
    table = sink.results_dir(spark, name)
    pages = landed.read_table_stream(spark, root, "workorder_pages", max_files_per_trigger)
    deltas = _page_documents(pages).groupBy("pass_id", "start").applyInPandasWithState(
        _page_deltas, _DELTA_SCHEMA, _PAGE_STATE, "append", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        change = batch.groupBy("date").agg(F.sum("d_docs").alias("n_docs"),
                                           F.sum("d_open").alias("metric"))
        previous = sink.current(spark, table, WORK_ORDER_TOTALS, before_batch=batch_id)
        if previous is not None:
            change = previous.unionByName(change).groupBy("date").agg(
                F.sum("n_docs").alias("n_docs"), F.sum("metric").alias("metric"))
        totals = change.where(F.col("n_docs") != 0).select(
            "date", F.col("n_docs").cast("bigint"), F.col("metric").cast("bigint"))
        sink.write_batch(totals, table, batch_id)

    query = (deltas.writeStream.outputMode("append")
             .option("checkpointLocation", sink.progress_dir(spark, name))
             .foreachBatch(publish).trigger(availableNow=True)
             .queryName(name.replace("-", "_")).start())
    query.awaitTermination()
    result = sink.current(spark, table, WORK_ORDER_TOTALS)
    if result is None:
        return spark.createDataFrame([], "date date, metric bigint")
    return result.where(F.col("n_docs") > 0).select("date", "metric")


ATTEMPT_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("pass_id", T.LongType()),
    T.StructField("archived", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
])

ALERT_SCHEMA = "entity string, pass_id long, start long, attempt int, message string"
_ALERT_STATE = "attempt int, level string"


def _page_alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                 ) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    top = rows.sort_values("attempt").iloc[-1]
    old_attempt = state.get[0] if state.exists else -1
    if int(top["attempt"]) <= old_attempt:
        return
    state.update((int(top["attempt"]), str(top["level"])))
    if top["level"] == "error":
        yield pd.DataFrame([{"entity": key[0], "pass_id": key[1], "start": key[2],
                             "attempt": int(top["attempt"]), "message": top["message"]}])


def stream_page_check(spark: SparkSession, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch attempts classified as they land, with ``is_last`` over everything landed."""
    source = landed.table_path(root, "page_log")
    name = sink.stream_name("stream_page_check", source)
    base = sink.results_dir(spark, name)
    log = landed.read_table_stream(spark, root, "page_log", max_files_per_trigger)
    classified = log.dropDuplicates(["entity", "pass_id", "start", "attempt"]).select(
        "entity", "pass_id", "archived", "start", "attempt",
        page_level("status", "count").alias("level"), "message")
    attempts_q = (classified.writeStream.format("parquet").outputMode("append")
                  .option("path", storage_path(base, "attempts"))
                  .option("checkpointLocation", sink.progress_dir(spark, name, "attempts"))
                  .trigger(availableNow=True).queryName(name.replace("-", "_") + "_attempts")
                  .start())
    alerts = classified.groupBy("entity", "pass_id", "start").applyInPandasWithState(
        _page_alerts, ALERT_SCHEMA, _ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
    alerts_q = (alerts.writeStream.format("parquet").outputMode("append")
                .option("path", storage_path(base, "alerts"))
                .option("checkpointLocation", sink.progress_dir(spark, name, "alerts"))
                .trigger(availableNow=True).queryName(name.replace("-", "_") + "_alerts")
                .start())
    attempts_q.awaitTermination()
    alerts_q.awaitTermination()
    landed_attempts = spark.read.schema(ATTEMPT_SCHEMA).parquet(storage_path(base, "attempts"))
    last = F.max("attempt").over(Window.partitionBy(*page_ops.PAGE))
    return landed_attempts.select("entity", "pass_id", "archived", "start", "attempt", "level",
                                  "message", (F.col("attempt") == last).alias("is_last"))


def page_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts emitted so far by ``stream_page_check`` for the page log of ``root``."""
    name = sink.stream_name("stream_page_check", landed.table_path(root, "page_log"))
    return spark.read.schema(ALERT_SCHEMA).parquet(
        storage_path(sink.results_dir(spark, name), "alerts"))


def storage_path(base: str, part: str) -> str:
    return f"{base.rstrip('/')}/{part}"
