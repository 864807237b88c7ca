"""Jobs from landed pages to metric points, records, request bodies and the outbox.

``metric_points`` reduces each line table once (``preaggregate_*``) and
derives every series from those small tables; the union of the twelve
series is published as table ``metric_points``.  Records and bodies are
computed from the published points, so the heavy scans run once per job.

``publish_outbox`` validates every body against the byte cap on a
checkpointed copy before writing anything, then writes the bodies as JSON
lines grouped by series into a new outbox version; the committer's
``_SUCCESS`` marker is what tells the consumer the outbox is complete.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockpulse.operators import metrics, outbox
from stockpulse.plans import storage
from stockpulse.plans.inputs import Landed

#: Below the outbox folder: the runs' bodies, which a plain read of the folder passes over, and the files that name the current ones.
RUNS, CURRENT = "_runs", "_current"
OUTBOX_DIR_KEY = "spark.stockpulse.outbox.dir"


def compute_points(src: Landed, categories: Sequence[str] = metrics.DEFAULT_CATEGORIES,
                   include_closed: bool = False) -> DataFrame:
    """All series as points, each line table scanned and reduced once.

    The reduced tables and the item dimension are written once to the shared
    checkpoint folder (``storage.materialize``): each feeds several series, and without this every
    series would rescan and re-reduce its source (the series prune different
    columns, so their shuffles are not reused).  Their size is bounded by
    days x departments x items, not by the number of orders.
    """
    reduced = {
        "sales": metrics.preaggregate_sales(src.sales_lines),
        "builds": metrics.preaggregate_item_lines(src.build_lines),
        "shipments": metrics.preaggregate_item_lines(src.shipment_lines),
        "work_orders": metrics.preaggregate_work_orders(src.work_orders),
    }
    jobs = {name: (lambda df=df, name=name: storage.materialize(df, f"reduced-{name}"))
            for name, df in reduced.items()}
    jobs["items"] = lambda: storage.materialize(src.items, "items")
    done = storage.run_concurrently(jobs)
    items = done.pop("items")
    reduced = done
    return metrics.all_points(reduced, items, categories, include_closed, closed_lines=src.sales_lines)


def metric_points(spark: SparkSession, root: str, out: str | None = None,
                  categories: Sequence[str] = metrics.DEFAULT_CATEGORIES,
                  include_closed: bool = False) -> DataFrame:
    """Every dashboard series as points, published as table ``metric_points``."""
    points = compute_points(Landed(spark, root), categories, include_closed)
    return storage.replace_table(spark, points, "metric_points",
                                 out or storage.tables_dir(spark, root))


def _points(spark: SparkSession, root: str) -> DataFrame:
    return compute_points(Landed(spark, root))


def metric_records(spark: SparkSession, root: str) -> DataFrame:
    """Every point with a date and a value as the dashboard's JSON record."""
    return outbox.metric_records(_points(spark, root))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return storage.materialize(outbox.metric_records(_points(spark, root)), "records")


def chunk_records_by_count(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The whole record payload cut into chunks of ``n`` consecutive records."""
    return outbox.chunk_records_by_count(_records(spark, root), n)


def outbox_batches(spark: SparkSession, root: str,
                   max_bytes: int = outbox.MAX_BODY_BYTES) -> DataFrame:
    """Request bodies of at most ``max_bytes`` bytes holding every record once."""
    return outbox.outbox_batches(_records(spark, root), max_bytes)


def outbox_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of bodies, records and bytes of the outbox."""
    return outbox.outbox_summary(outbox_batches(spark, root))


def records_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Per series, whether the bodies hold exactly the metric records."""
    records = _records(spark, root)
    batches = storage.materialize(outbox.outbox_batches(records), "bodies")
    return outbox.records_roundtrip_check(records, batches)


def serial_push_plan(spark: SparkSession, root: str) -> DataFrame:
    """The equal-count chunk length a serial pusher would settle on."""
    return outbox.serial_push_plan(_records(spark, root))


def outbox_dir(spark: SparkSession, root: str | None = None) -> str:
    """The outbox folder: ``spark.stockpulse.outbox.dir``, else ``outbox`` beside the tables."""
    configured = spark.conf.get(OUTBOX_DIR_KEY, None)
    if configured:
        return configured if root is None else storage._join(
            configured, storage.source_namespace(root))
    return storage._join(storage.tables_dir(spark, root), "outbox")


def write_outbox(spark: SparkSession, batches: DataFrame, folder: str | None = None,
                 max_bytes: int = outbox.MAX_BODY_BYTES) -> DataFrame:
    """Validate, then write the bodies as a new outbox version; return the rows written.

    Nothing is written when a body breaks the cap.  No records means no
    bodies: the version folder then holds only its completion marker.

    Every run's bodies are a folder of their own, and a small file names it once it is
    complete.  The folder that was named last is the outbox: ``current_outbox``.
    """
    ready = storage.materialize(batches, "bodies")
    bad = outbox.oversized_batches(ready, max_bytes).take(1)
    if bad:
        raise outbox.RecordTooLarge(
            f"body {bad[0].series_id}/{bad[0].year}/{bad[0].batch_no} has {bad[0].n_bytes} bytes")
    folder = folder or outbox_dir(spark)
    path = storage.write_version(ready, storage._join(folder, RUNS),
                                 fmt="json", partition_by=["series_id"])
    storage.write_text(spark, storage._join(folder, CURRENT, path.rsplit("/", 1)[-1]), path)
    written = storage.read_version(spark, path, _outbox_file_schema(), fmt="json")
    return written.select(*[f.name for f in outbox.BATCHES_SCHEMA.fields])


def _outbox_file_schema() -> T.StructType:
    """Schema of the written bodies: the partition column ``series_id`` comes last."""
    fields = [f for f in outbox.BATCHES_SCHEMA.fields if f.name != "series_id"]
    return T.StructType(fields + [T.StructField("series_id", T.StringType())])


def publish_outbox(spark: SparkSession, root: str, folder: str | None = None,
                   max_bytes: int = outbox.MAX_BODY_BYTES) -> DataFrame:
    """Compute, validate and write the outbox of request bodies; return the rows written."""
    batches = outbox.outbox_batches(_records(spark, root), max_bytes)
    return write_outbox(spark, batches, folder or outbox_dir(spark, root), max_bytes)


def current_outbox(spark: SparkSession, folder: str) -> str | None:
    """The folder with the bodies to deliver, and no others; None before the first run.

    A delivery job without Spark finds it in the last file of ``<folder>/_current``, by name.
    """
    return storage.last_text(spark, storage._join(folder, CURRENT))


def latest_outbox(spark: SparkSession, folder: str) -> DataFrame | None:
    """The bodies of the current outbox in ``folder``, or None."""
    path = current_outbox(spark, folder)
    if path is None:
        return None
    return storage.read_version(spark, path, _outbox_file_schema(), fmt="json").select(
        *[f.name for f in outbox.BATCHES_SCHEMA.fields])


def _points_sql() -> str:
    from stockpulse.plans import series as S
    parts = []
    for spec in metrics.SERIES:
        body = getattr(S, spec.series_id.upper() + "_SQL")
        ctes, select = body.rsplit("\nSELECT", 1)
        dim = (f"CAST({spec.dimension} AS VARCHAR)" if spec.dimension else "NULL::VARCHAR")
        dim_name = f"'{spec.dimension_name}'" if spec.dimension_name else "NULL::VARCHAR"
        parts.append(
            f"{ctes}\n, q AS (SELECT{select})\nSELECT '{spec.series_id}' AS series_id, "
            f"'{spec.metric_key}' AS metric_key, date, {dim_name} AS dimension_name, "
            f"{dim} AS dimension_value, metric::DECIMAL(38,6) AS value FROM q"
        )
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


# The twelve default series as points, in plain SQL over the landed tables.
METRIC_POINTS_SQL = _points_sql()

# Payload positions and count chunks (n = 1000) of the records, in plain SQL.
CHUNK_RECORDS_BY_COUNT_SQL = (
    "WITH points AS (" + METRIC_POINTS_SQL + "),\n"
    "ordered AS (SELECT series_id, date, dimension_value, row_number() OVER (ORDER BY "
    + "CASE series_id " + " ".join(
        f"WHEN '{sid}' THEN {i}" for i, sid in enumerate(metrics.SERIES_ORDER))
    + " END, date, dimension_value ASC NULLS FIRST) AS position FROM points "
    "WHERE date IS NOT NULL AND value IS NOT NULL)\n"
    "SELECT series_id, date, dimension_value, position::BIGINT AS position, "
    "((position - 1) // 1000)::BIGINT AS chunk_no FROM ordered"
)
