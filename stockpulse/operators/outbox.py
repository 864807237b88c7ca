"""From metric points to size-bounded JSON request bodies.

A record is the dashboard's keyed JSON object, for example
``{"$Units_Sold":12.50,"date":"2024-03-01","Department":"Retail"}``.
Records are packed, per series and year and in (date, dimension) order,
into bodies ``{"data":[r1,r2,...]}`` of at most ``max_bytes`` UTF-8 bytes.

Packing is done without a global sort or a single-task window:

1. Within each ``(series, year, date)`` a window gives every record its byte
   offset inside the day (a day holds one record per dimension value).
2. The per-day totals (one row per series and day) get their running offset
   inside the ``(series, year)`` with a second window, and are joined back.
3. ``batch_no = offset div stride`` with ``stride = max_bytes - 9 - max_w``,
   where ``w`` is a record's size plus its comma.  A run of records inside
   one stride interval sums to less than ``stride + max_w``, so its body of
   ``10 + sum(w)`` bytes fits the cap (proof in ``pack_batches``).

Bodies are then assembled by one grouped aggregation per batch; a batch is
bounded by the byte cap, so no group can grow with the data.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions import columns as C
from stockpulse.operators.metrics import SERIES_BY_ID, SERIES_ORDER

MAX_BODY_BYTES = 500_000
BODY_PREFIX = '{"data":['
BODY_SUFFIX = "]}"
BODY_OVERHEAD = len(BODY_PREFIX) + len(BODY_SUFFIX)

BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)


class RecordTooLarge(ValueError):
    """A single record cannot fit in a body under the byte cap."""


def _by_series(values: dict[str, object], default: object = None) -> Column:
    expr = None
    for series_id, value in values.items():
        cond = F.col("series_id") == series_id
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def value_text(value: Column) -> Column:
    """The record's number in plain notation at its series' scale."""
    scales = {s.series_id: s.scale for s in SERIES_BY_ID.values()}
    expr = None
    for scale in sorted(set(scales.values())):
        ids = [k for k, v in scales.items() if v == scale]
        cond = F.col("series_id").isin(ids)
        text = C.plain_number(value, scale)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise(C.plain_number(value, 2))


def metric_records(points: DataFrame) -> DataFrame:
    """One keyed JSON record per point with a date and a value.

    Columns: ``series_id, year, date, dimension_value, record, n_bytes``.
    """
    kept = points.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    dimension = F.when(
        F.col("dimension_name").isNotNull(),
        F.concat(F.lit(","), C.json_string("dimension_name"), F.lit(":"),
                 C.json_string("dimension_value")),
    ).otherwise(F.lit(""))
    record = F.concat(
        F.lit("{"), C.json_string("metric_key"), F.lit(":"), value_text(F.col("value")),
        F.lit(',"date":"'), F.date_format("date", "yyyy-MM-dd"), F.lit('"'),
        dimension, F.lit("}"),
    )
    return kept.select(
        "series_id",
        F.year("date").alias("year"),
        "date",
        "dimension_value",
        record.alias("record"),
    ).withColumn("n_bytes", F.octet_length("record").cast("bigint"))


def series_rank(order: list[str] = SERIES_ORDER) -> Column:
    """Position of a record's series in payload order (unknown series last)."""
    return _by_series({sid: i for i, sid in enumerate(order)}, len(order))


def chunk_records_by_count(records: DataFrame, n: int = 1000) -> DataFrame:
    """Cut the whole payload, in payload order, into chunks of ``n`` records.

    ``position`` counts from 1; ``chunk_no = (position - 1) div n``.
    """
    if n < 1:
        raise ValueError("chunk size must be a positive integer")
    return in_payload_order(records).select(
        "series_id", "date", "dimension_value", "position",
        F.floor((F.col("position") - 1) / F.lit(n)).cast("bigint").alias("chunk_no"))


def in_payload_order(records: DataFrame) -> DataFrame:
    """The records with their ``position`` in the payload, from 1.

    Order: series (payload order), date, dimension value (NULL first).  Positions
    are built from counts: a window within each series day, a window over the
    day totals of each series, and one over the handful of series totals, so
    no window holds more than one series' days.
    """
    ranked = records.withColumn("series_rank", series_rank())
    in_day = Window.partitionBy("series_rank", "date").orderBy(
        F.col("dimension_value").asc_nulls_first())
    ranked = ranked.withColumn("pos_in_day", F.row_number().over(in_day))
    days = ranked.groupBy("series_rank", "date").agg(F.count("*").alias("n_day"))
    earlier_days = Window.partitionBy("series_rank").orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1)
    days = days.withColumn("in_series", F.coalesce(F.sum("n_day").over(earlier_days), F.lit(0)))
    series = days.groupBy("series_rank").agg(F.sum("n_day").alias("n_series"))
    earlier_series = Window.orderBy("series_rank").rowsBetween(Window.unboundedPreceding, -1)
    series = series.select(
        "series_rank", F.coalesce(F.sum("n_series").over(earlier_series), F.lit(0)).alias("before"))
    days = days.join(series, "series_rank").select(
        "series_rank", "date", (F.col("before") + F.col("in_series")).alias("day_offset"))
    joined = ranked.join(days, ["series_rank", "date"])
    position = (F.col("day_offset") + F.col("pos_in_day")).cast("bigint")
    return joined.select(*records.columns, position.alias("position"))


def check_record_sizes(records: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> int:
    """The largest record size; raises ``RecordTooLarge`` if one cannot fit a body."""
    largest = records.agg(F.max("n_bytes")).first()[0]
    if largest is not None and largest + BODY_OVERHEAD > max_bytes:
        raise RecordTooLarge(
            f"a record of {largest} bytes cannot fit a body of at most {max_bytes} bytes")
    return largest or 0


def pack_batches(records: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Assign each record its ``batch_no`` within its ``(series_id, year)``.

    With ``w = n_bytes + 1`` and ``offset`` the sum of ``w`` over the earlier
    records of the series-year, records with equal ``offset div stride`` form
    a batch.  For such a run, ``sum(w) = last.offset - first.offset + last.w
    <= (stride - 1) + max_w``; the body is ``10 + sum(w)`` bytes, so with
    ``stride = max_bytes - 9 - max_w`` it never exceeds ``max_bytes``.
    """
    sized = records.withColumn("w", F.col("n_bytes") + 1)
    key = ["series_id", "year"]
    in_day = Window.partitionBy(*key, "date").orderBy(
        F.col("dimension_value").asc_nulls_first())
    sized = sized.withColumn(
        "day_pos", F.sum("w").over(in_day.rowsBetween(Window.unboundedPreceding, 0)) - F.col("w"))
    days = sized.groupBy(*key, "date").agg(F.sum("w").alias("day_w"), F.max("w").alias("day_max"))
    earlier = Window.partitionBy(*key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *key, "date",
        F.coalesce(F.sum("day_w").over(earlier), F.lit(0)).alias("day_offset"),
        F.max("day_max").over(Window.partitionBy(*key)).alias("max_w"),
    )
    placed = sized.join(days, key + ["date"])
    stride = F.greatest(F.lit(max_bytes - BODY_OVERHEAD + 2) - F.col("max_w"), F.lit(1))
    offset = F.col("day_offset") + F.col("day_pos")
    return placed.withColumn("offset", offset).withColumn(
        "raw_batch", F.floor(F.col("offset") / stride).cast("bigint"))


def outbox_batches(records: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Request bodies ``{"data":[...]}`` of at most ``max_bytes`` bytes, every record once.

    Columns: ``series_id, year, batch_no, n_records, n_bytes, body``; batches
    are numbered 0, 1, 2, ... in order within each series and year.
    Raises ``RecordTooLarge`` when one record alone cannot fit.
    """
    check_record_sizes(records, max_bytes)
    placed = pack_batches(records, max_bytes)
    grouped = placed.groupBy("series_id", "year", "raw_batch").agg(
        F.array_sort(F.collect_list(F.struct("offset", "record"))).alias("parts"))
    key = ["series_id", "year", "raw_batch"]
    # only the keys are numbered, so that no window holds bodies
    numbers = placed.select(*key).distinct().withColumn(
        "batch_no",
        (F.row_number().over(Window.partitionBy("series_id", "year").orderBy("raw_batch")) - 1)
        .cast("bigint"),
    )
    numbered = grouped.join(numbers, key)
    body = F.concat(F.lit(BODY_PREFIX),
                    F.array_join(F.transform("parts", lambda p: p["record"]), ","),
                    F.lit(BODY_SUFFIX))
    return numbered.select(
        "series_id", "year", "batch_no",
        F.size("parts").cast("bigint").alias("n_records"),
        body.alias("body"),
    ).withColumn("n_bytes", F.octet_length("body").cast("bigint")).select(
        *[f.name for f in BATCHES_SCHEMA.fields])


def oversized_batches(batches: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Bodies over the cap or empty (should be none)."""
    return batches.where((F.col("n_bytes") > max_bytes) | (F.col("n_records") < 1))


def outbox_summary(batches: DataFrame) -> DataFrame:
    """Total bodies, records and bytes of an outbox; zeros when it is empty."""
    return batches.agg(
        F.count("*").cast("bigint").alias("n_batches"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
    )


def body_records(body: str) -> Column:
    """The exact text of each record of the bodies in column ``body``.

    Every record starts with a ``$`` key, and a quote within a string is escaped,
    so ``,{"$`` stands only between two records.
    """
    inner = F.substr(F.col(body), F.lit(len(BODY_PREFIX) + 1),
                     F.length(body) - F.lit(len(BODY_PREFIX) + len(BODY_SUFFIX)))
    return F.split(inner, r',(?=\{"\$)')


def records_roundtrip_check(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Per series: records expected, found in bodies, missing and extra (multiset compare).

    Spark's JSON reader re-spells numbers (``12.50`` becomes ``12.5``), so the
    bodies are split between records, which keeps each record's exact text; the comparison itself is a grouped count and an outer join.
    """
    want = records.groupBy("series_id", "record").agg(F.count("*").alias("n_want"))
    found = batches.select("series_id", F.explode(body_records("body")).alias("record"))
    got = found.groupBy("series_id", "record").agg(F.count("*").alias("n_got"))
    both = want.join(got, ["series_id", "record"], "full_outer").fillna(0, ["n_want", "n_got"])
    per_series = both.groupBy("series_id").agg(
        F.sum("n_want").cast("bigint").alias("n_records"),
        F.sum("n_got").cast("bigint").alias("n_in_bodies"),
        F.sum(F.greatest(F.col("n_want") - F.col("n_got"), F.lit(0))).cast("bigint")
        .alias("n_missing"),
        F.sum(F.greatest(F.col("n_got") - F.col("n_want"), F.lit(0))).cast("bigint")
        .alias("n_extra"),
    )
    present = records.select("series_id").distinct()
    return per_series.join(present, "series_id", "inner")


def serial_push_plan(records: DataFrame, limit: int = MAX_BODY_BYTES,
                        step: int = 10_000) -> DataFrame:
    """The equal-count chunking a plain serial pusher would choose.

    The payload is the list of all records in payload order, serialised as
    one JSON array (``size`` bytes).  Starting from ``target = limit``, take
    ``slices = ceil(size / target)`` and ``chunk = ceil(records / slices)``;
    if any chunk's body exceeds ``limit``, lower ``target`` by ``step`` and
    retry.  Chunk sizes are computed with Spark from record positions; only
    the handful of candidate targets is iterated on the driver.

    Columns: ``target, slices, chunk_length, n_chunks, max_body_bytes, fits``
    (one row per tried target, the last one chosen).
    """
    sized = in_payload_order(records).select("position", "n_bytes").persist()
    total = sized.agg(F.count("*").alias("n"), F.sum("n_bytes").alias("b")).first()
    n_records, record_bytes = int(total["n"] or 0), int(total["b"] or 0)
    spark = records.sparkSession
    schema = "target long, slices long, chunk_length long, n_chunks long, " \
             "max_body_bytes long, fits boolean"
    if n_records == 0:
        sized.unpersist()
        return spark.createDataFrame([], schema)
    size = record_bytes + max(n_records - 1, 0) + 2  # the whole payload as one array
    rows, target = [], limit
    while target > 0:
        slices = -(-size // target)
        chunk = -(-n_records // slices)
        per_chunk = sized.groupBy(F.floor((F.col("position") - 1) / chunk).alias("c")).agg(
            (F.sum("n_bytes") + F.count("*") - 1 + BODY_OVERHEAD).alias("body_bytes"))
        stats = per_chunk.agg(F.count("*"), F.max("body_bytes")).first()
        fits = stats[1] <= limit
        rows.append((target, slices, chunk, stats[0], stats[1], fits))
        if fits:
            break
        target -= step
    sized.unpersist()
    if not rows[-1][-1]:
        raise RecordTooLarge(f"no chunk length keeps every body within {limit} bytes")
    return spark.createDataFrame(rows, schema)
