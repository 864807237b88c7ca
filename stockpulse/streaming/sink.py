"""Where streaming jobs keep their progress and publish their current results.

Each stream is named after its job and its source, so two sources never
share progress.  Progress (offsets, state) lives beside the results, in a
folder that stays the same in every session, so a new session goes on where
the last one stopped; results are published by ``foreachBatch`` as a new
version per micro-batch, named after the batch id.  A batch that is
replayed after a failure rewrites the same content under a newer name of
the same batch, so readers (``current``) always see one complete result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockpulse.plans import storage


def stream_name(job: str, source: str) -> str:
    """A stable name for ``job`` reading ``source``."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{job}-{digest}"


def progress_dir(spark: SparkSession, name: str, part: str = "main") -> str:
    """The checkpoint location of one streaming query of stream ``name``."""
    return storage._join(storage.tables_dir(spark), "stream-progress", name, part)


def results_dir(spark: SparkSession, name: str) -> str:
    return storage._join(storage.tables_dir(spark), "streams", name)


def batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}-{storage.new_version()[1:]}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> str:
    """Publish ``df`` as the result of micro-batch ``batch_id``."""
    path = storage._join(table, batch_version(batch_id))
    df.write.mode("errorifexists").parquet(path)
    return path


def current(spark: SparkSession, table: str, schema: T.StructType,
            before_batch: int | None = None) -> DataFrame | None:
    """The newest complete result (of a batch before ``before_batch``), or None."""
    fs, root = storage._fs(spark, table)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted((s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()),
                   reverse=True)
    limit = None if before_batch is None else f"b{before_batch:012d}"
    for name in names:
        if not name.startswith("b") or (limit is not None and name >= limit):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(storage._join(table, name, storage.SUCCESS))
        if fs.exists(marker):
            return spark.read.schema(schema).parquet(storage._join(table, name))
    return None
