"""Where jobs write their tables, and how a new result replaces the old one.

Every write goes to a fresh version folder ``<table>/<version>``; the
committer's ``_SUCCESS`` marker appears only after all files are in place.
Readers take the newest version that carries the marker, so a run stopped
half-way is never read and a rerun simply publishes a newer version.  Old
versions are left for the storage's retention policy: a job never deletes
what an earlier run wrote.

Folders come from the session:

* tables: ``spark.stockpulse.tables.dir``, else ``<spark.sql.warehouse.dir>/stockpulse``,
  with one sub-folder per landing folder
* checkpoints and streaming progress: ``spark.checkpoint.dir``, else
  ``<tables folder>/_checkpoints`` (set on the session only when unset)
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES_DIR_KEY = "spark.stockpulse.tables.dir"
SUCCESS = "_SUCCESS"


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def tables_dir(spark: SparkSession, root: str | None = None) -> str:
    """The folder that holds the job's output tables (for landing folder ``root``).

    Outputs of different landing folders are kept apart, so persistent tables
    such as the order snapshot never mix two sources.
    """
    configured = spark.conf.get(TABLES_DIR_KEY, None)
    base = configured or _join(spark.conf.get("spark.sql.warehouse.dir"), "stockpulse")
    return base if root is None else _join(base, source_namespace(root))


def source_namespace(root: str) -> str:
    """A readable, collision-free folder name for landing folder ``root``."""
    name = root.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:8]
    return f"{name}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the Spark context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or _join(tables_dir(spark), "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The newest complete version folder of ``table``, or None."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                _join(table, name, SUCCESS))):
            return _join(table, name)
    return None


def write_version(df: DataFrame, table: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and return the version folder."""
    path = _join(table, new_version())
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_version(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Read one version folder with the schema it was written with."""
    return spark.read.schema(schema).format(fmt).load(path)


def replace_table(spark: SparkSession, df: DataFrame, name: str,
                  folder: str | None = None) -> DataFrame:
    """Publish ``df`` as the current version of table ``name`` and read it back."""
    path = write_version(df, _join(folder or tables_dir(spark), name))
    return read_version(spark, path, df.schema)


def read_table(spark: SparkSession, name: str, schema: T.StructType,
               folder: str | None = None) -> DataFrame | None:
    """The current version of table ``name``, or None if it was never written."""
    path = latest_version(spark, _join(folder or tables_dir(spark), name))
    return None if path is None else read_version(spark, path, schema)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, at = _fs(spark, path)
    out = fs.create(at, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def last_text(spark: SparkSession, folder: str) -> str | None:
    """The text of the last file of ``folder`` by name, or None without one."""
    fs, at = _fs(spark, folder)
    names = sorted(s.getPath().toString() for s in fs.listStatus(at)) if fs.exists(at) else []
    return spark.read.text(names[-1], wholetext=True).first().value if names else None


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used for small intermediate tables that several later steps read: the
    lineage is cut (a lost executor re-reads files instead of recomputing the
    scans) and the data is computed exactly once, in one job, unlike an RDD
    checkpoint that evaluates its input twice.
    """
    spark = df.sparkSession
    path = _join(checkpoint_dir(spark), "stockpulse", f"{label}-{new_version()}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(jobs: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent Spark jobs at the same time and return their results by name.

    Each job is submitted from its own thread, so the scheduler can fill idle
    cores (or executors) with the tasks of several small jobs at once instead
    of running them one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}
