"""Intermediate tables in the folder that all executors share.

A stage that later steps read more than once, or that ends a long lineage, is
written as Parquet and read back, so a lost executor costs a reread and not a
recomputation.  ``drop`` removes a table that this run wrote itself.

Spark deletes a finished shuffle's files once the driver's garbage collector has
found that no plan needs them.  In a job of many stages that can be long after, so
the collector is called when a table is written.

Readers decode up to 4096 rows of a Parquet row group at once.  Where one row holds
a whole slice of the corpus, that can be all of a task's input, so such tables are
written in groups of a few rows.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockpulse.plans import storage


def folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the shared checkpoint folder."""
    return f"{storage.checkpoint_dir(spark).rstrip('/')}/corpus/{label}-{uuid.uuid4().hex}"


class Stage:
    """A written intermediate table: ``df`` reads it, ``drop`` removes it."""

    def __init__(self, df: DataFrame, label: str, group_rows: int | None = None):
        spark = df.sparkSession
        self.path = folder(spark, label)
        limit = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
        df.write.mode("errorifexists").options(**limit).parquet(self.path)
        self.df = spark.read.schema(df.schema).parquet(self.path)
        gc.collect()
        spark.sparkContext._jvm.System.gc()

    def drop(self) -> None:
        spark = self.df.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_once(df: DataFrame, label: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back; at most ``group_rows`` rows are decoded at once."""
    return Stage(df, label, group_rows).df
