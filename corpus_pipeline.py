"""From raw documents to packed training sequences, in four stages.

Each stage reads all rows that the one before it kept, and its result is written
as Parquet in the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.llm import jaccard, packing, quality, repeats, shared


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules, without boilerplate lines."""
    return quality.kept_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near duplicates, on 5-word shingles at 80 %."""
    return jaccard.first_of_each_class(docs, percent=80, shingle=5)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of 50 words out that an earlier document holds; documents left empty go."""
    return repeats.distinct_text(docs, window=50)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining text into sequences of 1024 tokens."""
    return packing.packed(docs, packing.default_tokenizer(), window=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = shared.write_once(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
