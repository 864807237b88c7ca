"""The operators applied to the tables of a data folder, with production parameters.

Each function takes ``(spark, folder)`` and reads whole tables, stored as
``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import (
    alignment, codes, jaccard, language, licences, packing, pieces, quality, repeats, shards, shared, vectors, warc,
)
from stockpulse.plans import storage


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates: 85 % of distinct 4-word shingles in common."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), percent=85, shingle=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 50 words from earlier ones, and a digest of the rest."""
    kept = repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose total sizes are near equal; the folder's next run edits the same map."""
    rows = shards.sharded(_table(spark, folder, "documents"), 40, f"{storage.tables_dir(spark, folder)}/shard-map")
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return vectors.linked_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, then read the archives back."""
    path = shared.folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of all documents; a document's host is its source."""
    return quality.quality(_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and expressions of all documents."""
    return licences.licences(_table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, decoded again; the checksum is of the decoded text."""
    vocabulary = pieces.Vocabulary.load(pieces.default_model())
    encoded = pieces.encode(_table(spark, folder, "documents"), vocabulary, seed=1)
    return pieces.decode(encoded, vocabulary).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The length of every document in bytes, pre-tokens and pieces."""
    return pieces.token_counts(_table(spark, folder, "documents"), pieces.Vocabulary.load(pieces.default_model()))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, with a checksum of each piece."""
    rows = packing.packed(_table(spark, folder, "documents"), packing.default_tokenizer(), window=1024)
    return rows.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as four-byte codes, with their errors and a digest of the codebooks."""
    found, books = codes.compressed(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.with_label_error(found).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model lie over every document."""
    found = alignment.aligned_tokens(_table(spark, folder, "documents"), *alignment.default_tokenizers())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document; a tenth of them, by a checksum of their ids, is not learned from."""
    docs = _table(spark, folder, "documents")
    found = language.scored(docs, F.crc32(docs["doc_id"].cast("string").cast("binary")) % 10 == 0)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
