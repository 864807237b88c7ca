"""The stages in a row over small documents."""

import os

import pytest

import corpus_pipeline
from stockpulse.llm import jaccard, repeats
from tests.llm.cases import SCHEMA, documents, words


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_first_copies(spark, tmp_path):
    rows = documents(7, 60)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).cache()
        assert docs.dtypes == before.dtypes
        assert 0 < docs.count() <= before.count()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text, 1), (3, text + " x", 2), (9, "w1 w2", 3), (None, None, 4), (7, None, 5), (7, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key long")
    assert sorted(r.key for r in jaccard.first_of_each_class(docs).collect()) == [2, 3, 4, 5]
    left = {r.key: r.text for r in repeats.distinct_text(docs).collect()}
    assert set(left) == {2, 3, 4, 5} and words(left[2]) == words(text) + ["x"]
