"""Slices of a corpus, each a row of its own, on texts made up for the tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import alignment, language, lookups


class Seen(Exception):
    """Ends a job once its slices are written."""


@pytest.mark.parametrize("module,run", [
    (language, lambda docs: language.scored(docs, F.lit(False))),
    (alignment, lambda docs: alignment.aligned_tokens(docs, *alignment.default_tokenizers()))])
def test_readers_hold_few_slices_at_once(spark, monkeypatch, module, run):
    """However many slices one task wrote, a row group has a few of them."""
    docs = spark.range(0, 9, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab cd "), 180_000).alias("text"))
    files = []

    def lookup(slices, value):
        files.extend(slices.inputFiles())
        raise Seen

    monkeypatch.setattr(module, "Lookup", lookup)
    with pytest.raises(Seen):
        run(docs)
    held = [pq.ParquetFile(file.removeprefix("file:")).metadata for file in files]
    groups = [m.row_group(i).num_rows for m in held for i in range(m.num_row_groups)]
    assert sum(groups) >= 5
    assert max(groups) <= lookups.GROUP_SLICES
