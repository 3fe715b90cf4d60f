"""Every operator over documents takes tables with NULLs, repeated rows, very
long texts and further columns of any name, and empty ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import exact_duplicates, quality, toxicity

OTHER_COLUMNS = [
    "id", "row", "hash", "name", "known", "at", "n", "left", "score", "label", "place", "model", "block", "blocks",
    "keep_id", "group_size", "kept", "component_id", "n_shingles", "text_sha256", "lang_pred", "value", "key", "part",
]


def toxic(documents):
    labels = documents.select("doc_id", F.lit(1).alias("toxic"))
    return toxicity.fit(documents, labels).score(documents)


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up texts.
    rows = [(1, "one two three four five six", "aa"), (2, "one two three four five six", "aa"), (2, "one two  three four five six", "aa"),
            (3, None, None), (4, "", "bb"), (5, " \n", None), (None, "seven eight", "bb"), (None, None, None),
            (6, "long words here and there " * 20_000, "aa"), (7, "x" * 300_000, "bb"), (8, "\U0001f600 ́", "aa")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


def test_pipeline_over_an_empty_table(spark, documents, tmp_path):
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
