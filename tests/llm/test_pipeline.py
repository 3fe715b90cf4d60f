from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm.sampling import held_out


def test_stages_keep_clean_documents(spark):
    """Made-up documents after real ones, which the models need."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.columns == docs.columns
        assert before.count() >= kept.count() > 0.7 * before.count(), name
    packed = corpus_pipeline.pack(spark, kept, folder)
    assert packed.selectExpr("explode(pieces) p").selectExpr("p.id").distinct().count() == kept.count()


def test_rows_with_repeated_or_missing_ids(spark):
    """Made-up rows: a table loaded twice, and texts without an id."""
    a, b, c = ("one two three four five six seven eight " + x for x in ("nine", "nine ten", "nine ten eleven"))
    rows = [(2, a), (2, a), (None, a), (1, "other"), (1, "words"), (None, "more"), (None, "more"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (2, a), (1, "other"), (1, "words"), (None, "more"), (None, None)]))
    docs = spark.createDataFrame([(3, b), (3, c), (None, a), (None, b), (2, c), (5, "other")], docs.schema)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(2, c), (5, "other")]


def test_toxic_texts_without_an_id_are_dropped(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    dropped = docs.join(kept, "doc_id", "left_anti")
    assert dropped.count() > 0
    nameless = dropped.withColumn("doc_id", F.lit(None).cast("long")).select(docs.columns)
    assert corpus_pipeline.drop_toxic(spark, docs.unionByName(nameless), folder).where("doc_id is null").count() == 0


def test_other_languages_are_dropped(spark):
    """Made-up texts in a language without labels, and of random letters."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    letters = random.Random(5)
    noise = " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40))
    italian = ("Il governo ha annunciato ieri che la nuova legge sulla scuola entrerà in vigore a settembre, dopo una lunga "
               "discussione in parlamento con tutti i partiti, mentre gli studenti aspettano ancora una risposta chiara.")
    others = spark.createDataFrame([(-1, noise, None), (-2, italian, None), (-3, None, None), (-4, "12 + 3", None)], docs.schema)
    kept = corpus_pipeline.drop_unknown_language(spark, docs.unionByName(others), folder)
    assert kept.where("doc_id < 0").count() == 0
    clean = docs.where(held_out() & F.col("lang").isNotNull() & F.col("text").rlike("[A-Za-z]"))
    assert clean.join(kept, "doc_id", "left_semi").count() >= 0.99 * clean.count()


def test_scored_texts_are_not_moved(spark):
    """Stages that judge each text alone drop it where it is read."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_unknown_language):
        plan = stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning(_row_key" not in plan and "LeftAnti" not in plan
