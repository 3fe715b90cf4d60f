"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns the packed sequences. Each row is
decided for itself, also if its id is missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import exact_duplicates, language, near_duplicates, packing, toxicity
from shopflow.llm.rows import has_unique_ids, numbered
from shopflow.llm.sampling import held_out
from shopflow.session import checkpoint_dir

# A language is trusted if it has this share of the likelihood.
LEAST_CERTAINTY = 0.5
ROW = "_row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """Adds a number that only one row has, rising with ``doc_id``: the id itself
    if every row has its own, else the place in their order, rows without an id
    last."""
    if has_unique_ids(docs, "doc_id"):
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    return numbered(docs, "doc_id", "text", ROW)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select(ROW), ROW, "left_anti").drop(ROW)


def whole(docs: DataFrame) -> DataFrame:
    """Each document as its ``text`` and the ``row`` of its other columns. A model
    gives both back beside its answer, so that no text has to be moved for a join."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model learned from ``labels`` doesn't take for toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.fit(docs, labels).score(whole(docs), "row", with_text=True).where("score < 0.5").select("row.*", "text").select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the model can tell and whose words it knows.
    It learns from four in five; the others show how many words that takes."""
    rows = with_row_key(docs)
    model = language.fit(rows.where(~held_out(ROW)), ROW)
    least = model.least_familiar(rows.where(held_out(ROW)), ROW)
    predicted = model.predict(whole(rows), "row", with_text=True).join(F.broadcast(least), "lang_pred", "left")  # a row for each language
    return predicted.where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)
        & (F.col("least").isNull() | (F.col("familiar") >= F.col("least")))).select("row.*", "text").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the least id."""
    rows = with_row_key(docs)
    return without(rows, exact_duplicates.exact_duplicates(rows, ROW).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts, the one with the least id."""
    rows = with_row_key(docs)
    return without(rows, near_duplicates.jaccard_join(rows, ROW).where(F.col(ROW) != F.col("component_id")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result.
    Each result is stored in a new folder below ``spark.checkpoint.dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{spark.sql('select uuid()').first()[0]}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
