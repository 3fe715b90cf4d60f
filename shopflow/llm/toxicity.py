"""Scores texts for toxicity with a sparse linear model.

Features are the words of a text, its pairs of neighbouring words and its pairs
with one word between them, each hashed to one of ``FEATURES`` places and counted
once. Weights are learned by follow-the-regularised-leader: each place has a
learning rate that falls as its gradients add up, and an L1 penalty keeps the
weight of places without clear evidence at zero. What remains is a short list,
small enough to send to every executor whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.sampling import bounded_sample, held_out
from shopflow.llm.words import LETTERS, Words, hash_words, mix, text_chunks

FEATURES = 1 << 20
# Labelled documents the model is fitted on, at most.
SAMPLE_ROWS = 16_000
EPOCHS = 8
RATE, RATE_DELAY, L1, L2 = 1.0, 1.0, 15.0, 0.1


def features(words: Words) -> Iterator[np.ndarray]:
    """For each text, the distinct places of its features."""
    def pairs(gap: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = words.hashes[:-gap], words.hashes[gap:]
        same = words.text[:-gap] == words.text[gap:]
        return mix(a * np.uint64(2 * gap + 1) + b)[same], words.text[:-gap][same]

    found = [(words.hashes, words.text), pairs(1), pairs(2)]
    places = np.concatenate([x for x, _ in found]) % np.uint64(FEATURES)
    keys = np.concatenate([x for _, x in found]) * FEATURES + places.astype(np.int64)
    keys = np.sort(keys)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(words) + 1) * FEATURES)
    return ((keys[a:b] % FEATURES).astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:]))


class FollowTheLeader:
    """Logistic regression learned from one text at a time. The last place is
    on in every text."""

    def __init__(self) -> None:
        self.pull, self.seen = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[at]
        step = (RATE_DELAY + np.sqrt(self.seen[at])) / RATE + L2
        return np.where(np.abs(pull) > L1, (np.sign(pull) * L1 - pull) / step, 0.0)

    def learn(self, at: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        gradient = logistic(weights.sum()) - label
        change = (np.sqrt(self.seen[at] + gradient**2) - np.sqrt(self.seen[at])) / RATE
        self.pull[at] += gradient - change * weights
        self.seen[at] += gradient**2


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the model learns from each text: the places of its features, as bytes."""
    for batch in batches:
        for at, offsets, data in text_chunks(batch.column(2)):
            found = [np.append(own, np.int32(FEATURES)).tobytes() for own in features(hash_words(offsets, data, LETTERS))]
            yield pa.record_batch([batch.column(0).slice(at, len(found)), batch.column(1).slice(at, len(found)), pa.array(found, pa.binary())],
                                  names=["turn", "label", "places"])


def _learn(rows: pa.Table) -> pa.Table:
    """Weights learned from the texts by turns. Their places are read where they
    lie in ``rows``, so that the one task that learns holds them only once."""
    model = FollowTheLeader()
    order = pc.sort_indices(rows, [("turn", "ascending"), ("places", "ascending")]).to_numpy()
    texts = [np.frombuffer(x.as_buffer(), np.int32) for x in rows["places"]]
    labels = rows["label"].to_numpy()
    for _ in range(EPOCHS):
        for k in order:
            model.learn(texts[k], labels[k])
    weights = model.weights(slice(None))
    found = np.flatnonzero(weights)
    return pa.table({"place": found, "weight": weights[found]})


@dataclass
class ToxicityModel:
    """Places with a weight other than zero, and the weights."""

    places: np.ndarray
    weights: np.ndarray

    def score(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
        """``id_col``, ``text`` if asked for, and ``score``, from 0 to 1, for every
        row. NULL counts as an empty text, which scores what texts without any
        feature do."""
        given = [id_col, "text"] if with_text else [id_col]
        shared = documents.sparkSession.sparkContext.broadcast((self.places, self.weights))

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(FEATURES + 1)
            table[shared.value[0]] = shared.value[1]
            for batch in batches:
                for at, offsets, data in text_chunks(batch.column(1)):
                    total = [table[own].sum() for own in features(hash_words(offsets, data, LETTERS))]
                    yield pa.record_batch([*(batch.column(k).slice(at, len(total)) for k in range(len(given))),
                                           logistic(np.array(total) + table[-1])], names=[*given, "score"])

        kind = documents.schema[id_col].dataType.simpleString()
        return documents.select(id_col, F.col(text_col).alias("text")).mapInArrow(scores, f"`{id_col}` {kind}, {'text string, ' * with_text}score double")


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns from up to about ``sample_rows`` documents with a label of 0 or 1.

    Rows without an id, a text or a label teach nothing. Without labelled rows
    every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    known = bounded_sample(known.dropDuplicates(["id"]), "id", sample_rows)
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(known), "id").select(F.xxhash64(F.lit("order"), "id").alias("turn"), F.col("label").cast("int"), "text")
            .mapInArrow(_places, "turn long, label int, places binary").withColumn("model", F.lit(0)))
    found = rows.groupBy("model").applyInArrow(_learn, "place long, weight double").toPandas()
    return ToxicityModel(found.place.to_numpy(), found.weight.to_numpy())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four in five:
    ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scores = fit(documents, labels.where(~held_out())).score(documents)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
