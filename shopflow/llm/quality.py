"""Tells well-formed prose from junk without labels.

Several rules of thumb each vote that a text is good, bad or, more often, don't
vote. They overlap and err. Expectation-maximisation estimates from how often
they agree how reliable each one is, and with that how likely each combination
of votes belongs to a good text. These likelihoods then teach a linear model
that looks at the shape of the text, so that it also judges texts on which no
rule votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.sampling import bounded_sample
from shopflow.llm.toxicity import logistic
from shopflow.llm.words import hash_words, text_chunks

SAMPLE_ROWS = 12_000
ROUNDS = 100
FEATURES = 1 << 14
PASSES, RATE, SHRINK = 5, 0.5, 1e-5


def _among(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


RULES = ("symbols", "spaces", "capitals", "repeated_lines", "sentence_ends", "digits", "length")
_KINDS = [_among("#$%&*+<=>@[]^_`{|}~\\"), _among(" \n\t"), _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _among(".!?"), _among("0123456789")]


def votes(texts: pa.Array) -> np.ndarray:
    """A row for each text and a column for each rule: 1 for good, 0 for bad, -1
    for no vote. Shares are of the text's bytes."""
    found = [np.empty((0, len(RULES)), dtype=int)]
    vote = lambda good, bad: np.where(good, 1, np.where(bad, 0, -1))
    for _, offsets, data in text_chunks(texts):
        size = np.maximum(np.diff(offsets), 1)
        before = [np.concatenate([[0], np.cumsum(kind[data])]) for kind in _KINDS]
        symbols, spaces, capitals, ends, digits = ((n[offsets[1:]] - n[offsets[:-1]]) / size for n in before)
        lines = [data[a:b].tobytes().split(b"\n") for a, b in zip(offsets[:-1], offsets[1:])]
        n_lines = np.array([len(x) for x in lines])
        repeated = 1 - np.array([len(set(x)) for x in lines]) / n_lines
        found.append(np.stack([
            vote(symbols < 0.002, symbols > 0.03),
            vote((spaces > 0.1) & (spaces < 0.25), (spaces < 0.05) | (spaces > 0.4)),
            vote((capitals > 0.003) & (capitals < 0.06), capitals > 0.3),
            vote((n_lines > 3) & (repeated == 0), repeated > 0.3),
            vote((ends > 0.002) & (ends < 0.04), (ends > 0.1) | ((ends == 0) & (size > 200))),
            vote(False, digits > 0.2),
            vote(size > 600, size < 30)], axis=1))
    return np.concatenate(found)


PLACES = 3 ** np.arange(len(RULES))


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's combination of votes as one number."""
    for batch in batches:
        yield pa.record_batch({"code": (votes(batch.column(0)) + 1) @ PLACES})


def reliability(table: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From distinct combinations of votes and how often each occurs: how likely
    each is good, and for each rule the share of right votes on good and bad."""
    cast, yes = table >= 0, table == 1
    right = np.full((2, table.shape[1]), 0.8)
    good = 0.7
    for _ in range(ROUNDS):
        for_good = np.log(good) + (cast * np.where(yes, np.log(right[0]), np.log(1 - right[0]))).sum(axis=1)
        for_bad = np.log(1 - good) + (cast * np.where(yes, np.log(1 - right[1]), np.log(right[1]))).sum(axis=1)
        likely = logistic(for_good - for_bad)
        sure = np.stack([likely, 1 - likely]) * times
        hit = np.stack([sure[0] @ (cast & yes), sure[1] @ (cast & ~yes)])
        right = np.clip((hit + 8) / (sure @ cast + 10), 0.5, 0.999)  # a rule is never taken to mean its opposite
        good = np.clip(sure[0].sum() / max(times.sum(), 1), 0.01, 0.99)
    return likely, right


_SHAPE = np.arange(256, dtype=np.uint8)
for _first, _last, _as in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0")):
    _SHAPE[ord(_first):ord(_last) + 1] = ord(_as)
_SHAPE[128:] = ord("a")


def shapes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Of a few texts at once: the first one's index, and for all the hashed
    shapes of their words (``Ab1;`` is that of ``Model42;``) as places, shares of
    the text's words, and where each text's begin."""
    for at, offsets, data in text_chunks(texts):
        shape = _SHAPE[data]
        kept = np.ones(len(shape), dtype=bool)
        kept[1:] = shape[1:] != shape[:-1]
        kept[offsets[:-1][offsets[:-1] < len(shape)]] = True
        before = np.concatenate([[0], np.cumsum(kept)])
        # Upper case stays apart from lower case, which hashing would join.
        words = hash_words(before[offsets], np.where(shape == ord("A"), ord("0") - 1, shape).astype(np.uint8)[kept])
        keys, n = np.unique(words.text * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64), return_counts=True)
        first = np.searchsorted(keys, np.arange(len(words) + 1) * FEATURES)
        share = np.sqrt(n / np.maximum(np.diff(words.first), 1)[keys // FEATURES])
        yield at, keys % FEATURES, share, first


def _learn(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["place", "id"])
    weights, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    texts = [(np.append(places[a:b], FEATURES), np.append(share[a:b], 1.0))
             for _, places, share, first in shapes(pa.array(rows.text, pa.string())) for a, b in zip(first[:-1], first[1:])]
    for _ in range(PASSES):
        for (at, share), likely in zip(texts, rows.likely):
            gradient = (logistic(weights[at] @ share) - likely) * share + SHRINK * weights[at]
            seen[at] += gradient**2
            weights[at] -= RATE * gradient / np.sqrt(seen[at])
    return pd.DataFrame({"place": np.arange(FEATURES + 1), "weight": weights})


def score_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher is better), ``kept`` (0.5 or more)
    and ``likely``, what the rules' votes alone say, for every row.

    Votes are counted over all documents; the linear model is fitted on about
    ``sample_rows`` of them. NULL counts as an empty text.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = texts.select("text").mapInArrow(_codes, "code long").groupBy("code").count().toPandas()  # at most 3 ** len(RULES) rows
    codes = counted["code"].to_numpy(int)
    table = np.full(3 ** len(RULES), 0.5)
    table[codes], _ = reliability(codes[:, None] // PLACES % 3 - 1, counted["count"].to_numpy(float))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("likely", pa.array(table[(votes(batch.column(1)) + 1) @ PLACES]))

    kind = documents.schema[id_col].dataType.simpleString()
    sample = bounded_sample(texts.where("id is not null"), "id", sample_rows).mapInArrow(judged, f"id {kind}, text string, likely double")
    learned = (sample.withColumn("place", F.xxhash64(F.lit("order"), "id")).withColumn("model", F.lit(0))
               .groupBy("model").applyInPandas(_learn, "place long, weight double").toPandas())
    weights = np.zeros(FEATURES + 1)
    weights[learned.place.to_numpy(int)] = learned.weight
    shared = spark.sparkContext.broadcast(weights)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in judged(batches):
            for at, places, share, first in shapes(batch.column(1)):
                total = np.concatenate([[0.0], np.cumsum(shared.value[places] * share)])
                score = logistic(total[first[1:]] - total[first[:-1]] + shared.value[-1])
                yield pa.record_batch([batch.column(0).slice(at, len(score)), score, score >= 0.5, batch.column(2).slice(at, len(score))],
                                      names=[id_col, "score", "kept", "likely"])

    return texts.mapInArrow(scores, f"`{id_col}` {kind}, score double, kept boolean, likely double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
