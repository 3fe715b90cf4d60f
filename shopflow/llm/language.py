"""Tells the language of texts, by word first and by letters where that fails.

The model holds, for each language, the log frequency of common words and of
sequences of one to five characters. A word it knows counts with its own
frequencies. Any other word backs off: it counts with the mean of its known
five-character sequences, or if it has none those of four, and so on down.

One language always comes out best, also for a text in none of them. What tells
is how many of its words the language has: ``least_familiar`` learns from
labelled texts how few that may be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.sampling import bounded_sample, held_out
from shopflow.llm.words import LETTERS, hash_words, mix, text_chunks
from shopflow.session import cut_lineage

UNKNOWN = "und"
LONGEST = 5
# Documents of each language that the model is fitted on, at most, and words or
# sequences of each length that it holds.
SAMPLE_ROWS = 4_000
ENTRIES = 50_000
SMOOTHING = 0.5
# A text needs this share of the familiar words that all but this share of the
# texts in its language have.
LEAST_SHARE, ODD_TEXTS = 2 / 3, 0.01
# Familiar words counted on top, so that a word or two decide nothing.
GIVEN_WORDS = 2


@dataclass
class Vocabulary:
    """The distinct words of a few texts: their hashes, how often each text has
    which, and the words themselves."""

    hashes: np.ndarray
    text: np.ndarray
    word: np.ndarray
    strings: list[bytes]


def vocabularies(texts: pa.Array) -> Iterator[tuple[int, int, Vocabulary]]:
    for at, offsets, data in text_chunks(pc.utf8_lower(texts)):
        words = hash_words(offsets, data, LETTERS)
        hashes, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        strings = [data[a:b].tobytes() for a, b in zip(words.starts[first], words.ends[first])]
        yield at, len(words), Vocabulary(hashes, words.text, word, strings)


def sequences(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sequences of ``length`` characters in words, the space at
    either end included, and the index of the word of each."""
    text = b" " + b" ".join(strings) + b" "
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    space = codes == 32
    word = np.cumsum(space) - 1
    n = max(0, len(codes) - length + 1)
    total = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(0x100000001B3) + codes[k:k + n]
    inner = ~space[:n] if length == 1 else np.ones(n, dtype=bool)
    for k in range(1, length - 1):
        inner &= ~space[k:k + n]
    owner = word[np.minimum(np.arange(n) + space[:n], len(codes) - 1)]
    return mix(total[inner]), owner[inner]


def _counts(languages: list[str]):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = np.array([languages.index(x.as_py()) for x in batch.column(0)])
            for at, _, found in vocabularies(batch.column(1)):
                of = language[found.text + at]
                for k in range(len(languages)):
                    times = np.bincount(found.word[of == k], minlength=len(found.hashes))
                    for length in range(LONGEST + 1):
                        keys, owner = sequences(found.strings, length) if length else (found.hashes, np.arange(len(times)))
                        keys, place = np.unique(keys, return_inverse=True)
                        n = np.bincount(place, times[owner], minlength=len(keys)).astype(np.int64)
                        yield pa.record_batch({"length": np.full((n > 0).sum(), length), "key": keys[n > 0].view(np.int64),
                                               "language": np.full((n > 0).sum(), k), "n": n[n > 0]})
    return counts


@dataclass
class LanguageModel:
    """Log frequencies by language of words (length 0) and of sequences."""

    languages: list[str]
    keys: list[np.ndarray]
    weights: list[np.ndarray]
    # The log frequency, by language, of a word that the language doesn't have.
    absent: np.ndarray

    def look_up(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is known, and the weights of those that are."""
        keys = self.keys[length]
        if not len(keys):
            return np.zeros(len(hashes), dtype=bool), np.empty((0, len(self.languages)))
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, self.weights[length][at[known]]

    def word_weights(self, found: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """The weights of words by language, and whether the language has them."""
        weights = np.zeros((len(found.hashes), len(self.languages)))
        known, own = self.look_up(0, found.hashes)
        weights[known] = own
        familiar = known[:, None] & (weights > self.absent)
        left = np.flatnonzero(~known)
        for length in range(LONGEST, 0, -1):
            if not len(left):
                break
            hashes, owner = sequences([found.strings[i] for i in left], length)
            known, own = self.look_up(length, hashes)
            n = np.bincount(owner[known], minlength=len(left))
            for k in range(len(self.languages)):
                total = np.bincount(owner[known], own[:, k], minlength=len(left))
                weights[left[n > 0], k] = total[n > 0] / n[n > 0]
            left = left[n == 0]
        return weights, familiar

    def predict(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
        """``id_col``, ``text`` if asked for, ``lang_pred``, ``score``, the language's share of the
        likelihood, and ``familiar``, the share of the words that the language
        is known to have (``GIVEN_WORDS`` more included), for every row. A text that is NULL or has no letter is
        ``und`` with 0 for both, as all are if the model knows no language."""
        given = [id_col, "text"] if with_text else [id_col]
        shared = documents.sparkSession.sparkContext.broadcast(self)

        def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            names = np.array([*model.languages, UNKNOWN], dtype=object)
            for batch in batches:
                letters = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_numpy(zero_copy_only=False)
                for at, n, found in vocabularies(batch.column(1)):
                    weights, familiar = (x[found.word] for x in model.word_weights(found))
                    total = np.stack([np.zeros(n)] + [np.bincount(found.text, w, minlength=n) for w in weights.T], axis=1)[:, 1:]
                    told = letters[at:at + n] & bool(model.languages)
                    best, score, share = np.full(n, len(names) - 1), np.zeros(n), np.zeros(n)
                    if model.languages:
                        likelihood = np.exp(total - total.max(axis=1, keepdims=True))
                        best[told] = total.argmax(axis=1)[told]
                        score[told] = (1 / likelihood.sum(axis=1))[told]
                        own = told[found.text] & familiar[np.arange(len(familiar)), np.minimum(best, len(model.languages) - 1)[found.text]]
                        share = (np.bincount(found.text, own, minlength=n) + GIVEN_WORDS) / (np.bincount(found.text, minlength=n) + GIVEN_WORDS) * told
                    yield pa.record_batch([*(batch.column(k).slice(at, n) for k in range(len(given))), pa.array(names[best], pa.string()), score, share],
                                          names=[*given, "lang_pred", "score", "familiar"])

        kind = documents.schema[id_col].dataType.simpleString()
        return documents.select(id_col, F.col(text_col).alias("text")).mapInArrow(
            predictions, f"`{id_col}` {kind}, {'text string, ' * with_text}lang_pred string, score double, familiar double")

    def least_familiar(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
        """``lang_pred`` and ``least``, the share of familiar words below which a
        text isn't in that language. ``documents`` are labelled ones that the
        model was not fitted on; a language without any has no row."""
        labelled = documents.where(F.col(lang_col).isNotNull()).select(
            F.struct(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).alias("own"), F.col(text_col).alias("text"))
        right = self.predict(labelled, "own").where("own.lang = lang_pred")
        return right.groupBy("lang_pred").agg((F.percentile_approx("familiar", ODD_TEXTS) * LEAST_SHARE).alias("least"))


def fit(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample_rows: int = SAMPLE_ROWS, entries: int = ENTRIES) -> LanguageModel:
    """Learns the ``entries`` commonest words, and sequences of each length, from
    up to about ``sample_rows`` documents of each language. Rows without a text
    or a language teach nothing."""
    known = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    languages = sorted(row.lang for row in known.select("lang").distinct().collect())
    counts = bounded_sample(known, "id", sample_rows, "lang").select("lang", "text").mapInArrow(
        _counts(languages), "length long, key long, language long, n long")
    columns = [F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(languages))]
    sums = cut_lineage(counts.groupBy("length", "key").agg(F.sum("n").alias("n"), *columns))
    top = [sums.where(F.col("length") == k).orderBy(F.desc("n"), "key").limit(entries) for k in range(LONGEST + 1)]
    table = reduce(DataFrame.unionByName, top).toPandas()
    keys, weights, absent = [], [], np.zeros(len(languages))
    for length in range(LONGEST + 1):
        own = table[table.length == length]
        hashes = own.key.to_numpy().astype(np.int64).view(np.uint64)
        n = own[[f"n{k}" for k in range(len(languages))]].to_numpy(dtype=float) + SMOOTHING
        order = np.argsort(hashes)
        keys.append(hashes[order])
        weights.append(np.log(n / n.sum(axis=0))[order] if len(own) else n)
        if length == 0 and len(own):
            absent = np.log(SMOOTHING / n.sum(axis=0))
    return LanguageModel(languages, keys, weights, absent)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four in five of those whose
    language is known: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    predicted = fit(documents.where(~held_out())).predict(documents)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
