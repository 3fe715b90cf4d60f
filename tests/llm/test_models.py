"""Language and toxicity models on made-up texts with known answers."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import language, toxicity
from shopflow.llm.words import hash_words, text_chunks

WORDS = {"aa": "lorem ipsum dolor amet ut labore".split(), "bb": "kyu wxo ßtü kwy üxk".split()}


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents in two made-up languages; some hold a word that makes them toxic."""
    rng, rows = random.Random(3), []
    for i in range(1200):
        lang = rng.choice(["aa", "bb"])
        words = rng.choices(WORDS[lang], k=rng.choice([5, 30]))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "Nasty!"
        rows.append((i, " ".join(words), lang, int(i % 4 == 0)))
    rows += [(2000, None, "aa", 1), (2001, "", None, None), (2002, "123 ++", "bb", 0), (2003, "ipsu wyxk kyx üxkk", None, None), (None, "dolor", "aa", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_language(documents):
    found = {r.doc_id: r for r in language.fit(documents.where("doc_id % 5 != 0")).predict(documents).collect()}
    truth = {r.doc_id: r.lang for r in documents.where("doc_id < 2000").collect()}
    assert len(found) == 1205 and all(found[i].lang_pred == lang for i, lang in truth.items())
    assert [found[i].lang_pred for i in (2000, 2001, 2002, 2003, None)] == ["und", "und", "und", "bb", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_without_known_rows(documents):
    nothing = language.fit(documents.limit(0))
    assert {r.lang_pred for r in nothing.predict(documents).collect()} == {"und"}


def test_toxicity(documents):
    model = toxicity.fit(documents.where("doc_id % 5 != 0"), documents.select("doc_id", "toxic"))
    found = {r.doc_id: r.score for r in model.score(documents).collect()}
    right = [(found[i] >= 0.5) == (i % 4 == 0) for i in range(1200) if i % 5 == 0]
    assert sum(right) > 0.95 * len(right) and len(found) == 1205
    assert found[2000] == found[2001] < 0.5


def test_toxicity_without_labels(documents):
    model = toxicity.fit(documents, documents.select("doc_id", "toxic").limit(0))
    assert {r.score for r in model.score(documents).collect()} == {0.5}


def most_memory(run) -> float:
    """Megabytes that numpy and Python hold at most while ``run`` goes on."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_toxicity_is_learned_without_copies_of_the_texts():
    """Made-up texts of 20,000 words: 24 MB of places more take hardly more memory."""
    rng = np.random.default_rng(1)

    def learn(texts: int) -> None:
        places = [rng.integers(0, toxicity.FEATURES, 20_000, dtype=np.int32).tobytes() for _ in range(texts)]
        rows = pa.table({"turn": np.arange(texts), "label": np.arange(texts, dtype=np.int32) % 2, "places": pa.array(places, pa.binary())})
        del places
        taken.append(most_memory(lambda: toxicity._learn(rows)))

    taken = []
    learn(10)
    learn(310)
    assert taken[1] - taken[0] < 4


def test_words_of_a_large_column_are_hashed_in_little_memory():
    texts = pa.array(["some made-up words " * 100] * 4000)
    assert texts.nbytes > 7e6
    assert most_memory(lambda: sum(len(hash_words(offsets, data)) for _, offsets, data in text_chunks(texts))) < 50
