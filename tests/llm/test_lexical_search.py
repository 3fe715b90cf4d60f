"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from shopflow.llm import lexical_search
from shopflow.llm.lexical_search import Best, ball_tree, search, search_tree
from tests.conftest import rows_of_spark

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def every_score(documents, queries, top=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents if doc_id is not None]
    with_terms = [own for _, own in counts if own]
    n, length = len(with_terms), sum(own.total() for own in with_terms)
    holding = Counter(term for own in with_terms for term in own)
    weight = lambda term: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
    rows = Counter()
    for item, text in queries:
        scores = []
        for doc_id, own in counts:
            if own:
                m = 25 + 75 * own.total() * n // length
                scores.append((-sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text)), doc_id))
        rows.update((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score < 0)
    return rows


def made_up(seed=3):
    """Texts of a few frequent and many rare words, with copies, empty ones and odd characters."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "Of", "été", "x1"]) if rng.random() < 0.5 else f"w{int(rng.paretovariate(0.4)) % 400}"
    texts = [" ".join(word() for _ in range(rng.choice([1, 5, 40, 200]))) for _ in range(400)]
    texts[20:60] = [texts[7]] * 40
    texts += [None, "", " .,! ", "\U0001f600 a_b-C", "long " * 50_000]
    queries = [(k, " ".join(texts[k].split()[:12])) for k in range(60, 90)]
    return list(enumerate(texts)), queries + [(100, "the the THE été"), (101, None), (102, "nowhere"), (103, "?!"), (104, "a B c")]


def test_same_as_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_CELLS", 40_000)
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", 8)
    documents, queries = made_up()
    tables = (spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
              spark.createDataFrame(queries, "item_id long, text string"))
    assert rows_of_spark(search(*tables)) == every_score(documents, queries)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 10)
    assert rows_of_spark(search(*tables, top=3)) == every_score(documents, queries, 3)


def test_trees_pass_over_most_documents():
    """With groups of similar documents a query opens few of them."""
    rng = np.random.default_rng(1)
    groups = np.repeat(rng.integers(0, 10**6, (32, 40)) * (rng.random((32, 40)) < 0.2), 64, axis=0).astype(float)
    points = np.minimum(groups + rng.integers(0, 1000, groups.shape), 10**6)
    weights, best = groups[::64] // 1000, Best(32, 10)
    scored = search_tree(ball_tree(points, np.arange(len(points)), np.arange(0, 40, 10)), weights, best)
    assert scored < 0.3 * len(points) * 32
    scores = weights @ points.T
    assert (best.scores == -np.sort(-scores, axis=1)[:, :10]).all()


def test_odd_tables(spark):
    documents = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "a", "x"), (2, None, "x")], "doc_id long, text string, rank string")
    queries = spark.createDataFrame([("q", "a"), ("q", "a"), ("q", "b"), (None, "b")], "item_id string, text string")
    got = [tuple(row)[:3] for row in search(documents, queries).orderBy("item_id", "rank").collect()]
    assert got == [(None, 1, 1), (None, 2, 1), ("q", 1, 1), ("q", 2, 1)]
    assert search(documents.limit(0), queries).count() == 0
    assert search(documents, queries.limit(0)).count() == 0
