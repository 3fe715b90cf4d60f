from __future__ import annotations

import random

import numpy as np

from shopflow.llm.quality import reliability, score_quality


def test_reliability_of_overlapping_rules():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.6
    right = np.array([0.95, 0.85, 0.7, 0.6])
    cast = rng.random((20_000, 4)) < 0.7
    table = np.where(cast, np.where(rng.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]), -1)
    combinations, place, times = np.unique(table, axis=0, return_inverse=True, return_counts=True)
    likely, found = reliability(combinations, times)
    assert np.abs(found.mean(axis=0) - right).max() < 0.05
    assert np.mean((likely[place] >= 0.5) == truth) > 0.85


def test_scores(spark):
    """Made-up prose and junk."""
    rng, rows = random.Random(4), []
    for i in range(400):
        sentences = [" ".join(rng.choices("der ofen war kalt und niemand kam an".split(), k=8)).capitalize() + "." for _ in range(12)]
        rows.append((i, "\n".join(sentences) if i % 3 else " ".join(rng.choices(["x$$$", "###", "A|B|", "%%% y"], k=60))))
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (None, "a")], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in score_quality(docs).collect()}
    assert len(got) == 403 and np.mean([got[i] == bool(i % 3) for i in range(400)]) > 0.98
    assert score_quality(docs.limit(0)).count() == 0
