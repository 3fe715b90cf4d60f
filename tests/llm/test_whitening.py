"""Whitening against plain whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopflow.llm.whitening import product_sums, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


@pytest.mark.parametrize("reach", [1, 300, 2**40, 2**62])
def test_product_sums(reach):
    rows = np.random.default_rng(reach % 97).integers(-reach, reach, (131, 5))
    whole = np.concatenate([rows, np.ones((131, 1), int)], axis=1).astype(object)
    assert (product_sums(rows) == whole.T @ whole).all()


def test_same_as_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[100:300] = vectors[5]
    rows = [(k, v.tolist(), "a", "b") for k, v in enumerate(vectors)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(got) == 2000
    for row in got:
        k = 6 - row.component
        want = (x[row.vec_id] - sums / n) @ directions[:, k] / math.sqrt(values[k])
        assert (row.n, row.deviation) == (n, ((n * x[row.vec_id] - sums) ** 2).sum())
        assert abs(row.whitened) == pytest.approx(abs(want), abs=1e-9)
        assert row.explained == pytest.approx(values[k] / values.sum()) and row.identity_error < 1e-9
    first = {row.vec_id: row.whitened for row in got if row.component == 1}
    assert np.std([first[int(np.flatnonzero((x == v).all(axis=1))[0])] for v in fitted]) == pytest.approx(1)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, []), (5, [1.0]), (6, [1.0, None]), (7, [math.nan, 1.0]),
            (8, [math.inf, 1.0]), (None, [-1.0, 0.0])]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    got = whiten(table).collect()
    assert sorted((row.vec_id or 0, row.component, row.n, row.deviation) for row in got) == [
        (0, 1, 3, (3 * 256) ** 2), (1, 1, 3, (3 * 256) ** 2), (2, 1, 3, 0), (2, 1, 3, 0)]
    assert whiten(table.where("vec_id = 2")).collect() == []
    assert whiten(table.limit(0)).collect() == []
    large = spark.createDataFrame([(1, [1e38, 0.0], "", ""), (2, [0.0, 1.0], "", "")], SCHEMA)
    assert {row.deviation for row in whiten(large).collect()} == {None}
