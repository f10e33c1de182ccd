"""Whitening against numpy, with repeated and unusable vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordaudit.llm.whitening import GRID, SHIFT, grid_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n string, index string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", "clash", "clash") for i, v in enumerate(vectors)], SCHEMA)


def test_matches_numpy(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(120, 6)) @ draw.normal(size=(6, 6))
    rows = [[float(c) for c in v] for v in [*vectors, *([vectors[0]] * 50)]]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    got = {r.id: r for r in whiten(grid_vectors(table(spark, rows + odd)), 4).collect()}
    assert set(got) == set(range(170))
    x = np.floor(np.array(rows, np.float32).astype(float) * GRID).astype(np.int64) + SHIFT
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = (fit * n - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = (x * n - total) / n @ axes[:, :4] / np.sqrt(values[:4])
    white = np.array([got[i].whitened for i in range(170)])
    signs = np.sign((white * want).sum(0))
    assert np.allclose(white, want * signs, atol=1e-9)
    assert [got[i].deviation for i in range(170)] == ((x * n - total) ** 2).sum(1).tolist()
    assert np.allclose(got[0].explained, values[:4] / values.sum()) and got[0].n == n
    assert got[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0], [5.0, 2.0]], 1)])
def test_only_directions_that_vary(spark, vectors, components):
    rows = whiten(grid_vectors(table(spark, vectors))).select(F.size("whitened")).collect()
    assert [r[0] for r in rows] == [components] * (len(vectors) if components else 0)
