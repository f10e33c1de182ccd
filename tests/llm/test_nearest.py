"""Nearest vectors against brute force."""

import numpy as np
import pytest

from recordaudit.llm import nearest


@pytest.mark.parametrize("chunk", [nearest.CHUNK, 50])
def test_recall(spark, data_root, monkeypatch, chunk):
    monkeypatch.setattr(nearest, "CHUNK", chunk)
    monkeypatch.setattr(nearest, "QUERY_CHUNK", chunk // 5)
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids, v = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = {}
    for r in nearest.nearest_report(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in np.flatnonzero(ids % 100 == 0):
        d = np.sqrt(((v - v[q]) ** 2).sum(axis=1))
        want = [(d[i], ids[i]) for i in np.lexsort((ids, d)) if i != q][:10]
        assert len(got[ids[q]]) == 10 and got[ids[q]] == sorted(got[ids[q]])
        hits += len({i for _, i in want} & {i for _, i in got[ids[q]]})
    assert hits >= 0.95 * 10 * len(got)


def test_full_results(spark):
    """Small tables, outliers, copies and repeated rows; the vectors are made up for the test."""
    rng = np.random.default_rng(8)
    crowd = rng.standard_normal((6, 16))[rng.integers(0, 6, 1500)] + 0.05 * rng.standard_normal((1500, 16))
    tables = [rng.standard_normal((n, 16)) for n in (7, 20, 60, 500)]
    tables += [np.concatenate((crowd, 40 * rng.standard_normal((15, 16)))), np.repeat(rng.standard_normal((30, 16)), 20, axis=0)]
    for v in tables:
        rows = [(i, x) for i, x in enumerate(v.tolist())]
        df = spark.createDataFrame(rows + rows[:5] * 12, "vec_id long, embedding array<double>")
        asked = range(0, len(v), max(1, len(v) // 100)) if len(v) < 1500 else [3, 700, *range(1500, 1515)]
        got, hits = {}, 0
        for r in nearest.nearest(df, nearest.F.col("vec_id").isin(list(asked))).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        k = min(10, len(v) - 1)
        for q in asked:
            assert len(set(got[q]) - {q}) == len(got[q]) == k
            d = np.sqrt(((v - v[q]) ** 2).sum(axis=1))
            hits += (d[got[q]] <= np.sort(d)[k] + 1e-9).sum()
        assert hits >= 0.95 * k * len(asked)


def test_lists_are_balanced():
    """A third of the vectors are copies of one, and the others lie in clusters of very different size."""
    rng = np.random.default_rng(3)
    rows = 5 * rng.standard_normal((5, 8))[np.minimum(4, rng.geometric(0.6, 4000) - 1)] + rng.standard_normal((4000, 8))
    centroids = nearest.balanced_centroids(np.concatenate((rows, np.repeat(rows[:1], 2000, axis=0))), 32)
    sizes = np.bincount(nearest.distances(rows, centroids).argmin(axis=1), minlength=32)
    assert len(centroids) == 32 and sizes.max() <= 3 * 4000 / 32 and sizes.min() > 0
    assert len(nearest.balanced_centroids(np.repeat(rows[:3], 9, axis=0), 32)) == 3


def test_odd_rows(spark):
    vectors = [[1.0, 0.0], [1.0, 0.0], [1.0, 0.0], None, [0.0, 0.0], [float("inf"), 1.0], [None, 1.0], [1.0, 2.0, 3.0]]
    df = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, list int")
    got = [tuple(r) for r in nearest.nearest(df, nearest.F.col("vec_id") != 2).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (1, 1, 0, 0.0), (1, 2, 2, 0.0)]
    assert nearest.nearest(df.limit(0), nearest.F.lit(True)).count() == 0
