"""Near duplicates against brute force; texts and vectors are made up for the test."""

import numpy as np
import xxhash

from recordaudit.llm.components import connected_components
from recordaudit.llm.simhash import fingerprint, near_duplicates
from recordaudit.llm.vector_duplicates import near_duplicate_vectors


def components(nodes, links):
    to = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            to[a] = to[b] = min(to[a], to[b])
    return to


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 7), (200, 201), (201, 202), (202, 200), (5, 5), (300 + 1, 300)] * 2
    got = connected_components(spark.createDataFrame(links, "x long, y long"))
    want = components({n for p in links for n in p}, links)
    assert {r.node: r.component for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash(spark):
    rng = np.random.default_rng(2)
    base = [" ".join(rng.choice(["Ab", "cd", "é", "fg", "hi\x1c"], 400)) for _ in range(12)]
    texts = [None, "", " \n", "one", "One two", "a b c", *base, *base[:4], *[t + " end" for t in base], *[t.upper() for t in base[:2]]]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")).collect()
    want = [plain_fingerprint(t) for t in texts]
    assert all(fingerprint(t) % (1 << 64) == w for t, w in zip(texts, want, strict=True))
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (want[i] ^ want[j]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in got} == components(range(len(texts)), near) and len(near) > 10
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((30, 16))
    rows = [centre[i % 30] + 0.15 * rng.standard_normal(16) * (i % 3) for i in range(400)]
    label = [None if i % 50 == 7 else i % 2 for i in range(400)]
    rows = [[float(np.float32(x)) for x in r] for r in rows]
    rows += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    label += [1] * 6
    table = [(i, r, n, i) for i, (r, n) in enumerate(zip(rows, label, strict=True))]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, node long")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(df).collect()}
    v = np.array(rows[:400])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = [(i, j) for i in range(400) for j in range(i) if label[i] is not None and label[i] == label[j] and v[i] @ v[j] >= 0.93]
    near.append((405, 404))
    n = np.bincount(np.array(near).ravel(), minlength=406)
    to = components(range(406), near)
    assert got == {i: (n[i], to[i]) for i in range(406)}
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_repeated_vector_rows(spark):
    rows = [(1, [1.0, 2.0], 0)] * 3 + [(2, [1.0, 2.1], 0), (3, None, 0), (3, None, 0), (4, [1.0, 2.0], None), (None, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r[c] or 0 for c in ("vec_id", "n_links", "component_id")) for r in near_duplicate_vectors(df).collect())
    assert got == [(0, 0, 0), *[(1, 3, 1)] * 3, (2, 3, 1), (3, 0, 3), (3, 0, 3), (4, 0, 4)]


def test_large_crowded_label(spark):
    """8,000 vectors that resemble each other, 500 of them with a near copy."""
    rng = np.random.default_rng(9)
    v = rng.standard_normal((7500, 64)) + 2 * rng.standard_normal(64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    away = rng.standard_normal((500, 64))
    away -= (away * v[:500]).sum(axis=1, keepdims=True) * v[:500]
    v = np.concatenate((v, 0.935 * v[:500] + np.sqrt(1 - 0.935**2) * away / np.linalg.norm(away, axis=1, keepdims=True)))
    df = spark.createDataFrame([(i, x, 1) for i, x in enumerate(v.tolist())], "vec_id long, embedding array<double>, label int")
    to = {r.vec_id: r.component_id for r in near_duplicate_vectors(df).collect()}
    a, b = np.nonzero(np.triu(v @ v.T >= 0.93, 1))
    recall = np.mean([to[i] == to[j] for i, j in zip(a.tolist(), b.tolist(), strict=True)])
    assert len(a) >= 500 and recall >= 0.98, recall
