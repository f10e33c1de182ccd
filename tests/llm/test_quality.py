"""The quality model: pair identity, held-out accuracy, odd rows."""

from itertools import combinations

import numpy as np

from recordaudit.llm import quality


def test_pair_sum_identity():
    rng = np.random.default_rng(8)
    model, index, value = rng.standard_normal((50, 4)), np.array([3, 7, 7, 20, 49]), rng.standard_normal(5)
    want = sum(model[i, 0] * x for i, x in zip(index, value, strict=True))
    want += sum(model[index[a], 1:] @ model[index[b], 1:] * value[a] * value[b] for a, b in combinations(range(5), 2))
    assert np.isclose(quality.margin(model, index, value)[0], want)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = quality.quality_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    right = lambda label: np.mean([r.predicted == label for r in rows if r.quality == label])
    assert len(rows) > 200 and right(1) > 0.97 and right(0) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b")], "doc_id long, text string")
    model = quality.fit_on(docs, docs.select("doc_id", quality.F.lit(1).alias("quality")).limit(0))
    scores = [r[0] for r in docs.select(quality.quality_score(spark, model)).collect()]
    assert scores == [0.5] * 4
    assert docs.limit(0).select(quality.quality_score(spark, model)).count() == 0


def test_clashing_names_and_repeated_labels(spark):
    rows = [(i, "good plain words here" if i % 2 else "BAD $$$ !!! ***", "x", "y", 3) for i in range(40)]
    docs = spark.createDataFrame([*rows, *rows[:5], (None, None, None, None, None)], "doc_id long, text string, label string, draw string, model int")
    labels = spark.createDataFrame([(i, i % 2, "z") for i in range(40)] + [(1, 1, "z"), (None, 1, "z"), (7, None, "z")], "doc_id long, quality int, text string")
    model = quality.fit_on(docs, labels)
    scored = docs.withColumn("score", quality.quality_score(spark, model)).where("doc_id is not null").collect()
    assert len(scored) == 45 and all((r.score > 0.5) == bool(r.doc_id % 2) for r in scored)
    assert quality.fit_on(docs.limit(0), labels).shape == model.shape
