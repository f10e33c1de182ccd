"""Sampled segmentations: exact chances, distinctness and round trips."""

from collections import Counter

import numpy as np

from recordaudit.llm import segmentations as seg
from recordaudit.llm.tokens import tokenizer_file

TEXTS = [None, "", " ", "a", "the cat  sat\non", "\U0001f600 ñandú", "x" * 3000, "to be or not to be " * 200]


def every_path(text, vocabulary):
    """All segmentations of a short text with their chances, one by one."""
    lattice = seg.Lattice([seg.SPACE + text], vocabulary)
    paths, out = [((), 0, 0.0)], {}
    while paths:
        path, at, p = paths.pop()
        if at == len(text) + 1:
            out[path] = np.exp(p)
        for e in np.flatnonzero(lattice.source == at) if at <= len(text) else ():
            paths.append(((*path, int(lattice.piece[e])), int(lattice.target[e]), p + lattice.log_chance[e]))
    return out


def test_chances():
    vocabulary = seg.pieces(tokenizer_file("piece_bpe_32k.model"), 0.3)
    want = every_path("cats", vocabulary)
    assert np.isclose(sum(want.values()), 1) and len(want) > 5
    n = 6000
    got = seg.sample_block(list(range(n)), ["cats"] * n, vocabulary, 2)
    first, both = Counter(tuple(g[0][2]) for g in got), Counter((tuple(g[0][2]), tuple(g[1][2])) for g in got)
    for a, p in want.items():
        assert abs(first[a] / n - p) < 5 * np.sqrt(p / n) + 1e-3
        for b, q in want.items():  # without replacement, the second is drawn from the rest
            chance = 0 if a == b else p * q / (1 - p)
            assert abs(both[a, b] / n - chance) < 5 * np.sqrt(chance / n) + 1e-3
    some = seg.sample_block([1], ["cats"], vocabulary, len(want) + 5)[0]
    assert len({tuple(s[2]) for s in some}) == len(want) and len(some) == len(want)


def test_words_that_end_alike_are_weighed_together():
    vocabulary = seg.pieces(tokenizer_file("piece_bpe_32k.model"), 1.0)
    words = [seg.SPACE + w for w in ("station", "nation", "ration", "on", "cat")]
    together = seg.Lattice(words, vocabulary)
    assert len(together.first_edge) - 1 == len({w[n:] for w in words for n in range(len(w))})
    for word, start in zip(words, together.starts, strict=True):
        alone = seg.Lattice([word], vocabulary)
        a, b = (slice(x.first_edge[n], x.first_edge[n + 1]) for x, n in ((together, start), (alone, 0)))
        assert together.piece[a].tolist() == alone.piece[b].tolist()
        assert together.log_chance[a].tolist() == alone.log_chance[b].tolist()


def test_regions_left_out_change_no_sample(monkeypatch):
    vocabulary = seg.pieces(tokenizer_file("piece_bpe_32k.model"), 1.0)
    texts = [" ".join(f"the {n * m} unlikeliest segmentations" for n in range(200)) for m in range(20)]
    few = seg.sample_block(list(range(20)), texts, vocabulary, 5)
    valued = []
    regions = seg.Search.regions
    monkeypatch.setattr(seg.Search, "regions", lambda self, chance, *rest: valued.append(len(chance)) or regions(self, chance, *rest))
    seg.sample_block([0], texts[:1], vocabulary, 1)
    assert sum(valued) < len(few[0][0][2]) / 2
    monkeypatch.setattr(seg, "MOST_NOISE", np.inf)
    every = seg.sample_block(list(range(20)), texts, vocabulary, 5)
    assert [[(p, i, ids.tolist()) for p, i, ids in t] for t in few] == [[(p, i, ids.tolist()) for p, i, ids in t] for t in every]


def test_rows(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids long")
    found = seg.sample_segmentations(docs.repartition(3), model, 3)
    rows = found.withColumn("again", seg.decoded(seg.F.col("ids"), model)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert all(r.again == (TEXTS[r.doc_id] or "") and r.log_inclusion <= 1e-12 for r in rows)
    assert len({(r.doc_id, bytes(r.ids)) for r in rows}) == len(rows)
    alone = {(r.doc_id, r["sample"], bytes(r.ids)) for i in range(len(TEXTS)) for r in seg.sample_segmentations(docs.where(f"doc_id = {i}"), model, 3).collect()}
    assert alone == {(r.doc_id, r["sample"], bytes(r.ids)) for r in rows}
    assert seg.sample_segmentations(docs.limit(0), model).count() == 0


def test_report_decodes_to_the_texts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    text = seg.F.sha2(seg.F.coalesce("text", seg.F.lit("")), 256)
    want = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", text).collect()}
    rows = seg.segmentation_report(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(want) and all(r.decoded_sha256 == want[r.doc_id] for r in rows)


def test_report_samples_and_decodes_in_one_pass(spark, data_root):
    plan = seg.segmentation_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan
