"""Repeated passages against brute force; texts are made up for the test."""

import numpy as np
import pytest

from recordaudit.llm import repeated_text
from recordaudit.llm.suffix_sort import sort_windows


def test_windows_are_sorted():
    rng = np.random.default_rng(5)
    data = rng.integers(97, 99, 6000).astype(np.uint8)
    data[1000:2000] = data[3000:4000]
    data[5000:5400] = 97
    starts = rng.permutation(6000 - 99)
    order, new = sort_windows(data, starts, 100)
    text = [data[s : s + 100].tobytes() for s in order]
    assert text == sorted(text) and sorted(order) == sorted(starts)
    assert new.tolist() == [i == 0 or text[i] != text[i - 1] for i in range(len(text))]


def brute(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        runs = int((np.diff(np.concatenate(([False], gone)).astype(int)) == 1).sum())
        out[doc_id] = (bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()), runs)
    return out


@pytest.mark.parametrize("task_segments", [repeated_text.TASK_SEGMENTS, 3])
def test_against_brute_force(spark, monkeypatch, task_segments):
    monkeypatch.setattr(repeated_text, "TASK_SEGMENTS", task_segments)
    monkeypatch.setattr(repeated_text, "SORT_BYTES", 3000)
    rng = np.random.default_rng(6)
    word = lambda n: " ".join("".join(rng.choice(list("abcdé"), 4)) for _ in range(n))
    shared, line = word(60), word(25)
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, shared, (line + "\n") * 5, "y" + "x" * 120 + "z"]
    texts += [word(10) + shared[i : 150 + 7 * i] + word(15) + line * (i % 3) + word(5) for i in range(25)]
    texts += texts[-6:] + [t[:200] + "!" + t[200:] for t in texts[-3:]]
    docs = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, i, "c") for i, t in docs], "doc_id long, text string, start long, cut string").repartition(4)
    got = {r.doc_id: (bytes(r.cut.kept), r.cut.n_removed, r.cut.n_spans) for r in repeated_text.remove_repeats(df).collect()}
    assert got == brute(docs)


@pytest.mark.parametrize("before", ["", "a heading of its own\n"])
def test_repeated_lines_in_one_document(spark, before):
    rng = np.random.default_rng(7)
    line = lambda n: "".join(rng.choice(list("abcdefgh "), n - 1)) + "\n"
    docs = [(n * 10 + i, before + line(n) * (3 + i)) for n in (67, 68, 69, 70, 71, 100) for i in range(4)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (bytes(r.cut.kept), r.cut.n_removed, r.cut.n_spans) for r in repeated_text.remove_repeats(df).collect()}
    assert got == brute(docs)


def test_rows_with_one_id_are_cut_alike(spark):
    df = spark.createDataFrame([(1, "k" + "a b" * 50)] * 2, "doc_id long, text string")
    a, b = repeated_text.remove_repeats(df).collect()
    assert a == b and a.cut.kept.startswith(b"ka b")
    assert repeated_text.remove_repeats(df.limit(0)).count() == 0


def test_rows_without_id_stay_whole(spark):
    text = "ab cd " * 50
    rows = repeated_text.remove_repeats(spark.createDataFrame([(None, text), (None, text), (3, "z" * 150)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.cut.kept)) for r in rows) == [(0, 300), (0, 300), (3, 1)]
