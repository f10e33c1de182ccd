"""Every stage of the corpus pipeline on odd rows; the texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, cut string, source string, lang string"


@pytest.fixture
def texts():
    rng = random.Random(4)
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(6)]


@pytest.fixture
def labels(spark, tmp_path):
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_odd_and_empty_tables(spark, labels, texts, name, stage):
    rows = [(1, texts[0], "c", None, "en"), (1, texts[0], "c", None, "en"), (2, None, None, None, None), (3, "", "d", "s", "en"), (None, texts[1], "e", "s", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got, none = stage(spark, docs, labels), stage(spark, docs.limit(0), labels)
    assert none.count() == 0 and none.columns == got.columns
    if name != "packing":
        assert got.schema.names == docs.schema.names and {r.cut for r in got.collect()} <= {"c", "d", "e", None}
    else:
        assert got.count() == 5


def test_near_copies_keep_one_of_each_group(spark, texts):
    rows = [(5, texts[0]), (3, texts[0]), (3, texts[0]), (7, texts[1]), (7, texts[1]), (None, texts[0]), (8, texts[2]), (9, None)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text) == [(0, texts[0]), (3, texts[0]), (7, texts[1]), (8, texts[2])]
    assert [r.doc_id for r in kept if r.text is None] == [9]


def test_repeated_passage_goes_from_the_later_text(spark, texts):
    rows = [(2, "before " + texts[0] + " after", "x"), (1, texts[0], "y")]
    got = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, cut string"), "").collect()
    assert {r.doc_id: (r.text, r.cut) for r in got} == {1: (texts[0], "y"), 2: ("before  after", "x")}
