"""The tree of halves against the library's own encoding, on texts made up for these tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from recordaudit.llm.byte_pairs import byte_pair_round_trip, decode, decoded, encode, encoded, vocabulary
from recordaudit.llm.tokens import tokenizer_file

PARTS = ["'s", "'", "'re", "r", "e", "l", " ", "  ", "\n", "\t", " ", "\x1c", "a", "word", " word", "12", "3", ".", ",",
         "...", "—", "é", "ß", "漢字", "。", "、", "🙂", "́", "\r\n", "it'll", "x" * 40, " " * 30, "=" * 30]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("leaf", [1, 2, 7, 50])
def test_any_cut_gives_the_same_ids(ranks, leaf):
    vocab, draw = vocabulary(ranks), random.Random(leaf)
    for _ in range(400):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randint(0, 60)))
        ids = encode(vocab, text, leaf=leaf)
        assert ids.tolist() == vocab.encode_ordinary(text), repr(text)
        assert decode(vocab, ids) == text.encode()


def test_endless_words_and_names_of_special_tokens(ranks):
    vocab = vocabulary(ranks)
    for text in ("ab" * 100_000, " " * 50_000 + "x", "<|endoftext|> " * 300):
        assert encode(vocab, text).tolist() == vocab.encode_ordinary(text)
    assert decode(vocab, encode(vocab, "ab" * 100_000)) == b"ab" * 100_000


def test_columns_keep_odd_rows(spark, ranks):
    rows = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (2, "a b", "z"), (2, "a b", "z")], "doc_id int, text string, ids string")
    ids = encoded(F.col("text"), ranks)
    got = rows.select("doc_id", "ids", ids.alias("packed"), decoded(ids, ranks).alias("back")).collect()
    assert [bytes(r.back) for r in got] == [b"", b"", b"a b", b"a b"]
    assert rows.limit(0).select(ids).collect() == []


def test_round_trip_of_all_documents(spark, data_root, ranks):
    tables, vocab = os.path.join(data_root, "odd"), vocabulary(ranks)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()}
    rows = byte_pair_round_trip(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = vocab.encode_to_numpy(texts[r.doc_id], disallowed_special=())
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
