"""Token files and packing against direct encoding; texts are made up for the test."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recordaudit.llm import packing, token_files, tokens
from recordaudit.llm.tokens import TextEncoder, encoder, packed, tokenizer_file

TEXTS = [None, "", " ", "a", "the the  the\n b .,", "Ünïcode wörds, don't! " * 40, "\n \n x <|endoftext|>", "ab" * 3000, "to be or not to be. " * 500]


@pytest.fixture
def docs(spark):
    rows = [(i, t, "clash", i, i) for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start long, piece long").repartition(3)


def direct(file, text, end):
    t = Tokenizer.from_file(tokenizer_file(file))
    t.encode_special_tokens = True
    return packed([*t.encode(text or "", add_special_tokens=False).ids, end])


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_equal_direct_encoding(file, spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()] + TEXTS
    e = encoder(tokenizer_file(file))
    assert all(e.encode(t or "") == e.direct(t or "") for t in texts)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_equal_direct_encoding(file, monkeypatch):
    e = TextEncoder(tokenizer_file(file))
    texts = [*TEXTS, "a\nb c.\nd", "\na", "a\n", "a\n\nb", "a\u00a0\nb", "a\tb\u2003c d", "\x1fa b", "e\u0301 \u0301e x", "a" * 40, "12 3\n4 don't\n's"] * 2
    for size in (1 << 23, 50):  # all texts together, and a few at a time
        monkeypatch.setattr(tokens, "LOOKUP_BYTES", size)
        assert list(e.encode_all(pa.array(texts, pa.string()))) == [e.direct(t or "") for t in texts]
    assert list(e.encode_all(pa.array([], pa.string()))) == []
    lookups = []
    monkeypatch.setattr(e, "_word", lambda w: lookups.append(w) or b"0000")
    list(e.encode_all(pa.array(["unseenword " * 9 + "end"], pa.string())))
    assert lookups.count("unseenword") == 1


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_words_and_marks_spare_the_tokenizer(file, monkeypatch):
    e, texts = TextEncoder(tokenizer_file(file)), pa.array(["One tree$$$ grëw,%%% then fell.***\nAll", "fell.*** then grëw,%%% One"])
    want = [e.direct(t) for t in texts.to_pylist()]
    for remembered in (3, 500):
        monkeypatch.setattr(tokens, "REMEMBERED", remembered)
        assert [list(e.encode_all(texts)) for _ in range(3)] == [want] * 3
        assert len(e.known[0]) == len(e.known[1]) <= remembered
    asked, direct = [], e.direct
    monkeypatch.setattr(e, "direct", lambda text: asked.append(text) or direct(text))
    list(e.encode_all(pa.array(["so tree$$$ green.%%% and tall"])))
    assert set(asked) <= {"$$$", ".%%%"}


def test_unused_memory_is_released(monkeypatch):
    e, released = TextEncoder(tokenizer_file("word_bpe_49k.json")), []
    pool = type("Pool", (), {"release_unused": lambda self: released.append(self)})()
    monkeypatch.setattr(tokens.pa, "default_memory_pool", lambda: pool)
    assert len(list(e.encode_all(pa.array(["a b", None])))) == 2 and len(released) == 1


def test_re_pair_round_trip():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 5, 5000), np.zeros(999, int), np.tile([1, 2, 3, 1, 2], 400), rng.integers(0, 50000, 300)):
        sizes = np.array([0, 100, len(ids) - 150, 50])
        symbols, counts, rules, lengths = token_files.compress(ids, sizes)
        ends, want = np.cumsum(counts), np.cumsum(sizes)
        for i in range(4):  # every document alone
            part = symbols[ends[i] - counts[i] : ends[i]]
            assert token_files.expand(part, rules).tolist() == ids[want[i] - sizes[i] : want[i]].tolist()
        if len(rules):
            assert [len(token_files.expand(np.array([token_files.FIRST_RULE + i], np.uint32), rules)) for i in range(len(rules))] == lengths.tolist()


def test_token_files(spark, docs, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/t", tokenizer_file("byte_bpe_50k.json"))
    got, start = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("doc_id").collect(), 0
    for i, (row, text) in enumerate(zip(got, TEXTS * 3, strict=True)):
        assert (row.doc_id, row.start, bytes(row.ids)) == (i, start, direct("byte_bpe_50k.json", text, 0))
        start += len(row.ids) // 4
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/e", tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, f"{tmp_path}/e").count() == 0


def check_layout(rows, capacity=2048):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return 1 - sum(r.length for r in rows) / (capacity * len(by))


def test_packing(spark, docs):
    got = packing.pack(packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json"))).collect()
    check_layout(got)
    for i, text in enumerate(TEXTS * 3):
        parts = sorted((r.start, bytes(r.ids)) for r in got if r.doc_id == i)
        whole = b"".join(p for _, p in parts)
        assert whole == direct("word_bpe_49k.json", text, 1)
        assert [s for s, _ in parts] == [4 and n // 4 for n in np.cumsum([0, *(len(p) for _, p in parts)])[:-1].tolist()]
    assert packing.pack(packing.cut_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json"))).count() == 0


def test_little_padding(spark, data_root):
    rows = packing.packed_sequences(spark, f"{data_root}/sf0.01").collect()
    assert check_layout(rows) < 0.03
    assert all(0 <= r.ids_crc32 < 1 << 32 for r in rows) and zlib.crc32(b"") == 0


@pytest.mark.parametrize("length", [1, 17, 33, 100])
def test_little_padding_of_short_pieces(spark, length):
    pieces = spark.range(0, 9000, 1, 3).select(packing.F.col("id").alias("doc_id"), packing.F.lit(length).cast("long").alias("length"))
    rows = packing.pack(pieces).collect()
    assert sorted(r.doc_id for r in rows) == list(range(9000))
    unused = check_layout(rows) * 2048 * len({r.sequence_id for r in rows})
    assert unused <= 0.05 * 9000 * length + 2048


def test_patterns_hold_every_item_in_few_bins():
    rng = np.random.default_rng(3)
    histogram = {int(s): int(n) for s, n in zip(range(1, 129), rng.integers(1, 5000, 128), strict=True)}
    got, bins = dict.fromkeys(histogram, 0), 0
    for pattern, times in packing.cutting_patterns(histogram, 128):
        assert sum(s * n for s, n in pattern.items()) <= 128
        bins += times
        for s, n in pattern.items():
            got[s] += n * times
    assert got == histogram and bins <= 1.05 * sum(s * n for s, n in histogram.items()) / 128 + 2
