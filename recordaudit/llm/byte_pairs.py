"""Byte-level BPE by tree reduction: texts are encoded in halves, and halves are joined at their seam.

A text is cut in the middle until its parts are short, wherever the cuts fall.
Two neighbours are joined by encoding anew a window around the cut, which grows
until on both sides it ends where the split pattern always ends a match: behind
a visible character in front of a space or line break, and behind a letter in
front of a punctuation mark. Matches depend on the text behind their start only,
so all tokens outside such a window are those of the joined text. Joining is
associative: the tree's shape does not change the ids. Decoding concatenates the
bytes of halves.

A null text counts as empty and has no ids, and neither have empty texts. A long
text without such places (one endless word) is encoded whole at every level of
the tree, in time that grows little faster than its length. Each row is encoded on its
own, so repeated rows and empty tables need no care, and further columns stay.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from recordaudit.llm.tokens import tokenizer_file
from recordaudit.sources.tables import read_table

#: What is encoded separately: words with a space in front, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Behind these characters every match of the split pattern ends.
ENDS_MATCH = re.compile(r"\S(?=[ \n])|[A-Za-zぁ-ゖァ-ヺ一-龥](?=[,.;:!?。，、！？])")
#: Characters that are encoded without a further cut, ids that are decoded so, and the first window's reach.
LEAF, LEAF_IDS, REACH = 1024, 4096, 32


@functools.cache
def vocabulary(ranks_path: str) -> tiktoken.Encoding:
    """This worker's vocabulary of a rank file."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def window(text: str, start: int, cut: int, end: int) -> tuple[int, int]:
    """The smallest stretch around ``cut`` found by doubling, outside which tokens of both sides stay."""
    first, last, reach = start, end, REACH
    while reach < cut - start:
        places = [m.end() for m in ENDS_MATCH.finditer(text, cut - reach, cut) if m.end() < cut]
        if places:
            first = places[-1]
            break
        reach *= 2
    reach = REACH
    while reach < end - cut:
        place = ENDS_MATCH.search(text, cut, cut + reach)
        if place:
            last = place.end()
            break
        reach *= 2
    return first, last


def encode(vocab: tiktoken.Encoding, text: str, start: int = 0, end: int | None = None, leaf: int = LEAF) -> np.ndarray:
    """Ids of ``text[start:end]``."""
    end = len(text) if end is None else end
    if end - start <= leaf:
        return vocab.encode_to_numpy(text[start:end], disallowed_special=())
    cut = (start + end) // 2
    left, right = encode(vocab, text, start, cut, leaf), encode(vocab, text, cut, end, leaf)
    first, last = window(text, start, cut, end)
    old_left, old_right, new = (len(vocab.encode_ordinary(text[first:cut])), len(vocab.encode_ordinary(text[cut:last])),
                                vocab.encode_to_numpy(text[first:last], disallowed_special=()))
    return np.concatenate([left[: len(left) - old_left], new, right[old_right:]])


def decode(vocab: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The bytes that ids stand for."""
    if len(ids) <= LEAF_IDS:
        return vocab.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode(vocab, ids[:half]) + decode(vocab, ids[half:])


def encoded(text: Column, ranks_path: str) -> Column:
    """Ids of a text column as little-endian unsigned 32-bit integers, one binary value per text."""

    @pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(ranks_path)
        for texts in batches:
            yield texts.map(lambda t: encode(vocab, t or "").astype("<u4").tobytes())

    return ids_of(F.coalesce(text, F.lit("")))


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes that packed ids stand for; null for null."""

    @pandas_udf("binary")
    def bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(ranks_path)
        for packed in batches:
            yield packed.map(lambda b: None if b is None else decode(vocab, np.frombuffer(b, "<u4")))

    return bytes_of(ids)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of documents encoded and decoded again: token count, and digests of ids and bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", encoded(F.col("text"), ranks).alias("ids"))
    back = docs.select("doc_id", "ids", decoded(F.col("ids"), ranks).alias("bytes"))
    return back.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )
