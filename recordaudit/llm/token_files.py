"""Token ids of documents in grammar-compressed files that allow random access.

Documents are dealt to shards by ranges of their id and encoded there. A
shard is written in blocks of about ``BLOCK_TOKENS`` ids. Each block is
compressed by Re-Pair: again and again, frequent pairs of neighbouring symbols
give way to new symbols (nonterminals), until a round hardly shortens the
block. No pair reaches across two documents, so a document keeps a symbol
range of its own and is decoded without touching the rest.

Block files are Parquet tables with a row for each block:

==============  ====================================================================
shard, block    position of the block; both ascend with the document id
doc_ids         its documents in ascending order
doc_tokens      ids of each document
doc_symbols     symbols of each document
symbols         all symbols, unsigned 32-bit little-endian; from ``FIRST_RULE`` on they name rules
rules           two symbols for each rule; a rule refers to earlier ones only
rule_lengths    ids that each rule stands for
==============  ====================================================================

A null text counts as empty and holds just the end id. Documents that share an
id stand next to each other, ordered by text. An empty table gives no blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordaudit.llm.tokens import encoder, packed, tokenizer_file
from recordaudit.session import job_folder
from recordaudit.sources.tables import read_table

BLOCK_TOKENS = 1 << 20
OUT_TOKENS = 1 << 20
FIRST_RULE = 1 << 20
MIN_PAIRS = 8
MIN_SAVING = 0.02
HASH_BITS = 20
BLOCK_SCHEMA = (
    "shard int, block int, doc_ids array<long>, doc_tokens array<int>, doc_symbols array<int>, "
    "symbols binary, rules binary, rule_lengths binary"
)


def compress(ids: np.ndarray, doc_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over one block: (symbols, symbols of each document, rules, ids of each rule)."""
    symbols = ids.astype(np.uint32)
    doc = np.repeat(np.arange(len(doc_tokens), dtype=np.int32), doc_tokens)
    rules, lengths = [np.empty((0, 2), np.uint32)], [np.empty(0, np.uint32)]
    n_rules, saved = 0, len(symbols)
    while len(symbols) > 1 and saved >= MIN_SAVING * len(symbols):
        left, right = symbols[:-1], symbols[1:]
        # Each hash bucket stands for one of its pairs; another pair there gets its turn in a later round.
        bucket = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(32 - HASH_BITS)
        often = np.bincount(bucket, minlength=1 << HASH_BITS) >= MIN_PAIRS
        at = np.flatnonzero(often[bucket] & (doc[:-1] == doc[1:]))
        bucket, pair = bucket[at], left[at].astype(np.uint64) << np.uint64(32) | right[at]
        stands_for = np.zeros(1 << HASH_BITS, np.uint64)
        stands_for[bucket] = pair
        same = stands_for[bucket] == pair
        at, bucket = at[same], bucket[same]
        count = np.bincount(bucket, minlength=1 << HASH_BITS)
        chosen = np.flatnonzero(count >= MIN_PAIRS)
        if not len(chosen):
            break
        chosen, none = chosen[np.argsort(-count[chosen], kind="stable")], len(chosen)
        rank = np.full(1 << HASH_BITS, none, np.int32)
        rank[chosen] = np.arange(none)
        # Where chosen pairs overlap, the more frequent one wins.
        here = np.full(len(symbols) + 1, none, np.int32)
        here[at + 1] = rank[bucket]
        wins = np.flatnonzero((here[1:] < here[:-1]) & (here[1:] <= np.append(here[2:], none)) & (here[1:] < none))
        replaced = np.bincount(here[wins + 1], minlength=none) > 0
        used, new = np.flatnonzero(replaced), (np.cumsum(replaced) - 1)[here[wins + 1]]
        pairs = stands_for[chosen[used]]
        size = np.concatenate(lengths)
        of = lambda s, size=size: np.where(s < FIRST_RULE, 1, np.append(size, 1)[np.where(s < FIRST_RULE, len(size), s - FIRST_RULE)])
        both = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        rules.append(both)
        lengths.append((of(both[:, 0].astype(np.int64)) + of(both[:, 1].astype(np.int64))).astype(np.uint32))
        symbols = symbols.copy()
        symbols[wins] = FIRST_RULE + n_rules + new
        n_rules += len(used)
        stay = np.ones(len(symbols), bool)
        stay[wins + 1] = False
        symbols, doc, saved = symbols[stay], doc[stay], len(wins)
    return symbols, np.bincount(doc, minlength=len(doc_tokens)), np.concatenate(rules), np.concatenate(lengths)


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    while len(symbols) and int(symbols.max()) >= FIRST_RULE:
        rule = symbols >= FIRST_RULE
        place = np.cumsum(rule + 1) - rule - 1
        out = np.empty(len(symbols) + int(rule.sum()), np.uint32)
        out[place] = symbols
        out[place[rule]], out[place[rule] + 1] = rules[symbols[rule] - FIRST_RULE].T
        symbols = out
    return symbols


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode ``docs`` with a tokenizer file, end each document with ``end_id``, and write block files to ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode_all, packed([end_id])
        shard, block, ids, parts = TaskContext.get().partitionId(), 0, [], []

        def row() -> pa.RecordBatch:
            tokens = np.array([len(p) // 4 for p in parts])
            symbols, doc_symbols, rules, lengths = compress(np.frombuffer(b"".join(parts), "<u4"), tokens)
            values = [shard, block, ids, tokens, doc_symbols, symbols.tobytes(), rules.tobytes(), lengths.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, ARROW_BLOCK, strict=True)], schema=ARROW_BLOCK)

        size = 0
        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=True):
                ids.append(doc_id)
                parts.append(tokens + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield row()
                    ids, parts, size, block = [], [], 0, block + 1
        if parts:
            yield row()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


ARROW_BLOCK = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.int32())) for name in ("doc_tokens", "doc_symbols")]
    + [(name, pa.binary()) for name in ("symbols", "rules", "rule_lengths")]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode block files: doc_id, start (ids of all documents before it) and ids (unsigned 32-bit, little-endian)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                symbols, rules = np.frombuffer(block["symbols"], "<u4"), np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
                starts = block["start"] + np.cumsum([0, *block["doc_tokens"]])
                ends, first = np.cumsum(block["doc_symbols"]), 0
                while first < len(ends):  # some documents at a time, to bound what is expanded at once
                    done = int(starts[first] + OUT_TOKENS)
                    last = max(first + 1, int(np.searchsorted(starts, done, "right")) - 1)
                    ids = expand(symbols[ends[first - 1] if first else 0 : ends[last - 1]], rules).tobytes()
                    cut = ((starts[first : last + 1] - starts[first]) * 4).tolist()
                    columns = [block["doc_ids"][first:last], starts[first:last], [ids[a:b] for a, b in zip(cut, cut[1:], strict=False)]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "start", "ids"])
                    first = last

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("shard", "block", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    within = sizes.select("shard", "block", before(Window.partitionBy("shard").orderBy("block")).alias("block_start"))
    starts = within.join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))
    return blocks.join(starts, ["shard", "block"]).mapInArrow(documents, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return where each document stands with a checksum."""
    path = job_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    tokens = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, path).select("doc_id", "start", tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
