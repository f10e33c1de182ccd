"""Pack token pieces into training sequences with little padding.

Documents are cut into full sequences and one remainder each. Which remainders
share a sequence is a cutting-stock problem over the histogram of their
lengths, in steps of ``GRAIN`` tokens. Short pieces of equal length are first
put together so that they nearly fill such steps: sixteen pieces of 17 tokens
take exactly 17 steps of 16. A linear program chooses how often each
pattern of lengths is used, and new patterns come from a knapsack, priced by
the program's dual values (column generation). The histogram has at most
capacity / GRAIN rows whatever the size of the corpus, so that program runs on
the driver; pieces are ranked within their length by Spark and take their
places in groups and patterns by rank.

A null or empty text gives one piece that holds just the end id. Pieces of
equal length are ranked in the order of the table. An empty table gives no
pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordaudit.llm.tokens import encoder, packed, tokenizer_file
from recordaudit.session import job_folder
from recordaudit.sources.tables import read_table

CAPACITY = 2048
GRAIN = 16
LP_GAP = 1e-3
#: Waste that a group as long as a whole sequence is held equal to.
BULK = 0.1
OUT_BYTES = 1 << 22
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable multiset of (ascending) sizes within capacity, as counts by size."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        worth = values[: fits[room]] + best[room - sizes[: fits[room]]]
        top = worth.argmax() if fits[room] else -1
        best[room] = best[room - 1]
        if top >= 0 and worth[top] > best[room] + 1e-12:
            taken[room], best[room] = top, worth[top]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(best[capacity]), counts


def cutting_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ({size: count}, times used) that hold exactly the histogram's items, in nearly the fewest bins."""
    sizes = np.array(sorted(histogram))
    if not len(sizes):
        return []
    demand = np.array([histogram[s] for s in sizes], float)
    columns = np.diag((capacity // sizes).astype(float))  # at first, each pattern holds one size
    inverse = np.diag(1 / columns.diagonal())
    times_vector = lambda vector: (inverse * vector).sum(axis=1)
    for _ in range(50 * len(sizes)):
        used = times_vector(demand)
        worth, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + LP_GAP:  # the optimum is at least the present value / worth
            break
        change = times_vector(pattern)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = ratio.argmin()
        columns[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    left, out = {int(s): int(histogram[s]) for s in sizes}, []
    for column, times in zip(columns.T, np.maximum(0, times_vector(demand)), strict=True):
        pattern = {int(s): int(n) for s, n in zip(sizes, column, strict=True) if n}
        times = min([int(times + 1e-6), *(left[s] // n for s, n in pattern.items())])
        if times:
            out.append((pattern, times))
            for s, n in pattern.items():
                left[s] -= n * times
    # Rounding down leaves a few items for each pattern: the largest that fits goes next.
    rest = Counter()
    while any(left.values()):
        room, pattern = capacity, Counter()
        for s in sorted(left, reverse=True):
            n = min(left[s], room // s)
            if n:
                pattern[s], room, left[s] = n, room - n * s, left[s] - n
        rest[tuple(pattern.items())] += 1
    return out + [(dict(pattern), times) for pattern, times in rest.items()]


def together(length: int, capacity: int, grain: int) -> int:
    """How many pieces of one length to put together, within half a sequence.

    As many pieces as possible should fit in a sequence of their own kind; then
    rounding up should waste little, and groups should stay small, as large
    ones are harder to combine.
    """

    def cost(n: int) -> tuple[int, float]:
        in_sequence = n * (capacity // grain // -(-n * length // grain))
        return -in_sequence, -n * length % grain / (n * length) + BULK * n * length / capacity

    return min(range(1, max(1, capacity // 2 // length) + 1), key=cost)


def groups_of(lengths: dict[int, int], capacity: int, grain: int) -> tuple[list[tuple[int, ...]], dict[int, int]]:
    """Groups of equally long pieces, and how many there are of each size in steps of ``grain``.

    A row (length, first rank, past rank, pieces in a group, size, first number)
    deals those ranks of a length to groups, numbered within their size.
    """
    rows, histogram = [], Counter()
    for length, count in sorted(lengths.items()):
        n = together(length, capacity, grain)
        for first, past in ((0, count - count % n), (count - count % n, count)):
            if first < past:
                each = min(n, past - first)
                size = -(-each * length // grain)
                rows.append((length, first, past, each, size, histogram[size]))
                histogram[size] += (past - first) // each
    return rows, dict(histogram)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents, end each with ``end_id``, and cut them into pieces of at most ``capacity`` ids.

    Returns doc_id, start, length, doc_tokens and ids (unsigned 32-bit, little-endian).
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode_all, packed([end_id])
        schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens")] + [("ids", pa.binary())])
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=True):
                ids += end
                tokens = len(ids) // 4
                rows += [(doc_id, s, min(capacity, tokens - s), tokens, ids[4 * s : 4 * (s + capacity)]) for s in range(0, tokens, capacity)]
                size += len(ids)
                if size >= OUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(pieces, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = CAPACITY, grain: int = GRAIN) -> DataFrame:
    """Give each piece (column ``length``, 1 to ``capacity``) its ``sequence_id`` and gapless ``offset`` there.

    The pieces are written to the shared folder once; places are worked out on
    their lengths alone and joined back. Columns named sequence_id, offset or
    piece are replaced.
    """
    spark = pieces.sparkSession
    path = job_folder(spark, "pieces")
    pieces.drop("sequence_id", "offset").withColumn("piece", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(pieces.drop("sequence_id", "offset", "piece").withColumn("piece", F.lit(0).cast("long")).schema).parquet(path)
    sized = table.select("piece", "length", F.shiftright("piece", 33).alias("part"))
    # Ranks within a length: counted within each written partition, then shifted by the partitions before it.
    counts = sized.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    local = F.row_number().over(Window.partitionBy("length", "part").orderBy("piece")) - 1
    ranked = sized.withColumn("local", local).join(counts, ["length", "part"]).withColumn("rank", F.col("before") + F.col("local"))

    # At most ``capacity`` lengths, whatever the number of pieces.
    rows, histogram = groups_of({r["length"]: r["count"] for r in sized.groupBy("length").count().collect()}, capacity, grain)
    groups = F.broadcast(spark.createDataFrame(rows, "length long, from long, to long, each int, size int, number long"))
    grouped = ranked.join(groups, "length").where((F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to")))
    grouped = grouped.withColumn("number", F.col("number") + F.floor((F.col("rank") - F.col("from")) / F.col("each")))

    taken, places, sequence = Counter(), [], 0
    for pattern, times in cutting_patterns(histogram, capacity // grain):
        for size, n in pattern.items():
            places.append((size, taken[size], taken[size] + n * times, n, sequence))
            taken[size] += n * times
        sequence += times
    places = spark.createDataFrame(places, "size int, first long, past long, n int, sequence long")
    placed = grouped.join(F.broadcast(places), "size").where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("past")))
    placed = placed.withColumn("sequence_id", (F.col("sequence") + F.floor((F.col("number") - F.col("first")) / F.col("n"))).cast("long"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("piece", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long").alias("offset"))
    return table.join(placed, "piece").drop("piece")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = cut_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
