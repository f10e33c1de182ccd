"""Remove passages that already stand earlier in a collection of texts.

Every byte covered by a window of ``length`` bytes that also starts earlier (in
a document with a smaller id, or further up in the same one) is removed. The
answer is exact and does not depend on how rows are dealt:

1. A window is represented by the smallest hash among its 32-byte grams, its
   anchor. Runs of windows with the same anchor are segments. Equal windows
   have equal anchors, so only segments with a common anchor can share text;
   most text ends here.
2. Of equal segments, all but the first are repeats as a whole.
3. Segments that share an anchor but differ, as at the edge of a passage, and
   segments that may repeat themselves, are compared window by window: their
   bytes are brought together by anchor and suffix-sorted (deep-shallow
   sorting), which puts equal windows side by side.

Copies within one batch are settled before any shuffle. Anchors with very many
segments are dealt to several tasks; what is first in its task is compared once
more by a digest of the window.

Rows with the same id count as one document and are cut alike. Rows without an
id stay whole and are compared with nothing. A null text counts as empty. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from recordaudit.llm.suffix_sort import sort_windows, words_at
from recordaudit.session import shared_folder
from recordaudit.sources.tables import read_table

LENGTH = 100
GRAM = 32
#: Segments of one anchor that a task compares; more are dealt to several tasks.
TASK_SEGMENTS = 1_000
#: Bytes that are suffix-sorted together (a group of segments is never parted).
SORT_BYTES = 1 << 20
SEGMENT_SCHEMA = "anchor long, content long, doc_id long, start int, windows int, copy boolean, unsure boolean"
MIX = np.uint64(0x9E3779B97F4A7C15)


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def segments(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: anchors, first windows, window counts, and whether windows may be equal within."""
    words = words_at(np.frombuffer(data, np.uint8))
    hashes = words[: len(data) - GRAM + 1] * MIX
    for at in range(8, GRAM, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[at : at + len(hashes)]
        hashes *= MIX
    hashes ^= hashes >> np.uint64(32)
    width = length - GRAM + 1
    least = sliding(hashes, width, np.minimum)
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(np.append(starts, len(least)))
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate((edge, least, edge)), width, np.maximum) == hashes)
    # At a distance of exactly ``width`` no window lies between the two grams, so both are in one run.
    again = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (np.diff(chosen) <= width)
    unsure = np.zeros(len(starts), bool)
    unsure[np.searchsorted(starts, np.maximum(0, chosen[1:][again] - width + 1), "right") - 1] = True
    return least[starts].view(np.int64), starts, counts, unsure


def _segment_rows(length: int):
    digest = xxhash.xxh3_64_intdigest

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                data = (text.as_py() or "").encode()
                if len(data) < length or not doc_id.is_valid:
                    continue
                anchors, starts, counts, unsure = segments(data, length)
                ends = starts + counts + length - 1
                content = np.array([digest(data[s:e]) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)], np.uint64)
                parts.append((anchors, content.view(np.int64), np.full(len(starts), doc_id.as_py()), starts, counts, unsure))
            if not parts:
                continue
            anchor, content, doc, start, count, unsure = (np.concatenate(c) for c in zip(*parts, strict=True))
            by = np.lexsort((start, doc, content, anchor))
            anchor, content, doc, start, count, unsure = (c[by] for c in (anchor, content, doc, start, count, unsure))
            head = np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))
            first = np.flatnonzero(head)[np.cumsum(head) - 1]
            copy = (doc != doc[first]) | (start != start[first])
            anchor = np.where(copy, content ^ (doc * 1_000_003 + start), anchor)  # settled: spread by position
            columns = [anchor, content, doc, start.astype(np.int32), count.astype(np.int32), copy, unsure]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in SEGMENT_SCHEMA.split(", ")])

    return rows


def _compare(length: int):
    def repeats(table: pa.Table) -> pa.RecordBatch:
        """Windows of a few groups of segments that are not the first of their kind, as byte ranges."""
        texts, counts = table["bytes"].combine_chunks(), np.asarray(table["windows"])
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        base = np.append(0, np.cumsum(counts + length - 1))[:-1]
        windows = np.repeat(base - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        order, new = sort_windows(data, windows, length)
        doc, start, parts = np.asarray(table["doc_id"]), np.asarray(table["start"]), np.asarray(table["parts"])
        of = lambda place: np.searchsorted(base, place, "right") - 1
        a = of(order)
        # Of equal windows, the first in the collection: by document, then by start.
        by, heads = np.lexsort((start[a] + order - base[a], doc[a], np.cumsum(new))), np.flatnonzero(new)
        first = order[by][heads][np.cumsum(new) - 1]
        b = of(first)
        later = (doc[a] != doc[b]) | (start[a] + order - base[a] != start[b] + first - base[b])
        place = np.sort(order[later])
        seg = of(place)
        run = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(seg) != 0)))[: len(place)]
        size = np.diff(np.append(run, len(place)))
        at = start[seg[run]] + place[run] - base[seg[run]]
        split = np.sort(order[~later & (parts[a] > 1)])
        digests = [xxhash.xxh3_128_digest(data[p : p + length].tobytes()) for p in split.tolist()]
        seg_split = of(split)
        at_split = start[seg_split] + split - base[seg_split]
        columns = [
            np.concatenate((doc[seg[run]], doc[seg_split])),
            np.concatenate((at, at_split)).astype(np.int32),
            np.concatenate((at + size + length - 1, at_split + length)).astype(np.int32),
        ]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array([None] * len(run) + digests, pa.binary())], ["doc_id", "start", "end", "window"]
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b["bytes"].nbytes for b in held) < SORT_BYTES:
                continue
            table = pa.Table.from_batches(held)
            key = np.stack([np.asarray(table["anchor"]), np.asarray(table["part"])])
            begins = np.append(0, np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1)
            sizes = np.cumsum(np.asarray(table["windows"]) + length - 1)
            at = 0
            for begin in begins[1:]:
                if begin == begins[-1] or sizes[begin - 1] - (sizes[at - 1] if at else 0) >= SORT_BYTES:
                    yield repeats(table.slice(at, begin - at))
                    at = begin
            held = table.slice(at).to_batches()
        if held:
            yield repeats(pa.Table.from_batches(held))

    return rows


def repeated_spans(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges (doc_id, start, end) to remove; they may overlap. Documents without repeats have none."""
    shared_folder(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_segment_rows(length), SEGMENT_SCHEMA).repartition("anchor")
    same = Window.partitionBy("anchor")
    place = F.rank().over(Window.partitionBy("anchor", "content").orderBy("doc_id", "start"))
    judged = found.withColumn("repeat", F.col("copy") | (place > 1)).select(
        "*", (F.min("content").over(same) != F.max("content").over(same)).alias("differ"), F.count("*").over(same).alias("n")
    )
    judged = judged.where("repeat or differ or unsure").drop("content", "copy", "differ", "unsure").checkpoint()
    whole = judged.where("repeat").select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    segment = F.struct("anchor", F.ceil(F.col("n") / TASK_SEGMENTS).cast("int").alias("parts"), "start", "windows")
    open_by_doc = judged.where("not repeat").groupBy("doc_id").agg(F.collect_set(segment).alias("open"))
    data = F.col("text").cast("binary")
    cut = F.transform("open", lambda s: F.struct(s.alias("s"), F.substring(data, s["start"] + 1, s["windows"] + length - 1).alias("bytes")))
    # Null-safe, as where the texts are cut: both joins then share one shuffle of the texts.
    open_by_doc = open_by_doc.withColumnRenamed("doc_id", "_doc")
    compared = texts.join(open_by_doc, F.col("doc_id").eqNullSafe(F.col("_doc"))).select("doc_id", F.explode(cut).alias("s")).select("doc_id", "s.s.*", "s.bytes")
    compared = compared.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    compared = compared.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc_id", "start")
    compared = compared.mapInArrow(_compare(length), "doc_id long, start int, end int, window binary")
    settled = [F.when(F.col("window").isNull(), F.col(c)) for c in ("doc_id", "start")]  # spread by position
    again = F.rank().over(Window.partitionBy("window", *settled).orderBy("doc_id", "start"))
    compared = compared.withColumn("again", again).where("window is null or again > 1")
    return whole.union(compared.drop("window", "again"))


@F.arrow_udf(T.StructType().add("kept", T.BinaryType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()))
def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """A text's bytes outside the given ranges, with the number of bytes and of separate runs removed."""
    rows = []
    for text, ranges in zip(texts, spans, strict=True):
        data, kept, end, removed, runs = (text.as_py() or "").encode(), [], 0, 0, 0
        for span in sorted((r["start"], min(r["end"], len(data))) for r in ranges.as_py() or ()):
            if span[0] > end or not runs:
                runs += 1
                kept.append(data[end : span[0]])
            removed += max(0, span[1] - max(end, span[0]))
            end = max(end, span[1])
        rows.append({"kept": b"".join([*kept, data[end:]]), "n_removed": removed, "n_spans": runs})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


@F.arrow_udf(T.StringType())
def as_text(data: pa.Array) -> pa.Array:
    """Bytes as text, without characters that were cut in half."""
    return pa.array([None if d.as_py() is None else d.as_py().decode(errors="ignore") for d in data], pa.string())


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", cut_col: str = "cut") -> DataFrame:
    """Add ``cut_col``: the bytes of each text that stay (kept), and how many bytes and runs go (n_removed, n_spans)."""
    spans = repeated_spans(docs, length, id_col, text_col).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    spans = spans.withColumnRenamed("doc_id", "_doc")
    joined = docs.drop(cut_col).join(spans, F.col(id_col).eqNullSafe(F.col("_doc")), "left")
    return joined.withColumn(cut_col, without(F.col(text_col), F.col("_spans"))).drop("_spans", "_doc")


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs that repeat earlier text, and a SHA-256 of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
