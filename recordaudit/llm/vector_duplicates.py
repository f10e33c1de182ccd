"""Near-duplicate vectors by sorted projection passes.

Only vectors with the same label are compared. Equal vectors count once. Each
pass orders the vectors by label and by the signs of their products with
random directions, written one after the other; vectors at a small angle get
mostly equal signs and end up near each other. A window slides over that order
and the cosine of every pair in it is computed. Passes with other directions
find what one pass misses, also at the edges of its tasks, and all pairs found
are united into components.

The more vectors a label has, and the more they resemble each other, the fewer
pairs one pass finds. The number of passes is therefore tried out: made-up
neighbours at the smallest linked cosine are sought in a sample of each label
until nearly all are found, and the passes that took are carried on to the
label's full size. The label that needs most passes decides.

Links are then counted exactly among all vectors of a component, block by
block, so a window bounds the search but not the number of links of a vector.
That count costs the square of a component's size in arithmetic, but emits one
row for each vector and block.

Vectors that are null, all zero, or hold null or non-finite components, and
vectors without a label or an id, link with nothing. Every row counts as a vector of its
own, also where rows repeat an id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordaudit.llm.components import connected_components
from recordaudit.llm.vectors import matrix, usable_vectors
from recordaudit.session import shared_folder
from recordaudit.sources.tables import read_table

MIN_COSINE = 0.93
#: Passes made at least.
PASSES = 12
#: Share of pairs at the smallest linked cosine that the passes are to find.
RECALL = 0.99
#: Vectors of each label on which the number of passes is tried out, and neighbours sought among them.
TRIED_ROWS = 8192
PROBES = 1000
WINDOW = 32
SIGNS = 62
BLOCK = 1024


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def sign_order(rows: np.ndarray, n: int) -> np.ndarray:
    """The place of each row in pass ``n``: the signs of its products with that pass's directions, as one number."""
    directions = np.random.default_rng((n, rows.shape[1])).standard_normal((rows.shape[1], SIGNS))
    return (rows @ directions > 0) @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))


def passes_needed(rows: np.ndarray, total: int, min_cosine: float, window: int) -> int:
    """Passes that link a share ``RECALL`` of the pairs at ``min_cosine`` among ``total`` vectors like the unit vectors ``rows``."""
    rng = np.random.default_rng(7)
    rows = rng.permutation(rows)
    few = max(1, len(rows) // 4)
    own = rows[rng.integers(0, few, PROBES)]
    away = rng.standard_normal(own.shape)
    away = unit(away - (away * own).sum(axis=1, keepdims=True) * own)
    probes = min_cosine * own + np.sqrt(1 - min_cosine**2) * away

    def tried(sample: np.ndarray) -> float:
        missing, n = np.arange(PROBES), 0
        while len(missing) > (1 - RECALL) * PROBES and n * window <= len(sample):
            places = sign_order(sample, n)
            by = places.argsort()
            at = np.searchsorted(places[by], sign_order(probes[missing], n))[:, None] + np.arange(-window, window)
            near = sample[by[at.clip(0, len(sample) - 1)]]
            # A vector that is linked to both joins them as well.
            both = [np.einsum("pwd,pd->pw", near, x[missing]) >= min_cosine - 1e-9 for x in (probes, own)]
            missing, n = missing[~(both[0] & both[1]).any(axis=1)], n + 1
        found = min(RECALL, 1 - (len(missing) + 0.5) / (PROBES + 1))
        return n * np.log(1 - RECALL) / np.log(1 - found)

    part, whole = tried(rows[:few]), tried(rows)
    growth = max(-np.log2(1 - np.arccos(min_cosine) / np.pi), np.log(whole / part) / np.log(len(rows) / few) if few < len(rows) else 0)
    return int(np.ceil(whole * max(1, total / len(rows)) ** growth))


def near_duplicate_vectors(
    df: DataFrame, min_cosine: float = MIN_COSINE, passes: int = PASSES, window: int = WINDOW,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Per vector: vec_id, n_links (vectors linked to it), component_id (smallest vec_id reached by links)."""
    shared_folder(df.sparkSession)
    label = F.when(F.col(id_col).isNotNull(), F.col(label_col)).alias("label")
    usable = usable_vectors(df.select(id_col, vector_col, label), id_col, vector_col).where("label is not null")
    keys = ["label", "vector"]
    distinct = usable.groupBy(*keys).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()

    sizes = distinct.groupBy("label", F.size("vector").alias("length")).agg(F.count("*").alias("total"))
    sample = distinct.withColumn("length", F.size("vector")).join(sizes.where(F.col("total") > window), ["label", "length"])
    sample = sample.where(F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / TRIED_ROWS)) == 0)

    def attempt(table: pa.Table) -> pa.Table:
        rows = unit(matrix(table.sort_by("node")["vector"]))
        return pa.table({"passes": [passes_needed(rows, table["total"][0].as_py(), min_cosine, window)]})

    tried = sample.select("label", "length", "total", "node", "vector").groupBy("label", "length").applyInArrow(attempt, "passes long")
    passes = max(passes, tried.agg(F.max("passes")).first()[0] or 0)

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(np.asarray(batch["vector"].offsets))
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                rows = matrix(part["vector"])
                for n in range(passes):
                    groups = pa.array(np.full(len(rows), n, np.int32)), pa.array(np.full(len(rows), length, np.int32))
                    yield pa.RecordBatch.from_arrays([*groups, pa.array(sign_order(rows, n)), *part.columns], ["pass", "length", "signs", *part.schema.names])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            table = pa.Table.from_batches([*([before] if before else []), batch]).combine_chunks()
            new = len(table) - len(batch)
            group = np.stack([np.asarray(table[c]) for c in ("pass", "length")])
            _, label = np.unique(np.asarray(table["label"].combine_chunks().dictionary_encode().indices), return_inverse=True)
            node, found = np.asarray(table["node"]), []
            for length in np.unique(group[1]):
                at = np.flatnonzero(group[1] == length)
                rows = unit(matrix(table["vector"].take(pa.array(at))))
                for step in range(1, min(window, len(at) - 1) + 1):
                    a, b = at[:-step], at[step:]
                    near = (rows[:-step] * rows[step:]).sum(axis=1) >= min_cosine
                    near &= (group[0][a] == group[0][b]) & (label[a] == label[b]) & (b >= new)
                    found.append(np.stack([node[a[near]], node[b[near]]]))
            links = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])
            before = table.slice(max(0, len(table) - window)).combine_chunks().to_batches()[0]

    label_type = distinct.schema["label"].dataType.simpleString()
    signed = distinct.select("node", "label", "vector").mapInArrow(
        signs, f"pass int, length int, signs long, node long, label {label_type}, vector {distinct.schema['vector'].dataType.simpleString()}"
    )
    order = ["pass", "length", "label", "signs", "node"]
    links = signed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(windows, "a long, b long").distinct()
    linked = connected_components(links).checkpoint()

    # Exact counts: the members of a component are dealt to blocks, and each pair of blocks is one group.
    blocks = linked.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).checkpoint()
    member = linked.join(blocks, "component").join(distinct.drop("label"), "node")
    member = member.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "vector"
    )

    def count(table: pa.Table) -> pa.Table:
        rows, copies, own = unit(matrix(table["vector"])), np.asarray(table["copies"]), np.asarray(table["own"])
        first = own == table["low"][0].as_py()
        second = own == table["high"][0].as_py()
        n = np.zeros(len(rows), np.int64)
        near = rows[first] @ rows[second].T >= min_cosine
        n[first] = near @ copies[second]
        if table["low"][0] != table["high"][0]:
            n[second] = copies[first] @ near
        return pa.table({"node": table["node"], "n": pa.array(n)})

    counted = dealt.groupBy("component", "low", "high").applyInArrow(count, "node long, n long")
    counted = counted.groupBy("node").agg((F.sum("n") - 1).alias("n_links"))
    groups = distinct.join(linked, "node", "left").join(counted, "node", "left")
    groups = groups.select(
        *keys, F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    ).checkpoint()
    everyone = df.select(F.col(id_col).cast("long").alias("vec_id"), label, F.col(vector_col).alias("vector"))
    return everyone.join(groups, keys, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector; one vector of each group is kept."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
