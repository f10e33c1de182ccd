"""Nearest vectors through balanced posting lists.

Centroids are fitted to a bounded sample in one task: the largest group of
distinct vectors is halved again and again, so all lists get about as many of
them. The number of lists grows with the table, up to one for every
``LIST_SAMPLE`` rows of the sample.

Every vector is put on the list of its nearest centroid, and vectors near a
boundary also on those of other centroids that are hardly farther. Centroids
are found by walking a small graph that ties each to its neighbours. A query
reads the lists whose centroids are within a ratio of the distance to its
nearest one, so it reads few lists where the data are clustered and more where
they are not. That ratio is taken from the sample: it reaches the lists of most
neighbours that vectors have there. Where these hold too few vectors, as for
outliers and in small tables, it also reads the next nearest lists, so it gets
``k`` neighbours whenever there are as many other vectors. Long lists are dealt
to tasks in chunks. Distances are exact, on the original vectors, in double
precision.

Vectors that are null, all zero, or hold null or non-finite components take no
part; vectors are compared with those of equal length. Ties go to the smaller
id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordaudit.llm.vectors import matrix, usable_vectors
from recordaudit.session import shared_folder
from recordaudit.sources.tables import read_table

SAMPLE_ROWS = 20_000
#: Vectors that a list should hold, and fewest rows of the sample for each list.
LIST_ROWS = 1000
LIST_SAMPLE = 20
#: Share of neighbours whose own lists a query should read (boundary copies add to it), and vectors on which that is tried out.
RECALL = 0.96
PROBES = 1000
NEIGHBOURS = 12
BOUNDARY_RATIO = 1.02
CHUNK = 8192
QUERY_CHUNK = 1024
#: A query's lists hold at least so many times the neighbours asked for.
MARGIN = 40


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices, up to rounding."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def halves(rows: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Two equally large clusters: each round halves the rows along the line between the two centres so far."""
    low, high = rows[0], rows[distances(rows[:1], rows)[0].argmax()]
    for _ in range(rounds):
        by = (rows @ (high - low)).argsort(kind="stable")
        parts = rows[by[: len(by) // 2]], rows[by[len(by) // 2 :]]
        low, high = (part.mean(axis=0) for part in parts)
    return parts


def balanced_centroids(rows: np.ndarray, lists: int) -> np.ndarray:
    """Centres of at most ``lists`` clusters, none with more than about twice as many distinct vectors as another."""
    parts = [np.unique(rows, axis=0)]
    while len(parts) < lists:
        largest = max(range(len(parts)), key=lambda n: len(parts[n]))
        if len(parts[largest]) == 1:
            break
        parts += halves(parts.pop(largest))
    return np.array([part.mean(axis=0) for part in parts])


def search_ratio(rows: np.ndarray, centroids: np.ndarray, k: int) -> float:
    """Ratio to the distance of the nearest centroid within which lie the own lists of a share ``RECALL`` of the ``k`` nearest rows."""
    rows = np.random.default_rng(5).permutation(np.unique(rows, axis=0))
    own, needed = distances(rows, centroids).argmin(axis=1), [np.ones(1)]
    for probe in rows[:PROBES]:
        near = distances(probe[None], rows)[0].argpartition(min(k, len(rows) - 1))[: k + 1]
        away = distances(probe[None], centroids)[0]
        if away.min() > 0:
            needed.append(away[own[near]] / away.min())
    return float(np.quantile(np.concatenate(needed), RECALL))


def close_lists(rows: np.ndarray, centroids: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) pairs of all lists within ``ratio`` of a row's nearest centroid, found by walking the centroid graph."""
    between = distances(centroids, centroids)
    graph = between.argsort(axis=1, kind="stable")[:, : NEIGHBOURS + 1]
    graph = np.concatenate((graph, np.roll(np.arange(len(centroids)), 1)[:, None]), axis=1)  # a ring keeps it connected
    known = np.full((len(rows), len(centroids)), np.inf)
    todo = np.zeros(known.shape, bool)
    todo[:, :: max(1, len(centroids) // 8)] = True  # entry points
    while todo.any():
        row, node = np.nonzero(todo)
        known[row, node] = np.sqrt(((rows[row] - centroids[node]) ** 2).sum(axis=1))
        best = known.min(axis=1)
        go = known[row, node] <= ratio * 1.1 * best[row]
        todo[:] = False
        todo[np.repeat(row[go], graph.shape[1]), graph[node[go]].ravel()] = True
        todo &= np.isinf(known)
    return np.nonzero(known <= ratio * known.min(axis=1)[:, None] + 1e-12)


def with_enough(rows: np.ndarray, centroids: np.ndarray, held: np.ndarray, enough: int, row: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given (row, list) pairs, and for each row the next nearest lists until its lists hold ``enough`` vectors."""
    read = np.zeros((len(rows), len(centroids)), bool)
    read[row, number] = True
    short = np.flatnonzero(read @ held < enough)
    order = distances(rows[short], centroids).argsort(axis=1, kind="stable")
    before = held[order].cumsum(axis=1) - held[order]
    read[short[:, None], order] |= before < enough
    return np.nonzero(read)


def nearest(df: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` (on vec_id) selects: query_id, rank, vec_id, score."""
    shared_folder(df.sparkSession)
    usable = usable_vectors(df.select(id_col, vector_col), id_col, vector_col).withColumn("size", F.size("vector"))
    total = df.count()
    lists = max(1, min(SAMPLE_ROWS // LIST_SAMPLE, total // LIST_ROWS))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        for size in np.unique(np.asarray(table["size"])) if len(table) else ():
            rows = matrix(table.filter(pa.array(np.asarray(table["size"]) == size))["vector"])
            centroids = balanced_centroids(rows, lists)
            # Where the sample is a part of the table, its vectors' nearest neighbours are as far away as later ones in the table.
            ratio = search_ratio(rows, centroids, -(-k * len(table) // total))
            yield pa.RecordBatch.from_pydict({"size": [int(size)], "centroids": [centroids.tobytes()], "ratio": [ratio]})

    sample = usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).coalesce(1)
    found = sample.mapInArrow(fit, "size long, centroids binary, ratio double").collect()
    fitted, ratios = {r["size"]: bytes(r["centroids"]) for r in found}, {r["size"]: r["ratio"] for r in found}
    shared = df.sparkSession.sparkContext.broadcast(fitted)

    def deal(ratios: dict[int, float], held: dict[int, np.ndarray] | None = None):
        def on_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = np.asarray(batch["size"])
                for size in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == size))
                    rows = matrix(part["vector"])
                    # A length that the sample lacks is rare: its vectors share one list.
                    centroids = np.frombuffer(shared.value[size]).reshape(-1, size) if size in shared.value else np.zeros((1, size))
                    for at in range(0, len(rows), 2048):
                        row, number = close_lists(rows[at : at + 2048], centroids, ratios.get(size, BOUNDARY_RATIO))
                        if held and size in held:
                            row, number = with_enough(rows[at : at + 2048], centroids, held[size], MARGIN * k + 1, row, number)
                        taken = part.take(pa.array(row + at))
                        yield pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), *taken.columns], ["list", *taken.schema.names])

        return on_lists

    schema = f"list int, vec_id long, vector {usable.schema['vector'].dataType.simpleString()}, size int"
    postings = usable.mapInArrow(deal({}), schema).checkpoint()
    # Each id counts on one list only, so lists that together count k + 1 ids hold k others.
    once = postings.where(F.col("size").isin(list(fitted))).groupBy("size", "vec_id").agg(F.min("list").alias("list"))
    held = {size: np.zeros(len(c) // 8 // size, np.int64) for size, c in fitted.items()}
    for r in once.groupBy("size", "list").count().collect():
        held[r["size"]][r["list"]] = r["count"]
    queries = usable.where(is_query).mapInArrow(deal(ratios, held), schema).checkpoint()
    # There is a row for each list and vector length here, whatever the number of vectors.
    chunks = lambda rows, most, name: rows.groupBy("size", "list").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    counts = F.broadcast(chunks(postings, CHUNK, "chunks").join(chunks(queries, QUERY_CHUNK, "query_chunks"), ["size", "list"]))

    def spread(rows: DataFrame, own: str, own_n: str, other: str, other_n: str) -> DataFrame:
        """Each row goes to its own chunk, once for each chunk of the other side."""
        dealt = rows.join(counts, ["size", "list"]).withColumn(own, F.pmod(F.xxhash64("vec_id"), own_n).cast("int"))
        dealt = dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_n) - 1)))
        return dealt.select("size", "list", "chunk", "query_chunk", "vec_id", "vector")

    def search(asked: pa.Table, listed: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(listed):
            q, v, ids = matrix(asked["vector"]), matrix(listed["vector"]), np.asarray(listed["vec_id"])
            reach = min(k * np.unique(ids, return_counts=True)[1].max(), len(ids) - 1)  # rows may repeat an id
            for query, row, near in zip(np.asarray(asked["vec_id"]), q, distances(q, v), strict=True):
                limit = np.partition(near, reach)[reach]
                at = np.flatnonzero((near <= limit + 1e-5 * (1 + limit)) & (ids != query))
                exact = np.sqrt(((v[at] - row) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], exact))
                best = best[np.sort(np.unique(ids[at][best], return_index=True)[1])][:k]
                out.append((np.full(len(best), query), ids[at][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    group = ["size", "list", "chunk", "query_chunk"]
    asked = spread(queries, "query_chunk", "query_chunks", "chunk", "chunks").groupBy(*group)
    listed = spread(postings, "chunk", "chunks", "query_chunk", "query_chunks").groupBy(*group)
    found = asked.cogroup(listed).applyInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
