"""Score text quality with a factorisation machine.

A text is described by its hashed words (weights by frequency, of unit length)
and by a few statistics of its structure. The model adds a weight for each
feature and, for each pair of features, the product of their low-rank vectors;
the sum over all pairs is half the difference between the squared sum and the
sum of squares, so the time is linear in the number of features.

The model is fitted on a bounded sample of the labelled rows, at most
``TRAINING_ROWS`` of them, chosen by a hash of their id, inside one task.
Scores use the text alone. A null text counts as empty; repeated rows get
equal scores. Without labelled rows, or with one label only, every score is
the share of label 1 (0.5 without rows). An empty table gives no scores.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordaudit.sources.tables import read_table

TRAINING_ROWS = 6000
HASHED_WORDS = 1 << 14
RANK = 4
EPOCHS = 12
RATE = 0.05
BATCH = 64
KEEP_SCORE = 0.7
SYMBOLS = "!|#$%&*<>{}=~^\\"
N_STATISTICS = 10
WIDTH = HASHED_WORDS + N_STATISTICS + 1


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's features."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    lines = text.split("\n")
    n, chars = max(1, len(words)), max(1, len(text))
    upper = sum(map(len, filter(str.isupper, counts)))
    letters = max(1, sum(map(len, counts)))
    symbols = sum(map(text.count, SYMBOLS))
    statistics = [
        upper / letters,
        min(1.0, 4 * symbols / n),
        len(counts) / n,
        1 - len(set(lines)) / len(lines),
        min(1.0, chars / n / 20),
        min(1.0, np.log1p(len(words)) / 10),
        min(1.0, 4 * (text.count(".") + text.count("?")) / n),
        min(1.0, 20 * max(counts.values(), default=0) / n) if len(words) > 20 else 0.0,
        float(not words),
        min(1.0, 4 * sum(map(text.count, "0123456789")) / chars),
    ]
    index = np.fromiter((zlib.crc32(w.encode()) % HASHED_WORDS for w in counts), np.int64, len(counts))
    weight = np.log1p(np.fromiter(counts.values(), np.float64, len(counts)))
    weight /= max(1e-9, np.sqrt((weight * weight).sum()))
    index = np.concatenate((index, np.arange(HASHED_WORDS, WIDTH)))
    return index, np.concatenate((weight, statistics, [1.0]))


def margin(model: np.ndarray, index: np.ndarray, value: np.ndarray) -> tuple[float, np.ndarray]:
    """The model's log-odds for one text, and the sum of its features' vectors."""
    rows = model[index] * value[:, None]
    total = rows.sum(axis=0)
    pairs = (total[1:] ** 2).sum() - (rows[:, 1:] ** 2).sum()
    return total[0] + pairs / 2, total


def probability(odds: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(texts: list[str | None], labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """Fit weights (column 0) and pair vectors by AdaGrad; both labels count equally."""
    rng = np.random.default_rng(seed)
    model = np.concatenate((np.zeros((WIDTH, 1)), 0.02 * rng.standard_normal((WIDTH, RANK))), axis=1)
    share = labels.mean() if len(labels) else 0.5
    if not len(labels) or not 0 < share < 1:
        model[:] = 0
        model[-1, 0] = 30 * np.sign(share - 0.5)
        return model
    rows, history = [features(t) for t in texts], np.full(model.shape, 1e-3)
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(rows)), -(-len(rows) // BATCH)):
            change, touched = np.zeros_like(model), []
            for i in batch:
                index, value = rows[i]
                odds, total = margin(model, index, value)
                slope = (probability(odds) - labels[i]) * balance[i] / len(batch)
                pull = np.tile(total, (len(index), 1))
                pull[:, 1:] -= model[index, 1:] * value[:, None]
                pull[:, 0] = 1
                np.add.at(change, index, slope * value[:, None] * pull)
                touched.append(index)
            at = np.unique(np.concatenate(touched))
            slope = change[at] + 1e-5 * model[at]
            history[at] += slope**2
            model[at] -= RATE * slope / np.sqrt(history[at])
    return model


def fit_on(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id") -> np.ndarray:
    """Fit a model on at most ``TRAINING_ROWS`` rows of ``labels`` (one for each id), in one task.

    The rows are drawn from the labels alone, so only their texts are fetched,
    through a broadcast of that bounded draw.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: r["draw"])
        model = fit([r["text"] for r in rows], np.array([r["label"] for r in rows], float))
        yield pa.RecordBatch.from_arrays([pa.array([model.astype("<f4").tobytes()])], ["model"])

    labelled = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"), F.xxhash64(id_col).alias("draw"))
    drawn = F.broadcast(labelled.orderBy("draw", id_col).limit(TRAINING_ROWS))
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(drawn, id_col).select("text", "label", "draw")
    fitted = sample.repartition(1).mapInArrow(train, "model binary").collect()
    model = np.frombuffer(fitted[0].model, "<f4").reshape(WIDTH, -1) if fitted else fit([], np.empty(0))
    return model.astype(np.float64)


def quality_score(spark: SparkSession, model: np.ndarray, text_col: str = "text") -> Column:
    """Probability of label 1 for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([probability(margin(shared.value, *features(t.as_py()))[0]) for t in texts], pa.float64())

    return score(F.col(text_col))


def held_out(id_col: str = "doc_id") -> Column:
    """Rows whose labels no model learns from: a quarter, by a checksum of the id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out quarter."""
    return labels.where(~held_out()).select("doc_id", "quality")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, whether its label was held out, and the verdict at ``KEEP_SCORE``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_on(docs, training_labels(read_table(spark, tables_dir, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
