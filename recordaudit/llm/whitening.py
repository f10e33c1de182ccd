"""Whiten embeddings: uncorrelated components of unit variance, from distributed block matrices.

Vectors are first put on an integer grid, so that sums and distances from the
mean are exact. Each different grid vector counts once in the fit, however many
copies it has. The centred vectors become the rows of a BlockMatrix; its
transpose times itself gives the scatter, a matrix as wide as the vectors, whose
eigenvectors are found locally. A second product projects all rows.

Rows take no part whose vector is null, empty, holds a null, non-finite or huge
entry (from 1e9 on), or is not as long as most. Directions in which the vectors do not vary can't be
whitened and are left out; where nothing varies, and for an empty table, there
are no components and no rows. Repeated rows each get their own result, and further
columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordaudit.operators.numbering import number_by_key
from recordaudit.sources.tables import read_table

ROWS_PER_BLOCK = 1024
#: Grid of the query: steps of 1/64, shifted so that usual entries are positive.
GRID, SHIFT = 64, 1_000_000
#: Entries from here on would overflow the exact sums.
TOO_LARGE = 1e9
#: An eigenvalue below this share of the largest one is rounding noise.
LEAST_VARIANCE = 1e-12
SCHEMA = "id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"


def grid_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, x): the vectors that take part, as integers floor(GRID * entry) + SHIFT."""
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    usable = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where((F.size("v") > 0) & finite)
    length = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length:
        usable = usable.where(F.size("v") == length[0])
    return usable.select("id", F.transform("v", lambda c: F.floor(c.cast("double") * GRID) + SHIFT).alias("x"))


def block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """A BlockMatrix of rows (index, array of doubles). Indexes that are missing are rows of zeros."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("centred").alias("vector")), "vector")
    # Every product reads the blocks several times, first for their sizes.
    return IndexedRowMatrix(vectors).toBlockMatrix(ROWS_PER_BLOCK, width).persist(StorageLevel.MEMORY_AND_DISK)


def scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The matrix's transpose times itself, as a local matrix.

    The result is a single block. ``splits`` deals its sum to that many tasks; the
    Python method has no such argument and would send every block to one task.
    """
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    return BlockMatrix(left.call("multiply", right, splits), matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Per row of ``vectors`` (id, x): its whitened components, by falling variance.

    ``n`` counts the different vectors; ``deviation`` is the exact sum of
    (n * x - sum of x)^2 over the dimensions, null where it exceeds a long.
    ``explained`` is each component's share of the variance, and ``identity_error``
    the largest entry by which the whitened vectors' covariance differs from the
    identity.
    """
    spark = vectors.sparkSession
    rows = number_by_key(vectors.withColumn("_place", F.monotonically_increasing_id()), "_place", name="index")
    rows = rows.select((F.col("index") - 1).alias("index"), "id", "x").checkpoint()
    firsts = rows.groupBy("x").agg(F.min("index").alias("index"))
    sums = firsts.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("col")).orderBy("pos").collect()
    if not sums:
        return spark.createDataFrame([], SCHEMA)
    width, n, total = len(sums), sums[0][2], F.array(*[F.lit(s[1]).cast("long") for s in sums])
    off = F.zip_with("x", total, lambda c, s: c * n - s)
    rows = rows.withColumn("off", off)
    centred = F.transform("off", lambda c: c.cast("double") / n).alias("centred")
    splits = int(spark.conf.get("spark.sql.shuffle.partitions"))

    fit = block_matrix(rows.join(firsts.select("index"), "index", "left_semi").select("index", centred), width)
    covariance = scatter(fit, splits) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    k = min(components, int((values > LEAST_VARIANCE * values[0]).sum())) if values[0] > 0 else 0
    if not k:
        return spark.createDataFrame([], SCHEMA)
    weights = axes[:, :k] / np.sqrt(values[:k])
    whitener = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, k, weights.ravel("F").tolist()))], 1)
    whitener = BlockMatrix(whitener, width, k)
    error = float(np.abs(scatter(fit.multiply(whitener), splits) / n - np.eye(k)).max())

    projected = block_matrix(rows.select("index", centred), width).multiply(whitener).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    square = F.aggregate("off", F.lit(0).cast("long"), lambda sum_, c: F.try_add(sum_, F.try_multiply(c, c)))
    shares = F.array(*[F.lit(float(e)) for e in values[:k] / np.trace(covariance)])
    return rows.join(projected, "index").select(
        "id", F.lit(n).cast("long").alias("n"), square.alias("deviation"), vector_to_array("vector").alias("whitened"),
        shares.alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every row of embeddings, one row each."""
    white = whiten(grid_vectors(read_table(spark, tables_dir, "embeddings")))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return white.select(F.col("id").alias("vec_id"), "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
