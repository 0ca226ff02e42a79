"""Whitening of vectors with MLlib's distributed block matrices.

Rows are centred and cut into blocks of a distributed matrix. Multiplying its
transpose with it gives the scatter of the dimensions, small enough to be
taken apart on one machine; multiplying it with the resulting whitening matrix
projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.llm.batches import written

#: Rows of a matrix block.
BLOCK_ROWS = 4096


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector isn't null or empty and holds finite numbers only."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return vectors.where(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once, with a column ``row`` that counts its rows from 0 without gaps.

    Only the row counts of partitions are summed in one task.
    """
    stored = written(df.withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("_at", 33)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = sizes.select("_part", before.alias("_start"))
    return (stored.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("row", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_at", "_part", "_start"))


def block_matrix(rows: DataFrame, vector: str, width: int) -> BlockMatrix:
    """The arrays in column ``vector`` as a distributed matrix, at the places that ``row`` gives."""
    indexed = rows.select(F.col("row").alias("index"), array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector")).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``.

    The product sums over all rows. Splitting that sum keeps it from one task;
    only the Scala side of ``multiply`` takes the number of parts.
    """
    turned, plain = (m._java_matrix_wrapper._java_model for m in (matrix.transpose(), matrix))
    parts = max(1, plain.blocks().getNumPartitions())
    product = BlockMatrix(turned.multiply(plain, parts), matrix.colsPerBlock, matrix.colsPerBlock)
    return product.toLocalMatrix().toArray()


@dataclass(frozen=True)
class Whitening:
    """``rows`` with their whitened vectors, and what all rows share.

    ``n`` rows with the per-dimension ``sums``; ``explained`` is each
    component's share of the variance, and ``identity_error`` the largest
    difference between the covariance of the whitened vectors and the identity.
    """

    rows: DataFrame
    n: int
    sums: list
    explained: list[float]
    identity_error: float


def whiten_vectors(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Project vectors on the ``components`` directions of most variance, each scaled to variance 1.

    ``rows`` are the rows of ``vectors`` with an array ``whitened``, its
    entries by falling variance; a direction without variance has none, so the
    array may be shorter than ``components``. Rows whose vector is null, empty
    or not all finite are left out, and so are vectors of another length than
    most. Repeated rows count each time, an empty table gives no rows, and
    columns called ``row``, ``centred`` or ``whitened`` are replaced.
    The sums of whole numbers are exact, and rows are centred before they are
    multiplied, so that a large mean costs no precision.
    """
    spark = vectors.sparkSession
    usable = finite_vectors(vectors.drop("row", "centred", "whitened"), column)
    usual = usable.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return Whitening(usable.withColumn("whitened", F.array().cast("array<double>")), 0, [], [], 0.0)
    n, width = usual["count"], usual["width"]
    stored = numbered(usable.where(F.size(column) == width), "vectors")
    per_dimension = stored.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("total"))
    sums = [r["total"] for r in per_dimension.orderBy("at").collect()]
    totals = F.array(*[F.lit(s) for s in sums])
    centred = stored.withColumn("centred", F.zip_with(column, totals, lambda v, total: (n * v - total) / n))

    matrix = block_matrix(centred, "centred", width).cache()
    covariance = scatter(matrix) / n
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)
    order = order[variances[order] > variances.max() * width * np.finfo(float).eps][:components]
    if not len(order):
        return Whitening(stored.drop("row").withColumn("whitened", F.array().cast("array<double>")), n, sums, [], 0.0)
    weights = axes[:, order] / np.sqrt(variances[order])
    whole = Matrices.dense(width, len(order), weights.ravel(order="F"))
    weights_matrix = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whole)], 1), width, len(order))
    projected = matrix.multiply(weights_matrix).cache()
    error = float(np.abs(scatter(projected) / n - np.eye(len(order))).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    rows = stored.join(found.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened")), "row")
    return Whitening(rows.drop("row"), n, sums, (variances[order] / np.trace(covariance)).tolist(), error)
