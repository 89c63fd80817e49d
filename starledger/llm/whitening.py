"""Whitening embeddings with distributed block matrices.

Each distinct vector is a row of an indexed matrix, centred and cut into
blocks.  The matrix times its own transpose gives the scatter matrix, which is
as small as the vectors are short.  Its eigenvectors, divided by the square
roots of their eigenvalues, make the whitening matrix, and a second product of
block matrices projects all rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.staging import stage
from starledger.llm.vectors import integer_vector, padded

BLOCK_ROWS = 1024
PRODUCT_BLOCKS = 16
RESULT = [("component", "integer"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
          ("explained", "double"), ("identity_error", "double")]


def number_rows(rows: DataFrame) -> DataFrame:
    """Write ``rows`` with an ``index`` from 0, without gaps, and read them back.

    Rows keep their order within a task; one count for each task is all that
    the tasks need to know of each other.
    """
    position = F.monotonically_increasing_id()
    placed = stage(rows.withColumns({"task": F.shiftright(position, 33),
                                     "place": position.bitwiseAND((1 << 33) - 1)}), "numbered")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("task").count().select(
        "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "task").withColumn(
        "index", F.col("start") + F.col("place")).drop("task", "place", "start")


def column_sums(vectors: DataFrame, length: int) -> list[int]:
    """Exact sum of each component."""
    sums = vectors.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.sum("value").alias("total")).collect()
    found = {r["at"]: r["total"] for r in sums}
    return [found.get(i, 0) for i in range(length)]


def block_matrix(numbered: DataFrame, length: int) -> BlockMatrix:
    """Blocks of the indexed rows (index, centred)."""
    rows = MLUtils.convertVectorColumnsFromML(
        numbered.select("index", array_to_vector("centred").alias("vector")), "vector")
    return IndexedRowMatrix(rows, 0, length).toBlockMatrix(BLOCK_ROWS, length)


def matrix_rows(matrix: BlockMatrix) -> DataFrame:
    """The rows of a matrix as a table (index, whitened)."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select("index", vector_to_array("vector").alias("whitened"))


def product(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """Multiply, with the inner dimension divided over ``splits`` tasks whose results are added."""
    found = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(found, left.rowsPerBlock, right.colsPerBlock)


def release(matrix: BlockMatrix) -> None:
    """Give up the kept blocks of a matrix."""
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns that project onto the first whitened components, and their eigenvalues.

    Directions in which the rows do not vary have no component.
    """
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > values.max() * len(values) * np.finfo(float).eps]
    return vectors[:, order] / np.sqrt(values[order]), values[order]


def identity_error(projected: DataFrame, components: int) -> float:
    """Largest entry of the covariance of ``whitened`` minus the identity."""
    entries = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j))
               for i in range(components) for j in range(i + 1)]
    return projected.agg(reduce(F.greatest, entries, F.lit(0.0)).alias("error")).first()["error"]


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Return the first whitened components of every row, one row each.

    Each entry c counts as floor(scale * c).  Mean and covariance are those of
    the distinct vectors, so copies do not weigh more.  Columns: the id,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (sum over all entries of (n * x - sum)**2; null beyond a 64-bit
    integer), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of what is
    returned is from the identity).

    Rows without a vector, or with a null or non-finite entry, are dropped.
    Shorter vectors are filled up with zeros.  Null and repeated ids are rows
    like any others.  Directions without variance have no component, so an
    empty table and one with a single distinct vector give no rows.  Further
    columns are ignored.
    """
    plain = vectors.select(F.col(id_col).alias("id"), integer_vector(F.col(vector_col), scale).alias("x")
                           ).where("x is not null")
    length = plain.agg(F.max(F.size("x"))).first()[0] or 1
    plain = plain.withColumn("x", padded(F.col("x"), length))
    distinct = number_rows(plain.select("x").distinct())
    n = distinct.count()
    spark = vectors.sparkSession
    schema = reduce(lambda kept, field: kept.add(*field), RESULT, StructType([vectors.schema[id_col]]))
    if n == 0:
        return spark.createDataFrame([], schema)
    sums = F.array(*[F.lit(s).cast("long") for s in column_sums(distinct, length)])
    centred = distinct.select("index", F.zip_with("x", sums, lambda x, s: x - s / F.lit(float(n))).alias("centred"))
    matrix = block_matrix(centred, length).persist(StorageLevel.MEMORY_AND_DISK)
    splits = max(1, n // (BLOCK_ROWS * PRODUCT_BLOCKS))
    scatter = product(matrix.transpose(), matrix, splits).toLocalMatrix().toArray()
    whitening, values = whitening_matrix(scatter / n, components)
    found = len(values)
    if found == 0:
        release(matrix)
        return spark.createDataFrame([], schema)
    right = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(length, found, whitening.ravel(order="F")))], 1), length, found)
    projected = stage(matrix_rows(product(matrix, right)), "whitened")
    release(matrix)
    far = F.aggregate(F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s)),
                      F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    results = distinct.join(projected, "index").select("x", far.alias("deviation"), "whitened")
    explained = F.array(*[F.lit(float(v * n / np.trace(scatter))) for v in values])
    return plain.join(results, "x").select(
        F.col("id").alias(id_col), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(projected, found)).alias("identity_error"))
