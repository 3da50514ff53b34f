"""Whitening of embeddings: projections with unit variance and no correlation.

The centred vectors are made orthonormal by triangular solves in several passes over the
rows.  Each pass needs only their Gram matrix, which tasks add up; a small shift keeps its
Cholesky factor defined where dimensions depend on each other.  The product of all factors
has the singular values and directions of the vectors, whose number does not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.staging import stage

BATCH = 1 << 22  # numbers in a matrix
RESULT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with their vectors ``x``, all of one length, as a matrix of bounded size."""
    for batch in batches:
        if batch.num_rows:
            step = max(1, BATCH // max(1, len(batch.column("x")[0])))
            for k in range(0, batch.num_rows, step):
                part = batch.slice(k, step)
                yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def added(fit: DataFrame, terms: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """Sum of ``terms`` over all matrices of a table; tasks and then Spark add up each cell."""
    size = int(np.prod(shape))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((terms(x) for _, x in _matrices(batches)), np.zeros(shape, kind))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total.ravel())], ["cell", "value"])

    spark_kind = "long" if kind == "int64" else "double"
    cells = fit.select("x").mapInArrow(run, f"cell long, value {spark_kind}").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(size, kind)
    for cell, value in cells.collect():  # at most one row for each pair of dimensions
        total[cell] = value
    return total.reshape(shape)


def principal_directions(fit: DataFrame, mean: np.ndarray, n: int, passes: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Variances, largest first, and unit directions (as columns) of the vectors ``x`` around ``mean``."""
    shape = len(mean), len(mean)

    def gram(factor: np.ndarray) -> np.ndarray:
        def terms(x: np.ndarray) -> np.ndarray:
            y = np.linalg.solve(factor.T, (x - mean).T)  # the factor is triangular
            return y @ y.T
        return added(fit, terms, shape, "float64")

    factor = np.eye(len(mean))
    for _ in range(passes):
        g = gram(factor)
        if not np.trace(g) > 0:  # all vectors are equal
            return np.zeros(len(mean)), factor
        factor = np.linalg.cholesky(g + 1e-12 * np.trace(g) * np.eye(len(mean))).T @ factor
    # The last Gram matrix is the identity, or less where dimensions depend on each other.
    values, vectors = np.linalg.eigh(gram(factor))
    left = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T
    _, sizes, directions = np.linalg.svd(left @ factor)
    return sizes ** 2 / n, directions.T


def usable_vectors(rows: DataFrame, column: str, carry: tuple[str, ...], grid: int) -> DataFrame:
    """Rows with a vector of finite numbers, as whole steps ``x`` of 1/``grid``."""
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * grid))
    whole = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double") * grid) < 2.0 ** 62, F.lit(False)))
    found = stage(rows.where(whole & (F.size(column) > 0))
                  .select(F.struct(*carry).alias("carried"), steps.alias("x")), "vectors")
    lengths = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("x") == (lengths["length"] if lengths else 0))


def whiten(rows: DataFrame, column: str, *carry: str, components: int = 4, grid: int = 256) -> DataFrame:
    """Project vectors on their main directions, each with unit variance.

    Vectors are rounded down to steps of 1/``grid``; the model is fitted on each distinct one
    once.  Returns a row for each vector and component from 1: ``carried`` (the columns named by
    ``carry``), n (distinct vectors), deviation (exact squared distance of n times the vector to the
    sum of all, in steps; null beyond the range of long), whitened, explained (the component's share
    of the variance) and identity_error (how far the covariance of all whitened vectors is from the
    identity at most).

    Rows without a vector, with a null, infinite or huge entry, or with another length than
    most are left out.  Components without variance are left out too, so equal vectors
    alone, or no vectors, give no rows.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows, column, carry, grid)
    out = T.StructType([*vectors.select("carried").schema, *T.StructType.fromDDL(RESULT)])
    fit = stage(vectors.select("x").distinct(), "distinct-vectors")
    n, first = fit.count(), fit.first()
    if not n:
        return spark.createDataFrame([], out)
    total = added(fit, lambda x: x.sum(axis=0), (len(first["x"]),), "int64")
    mean = total / n
    variances, directions = principal_directions(fit, mean, n)
    kept = [k for k in range(min(components, len(mean))) if variances[k] > 1e-14 * variances.sum()]
    if not kept:
        return spark.createDataFrame([], out)
    project = directions[:, kept] / np.sqrt(variances[kept])
    explained = variances[kept] / variances.sum()

    def spread(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ project
        return np.vstack([y.T @ y, y.sum(axis=0)])

    sums = added(fit, spread, (len(kept) + 1, len(kept)), "float64") / n
    error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(kept))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches):
            apart = n * x - total
            deviation = pa.array((apart * apart).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63)
            row = pa.array(np.repeat(np.arange(len(x)), len(kept)))
            yield pa.RecordBatch.from_arrays(
                [part.column("carried").take(row), pa.array(np.tile(np.arange(1, len(kept) + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)), deviation.take(row), pa.array(((x - mean) @ project).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(row), error))], out.names)

    return vectors.mapInArrow(run, out)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four main whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"), "embedding", "vec_id").select("carried.vec_id", "*").drop("carried")
