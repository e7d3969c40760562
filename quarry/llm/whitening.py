"""Whitened embeddings from an exact covariance of whole-number vectors.

Each task packs one bit plane of one dimension over all rows of a batch into 64-bit words. The words of two planes,
ANDed, have as many set bits as there are rows with both; weighted by the planes' places, these counts add up to the
exact sum of products of two dimensions. A last dimension of ones gives the sums and the number of rows alike. Spark
adds up what the tasks found, and the covariance is centred in whole numbers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.vectors import scaled, usable
from quarry.sources.tables import Tables


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns of a whole-number matrix and of a last column of ones."""
    lowest = np.append(x.min(0), 0).astype(np.int64)
    shifted = np.column_stack([x, np.ones(len(x))]).astype(np.int64) - lowest
    size, depth = shifted.shape[1], int(shifted.max()).bit_length()
    bits = shifted.T[:, None, :] >> np.arange(depth)[:, None] & 1
    packed = np.packbits(bits.astype(bool), axis=-1)
    packed = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[-1] % 8)))
    planes = np.ascontiguousarray(packed).reshape(size * depth, -1).view(np.uint64)
    products = np.zeros((size, size), object)
    for plane, words in enumerate(planes):
        both = np.bitwise_count(planes & words).sum(1, dtype=np.int64).reshape(size, depth)
        products[plane // depth] += (both @ (1 << np.arange(depth))).astype(object) << plane % depth
    # The sum of (y + a)(z + b) is that of yz + az + by + ab; the last row holds the plain sums.
    lowest, sums, rows = lowest.astype(object), products[-1].copy(), len(x)
    return products + np.outer(lowest, sums) + np.outer(sums, lowest) + rows * np.outer(lowest, lowest)


def _products(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in scaled(batch, "vector", scale):
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + cross_products(x)
        for size, total in totals.items():
            i, j = np.triu_indices(size + 1)
            columns = [np.full(len(i), size), i, j, [str(v) for v in total[i, j]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "i", "j", "total"])

    return run


class Whitening:
    """Turns the vectors of one length into components of mean zero, variance one and no correlation."""

    def __init__(self, products: np.ndarray, components: int):
        """``products`` are the cross products of all vectors."""
        self.n, sums = int(products[-1, -1]), products[:-1, -1]
        centred = self.n * products[:-1, :-1] - np.outer(sums, sums)
        covariance = (centred / self.n**2).astype(np.float64)
        values, axes = np.linalg.eigh(covariance)
        # A direction in which all vectors agree can't be given a variance of one.
        varied = int((values > len(values) * np.finfo(float).eps * values[-1]).sum()) if values[-1] > 0 else 0
        values, axes = (a[..., ::-1][..., : min(components, varied)] for a in (values, axes))
        self.sums = sums.astype(np.int64)
        self.axes = axes / np.sqrt(values)
        self.explained = values / max(np.trace(covariance), np.finfo(float).tiny)
        # The covariance of a linear map of the vectors follows from their own.
        self.identity_error = float(np.abs(self.axes.T @ covariance @ self.axes - np.eye(len(values))).max(initial=0))

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The whitened rows of a matrix, and the exact sum over dimensions of (n * x - sum)^2."""
        apart = self.n * x.astype(np.int64) - self.sums
        fits = int(np.abs(apart).max()) ** 2 * x.shape[1] < 2**63
        return apart / self.n @ self.axes, np.square(apart if fits else apart.astype(object)).sum(1)


def _apply(models: dict[int, Whitening], scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in scaled(batch, "vector", scale):
                model = models[x.shape[1]]
                whitened, deviation = model.apply(x)
                ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
                each = lambda value: pa.array([value] * len(x))
                columns = {
                    "id": batch.column("id").take(pa.array(rows)),
                    "n": each(model.n),
                    "deviation": pa.array([str(v) for v in deviation]),
                    "whitened": pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
                    "explained": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.tile(model.explained, len(x)))),
                    "identity_error": each(model.identity_error),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def whitened_vectors(vectors: DataFrame, components: int = 32, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors of whole numbers, floor(``scale`` * component), on the eigenvectors of their covariance, scaled to variance one.

    Returns a row per usable vector: the id, n (vectors of its length), deviation (its squared distance from the
    mean times n^2, exact, as decimal(38,0)), whitened and explained (a value for each of at most ``components``
    components, by falling variance: the projection and the component's share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity, at most).

    Vectors that are null or empty, hold null or non-finite numbers, or reach 2^28 once scaled are left out.
    Repeated rows count each. Vectors of each length are whitened among themselves. Directions without variance
    have no component, so equal vectors, or a single one, get empty lists. Adding one number to all components
    changes no result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable("vector", scale))
    sums = rows.select("vector").mapInArrow(_products(scale), "size long, i long, j long, total string")
    # A row for each pair of dimensions.
    sums = sums.groupBy("size", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).toPandas()
    models = {}
    for size, found in sums.groupby("size"):
        products = np.zeros((size + 1, size + 1), object)
        total = [int(v) for v in found.total]
        products[found.i, found.j] = total
        products[found.j, found.i] = total
        models[int(size)] = Whitening(products, components)
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(
        _apply(models, scale),
        f"id {kind}, n long, deviation string, whitened array<double>, explained array<double>, identity_error double",
    )
    return out.withColumn("deviation", F.col("deviation").cast("decimal(38,0)")).withColumnRenamed("id", id_col)


def whitened_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, a row each; deviation is null beyond a long."""
    found = whitened_vectors(Tables(spark, tables_dir).embeddings)
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "component_values"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "component_values.whitened",
        "component_values.explained",
        "identity_error",
    )
