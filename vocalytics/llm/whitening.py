"""Whitening of vectors by shifted Cholesky QR.

The centred rows are made orthonormal without ever being gathered: one pass adds
up their Gram matrix, its Cholesky factor R turns the rows into rows @ inv(R) in
the next pass, and so on until the Gram matrix is the identity. The first factor
gets a small shift, so that nearly dependent dimensions can't break it. The
product of the factors has the singular values and directions of all rows.

Only matrices of the vectors' width reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocalytics.sources.tables import new_folder, write_table

#: Added to the first Gram matrix, as a share of its trace.
SHIFT = 1e-11
#: Below this, rows that were made orthonormal don't differ in a direction.
NO_SPREAD = 1e-13
#: Largest distance from the identity at which rows count as orthonormal.
ORTHONORMAL = 1e-12
MAX_PASSES = 8
#: Larger entries can't be told apart from their neighbours after centring.
LARGEST = 2.0**53


@dataclass
class Whitening:
    """Centre, factors and directions fitted to ``rows`` vectors."""

    rows: int
    centre: np.ndarray
    rest: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    directions: np.ndarray | None = None
    explained: np.ndarray | None = None

    def orthonormal(self, vectors: np.ndarray) -> np.ndarray:
        # In two parts, as the mean of large numbers loses digits.
        rows = (vectors - self.centre) - self.rest
        for factor in self.factors:
            rows = _solved(rows, factor)
        return rows

    def project(self, column: str) -> Column:
        """The whitened components of the vectors in ``column``."""

        def projected(vectors: pa.Array) -> pa.Array:
            rows = self.orthonormal(_matrix(vectors)) @ self.directions if len(vectors) else np.empty((0, 0))
            return pa.array(list(rows), pa.list_(pa.float64()))

        return F.arrow_udf(projected, "array<double>")(column)


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows @ inv(factor)`` for an upper triangular factor."""
    out = np.empty_like(rows, order="F")
    for k in range(len(factor)):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def _added(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all rows. Each task adds up its own rows, and
    the entries of the tasks' sums are added in a shuffle."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

    sums = vectors.select(column).mapInArrow(parts, "at long, part double").groupBy("at").agg(F.sum("part").alias("total"))
    found = sums.toArrow()
    return found["total"].to_numpy()[np.argsort(found["at"].to_numpy())]


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Fits to all rows of ``vectors``, which must hold finite vectors of one
    width. Directions in which no rows differ give no component."""
    rows = vectors.count()
    centre = np.round(_added(vectors, column, lambda x: x.sum(axis=0)) / rows)
    rest = _added(vectors, column, lambda x: (x - centre).sum(axis=0)) / rows
    fitted, width = Whitening(rows, centre, rest), len(centre)
    flat = np.zeros((width, 0))
    for _ in range(MAX_PASSES):

        def gram(x: np.ndarray) -> np.ndarray:
            q = fitted.orthonormal(x)
            return q.T @ q

        total = _added(vectors, column, gram).reshape(width, width)
        if not fitted.factors:
            spread = np.trace(total)
            if not spread:
                flat = np.eye(width)
                break
            total += SHIFT * spread * np.eye(width)
        else:
            values, axes = np.linalg.eigh(total)
            flat = axes[:, values < NO_SPREAD]
            if np.abs(values[values >= NO_SPREAD] - 1).max() < ORTHONORMAL:
                break
            total += flat @ flat.T
        fitted.factors = [*fitted.factors, np.linalg.cholesky(total).T]
    composed = np.eye(width)
    for factor in fitted.factors:
        composed = factor @ composed
    left, values, _ = np.linalg.svd(composed - flat @ (flat.T @ composed))
    kept = min(components, width - flat.shape[1])
    fitted.directions = left[:, :kept] * np.sqrt(rows)
    fitted.explained = values[:kept] ** 2 / max((values**2).sum(), np.finfo(float).tiny)
    return fitted


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Leaves out null vectors, those with a null, non-finite or very large entry
    (``LARGEST``) and those whose width is not the most frequent one."""
    usable = vectors.where(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)) & (F.size(column) > 0))
    width = usable.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size(column) == (width["n"] if width else 0))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 32) -> DataFrame:
    """Adds the whitened components of the vectors in ``column`` to their rows.

    ``whitened`` holds up to ``components`` numbers, by falling variance: the
    centred vector along each principal direction, divided by the standard
    deviation there. ``explained`` holds their shares of the whole variance, and
    ``identity_error`` the largest absolute entry of the covariance of ``whitened``
    minus the identity, measured on the written rows. The covariance is that of
    all rows, with their number as divisor; a repeated row counts each time.

    Rows that ``finite_vectors`` leaves out are not returned. If all vectors are
    equal, ``whitened`` is empty. Columns of the new names are replaced.
    """
    spark = vectors.sparkSession
    names = [c for c in vectors.columns if c not in ("whitened", "explained", "identity_error")]
    usable = write_table(finite_vectors(vectors.select(*names), column), new_folder(spark, "vectors"))
    none = F.array().cast("array<double>")
    if usable.isEmpty():
        return usable.select(*names, none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))
    fitted = fit_whitening(usable, column, components)
    done = write_table(usable.withColumn("whitened", fitted.project(column)), new_folder(spark, "whitened"))
    kept, error = len(fitted.explained), 0.0
    if kept:
        mean = _added(done, "whitened", lambda w: w.sum(axis=0)) / fitted.rows
        covariance = _added(done, "whitened", lambda w: (w - mean).T @ (w - mean)).reshape(kept, kept) / fitted.rows
        error = float(np.abs(covariance - np.eye(kept)).max())
    explained = F.array(*(F.lit(float(share)) for share in fitted.explained)).cast("array<double>")
    return done.select(*names, "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
