"""Whitening of vectors: uncorrelated components of equal variance.

The covariance is summed on all executors. Its eigenvectors are found in single precision and
then corrected to double precision by matrix products alone (Ogita and Aishima's iteration).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.text_arrays import with_columns

#: Vectors that are multiplied at once.
_ROWS = 8192


def vector_matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of numbers from lists of one length, in double precision."""
    flat = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


@dataclass
class Moments:
    """``n`` vectors, and the sums of their distances from ``origin`` and of those distances' products."""

    n: int
    origin: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @property
    def shift(self) -> np.ndarray:
        """The mean vector less ``origin``."""
        return self.sums / self.n

    @property
    def covariance(self) -> np.ndarray:
        """With divisor ``n``, in extended precision. ``origin`` is next to the mean, so that
        nothing cancels here."""
        shift = self.sums.astype(np.longdouble) / self.n
        return self.products.astype(np.longdouble) / self.n - shift[:, None] * shift

    def deviations(self, vectors: pa.Array) -> list[int | None]:
        """For vectors of whole numbers, the exact squared distance of each one's ``n``-fold from the
        sum of all vectors; None where it takes more than 63 bits."""
        sums = [round(Fraction(float(o)) * self.n + Fraction(float(s))) for o, s in zip(self.origin, self.sums, strict=True)]
        x = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
        if largest < 1 << 62 and len(sums) * int(np.abs(self.n * x - sums).max(initial=0)) ** 2 < 1 << 63:
            return ((self.n * x - sums) ** 2).sum(1).tolist()
        exact = ((self.n * x.astype(object) - sums) ** 2).sum(1)
        return [int(d) if d < 1 << 63 else None for d in exact]


def moments(df: DataFrame, column: str) -> Moments | None:
    """Of the vectors in ``column``, which all have one length and finite entries; None without rows.

    One pass finds the mean, a second one multiplies the distances from it. They are taken from
    the mean in single precision: distances of whole numbers from it, and their products, then
    have so few digits that their sums are exact.
    """

    def added(origin: np.ndarray | None) -> tuple[int, np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total, products = 0, 0.0, np.zeros(0)
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS):
                    x = vector_matrix(batch.column(0).slice(start, _ROWS))
                    if origin is not None:
                        x = x - origin
                        products = (products if n else 0.0) + x.T @ x
                    n, total = n + len(x), total + x.sum(0)
            if n:
                values = np.concatenate([[n], total, np.ravel(products)])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        # One row for each sum, whatever the number of tasks.
        parts = df.select(column).mapInArrow(sums, "place long, value double")
        values = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()
        if not len(values):
            return 0, values, values
        width = len(values) - 1 if origin is None else len(origin)
        return int(values[0]), values[1 : width + 1], values[width + 1 :]

    n, total, _ = added(None)
    if not n:
        return None
    origin = (total / n).astype(np.float32).astype(np.float64)
    n, total, products = added(origin)
    return Moments(n, origin, total, products.reshape(len(origin), len(origin)))


def refined_eigenvectors(a: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, falling, and its eigenvectors as columns.

    Starts from eigenvectors in single precision. Each step multiplies matrices in extended
    precision and about doubles the number of right digits. Vectors whose eigenvalues are too
    close to be told apart by the present error form a cluster: the eigenproblem within it is
    solved for itself, on the matrix less the cluster's mean eigenvalue, which leaves the digits
    in which the eigenvalues differ.
    """
    a = np.asarray(a, np.longdouble)
    scale = np.abs(a).max() or np.longdouble(1)
    a = a / scale
    _, x = np.linalg.eigh(a.astype(np.float32))
    x, eye = x.astype(np.longdouble), np.eye(len(a), dtype=np.longdouble)
    for _ in range(steps):
        lacking = eye - x.T @ x
        image = x.T @ (a @ x)
        image = (image + image.T) / 2  # else close eigenvalues blow its rounding up
        values = np.diag(image) / (1 - np.diag(lacking))
        error = image - np.diag(values)
        close = 2 * (np.linalg.norm(error.astype(float)) + np.linalg.norm(lacking.astype(float)))
        order = np.argsort(values)
        cuts = np.flatnonzero(np.diff(values[order]) > close) + 1
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        change = np.where(apart, (image + lacking * values) / np.where(apart, gap, 1), lacking / 2)
        x = x + x @ change
        for cluster in np.split(order, cuts):
            if len(cluster) > 1:
                own = x[:, cluster]
                inner = own.T @ (a @ own - own * values[cluster].mean())
                size = np.abs(inner).max() or 1
                x[:, cluster] = own @ np.linalg.eigh((inner / size).astype(float))[1]
        if np.abs(change).max() < 1e-17:
            break
    values = np.diag(x.T @ (a @ x)) / np.sum(x * x, axis=0)
    order = np.argsort(-values, kind="stable")
    return (values * scale)[order], x[:, order]


@dataclass
class Whitening:
    """How vectors become components: of ``vectors`` each column is a component's direction."""

    moments: Moments
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def components(self, vectors: pa.Array) -> np.ndarray:
        centred = vector_matrix(vectors) - self.moments.origin - self.moments.shift
        return centred @ self.vectors / np.sqrt(self.variances)


def fit_whitening(df: DataFrame, column: str = "vector", components: int = 32) -> Whitening | None:
    """The ``components`` directions of most variance among all vectors in ``column``.

    The vectors have one length and finite entries. Directions without variance are left out,
    so there are fewer components where the vectors span fewer dimensions, and none where all are
    equal. None without rows.
    """
    found = moments(df, column)
    if found is None:
        return None
    covariance = found.covariance
    values, vectors = refined_eigenvectors(covariance)
    total = np.trace(covariance)
    rounding = 1e-13 * np.trace(found.products) / found.n
    kept = min(components, int(np.count_nonzero(values > rounding)))
    return Whitening(found, vectors[:, :kept].astype(float), values[:kept].astype(float), (values[:kept] / (total or 1)).astype(float))


def whiten(df: DataFrame, fitted: Whitening, column: str = "vector", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``whitened``, the components of each vector: over the vectors fitted on they are
    uncorrelated, with mean 0 and variance 1. A column of ``df`` with this name is replaced;
    ``keep`` names the columns to return."""
    return with_columns(df, {"whitened": "array<double>"}, lambda batch: {"whitened": list(fitted.components(batch.column(column)))}, keep)


def identity_error(whitened: DataFrame) -> float:
    """The largest distance of an entry of the whitened vectors' covariance from the identity."""
    found = moments(whitened, "whitened")
    return float(np.abs(found.covariance - np.eye(len(found.sums))).max()) if found is not None and len(found.sums) else 0.0
