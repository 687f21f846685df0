"""PCA whitening: project embeddings onto their principal axes and scale to unit variance.

Spark aggregates the centred scatter matrix of all vectors. It has one row and column per dimension
regardless of the number of vectors, and is decomposed on the driver; see ``eigen.py``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import batch_udf, list_column
from quoteloom.llm.eigen import EPSILON, principal_axes
from quoteloom.llm.exact_products import exact_matmul, integer_type, max_abs
from quoteloom.llm.frames import unwrap_row, wrap_row
from quoteloom.llm.vector_sums import (
    bounded_vector_or_null,
    long_column,
    sum_over_batches,
)
from quoteloom.llm.vectors import as_matrix, count_and_dimension

# Values of this magnitude or more are treated as infinite, so sums of squares cannot overflow.
_MAX_ABS_VALUE = 1e100


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``count`` vectors.

    The columns of ``components`` are the principal axes, in descending order of variance.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> pa.Array:
        """Return the whitened coordinates of each vector."""
        centred = as_matrix(vectors, len(self.mean)) - self.mean
        whitened = centred @ self.components / np.sqrt(self.variances)
        return list_column(
            whitened.ravel(), np.arange(len(vectors) + 1) * len(self.variances)
        )


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fit a whitening transform from the leading eigenvectors of the population covariance.

    Invalid rows are dropped as in ``whiten``, and duplicates are included. Zero-variance directions
    cannot be whitened, so the number of components is capped at the rank of the centred vectors:
    zero if the input is empty or all vectors are identical. Components with equal variance may be
    any orthonormal basis of their eigenspace. ``vectors`` is scanned three times.
    """
    count, mean, scatter = compute_scatter_matrix(vectors)
    eigenvalues, axes = principal_axes(scatter, noise=count * np.square(EPSILON * mean))
    divisor = max(count, 1)
    variances = eigenvalues[:components] / divisor
    total_variance = scatter.trace() / divisor
    return Whitening(count, mean, axes[:, :components], variances, total_variance)


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Add or replace ``whitened``, an array column with one coordinate per component.

    Rows are dropped if their vector is null or has a null or non-finite component. Empty and short
    vectors are zero-padded. Each row is projected independently, without a shuffle, so ids and
    duplicates have no effect, and empty input produces empty output.
    """
    rows = wrap_row(
        vectors, vector=bounded_vector_or_null(F.col("embedding"), _MAX_ABS_VALUE)
    ).dropna(subset="vector")
    return unwrap_row(
        rows, whitened=batch_udf(whitening.apply, "array<double>")("vector")
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute deviation of the covariance from the identity, or 0 if empty."""
    coordinates = whitened.selectExpr("whitened AS embedding").filter(
        "size(embedding) > 0"
    )
    count, _, scatter = compute_scatter_matrix(coordinates)
    return float(np.abs(scatter / count - np.eye(len(scatter))).max()) if count else 0.0


def compute_scatter_matrix(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and scatter matrix (sum of centred outer products) of valid vectors.

    Vectors are centred before multiplication to avoid losing precision when the mean is large.
    """
    rows = vectors.select(
        bounded_vector_or_null(F.col("embedding"), _MAX_ABS_VALUE).alias("embedding")
    ).dropna()
    count, dim = count_and_dimension(rows)
    divisor = max(count, 1)
    mean = (
        sum_over_batches(rows, lambda batch: as_matrix(batch, dim).sum(axis=0), (dim,))
        / divisor
    )

    def compute_moments(batch: pa.Array) -> np.ndarray:
        centred = as_matrix(batch, dim) - mean
        return np.vstack([np.tril(centred.T @ centred), centred.sum(axis=0)])

    # The residual sum of the centred vectors corrects for rounding error in the mean.
    lower, [residual] = np.split(
        sum_over_batches(rows, compute_moments, (dim + 1, dim)), [dim]
    )
    scatter = lower + np.tril(lower, -1).T - np.outer(residual, residual) / divisor
    return count, mean + residual / divisor, scatter


def with_deviation(quantised_vectors: DataFrame) -> DataFrame:
    """Add ``deviation``, each integer vector's squared distance from the mean of all ``n`` vectors.

    The value is scaled by ``n**2`` to make it an exact integer, and is null if it overflows 64
    bits. Rows with a null vector are dropped.
    """
    rows = quantised_vectors.filter(F.isnotnull("embedding"))
    count, dim = count_and_dimension(rows)

    def sum_columns(batch: pa.Array) -> np.ndarray:
        return exact_matmul(
            as_matrix(batch, dim, np.int64).T, np.ones(len(batch), np.int64)
        )

    sums = sum_over_batches(rows, sum_columns, (dim,), exact=True)
    mean_floor, remainder = np.array(
        [divmod(total, max(count, 1)) for total in sums], np.int64
    ).T

    def compute_deviation(batch: pa.Array) -> pa.Array:
        offsets = as_matrix(batch, dim, np.int64) - mean_floor
        dtype = integer_type(dim * (count * (max_abs(offsets) + 1)) ** 2)
        return long_column(
            np.square(count * offsets.astype(dtype) - remainder.astype(dtype)).sum(
                axis=1
            )
        )

    return rows.withColumn(
        "deviation", batch_udf(compute_deviation, "long")("embedding")
    )
