"""Matrix utilities for embeddings. Vectors are zero-padded to the table's maximum dimension."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import row_sizes


def valid_vector_or_null(embedding: Column) -> Column:
    """Cast to doubles. Return null for a zero vector or one with a null or non-finite component."""
    vector = embedding.cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.when(
        is_finite & F.exists(vector, lambda component: component != 0), vector
    )


def count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of non-null ``embedding`` values and their maximum length (at least 1)."""
    count, dimension = vectors.agg(
        F.count("embedding"), F.max(F.size("embedding"))
    ).first()
    return count, max(dimension or 1, 1)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int, dtype: type = np.float64
) -> np.ndarray:
    """Build a matrix with one row per vector. Null vectors become rows of zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = row_sizes(vectors)
    matrix = np.zeros((len(vectors), dimension), dtype)
    if sizes.max(initial=0) > dimension:
        raise ValueError(f"expected at most {dimension} dimensions, not {sizes.max()}")
    matrix[np.arange(dimension) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow. All-zero rows are unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=0.5)


def nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest orthogonal matrix to ``matrix``, or to each matrix in a stack."""
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def random_rotations(dimension: int, num_directions: int, seed: int) -> np.ndarray:
    """Return stacked random orthogonal matrices with at least ``num_directions`` total columns."""
    shape = (-(-num_directions // dimension), dimension, min(dimension, num_directions))
    return nearest_rotation(np.random.default_rng(seed).normal(size=shape))
