"""Eigendecomposition of a scatter matrix by pivoted Cholesky and one-sided Jacobi rotations.

Given ``A = L @ L.T``, rotating pairs of ``L``'s columns leaves the product unchanged. Once all
columns are orthogonal, their squared norms are the eigenvalues and their directions the
eigenvectors (Veselić and Hari, 1989). Unlike a reduction to tridiagonal form, this finds small
eigenvalues to high relative accuracy when the dimensions differ widely in scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quoteloom.errors import ConvergenceError

EPSILON = np.finfo(np.float64).eps
_MAX_SWEEPS = 60


def principal_axes(
    scatter: np.ndarray, noise: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. See ``pivoted_cholesky`` for ``noise``.
    """
    lower, order = pivoted_cholesky(scatter, noise)
    columns = orthogonalise(lower)[np.argsort(order)]
    eigenvalues = np.square(columns).sum(axis=0)
    signs = np.sign(
        columns[np.abs(columns).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    descending = np.argsort(-eigenvalues, kind="stable")
    return (
        eigenvalues[descending],
        (columns * signs / np.sqrt(eigenvalues))[:, descending],
    )


def pivoted_cholesky(
    matrix: np.ndarray, noise: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower triangular ``L`` and ``order`` such that ``matrix[order][:, order] = L @ L.T``.

    Each step pivots on the dimension with the largest residual variance. Dimensions whose residual
    is within rounding error plus ``noise`` are skipped, so ``L`` has as many columns as the rank.
    """
    size = len(matrix)
    residual = matrix.diagonal().copy()
    order = np.arange(size)
    lower = np.zeros((size, size))
    tolerance = 64 * size * EPSILON * residual + noise
    for step in range(size):
        candidates = np.where(residual > tolerance, residual, 0)[order[step:]]
        if not candidates.any():
            return lower[:, :step], order
        swap = [step, step + candidates.argmax()]
        order[swap], lower[swap] = order[swap[::-1]], lower[swap[::-1]]
        pivot, remaining = order[step], order[step + 1 :]
        lower[step, step] = np.sqrt(residual[pivot])
        explained = lower[step + 1 :, :step] @ lower[step, :step]
        lower[step + 1 :, step] = (matrix[remaining, pivot] - explained) / lower[
            step, step
        ]
        residual[remaining] -= np.square(lower[step + 1 :, step])
    return lower, order


def orthogonalise(matrix: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision."""
    columns = matrix.T.copy()
    tolerance = 2 * np.sqrt(len(matrix)) * EPSILON
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _rotate(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ConvergenceError(f"the rotations did not settle in {_MAX_SWEEPS} sweeps")


def _round_robin_pairs(count: int) -> Iterator[np.ndarray]:
    """Yield all index pairs, in rounds of disjoint pairs that can be rotated simultaneously."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        pairs = np.sort([indices, indices[::-1]], axis=0)[:, : len(indices) // 2]
        yield pairs[:, pairs[1] < count]
        indices[1:] = np.roll(indices[1:], 1)


def _rotate(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise each pair of vectors in place and return the number of pairs rotated."""
    u, v = vectors[left], vectors[right]
    products = (u, u), (v, v), (u, v)
    u_norm_sq, v_norm_sq, cross_term = (
        np.einsum("ij,ij->i", *factors) for factors in products
    )
    to_rotate = np.abs(cross_term) > tolerance * np.sqrt(u_norm_sq) * np.sqrt(v_norm_sq)
    diff = (v_norm_sq - u_norm_sq)[to_rotate, None]
    cross_term = 2 * cross_term[to_rotate, None]
    tangent = cross_term / (diff + np.copysign(np.hypot(diff, cross_term), diff))
    cosine = 1 / np.hypot(1, tangent)
    u, v = u[to_rotate], v[to_rotate]
    vectors[left[to_rotate]] = cosine * (u - tangent * v)
    vectors[right[to_rotate]] = cosine * (v + tangent * u)
    return len(tangent)
