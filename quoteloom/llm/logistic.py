"""Ridge logistic regression with time and memory linear in the number of non-zero inputs.

Newton steps are solved by conjugate gradients (Lin, Weng and Keerthi, 2008). This needs only
matrix-vector products with the inputs, so the tag-by-tag Hessian is never materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from quoteloom.llm.batches import sizes_to_bounds

_MAX_ITERATIONS = 100
# Stop once a Newton step's predicted gain in log likelihood falls below this value.
_CONVERGENCE_TOLERANCE = 1e-3
# Relative residual tolerance for the conjugate gradient solve in each Newton step.
_CG_TOLERANCE = 0.1

LinearOperator = Callable[[np.ndarray], np.ndarray]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class DesignMatrix:
    """A matrix of ``dense`` columns followed by ``tag_count`` sparse tag indicator columns.

    ``tags`` concatenates the tag indices of all rows, and ``sizes`` holds each row's tag count.
    """

    dense: np.ndarray
    sizes: np.ndarray
    tags: np.ndarray
    tag_count: int

    @classmethod
    def without_tags(cls, dense: np.ndarray) -> DesignMatrix:
        """Build a design matrix with only dense columns."""
        return cls(dense, np.zeros(len(dense), np.intp), np.zeros(0, np.intp), 0)

    @property
    def width(self) -> int:
        """The number of columns."""
        return self.dense.shape[1] + self.tag_count

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row."""
        dense_weights, tag_weights = np.split(weights, [self.dense.shape[1]])
        sums = np.einsum("ij,j->i", self.dense, dense_weights)
        has_tags = self.sizes > 0
        starts = sizes_to_bounds(self.sizes)[:-1][has_tags]
        sums[has_tags] += np.add.reduceat(tag_weights.take(self.tags), starts)
        return sums

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        tag_sums = np.bincount(
            self.tags, row_weights.repeat(self.sizes), self.tag_count
        )
        return np.append(np.einsum("ij,i->j", self.dense, row_weights), tag_sums)


def fit_logistic(
    design: DesignMatrix,
    labels: np.ndarray,
    ridge: float,
    *,
    is_used: np.ndarray | bool = True,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights on the ``is_used`` rows. The intercept (first column) is only weakly penalised."""
    penalty = np.append(0.01, np.full(design.width - 1, ridge))
    weights = np.zeros(design.width) if start is None else start
    margins = design.margins(weights)

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        log_loss = np.logaddexp(0, margins) - labels * margins
        return (is_used * log_loss).sum() + (penalty * weights**2).sum() / 2

    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(margins)
        gradient = design.column_sums(is_used * (probs - labels)) + penalty * weights
        step = _newton_step(design, is_used * probs * (1 - probs), penalty, gradient)
        margin_step, step_size = design.margins(step), 1.0
        while loss(
            weights - step_size * step, margins - step_size * margin_step
        ) > loss(weights, margins):
            step_size /= 2
        weights, margins = weights - step_size * step, margins - step_size * margin_step
        if (gradient * step).sum() / 2 < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _newton_step(
    design: DesignMatrix,
    variance: np.ndarray,
    penalty: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step. The preconditioner is exact for dense columns, diagonal for tags."""
    num_dense = design.dense.shape[1]
    dense_hessian = np.einsum(
        "ij,ik->jk", design.dense * variance[:, None], design.dense
    )
    eigvals, eigvecs = np.linalg.eigh(dense_hessian + np.diag(penalty[:num_dense]))
    diagonal = (design.column_sums(variance) + penalty)[num_dense:]

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        return (
            design.column_sums(variance * design.margins(direction))
            + penalty * direction
        )

    def precondition(residual: np.ndarray) -> np.ndarray:
        return np.append(
            eigvecs @ (residual[:num_dense] @ eigvecs / eigvals),
            residual[num_dense:] / diagonal,
        )

    return _conjugate_gradients(apply_hessian, precondition, gradient)


def _conjugate_gradients(
    matvec: LinearOperator, precondition: LinearOperator, rhs: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros_like(rhs), rhs
    direction = precondition(residual)
    norm_sq = (residual * direction).sum()
    tolerance = norm_sq * _CG_TOLERANCE**2
    for _ in range(len(rhs)):
        if norm_sq <= tolerance:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        prev_norm_sq = norm_sq
        norm_sq = (residual * preconditioned).sum()
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return solution
