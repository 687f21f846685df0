"""Exact integer matrix multiplication at the speed of floating-point BLAS.

A double represents every integer below 2**53 exactly. Both operands are split into *limbs* small
enough that no dot product of limbs reaches that bound, regardless of BLAS summation order. The limb
products are then shifted and summed as integers (Ozaki et al., 2012).
"""

from __future__ import annotations

from itertools import product

import numpy as np

_EXACT_BITS = 53


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact ``left @ right`` for int64 matrices, as int64 unless that could overflow."""
    num_terms = left.shape[-1]
    bits = limb_bits(num_terms)
    dtype = integer_type(num_terms * max_abs(left) * max_abs(right))
    total = np.zeros((len(left), *right.shape[1:]), dtype)
    pairs = product(
        enumerate(split_limbs(left, bits)), enumerate(split_limbs(right, bits))
    )
    # Partial sums may wrap around in int64, but the total fits, so the result is still correct.
    for (i, left_limb), (j, right_limb) in pairs:
        total += (left_limb @ right_limb).astype(np.int64).astype(dtype) << bits * (
            i + j
        )
    return total


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact pairwise squared distances between the rows of ``left`` and ``right``."""
    dtype = integer_type(left.shape[1] * (max_abs(left) + max_abs(right)) ** 2)
    left_sq, right_sq = (
        np.square(rows.astype(dtype)).sum(axis=1) for rows in (left, right)
    )
    return left_sq[:, None] + right_sq - 2 * exact_matmul(left, right.T).astype(dtype)


def limb_bits(num_terms: int) -> int:
    """Return the maximum limb width in bits for which a sum of ``num_terms`` products is exact."""
    return (_EXACT_BITS - num_terms.bit_length()) // 2


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split into base-``2**bits`` digits as doubles, lowest first. The last carries the sign."""
    limbs = []
    while max_abs(values) > 1 << bits:
        limbs.append(values & (1 << bits) - 1)
        values = values >> bits
    return [limb.astype(np.float64) for limb in (*limbs, values)]


def max_abs(values: np.ndarray) -> int:
    """Return the largest absolute value."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def integer_type(bound: int) -> type:
    """Return int64 if ``bound`` fits, else ``object`` for slow, arbitrary-precision Python ints."""
    return np.int64 if bound < 2**63 else object
