"""Embeddings on an integer grid, and sums of arrays over a whole table of embeddings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import Batches, slice_batches

# Integers on a grid stay below this, so that the difference of any two fits 64 bits.
GRID_LIMIT = 2.0**61


def bounded_vector_or_null(embedding: Column, limit: float) -> Column:
    """The vector in double precision. Null if a component is null, NaN or not below ``limit``."""
    vector = embedding.cast("array<double>")
    return F.when(F.forall(vector, lambda component: F.abs(component) < limit), vector)


def quantise_to_grid(embedding: Column, scale: float, offset: int = 0) -> Column:
    """Each component as the integer ``floor(scale * x) + offset``.

    Null if a component is null or not finite. One that reaches ``GRID_LIMIT`` counts as infinite.
    """
    vector = bounded_vector_or_null(embedding, GRID_LIMIT / scale)
    return F.transform(vector, lambda component: F.floor(component * scale) + offset)


def sum_over_batches(
    vectors: DataFrame,
    measure: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, ...],
    *,
    exact: bool = False,
) -> np.ndarray:
    """Add up what ``measure`` gives for each batch of ``embedding``: doubles, or exact integers.

    Each task passes on one array, and a shuffle adds these cell by cell. So the result, whose size
    ``shape`` fixes, is all that reaches the submitting process, however many tasks there are.
    """
    kind, stored, name = (np.float64, pa.float64(), "double")
    if exact:
        kind, stored, name = (object, pa.decimal128(38, 0), "decimal(38,0)")

    def add_up(batches: Batches) -> Batches:
        total = np.zeros(shape, kind)
        for batch in slice_batches(batches, "embedding"):
            total += measure(batch["embedding"]).astype(kind)
        cells = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": cells, "part": pa.array(total.ravel()[cells], stored)}
        )

    parts = vectors.select("embedding").mapInArrow(add_up, f"cell long, part {name}")
    cells, sums = parts.groupBy("cell").sum("part").toArrow().columns
    total = np.zeros(shape, kind)
    total.ravel()[cells.to_numpy()] = (
        list(map(int, sums.to_pylist())) if exact else sums.to_numpy()
    )
    return total


def long_column(values: np.ndarray) -> pa.Array:
    """Exact non-negative integers as a column. Those that do not fit 64 bits become null."""
    is_huge = values > np.iinfo(np.int64).max
    return pa.array(np.where(is_huge, 0, values).astype(np.int64), mask=is_huge)
