"""Approximate per-date percentiles using quantile sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.sources.scratch import materialize

_SKETCH_ACCURACY = 1000


def with_approximate_percentiles(
    df: DataFrame, columns: Mapping[str, str], date_column: str, depth: int = 6
) -> DataFrame:
    """Approximate ``ordering.with_percentiles`` for non-null columns. ``df`` is scanned twice.

    Computes ``2 ** depth - 1`` evenly spaced quantiles (cut points) per date and locates each value
    among them by binary search. Cut points equal to the value count as half, mirroring the average
    rank of ties. The error is at most half the cut point spacing, plus the sketch error.
    """
    num_cuts = 2**depth - 1
    grid = [(index + 0.5) / num_cuts for index in range(num_cuts)]
    inputs = list(columns.values())
    quantiles = materialize(
        df.groupBy(date_column)
        .agg(
            F.count("*").alias("_size"),
            *(
                F.percentile_approx(c, grid, _SKETCH_ACCURACY).alias(f"{c}_cuts")
                for c in inputs
            ),
        )
        .withColumns({f"{c}_reach": _cumulative_cut_counts(c) for c in inputs})
    )
    # Quantile rows are wide, so count each cut point as one lookup row in the size estimate.
    joined = join_lookup(
        df, quantiles, [date_column], lookup_rows=quantiles.count() * num_cuts
    )
    joined = joined.withColumns(
        {f"{c}_below": _count_cuts_below(c, depth) for c in inputs}
    )
    return joined.select(
        *df.columns,
        *(_estimate_percentile(c).alias(name) for name, c in columns.items()),
    )


def _cumulative_cut_counts(col: str) -> Column:
    last_position = f"size({col}_cuts) + 1 - array_position(reverse({col}_cuts), cut)"
    return F.expr(f"transform({col}_cuts, cut -> int({last_position}))")


def _count_cuts_below(col: str, depth: int) -> Column:
    strides = ", ".join(str(2**level) for level in reversed(range(depth)))
    step = f"(below, stride) -> if({col}_cuts[below + stride - 1] < {col}, below + stride, below)"
    return F.expr(f"aggregate(array({strides}), 0, {step})")


def _estimate_percentile(col: str) -> Column:
    at_or_below = f"if(get({col}_cuts, {col}_below) = {col}, {col}_reach[{col}_below], {col}_below)"
    return F.expr(
        f"least(1D, ({col}_below + {at_or_below}) / (2 * size({col}_cuts)) + 0.5D / _size)"
    )
