"""Exact row numbers, percentiles and medians within groups of any size.

A window sorts each group in a single task, which is fastest for small groups. Functions that take
``group_rows``, an upper bound on the group size, use a window only if that bound is known and
within ``spark.quoteloom.maxGroupRows``. Otherwise the rows are range-partitioned so that a large
group spans many tasks, and each partition's row numbers are offset by the preceding row count. Both
strategies produce the same values. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_unskewed
from quoteloom.session import max_group_rows
from quoteloom.sources.scratch import materialize, stage_as_parquet


def with_row_number(
    rows: DataFrame,
    name: str,
    group: Sequence[str],
    order: Sequence[Column | str],
    group_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must not produce ties."""
    if _fits_one_task(rows, group_rows):
        window = Window.partitionBy(*group).orderBy(*order)
        return rows.withColumn(name, F.row_number().over(window))
    numbered = _number_rows_by_range_partition(rows, group, order)
    return numbered.select(*rows.columns, F.col("_position").cast("int").alias(name))


def with_percentiles(
    rows: DataFrame,
    values: Mapping[str, Column],
    group: Sequence[str],
    member: Sequence[str],
    group_rows: int | None = None,
) -> DataFrame:
    """Add a percentile column per named value: its ascending rank over the group's non-null count.

    Ties get their average rank, so 1, 2, 2, 5 give 0.25, 0.625, 0.625, 1. Nulls are excluded from
    the ranking and get a null percentile. ``member`` uniquely identifies a row within its group.
    """
    with_measures = rows.withColumns(dict(values))
    if _fits_one_task(rows, group_rows):
        return with_measures.withColumns(
            {name: _window_percentile(name, group) for name in values}
        )

    with_measures = stage_as_parquet(with_measures)
    numbered = _unpivot_measures(with_measures, list(values), group, member)
    tie_keys = [*group, "_measure", "_value"]
    # A very frequent value spans several partitions; joining on the partition ID too avoids skew.
    tied_ranks = (
        numbered.groupBy(*tie_keys)
        .agg(
            F.min("_position").alias("_from"),
            F.max("_position").alias("_to"),
            F.sequence(F.min("_slice"), F.max("_slice")).alias("_slice"),
        )
        .filter("_from < _to")
        .withColumn("_slice", F.explode("_slice"))
    )
    percentile = F.expr("coalesce((_from + _to) / 2, _position) / _size")
    percentiles = (
        join_unskewed(numbered, tied_ranks, [*tie_keys, "_slice"], "left")
        .groupBy(*group, *member)
        .agg(*_pivot_measures(F.max, percentile, values))
    )
    joined = with_measures.drop(*values).join(percentiles, [*group, *member], "left")
    return joined.select(with_measures.columns)


def compute_medians(
    rows: DataFrame,
    values: Mapping[str, Column],
    group: Sequence[str],
    member: Sequence[str],
    others: Sequence[Column],
    group_rows: int | None = None,
) -> DataFrame:
    """Return one row per group with the ``others`` aggregates and each value's exact median."""
    if _fits_one_task(rows, group_rows):
        median_exprs = (F.median(value).alias(name) for name, value in values.items())
        return rows.groupBy(*group).agg(*others, *median_exprs)

    with_measures = stage_as_parquet(rows.withColumns(dict(values)))
    medians = (
        _unpivot_measures(with_measures, list(values), group, member)
        .filter("2 * _position BETWEEN _size AND _size + 2")
        .groupBy(*group)
        .agg(*_pivot_measures(F.avg, F.col("_value"), values))
    )
    return with_measures.groupBy(*group).agg(*others).join(medians, list(group), "left")


def with_running_totals(
    rows: DataFrame, order: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Replace each ``amounts`` column with its global cumulative sum, including tied rows."""
    repartitioned = rows.repartitionByRange(*order)
    staged = materialize(repartitioned.withColumn("_slice", F.spark_partition_id()))
    sums = staged.groupBy("_slice").agg(*map(F.sum, amounts)).collect()
    by_id = {partition_id: totals for partition_id, *totals in sums}
    partition_sums = [
        by_id.get(n, [0] * len(amounts)) for n in range(max(by_id, default=0) + 1)
    ]
    window = Window.partitionBy("_slice").orderBy(*order)
    totals = {
        name: F.sum(name).over(window)
        + F.lit([0, *accumulate(column_sums)])[F.col("_slice")]
        for name, column_sums in zip(amounts, zip(*partition_sums))
    }
    return staged.withColumns(totals).drop("_slice")


def top_n_per_group(
    rows: DataFrame,
    name: str,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number.

    Spark limits every input partition to ``n`` rows per group before the shuffle, so this is safe
    for groups of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= n)


def first_row_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group; see ``top_n_per_group``."""
    return top_n_per_group(rows, "_number", group, order, 1).drop("_number")


def _fits_one_task(rows: DataFrame, group_rows: int | None) -> bool:
    return group_rows is not None and group_rows <= max_group_rows(rows.sparkSession)


def _window_percentile(column: str, group: Sequence[str]) -> Column:
    window = f"PARTITION BY {', '.join(group)} ORDER BY {column} NULLS LAST"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    min_rank = f"rank() OVER ({window})"
    max_rank = f"count({column}) OVER ({window})"
    size = f"count({column}) OVER ({window} {full_frame})"
    return F.expr(
        f"CASE WHEN {column} IS NOT NULL THEN ({min_rank} + {max_rank}) / 2 / {size} END"
    )


def _unpivot_measures(
    rows: DataFrame, columns: list[str], group: Sequence[str], member: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns``, indexed by ``_measure``, so that one range shuffle sorts them all."""
    measures = F.posexplode(F.array(*columns)).alias("_measure", "_value")
    unpivoted = rows.select(*group, *member, measures).dropna(subset="_value")
    return _number_rows_by_range_partition(
        unpivoted, [*group, "_measure"], ["_value", *member]
    )


def _pivot_measures(
    agg_func: Callable[[Column], Column], value: Column, names: Iterable[str]
) -> list[Column]:
    """Build aggregate expressions that pivot the measures back into one column per name."""
    return [
        agg_func(F.when(F.col("_measure") == index, value)).alias(name)
        for index, name in enumerate(names)
    ]


def _number_rows_by_range_partition(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``_position`` in the group, the group's ``_size`` and the partition ID (``_slice``)."""
    # Range boundaries are sampled, so stage the data to keep partition IDs stable before counting.
    staged = stage_as_parquet(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group)
    offsets = (
        staged.groupBy(*group, "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *group,
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    return (
        join_unskewed(staged, offsets, [*group, "_slice"])
        .withColumn("_position", F.col("_serial") + F.col("_shift"))
        .drop("_serial", "_shift")
    )
