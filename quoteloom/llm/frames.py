"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import sizes_to_bounds
from quoteloom.operators.joins import join_salted
from quoteloom.sources.scratch import materialize


def wrap_row(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(temp_cols))


def unwrap_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    replaced = {name.lower() for name in result_cols}
    retained = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    # In a single select, a result could resolve to an input column instead of a temporary one.
    rows = rows.select("row", F.struct(*_alias_columns(result_cols)).alias("results"))
    return rows.select(
        *(rows["row"][name].alias(name) for name in retained), "results.*"
    )


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def sample_by_hash(rows: DataFrame, size: int, total: int) -> DataFrame:
    """Sample up to ``size`` distinct rows out of about ``total``, by smallest hash ``key``.

    Keys unlikely to be sampled are filtered out first, so the final sort is small at any scale.
    """
    fraction = (2 * size + 50) / max(total, 1)
    candidates = rows.filter(F.col("key") < (2 * fraction - 1) * 2.0**63)
    return candidates.distinct().orderBy("key").limit(size)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this spreads skewed keys across tasks.

    ``rows`` is read twice. Rows with a null key get null aggregates.
    """
    groups = materialize(
        rows.groupBy(*keys).agg(F.count("*").alias("count"), *_alias_columns(aggs))
    )
    return join_salted(rows, groups.drop("count"), keys, "left", key_counts=groups)


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``value_col`` ordered by ``order_by``."""
    partitioned = materialize(sort_into_partitions(rows, order_by, value_col))
    total = long_array(partition_offsets(partitioned, value_col))[
        F.col("part")
    ] + F.col("offset")
    return partitioned.select(*rows.columns, total.alias("before"))


def sort_into_partitions(
    rows: DataFrame, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Range-partition and sort the rows, adding ``part`` and ``offset`` columns.

    ``part`` is the partition id and ``offset`` the exclusive running total of ``value_col`` in it.
    Each action resamples the partition boundaries, so materialize the result before using it.
    """

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            prefix_sums = total + sizes_to_bounds(batch[value_col].to_numpy())
            total = prefix_sums[-1]
            yield batch.append_column("offset", pa.array(prefix_sums[:-1]))

    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_offsets = ordered.mapInArrow(
        add_offsets, f"{rows.schema.toDDL()}, offset long"
    )
    return with_offsets.withColumn("part", F.spark_partition_id())


def partition_offsets(partitioned: DataFrame, value_col: str) -> list[int]:
    """Collect one sum per partition and return each one's starting offset, then the grand total."""
    sums = dict(partitioned.groupBy("part").agg(F.sum(value_col)).collect())
    return [
        0,
        *accumulate(
            sums.get(partition, 0) for partition in range(max(sums, default=0) + 1)
        ),
    ]


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
