"""Point lookups for a single asset, using min/max statistics to skip unrelated lake files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.sources.file_ranges import read_ranges
from quoteloom.sources.lake import Lake
from quoteloom.tables import Table


def read_matching(
    lake: Lake, table: Table, value: str, months: Collection[int] | None = None
) -> DataFrame:
    """Read the rows whose indexed column equals ``value``, skipping files by min/max range.

    To prune partitions as well, pass every month in which the value occurs as ``months``. External
    segments have no recorded ranges and rely on Parquet's own statistics.
    """
    lake.require(table)
    indexed_parts = {part.batch: part for part in lake.parts(table) if part.has_ranges}
    ranges = read_ranges(
        lake.spark, [lake.folder(table, part) for part in indexed_parts.values()]
    )
    candidate_files = ranges.filter(
        F.lit(value).between(F.col("least"), F.col("greatest"))
    )
    paths = [
        f"{lake.folder(table, indexed_parts[batch])}/{file}"
        for batch, file, file_months in candidate_files.select(
            "batch", "file", "months"
        ).collect()
        if set(file_months).isdisjoint(indexed_parts[batch].replaced)
        and (months is None or set(file_months).issubset(months))
    ]
    unindexed_parts = [part for part in lake.parts(table) if not part.has_ranges]
    df = lake.spark.read.schema(table.schema).parquet(*paths)
    df = df.union(lake.read_parts(table, unindexed_parts, months))
    return df.filter(F.col(table.indexed_by) == value)
