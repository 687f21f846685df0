"""A Bronze store clustered by asset, so that reading one asset's history scans only a few files.

The store is not partitioned by month. The initial history and each subsequent load are written to
their own directory, with files range-partitioned by asset.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.errors import ConcurrentWriteError
from quoteloom.functions.times import month_number
from quoteloom.operators.ingestion import compute_watermarks
from quoteloom.operators.ordering import with_running_totals
from quoteloom.sources.file_ranges import in_ranges, read_ranges
from quoteloom.sources.lake import Lake, TableWrite, append, replace
from quoteloom.sources.lookups import read_matching
from quoteloom.tables import BRONZE_WATERMARKS, BRONZE_PRICES

BRONZE_BY_ASSET = dataclasses.replace(BRONZE_PRICES, dated_by=None)
ROWS_PER_FILE = 2_000_000

_ASSET_LAYOUT_FLAG = "bronze_by_asset"
_MIN_HISTORY_FILES = 16
_MIN_LOAD_FILES = 4


def cluster_by_asset(
    lake: Lake, bronze: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Copy ``bronze`` unchanged into a new lake, with files range-partitioned by asset.

    The store is published atomically with its watermarks, and only if its row count matches
    ``bronze``. Ingestion can continue appending to it and preserves the layout.
    """
    if lake.has(BRONZE_PRICES):
        raise ConcurrentWriteError(f"{lake.root} already has a Bronze store")
    count = bronze.count()
    clustered = in_ranges(
        bronze, BRONZE_PRICES.key, max(count // rows_per_file + 1, _MIN_HISTORY_FILES)
    )
    lake.publish(
        append(BRONZE_BY_ASSET, clustered, expected_rows=count),
        replace(BRONZE_WATERMARKS, compute_watermarks(bronze)),
        notes={_ASSET_LAYOUT_FLAG: True},
    )


def append_bars(
    lake: Lake, bars: DataFrame, row_bound: int, max_files: int | None = None
) -> TableWrite:
    """Build an append of at most ``row_bound`` bars in the store's layout: by asset or by month."""
    if not lake.note(_ASSET_LAYOUT_FLAG):
        return append(BRONZE_PRICES, bars, row_bound=row_bound)
    num_files = max(row_bound // ROWS_PER_FILE + 1, _MIN_LOAD_FILES)
    clustered = in_ranges(
        bars, BRONZE_PRICES.key, min(num_files, max_files or num_files)
    )
    return append(BRONZE_BY_ASSET, clustered)


def read_asset_history(lake: Lake, asset: str) -> DataFrame:
    """Read all bars of one asset, skipping history and load files that cannot contain it."""
    return read_matching(lake, BRONZE_PRICES, asset)


def describe_layout(lake: Lake) -> DataFrame:
    """Return each asset's row count, month count, watermark and lookup cost in a clustered store.

    ``added_rows`` were appended after clustering. A lookup scans ``lookup_files`` out of
    ``store_files``. These hold ``lookup_rows`` in total, ``lookup_added_rows`` of them appended.
    """
    history, *loads = lake.parts(BRONZE_PRICES)
    initial, added = (
        lake.read_parts(BRONZE_PRICES, parts) for parts in ([history], loads)
    )
    # Aggregate in two stages, since collecting each asset's months would make Spark sort all bars.
    asset_stats = (
        initial.unionByName(
            added.withColumn("is_added", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("asset", month_number("date").alias("month"))
        .agg(
            *map(
                F.expr,
                ["count(*) AS rows", "max(date) AS mark", "count(is_added) AS added"],
            )
        )
        .groupBy("asset")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.count("month").alias("months"),
            F.max("mark").alias("mark"),
            F.sum("added").alias("added_rows"),
        )
    )
    # File ranges overlap, so use a sweep line in asset order to sum the ranges open at each asset.
    ranges = read_ranges(lake.spark, lake.folders(BRONZE_PRICES))
    metrics = {
        "lookup_files": F.lit(1),
        "lookup_rows": F.col("rows"),
        "lookup_added_rows": F.when(
            F.col("batch") != history.batch, F.col("rows")
        ).otherwise(0),
    }

    def build_boundary_events(bound: str, sign: int) -> DataFrame:
        deltas = ((sign * metric).alias(name) for name, metric in metrics.items())
        return ranges.select(
            F.col(bound).alias("asset"), F.lit(-sign).alias("side"), *deltas
        )

    events = build_boundary_events("least", 1).union(
        build_boundary_events("greatest", -1)
    )
    events = asset_stats.unionByName(events, allowMissingColumns=True).fillna(
        0, ["side", *metrics]
    )
    store_files = F.lit(len(lake.read(BRONZE_PRICES).inputFiles())).cast("long")
    totals = with_running_totals(events, ["asset", "side"], list(metrics))
    return totals.filter("side = 0").drop("side").withColumn("store_files", store_files)
