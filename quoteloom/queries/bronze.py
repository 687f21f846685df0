"""Queries that ingest, validate and profile raw Bronze data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators import ingestion, provider_files
from quoteloom.plans.adhoc import run_sql_file
from quoteloom.plans.arrivals import get_run_dates
from quoteloom.plans.asset_layout import describe_layout, cluster_by_asset
from quoteloom.plans.bronze import ingest, ingest_files, load_files
from quoteloom.plans.compaction import compact
from quoteloom.plans.drills import ingestion_drill
from quoteloom.plans.market import open_market
from quoteloom.quality import suites
from quoteloom.quality.audits import audit_bronze
from quoteloom.queries.definitions import SQL_FOLDER
from quoteloom.queries.trial import create_empty_lake, create_lake_with_history
from quoteloom.reports import inventory
from quoteloom.sources.inputs import require_non_empty
from quoteloom.tables import BRONZE_PRICES, LOAD_AUDIT, PROVIDER_BARS, PROVIDER_FILES


def next_load_range(
    spark: SparkSession, folder: str, asset: str | None = None
) -> DataFrame:
    """Return the watermark and next fetch start date for all catalog assets, or just ``asset``."""
    market = open_market(spark, folder)
    ranges = ingestion.next_load_range(market.catalog, market.marks())
    return ranges if asset is None else ranges.filter(F.col("asset") == asset)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed runs on top of the existing history and return the appended bars."""
    market = open_market(spark, folder)
    return ingest(
        create_lake_with_history(market), market.read(PROVIDER_BARS), market.catalog
    )


def bronze_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed runs and return the load audit for each run and asset."""
    market = open_market(spark, folder)
    lake = create_lake_with_history(market)
    ingest(lake, market.read(PROVIDER_BARS), market.catalog)
    return lake.read_or_empty(LOAD_AUDIT)


def bronze_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and restart ingestion, then report total and added row counts per asset."""
    market = open_market(spark, folder)
    lake = ingestion_drill(
        create_lake_with_history(market), market.read(PROVIDER_BARS), market.catalog
    )
    counts_before = market.bronze.groupBy("asset").agg(
        F.count("*").alias("rows_before")
    )
    stats_after = (
        lake.read(BRONZE_PRICES)
        .groupBy("asset")
        .agg(F.count("*").alias("total_rows"), *inventory.date_range())
    )
    added_rows_expr = "total_rows - coalesce(rows_before, 0) AS added_rows"
    return stats_after.join(counts_before, "asset", "left").selectExpr(
        "asset", "total_rows", added_rows_expr, "min_date", "max_date"
    )


def provider_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the downloaded price files as bars, one per data line."""
    market = open_market(spark, folder)
    return load_files(
        create_empty_lake(market), market.read(PROVIDER_FILES), market.catalog
    )


def provider_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the downloaded files on top of the existing history and return the appended bars."""
    market = open_market(spark, folder)
    return ingest_files(
        create_lake_with_history(market), market.read(PROVIDER_FILES), market.catalog
    )


def provider_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze validation result for each downloaded file."""
    market = open_market(spark, folder)
    parsed = provider_files.parse_files(
        market.read(PROVIDER_FILES), market.catalog, market.universe
    )
    return provider_files.validate_files(parsed)


def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the violation count for each Bronze rule."""
    return suites.BRONZE_PRICES.report(open_market(spark, folder).bronze)


def bronze_violation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five violating keys for each failed Bronze rule."""
    return suites.BRONZE_PRICES.samples(open_market(spark, folder).bronze)


def bronze_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each asset's Bronze history. The table must be non-empty and have no extra columns."""
    bronze = open_market(spark, folder).read(BRONZE_PRICES, exact=True)
    return audit_bronze(require_non_empty(bronze, BRONZE_PRICES))


def bronze_summary_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first date, last date and row count per asset and ticker, exactly as stored."""
    return inventory.bronze_by_asset_and_ticker(open_market(spark, folder).bronze)


def bronze_date_range_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range of each asset's Bronze history."""
    return inventory.bronze_spans(open_market(spark, folder).bronze)


def bronze_rows_for_asset(
    spark: SparkSession, folder: str, asset: str = "ZUQIX3"
) -> DataFrame:
    """Return the full raw history of one asset."""
    return inventory.bronze_history(open_market(spark, folder).bronze_of(asset), asset)


def bronze_asset_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed runs, cluster Bronze by asset and report each asset's lookup scan size."""
    market = open_market(spark, folder)
    source_lake = create_lake_with_history(market)
    clustered_lake = create_empty_lake(market)
    ingest(source_lake, market.read(PROVIDER_BARS), market.catalog)
    cluster_by_asset(clustered_lake, source_lake.read(BRONZE_PRICES))
    return describe_layout(clustered_lake).drop(
        "added_rows", "lookup_added_rows", "store_files"
    )


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Append each run to asset-clustered Bronze; report the layout before and after compaction."""
    market = open_market(spark, folder)
    lake = create_empty_lake(market)
    bars = market.read(PROVIDER_BARS)
    cluster_by_asset(lake, market.bronze)
    for run_date in get_run_dates(bars):
        ingest(
            lake,
            bars.filter(F.col("run_date") == run_date),
            market.catalog,
            max_folders=math.inf,
        )

    def describe_stage(stage: str) -> DataFrame:
        size_cols = ("lookup_files", "lookup_rows", "lookup_added_rows", "store_files")
        return describe_layout(lake).select(
            F.lit(stage).alias("stage"),
            "asset",
            "total_rows",
            "added_rows",
            "mark",
            *size_cols,
        )

    before_compaction = describe_stage("appended")
    compact(lake, growth=1)
    return before_compaction.union(describe_stage("compacted"))


def bronze_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and approximate distinct assets and asset-days by month, by year and overall."""
    return inventory.bronze_profile(open_market(spark, folder).bronze)


def bronze_adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's yearly activity, as an example of running a SQL file against Bronze."""
    bronze_path = open_market(spark, folder).path(BRONZE_PRICES)
    return run_sql_file(spark, SQL_FOLDER / "yearly_activity.sql", bronze_path)
