"""Per-asset data quality audits of the stored price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.bars import any_null, nan_prices_to_null
from quoteloom.functions.choices import first_match
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.sessions import session_calendar
from quoteloom.sources.scratch import materialize


def audit_bronze(bronze: DataFrame) -> DataFrame:
    """Audit each asset for nulls, duplicate keys and a missing or non-positive latest close."""
    key_stats = (
        nan_prices_to_null(bronze)
        .groupBy("asset", "ticker", "date")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"count_if({any_null('date', 'close', 'ticker')})").alias(
                "null_rows"
            ),
            F.min("close").alias("close"),
        )
    )
    # Negate close so that max() breaks date ties by the lowest close, still preferring non-nulls.
    last_close = (
        "-(max(struct(date, -close AS close)) FILTER (WHERE date IS NOT NULL)).close"
    )
    return (
        key_stats.groupBy("asset")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum("null_rows").alias("null_rows"),
            F.sum(F.col("rows") - 1).alias("repeated_rows"),
            F.max("date").alias("last_date"),
            F.expr(last_close).alias("last_close"),
        )
        .withColumn(
            "passed",
            F.expr("(null_rows + repeated_rows = 0 AND last_close > 0) IS TRUE"),
        )
    )


def session_coverage(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Measure each catalog asset's completeness and freshness against all observed trading days."""
    asset_dates = materialize(prices.select("asset", "date"))
    prev_session = F.lag("session_no").over(Window.partitionBy("asset").orderBy("date"))
    coverage = (
        join_lookup(asset_dates, session_calendar(asset_dates, "date"), ["date"])
        .withColumn(
            "skipped", F.coalesce(F.col("session_no") - prev_session - 1, F.lit(0))
        )
        .groupBy("asset")
        .agg(
            F.count("*").alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("skipped").alias("missing_sessions"),
            F.max("skipped").cast("bigint").alias("longest_missing_run"),
            F.min("sessions_after").cast("bigint").alias("sessions_behind"),
        )
    )
    freshness = first_match(
        {"never_loaded": "bars = 0", "current": "sessions_behind = 0"}, "stale"
    )
    return (
        catalog.select("asset")
        .join(coverage, "asset", "left")
        .fillna({"bars": 0})
        .withColumn("freshness", freshness)
    )
