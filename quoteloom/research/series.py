"""Time series analysis of each asset's price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.operators.rolling import TrailingStats
from quoteloom.sources.scratch import materialize


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Resample cleaned daily bars by month. The return is null if the previous month is missing."""
    asset_window = Window.partitionBy("asset").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(asset_window), 1) == F.col(
        "month_start"
    )
    monthly_return = (
        F.try_divide("adj_close", F.lag("adj_close").over(asset_window)) - 1
    )
    return (
        prices.groupBy("asset", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.max_by("adj_close", "date").alias("adj_close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
        .withColumn("monthly_return", F.when(is_consecutive, monthly_return))
    )


def trend_crossovers(features: DataFrame) -> DataFrame:
    """Find crossovers of the 20-bar and 90-bar moving averages. Equal averages count as down."""
    asset_window = Window.partitionBy("asset").orderBy("reference_date")
    crossovers = (
        features.dropna(subset="trend_ratio")
        .withColumn("direction", F.expr("if(trend_ratio > 1, 'up', 'down')"))
        .withColumns(
            {
                "bar_no": F.row_number().over(asset_window),
                "former": F.lag("direction").over(asset_window),
            }
        )
        .filter("direction <> former")
    )
    previous_trend_bars = F.col("bar_no") - F.lag("bar_no", default=1).over(
        asset_window
    )
    return crossovers.select(
        "asset",
        "reference_date",
        "direction",
        "adj_close",
        "trend_ratio",
        previous_trend_bars.cast("bigint").alias("previous_trend_bars"),
    )


def drawdown_episodes(prices: DataFrame, min_depth: float = 0.20) -> DataFrame:
    """Find drawdowns of at least ``min_depth`` from an all-time high, with trough and recovery."""
    asset_window = Window.partitionBy("asset").orderBy("reference_date")
    is_peak = F.col("adj_close") == F.max("adj_close").over(asset_window)
    next_peak = F.lead("peak_date").over(
        Window.partitionBy("asset").orderBy("peak_date")
    )
    return (
        prices.withColumn("peak_date", F.when(is_peak, F.col("reference_date")))
        .withColumn("peak_date", F.max("peak_date").over(asset_window))
        .groupBy("asset", "peak_date")
        .agg(
            F.expr(
                "min(struct(adj_close, reference_date)).reference_date AS trough_date"
            ),
            F.expr("min(adj_close) / max(adj_close) - 1 AS depth"),
            F.expr("count(*) - 1 AS bars_under_water"),
        )
        .withColumn("recovery_date", next_peak)
        .filter((F.col("depth") <= -min_depth) & (F.col("bars_under_water") > 0))
        .select(
            "asset",
            "peak_date",
            "trough_date",
            "recovery_date",
            "depth",
            "bars_under_water",
        )
    )


def market_beta(features: DataFrame, window_size: int = 90) -> DataFrame:
    """Compute each asset's rolling beta and correlation against the equal-weighted market."""
    returns = materialize(
        features.select("asset", "reference_date", "daily_return").dropna()
    )
    market_returns = returns.groupBy("reference_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    rolling = TrailingStats(["asset"], "reference_date")
    moments = rolling.attach(
        join_lookup(returns, market_returns, ["reference_date"]),
        {
            "joint": rolling.covariance("daily_return", "market_return", window_size),
            "own": rolling.variance("daily_return", window_size),
            "market": rolling.variance("market_return", window_size),
        },
    )
    return moments.selectExpr(
        "asset",
        "reference_date",
        "market_return",
        f"try_divide(joint, market) AS beta_{window_size}d",
        f"try_divide(joint, sqrt(own * market)) AS correlation_{window_size}d",
    )
