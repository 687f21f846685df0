"""Queries for historical analysis, ranking backtests and model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models.drop_risk import forecast_drops
from quoteloom.models.profiles import fit_profiles
from quoteloom.models.score_weights import fit_score_weights
from quoteloom.models.suspect_bars import find_suspect_bars
from quoteloom.operators.features import BARS_PER_YEAR
from quoteloom.plans.market import open_market
from quoteloom.queries.trial import create_empty_lake
from quoteloom.research import backtests, comovement, renames, series


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate clean daily bars into monthly bars with monthly returns."""
    return series.monthly_bars(open_market(spark, folder).prices)


def trend_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dates on which an asset's 20-bar and 90-bar moving averages crossed."""
    return series.trend_crossovers(open_market(spark, folder).features)


def drawdown_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find all drawdowns of 20% or more, with their peak, trough and recovery."""
    return series.drawdown_episodes(open_market(spark, folder).features)


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's rolling 90-bar beta against the watch list universe."""
    return series.market_beta(open_market(spark, folder).features)


def month_end_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the forward returns of each month's top five assets with all scored assets."""
    market = open_market(spark, folder)
    return backtests.month_end_picks(market.features, market.universe)


def contribution_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest investing monthly in the top-ranked asset versus across all scored assets."""
    market = open_market(spark, folder)
    return backtests.contribution_portfolios(market.features, market.universe)


def top_five_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's consecutive streaks in the top five."""
    return backtests.top_five_spells(open_market(spark, folder).ranking)


def score_quintile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forward returns by ranking quintile and year."""
    market = open_market(spark, folder)
    return backtests.quintile_returns(market.features, market.universe)


def factor_predictive_power(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each factor and the overall score rank forward returns, by month."""
    market = open_market(spark, folder)
    return backtests.predictive_power(market.features, market.universe)


def score_variant_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute historical ranking variants: with drawdown penalised, and within each asset type."""
    market = open_market(spark, folder)
    return backtests.variant_rankings(market.features, market.universe)


def correlated_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of currently scored assets whose last 90 daily returns have correlation >= 0.9."""
    recent_features = open_market(spark, folder).recent_features(90)
    return comovement.find_correlated_pairs(
        comovement.build_return_vectors(recent_features)
    )


def market_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scored asset's loading on the common market factor over the last year."""
    recent_features = open_market(spark, folder).recent_features(BARS_PER_YEAR)
    return comovement.factor_loadings(comovement.build_return_vectors(recent_features))


def renamed_asset_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Group asset codes that identify the same instrument across successive renames."""
    return renames.instrument_groups(open_market(spark, folder).prices)


def learned_score_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit factor weights to forward returns and report their error on held-out dates."""
    market = open_market(spark, folder)
    return fit_score_weights(
        create_empty_lake(market), market.features, market.universe
    ).drop("cutoff")


def drop_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of a 10% drop within 30 bars for held-out dates."""
    market = open_market(spark, folder)
    return forecast_drops(create_empty_lake(market), market.features)


def risk_return_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the currently scored assets into four risk-return profiles."""
    market = open_market(spark, folder)
    return fit_profiles(create_empty_lake(market), market.recent_features(1))


def suspect_bar_model(spark: SparkSession, folder: str) -> DataFrame:
    """Detect clean bars that are anomalous for their asset, such as splits and stale quotes."""
    market = open_market(spark, folder)
    return find_suspect_bars(create_empty_lake(market), market.prices)
