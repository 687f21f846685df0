"""Queries that build, update and report on the Gold feature and ranking tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import month_number
from quoteloom.operators import scoring
from quoteloom.operators.ranking import with_signals
from quoteloom.plans import gold
from quoteloom.plans.arrivals import get_run_dates
from quoteloom.plans.daily import run_daily
from quoteloom.plans.drills import daily_drill
from quoteloom.plans.editions import describe_edition, publish_edition
from quoteloom.plans.market import StoredMarket, open_market
from quoteloom.plans.repair import repair
from quoteloom.plans.silver import refresh_silver
from quoteloom.queries.trial import (
    create_empty_lake,
    create_lake_with_history,
    create_lake_with_layers,
    store_gold,
)
from quoteloom.reports import inventory, rankings
from quoteloom.sources.scratch import materialize, create_workspace
from quoteloom.tables import (
    BRONZE_PRICES,
    GOLD_TABLES,
    PRICES_CLEAN,
    PROVIDER_BARS,
    SILVER_TABLES,
)


def asset_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate rolling returns, averages, volatility and drawdown per asset and day."""
    market = open_market(spark, folder)
    return gold.build_features(create_empty_lake(market), market.histories())


def ranking_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate the score, rank, signals and deltas for each asset and date."""
    market = open_market(spark, folder)
    return gold.build_ranking(market.features_with_status, market.universe)


def score_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five factor percentiles that make up each score."""
    market = open_market(spark, folder)
    return scoring.score_factors(market.features, market.universe)


def score_change_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each score's 7- and 30-day change to the five factors."""
    market = open_market(spark, folder)
    return rankings.attribute_score_changes(market.features, market.universe)


def score_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles and scores to within 0.02, using quantile sketches instead of sorts."""
    return scoring.approximate_score_factors(open_market(spark, folder).features)


def ranking_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary and secondary signal for each asset and date."""
    signals = with_signals(open_market(spark, folder).features)
    return signals.select("reference_date", "asset", *rankings.SIGNAL_COLUMNS)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write Silver, fully refresh both Gold tables from it and summarise them by month."""
    return gold.gold_summary(create_lake_with_layers(open_market(spark, folder)))


def gold_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Write Gold without the latest month, add that month incrementally and return its ranking."""
    market = open_market(spark, folder)
    lake = create_empty_lake(market)
    refresh_silver(lake, market.bronze, market.catalog)
    latest_month = max(lake.months(PRICES_CLEAN), default=0)
    # Ranks and deltas never depend on future rows, so earlier months can be ranked independently.
    history = market.features_with_status.filter(
        month_number("reference_date") < latest_month
    )
    store_gold(lake, history, market.universe)
    return gold.update_gold(lake)


def restatement_gold_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write Silver and Gold, propagate the provider's restatements and return the changed ranks."""
    market = open_market(spark, folder)
    lake = create_lake_with_layers(market)
    with lake.sweeping():
        return repair(lake, market.read(PROVIDER_BARS), market.catalog)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily job on top of the existing history and return the new ranking."""
    market = open_market(spark, folder)
    lake = create_lake_with_history(market)
    run_daily(lake, market.read(PROVIDER_BARS), market.catalog)
    return rankings.recommendations(StoredMarket(lake).latest)


def daily_run_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``daily_run``, but apply the last run incrementally instead of rebuilding the layers."""
    market = open_market(spark, folder)
    lake = create_lake_with_history(market)
    bars = market.read(PROVIDER_BARS)
    earlier_runs = bars.filter(
        F.col("run_date") < max(get_run_dates(bars), default=None)
    )
    for batch in (earlier_runs, bars):
        run_daily(lake, batch, market.catalog, incremental=True)
    return rankings.recommendations(StoredMarket(lake).latest)


def daily_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the daily job between its Gold writes, restart it and summarise all five tables."""
    market = open_market(spark, folder)
    scratch_lake = create_lake_with_history(market)
    lake = daily_drill(
        scratch_lake, market.read(PROVIDER_BARS), market.catalog, scratch_lake.sweep
    )
    tables = (BRONZE_PRICES, *SILVER_TABLES, *GOLD_TABLES)
    summaries = (inventory.table_summary(lake.read(table), table) for table in tables)
    return reduce(DataFrame.union, summaries)


def edition_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Export Silver and Gold to plain Parquet before and after a daily run; summarise each export."""
    market = open_market(spark, folder)
    editions_dir = create_workspace(spark, "editions")
    lake = create_lake_with_layers(market)
    publish_edition(lake, f"{editions_dir}/1")
    with lake.sweeping():
        run_daily(lake, market.read(PROVIDER_BARS), market.catalog)
    publish_edition(lake, f"{editions_dir}/2")
    summary_before, summary_after = (
        describe_edition(spark, f"{editions_dir}/{edition}").select(
            F.lit(edition).alias("edition"), "*"
        )
        for edition in (1, 2)
    )
    return summary_before.union(summary_after)


def latest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-ranked assets on the latest date, with their supporting metrics."""
    return rankings.recommendations(open_market(spark, folder).latest)


def price_history_panel(
    spark: SparkSession, folder: str, asset: str | None = None
) -> DataFrame:
    """Return the price, trend and risk history for all assets, or just ``asset``."""
    market = open_market(spark, folder)
    if asset is None:
        history = rankings.price_history(market.features_by_asset())
    else:
        history = market.reusable(rankings.price_history(market.features_of(asset)))
    return history.orderBy("asset", "reference_date")


def ranking_history(
    spark: SparkSession, folder: str, asset: str | None = None
) -> DataFrame:
    """Return the rank and score history for all assets, or just ``asset``."""
    market = open_market(spark, folder)
    ranking = market.ranking if asset is None else market.ranking_of(asset)
    return market.reusable(rankings.rank_and_score_history(ranking)).orderBy(
        "asset", "reference_date"
    )


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise eligibility, buckets, typical return and risk, and market breadth by date."""
    return materialize(open_market(spark, folder).overview()).orderBy("reference_date")


def market_overview_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily distribution of return and risk using approximate quantiles."""
    return rankings.market_distribution(open_market(spark, folder).features)


def rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten biggest risers and fallers in the latest ranking, over 7 and 30 days."""
    return rankings.rank_movers(open_market(spark, folder).latest_moves)
