"""Temporary lakes that let queries run jobs without modifying their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quoteloom.operators.ranking import rank_history
from quoteloom.plans.gold import refresh_gold
from quoteloom.plans.market import Market, StoredMarket
from quoteloom.plans.month_index import GOLD_MONTHS
from quoteloom.plans.silver import refresh_silver
from quoteloom.sources.lake import Lake, TableWrite, replace
from quoteloom.sources.month_lots import StagedMonthChunks
from quoteloom.sources.scratch import scratch_scope
from quoteloom.sources.scratch_lake import ScratchLake
from quoteloom.tables import (
    ASSET_CATALOG,
    ASSET_FEATURES,
    BRONZE_PRICES,
    CODE_LABELS,
    RANKING_SNAPSHOT,
)


def create_empty_lake(market: Market) -> ScratchLake:
    """Create an empty lake in the scratch directory. It lasts until the application ends."""
    return ScratchLake(market.spark)


def create_lake_with_history(market: Market) -> ScratchLake:
    """Create a lake seeded with the market's Bronze data. The files are referenced, not copied."""
    lake = create_empty_lake(market)
    lake.adopt(BRONZE_PRICES, *market.bronze_paths())
    return lake


def create_lake_with_layers(market: Market) -> ScratchLake:
    """Create a lake with the market's Bronze data and build Silver and Gold from it."""
    lake = create_lake_with_history(market)
    refresh_silver(lake, lake.read(BRONZE_PRICES), market.catalog)
    refresh_gold(lake)
    return lake


def with_stored_gold(market: Market) -> Market:
    """Return a lake-backed market, writing its Gold tables to a new lake if it has no lake yet."""
    if isinstance(market, StoredMarket):
        return market
    lake = create_empty_lake(market)
    store_gold(
        lake,
        market.features_with_status,
        market.universe,
        replace(ASSET_CATALOG, market.catalog),
        replace(CODE_LABELS, market.labels),
    )
    return StoredMarket(lake)


@scratch_scope()
def store_gold(
    lake: Lake, features: DataFrame, universe: int, *also: TableWrite
) -> None:
    """Publish ``features``, which must include status, and their ranking as the Gold tables."""
    staged = StagedMonthChunks(features, ASSET_FEATURES)
    ranking = rank_history(staged.rows, universe).select(RANKING_SNAPSHOT.columns)
    features_write = staged.replace(ASSET_FEATURES)
    ranking_write = StagedMonthChunks(ranking, RANKING_SNAPSHOT).replace(
        RANKING_SNAPSHOT
    )
    lake.publish(
        features_write, GOLD_MONTHS.after(lake, features_write), ranking_write, *also
    )
