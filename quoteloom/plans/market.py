"""Expose a market's data layers to reports, either derived on demand or read from a lake."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom import tables
from quoteloom.operators import cleaning
from quoteloom.operators.features import HAS_VALID_PRICE, asset_features, restore_status
from quoteloom.operators.ingestion import compute_watermarks
from quoteloom.operators.joins import join_unskewed
from quoteloom.operators.ranking import (
    DELTA_HORIZONS,
    rank_history,
    rank_latest,
    select_ranking_inputs,
    with_deltas,
)
from quoteloom.operators.status import with_status
from quoteloom.plans.gold import gold_version
from quoteloom.plans.month_index import GOLD_MONTHS, read_asset_months
from quoteloom.reports.rankings import market_overview
from quoteloom.session import bulk_shuffles
from quoteloom.sources import files
from quoteloom.sources.inputs import create_empty_df, read_parquet
from quoteloom.sources.lake import Lake
from quoteloom.sources.lookups import read_matching
from quoteloom.sources.scratch import (
    materialize,
    stage_as_parquet,
    stage_as_bucketed_table,
    packed,
)
from quoteloom.tables import GOLD_TABLES, Table

_MIN_BARS_PER_MONTH = 18
_BARS_PER_BUCKET = 500_000
# Price and status columns required to compute features.
_PANEL_COLUMNS = (
    "date",
    "asset",
    "ticker",
    "asset_type",
    "close",
    "adj_close",
    "eligibility_status",
)


def open_market(
    spark: SparkSession, folder: str, *, require_gold: bool = True
) -> Market:
    """Open a market from a folder of ``<table>.parquet`` inputs or a (possibly empty) lake."""
    lake = Lake(spark, folder)
    has_inputs = any(
        name.endswith(".parquet") for name in files.list_names(spark, folder)
    )
    if has_inputs and not lake.version:
        return DerivedMarket(spark, folder)
    return StoredMarket(lake, require_gold)


class Market(ABC):
    """The tables used by reports, exposed as lazily loaded DataFrame attributes.

    ``bronze``, ``catalog``    the raw prices and the watchlist
    ``prices``, ``status``     the Silver tables
    ``features``, ``ranking``  the Gold tables
    ``features_with_status``   the features with each row's ``eligibility_status``
    ``latest``                 the ranking for the latest date, with each row's features
    ``latest_moves``           the latest ranking with the ``prior_`` columns used for its deltas

    ``edition`` is a version ID that distinguishes markets whose Gold tables or catalogs may differ.
    """

    edition: str
    prices: DataFrame
    status: DataFrame
    features: DataFrame
    ranking: DataFrame
    features_with_status: DataFrame
    latest: DataFrame
    latest_moves: DataFrame

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table, *, exact: bool = False) -> DataFrame:
        return read_parquet(self.spark, self.path(table), table, exact=exact)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.read(tables.BRONZE_PRICES)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read(tables.ASSET_CATALOG)

    @cached_property
    def labels(self) -> DataFrame:
        """Optional display labels for codes. If the table is missing, codes are shown as is."""
        if files.exists(self.spark, self.path(tables.CODE_LABELS)):
            return self.read(tables.CODE_LABELS)
        return create_empty_df(self.spark, tables.CODE_LABELS)

    @cached_property
    def universe(self) -> int:
        """The number of catalog assets, an upper bound on the size of any date's cross-section."""
        return self.catalog.count()

    def marks(self) -> DataFrame:
        """Return the watermark (latest stored timestamp) for each asset."""
        return compute_watermarks(self.bronze)

    def bronze_of(self, asset: str) -> DataFrame:
        """Return one asset's raw bars, scanning as few files as the storage layout allows."""
        return self.bronze.filter(F.col("asset") == asset)

    def features_of(self, asset: str) -> DataFrame:
        """Return one asset's feature rows, scanning as few files as possible."""
        return self.features.filter(F.col("asset") == asset)

    def ranking_of(self, asset: str) -> DataFrame:
        """Return one asset's ranking rows, scanning as few files as possible."""
        return self.ranking.filter(F.col("asset") == asset)

    def features_by_asset(self) -> DataFrame:
        """Return all feature rows, optimized for sorting by asset and date."""
        return self.features

    def histories(self) -> DataFrame:
        """Return all clean prices, optimized for multiple passes over each asset."""
        return self.prices

    def ranking_in_bulk(self) -> DataFrame:
        """Return the full ranking, using the plan with the lowest peak memory per task."""
        return self.ranking

    @abstractmethod
    def overview(self) -> DataFrame:
        """Return market-wide metrics for each date."""

    @abstractmethod
    def current(self) -> Market:
        """Return the latest market snapshot, or ``self`` if ``edition`` is unchanged."""

    @abstractmethod
    def bronze_paths(self) -> list[str]:
        """Return the Parquet file or folder paths of the Bronze table."""

    @abstractmethod
    def has_gold(self) -> bool:
        """Return whether the Gold tables are available."""

    @abstractmethod
    def recent_features(self, num_sessions: int) -> DataFrame:
        """Return the feature rows for the table's last ``num_sessions`` dates."""

    @abstractmethod
    def features_covering(self, lookback_days: int) -> DataFrame:
        """Return feature rows for at least the table's last ``lookback_days`` calendar days."""

    @abstractmethod
    def features_within(self, lookback_df: DataFrame) -> DataFrame:
        """Return feature rows for at least the latest date and each asset's lookback window.

        ``lookback_df`` gives the window length in ``days`` for each ``asset``.
        """

    @abstractmethod
    def reusable(self, df: DataFrame) -> DataFrame:
        """Prepare a DataFrame from this market for repeated scans, such as in a global sort."""


class DerivedMarket(Market):
    """A market backed by lazy plans over raw inputs. Reports compute only the columns they use."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edition = uuid.uuid4().hex

    @cached_property
    def prices(self) -> DataFrame:
        return cleaning.clean_prices(self.bronze, self.catalog)

    @cached_property
    def status(self) -> DataFrame:
        return self._panel.select(tables.ASSET_DAILY_STATUS.columns)

    @cached_property
    def features(self) -> DataFrame:
        return self.features_with_status.select(tables.ASSET_FEATURES.columns)

    @cached_property
    def features_with_status(self) -> DataFrame:
        return asset_features(self._panel)

    @cached_property
    def ranking(self) -> DataFrame:
        ranked_df = rank_history(self.features_with_status, self.universe)
        return ranked_df.select(tables.RANKING_SNAPSHOT.columns)

    @cached_property
    def latest(self) -> DataFrame:
        panel_df = self._pack_histories(
            lambda df: with_status(df).select(*_PANEL_COLUMNS)
        )
        with bulk_shuffles(self.spark):
            return materialize(rank_latest(panel_df, self.universe))

    @cached_property
    def latest_moves(self) -> DataFrame:
        return self.latest

    def features_by_asset(self) -> DataFrame:
        # Range-partition by asset for both the windows and the sort, to avoid shuffling wide rows.
        prices_df = stage_as_parquet(self.prices.drop("source")).repartitionByRange(
            "asset"
        )
        return asset_features(with_status(prices_df)).select(
            tables.ASSET_FEATURES.columns
        )

    def histories(self) -> DataFrame:
        return self._pack_histories(lambda df: df)

    def ranking_in_bulk(self) -> DataFrame:
        # Range-partition to avoid skew: hash partitioning can send several large dates to one task.
        inputs_df = stage_as_parquet(
            select_ranking_inputs(asset_features(with_status(self.histories())))
        )
        partitioned_df = inputs_df.repartitionByRange("reference_date")
        return rank_history(partitioned_df, self.universe).select(
            tables.RANKING_SNAPSHOT.columns
        )

    def overview(self) -> DataFrame:
        return market_overview(self.features_with_status, self.universe)

    def current(self) -> Market:
        return self

    def bronze_paths(self) -> list[str]:
        return [self.path(tables.BRONZE_PRICES)]

    def has_gold(self) -> bool:
        return True

    def recent_features(self, num_sessions: int) -> DataFrame:
        start_date = _nth_last_date(
            self.prices.filter(HAS_VALID_PRICE), num_sessions, "date"
        )
        recent_df = asset_features(self._panel, wanted=F.col("date") >= start_date)
        return recent_df.select(tables.ASSET_FEATURES.columns)

    def features_covering(self, lookback_days: int) -> DataFrame:
        return self.features

    def features_within(self, lookback_df: DataFrame) -> DataFrame:
        return self.features

    def reusable(self, df: DataFrame) -> DataFrame:
        return stage_as_parquet(df)

    def _pack_histories(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the clean prices and bucket by asset, scanning Bronze once."""
        with packed(cleaning.cast_bars(self.bronze)) as bars_df:
            parallelism = self.spark.sparkContext.defaultParallelism
            num_buckets = max(bars_df.count() // _BARS_PER_BUCKET + 1, parallelism)
            days_df = cleaning.classify_days(
                cleaning.repartition_by_asset(bars_df, num_buckets), self.catalog
            )
            return stage_as_bucketed_table(
                transform(cleaning.select_valid_days(days_df)),
                num_buckets,
                *cleaning.DAY_KEY,
            )

    @cached_property
    def _panel(self) -> DataFrame:
        return with_status(self.prices)


class StoredMarket(Market):
    """A market backed by published lake tables. A missing layer raises ``UpstreamNotReadyError``.

    If ``require_gold`` is false, missing Gold tables are read as empty instead. Inputs that are
    not stored in the lake, such as labels, are read from its root folder.
    """

    def __init__(self, lake: Lake, require_gold: bool = True):
        super().__init__(lake.spark, lake.root)
        self.lake = lake
        self._require_gold = require_gold
        version = gold_version(lake) if self.has_gold() else "none"
        self.edition = f"{version}-{lake.changed_in(tables.ASSET_CATALOG)}"

    def path(self, table: Table) -> str:
        return self.folder if self.lake.has(table) else super().path(table)

    def read(self, table: Table, *, exact: bool = False) -> DataFrame:
        read = self.lake.read if self.lake.has(table) else super().read
        return read(table, exact=exact)

    def marks(self) -> DataFrame:
        is_stored = self.lake.has(tables.BRONZE_WATERMARKS)
        return (
            self.lake.read(tables.BRONZE_WATERMARKS) if is_stored else super().marks()
        )

    def bronze_of(self, asset: str) -> DataFrame:
        if not self.lake.has(tables.BRONZE_PRICES):
            return super().bronze_of(asset)
        return read_matching(self.lake, tables.BRONZE_PRICES, asset)

    def features_of(self, asset: str) -> DataFrame:
        return self._gold_of(tables.ASSET_FEATURES, asset)

    def ranking_of(self, asset: str) -> DataFrame:
        return self._gold_of(tables.RANKING_SNAPSHOT, asset)

    def overview(self) -> DataFrame:
        return market_overview(self.features, self.universe, self.ranking)

    def current(self) -> Market:
        latest_market = StoredMarket(Lake(self.spark, self.folder), self._require_gold)
        return self if latest_market.edition == self.edition else latest_market

    def bronze_paths(self) -> list[str]:
        table = tables.BRONZE_PRICES
        return self.lake.folders(table) if self.lake.has(table) else [self.path(table)]

    def has_gold(self) -> bool:
        return all(map(self.lake.has, GOLD_TABLES))

    @cached_property
    def prices(self) -> DataFrame:
        return self.lake.read(tables.PRICES_CLEAN)

    @cached_property
    def status(self) -> DataFrame:
        return self.lake.read(tables.ASSET_DAILY_STATUS)

    @cached_property
    def features(self) -> DataFrame:
        return self._gold(tables.ASSET_FEATURES)

    @cached_property
    def features_with_status(self) -> DataFrame:
        return restore_status(self.features, self.ranking)

    @cached_property
    def ranking(self) -> DataFrame:
        return self._gold(tables.RANKING_SNAPSHOT)

    @cached_property
    def latest(self) -> DataFrame:
        latest_month = self.lake.months(tables.RANKING_SNAPSHOT)[-1:]
        features_df, ranking_df = (
            self._gold(table, latest_month) for table in GOLD_TABLES
        )
        is_latest = F.col("reference_date") == _nth_last_date(ranking_df, 1)
        metrics_df = features_df.filter(is_latest).drop(
            "reference_date", "ticker", "asset_type"
        )
        return materialize(ranking_df.filter(is_latest).join(metrics_df, "asset"))

    @cached_property
    def latest_moves(self) -> DataFrame:
        latest_date = _nth_last_date(self.latest, 1)
        # Look back until a month ends early enough for every horizon, regardless of data gaps.
        latest_first = Window.partitionBy("asset").orderBy(F.desc("month"))
        age_days = F.datediff(latest_date, "last_date")
        required_months_df = (
            GOLD_MONTHS.entries(self.lake)
            .withColumn("is_current", F.first(age_days).over(latest_first) == 0)
            .withColumn(
                "is_needed",
                F.lag(age_days, default=0).over(latest_first) < max(DELTA_HORIZONS),
            )
            .filter("is_current AND is_needed")
        )
        ranking_df = read_asset_months(
            self.lake, tables.RANKING_SNAPSHOT, required_months_df
        )
        return with_deltas(ranking_df).filter(F.col("reference_date") == latest_date)

    def recent_features(self, num_sessions: int) -> DataFrame:
        months = self.lake.months(tables.ASSET_FEATURES)
        num_months = num_sessions // _MIN_BARS_PER_MONTH + 2
        while True:
            features_df = self._gold(tables.ASSET_FEATURES, months[-num_months:])
            dates = sorted(features_df.agg(F.collect_set("reference_date")).first()[0])[
                -num_sessions:
            ]
            if len(dates) == num_sessions or num_months >= len(months):
                return features_df.filter(
                    F.col("reference_date") >= min(dates, default=None)
                )
            num_months *= 2

    def features_within(self, lookback_df: DataFrame) -> DataFrame:
        latest_month = self.lake.months(tables.ASSET_FEATURES)[-1:]
        age_days = F.datediff(
            F.max("last_date").over(Window.partitionBy("asset")), "last_date"
        )
        required_months_df = (
            join_unskewed(GOLD_MONTHS.entries(self.lake), lookback_df, ["asset"])
            .withColumn("age", age_days)
            .filter(
                (F.col("age") <= F.col("days")) & ~F.col("month").isin(*latest_month)
            )
        )
        history_df = read_asset_months(
            self.lake, tables.ASSET_FEATURES, required_months_df
        )
        return self._gold(tables.ASSET_FEATURES, latest_month).union(history_df)

    def features_covering(self, lookback_days: int) -> DataFrame:
        return self._gold(tables.ASSET_FEATURES, self._months_covering(lookback_days))

    def reusable(self, df: DataFrame) -> DataFrame:
        return df

    def _months_covering(self, lookback_days: int) -> list[int]:
        """Return the latest month partitions that cover ``lookback_days``.

        Conservatively assumes 28-day months and allows for a partial month at each end.
        """
        return self.lake.months(tables.ASSET_FEATURES)[-(lookback_days // 28 + 2) :]

    def _gold_of(self, table: Table, asset: str) -> DataFrame:
        if not self.has_gold():
            return self._gold(table).filter(F.col("asset") == asset)
        return read_matching(
            self.lake, table, asset, GOLD_MONTHS.months_of(self.lake, asset)
        )

    def _gold(self, table: Table, months: list[int] | None = None) -> DataFrame:
        if self._require_gold:
            self.lake.require(*GOLD_TABLES)
        return self.lake.read_or_empty(table, months)


def _nth_last_date(df: DataFrame, n: int, date_col: str = "reference_date") -> Column:
    latest_dates_expr = f"slice(sort_array(collect_set({date_col}), false), 1, {n})"
    return df.selectExpr(f"array_min({latest_dates_expr})").scalar()
