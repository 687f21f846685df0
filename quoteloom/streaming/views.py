"""Materialised views, updated incrementally on each ingested run without a full history scan.

Each view has a state table, ``memory``, holding the lookback rows that an asset's future bars may
need. New bars are always later than the asset's watermark, so days before the watermark date are
final, and those outside the lookback window can be evicted.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.bars import all_positive_finite
from quoteloom.operators import cleaning
from quoteloom.operators.features import HAS_VALID_PRICE, BARS_PER_YEAR, asset_features
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.ranking import IS_TOP_FIVE, with_ranks
from quoteloom.operators.scoring import V1
from quoteloom.operators.status import with_status
from quoteloom.plans.bronze import PreparedLoad, get_load_count, read_watermarks
from quoteloom.reports.periods import DROP_DAYS, DROP_THRESHOLD
from quoteloom.sources.inputs import create_empty_df
from quoteloom.sources.lake import Lake, TableWrite, append, replace
from quoteloom.sources.scratch import stage_as_parquet, scratch_scope
from quoteloom.tables import (
    ASSET_FEATURES,
    BOOLEAN,
    BRONZE_PRICES,
    DATE,
    DOUBLE,
    INT,
    SILVER_QUARANTINE,
    STRING,
    TIMESTAMP_NTZ,
    Table,
)

# A state table grows by one folder per batch, and is pruned and compacted at this threshold.
MAX_MEMORY_FOLDERS = 30

_MIN_DATE = dt.date(1900, 1, 1)
_DAY_TYPES = {
    **{
        name: SILVER_QUARANTINE.types[name]
        for name in (*cleaning.DAY_KEY, *cleaning.PAYLOAD)
    },
    "is_conflict": BOOLEAN,
}


class IncrementalView(ABC):
    """A materialised ``output`` table and the state table (``memory``) used to maintain it."""

    output: Table
    memory: Table

    @property
    def progress(self) -> str:
        """Key of the lake note that stores the number of loads this view has processed."""
        return f"{self.output.name}_loads"

    @scratch_scope()
    def prime(self, lake: Lake, catalog: DataFrame) -> None:
        """Rebuild state from Bronze if the view is new or stale; otherwise compact it if due."""
        load_count = get_load_count(lake)
        if lake.note(self.progress) != load_count:
            state = self.from_history(lake.read_or_empty(BRONZE_PRICES), catalog)
        elif len(lake.folders(self.memory)) >= MAX_MEMORY_FOLDERS:
            state = lake.read(self.memory)
        else:
            return
        pruned_state = stage_as_parquet(
            self.condense(state, read_watermarks(lake), catalog)
        )
        writes = [
            replace(self.memory, pruned_state),
            *self.opening_writes(pruned_state, catalog),
        ]
        lake.publish(*writes, notes={self.progress: load_count})

    def advance(
        self, lake: Lake, load: PreparedLoad, catalog: DataFrame
    ) -> list[TableWrite]:
        """Return the writes that apply ``load`` to the state and output tables."""
        state_write = append(self.memory, self.from_bars(load.accepted))
        return [state_write, self.update(lake, load, catalog)]

    def opening_writes(self, memory: DataFrame, catalog: DataFrame) -> list[TableWrite]:
        """Return the writes that initialise the output table before any run is applied."""
        return []

    @abstractmethod
    def from_history(self, bronze: DataFrame, catalog: DataFrame) -> DataFrame:
        """Build state rows from the Bronze history."""

    @abstractmethod
    def from_bars(self, accepted_bars: DataFrame) -> DataFrame:
        """Build state rows from newly accepted bars."""

    @abstractmethod
    def condense(
        self, state: DataFrame, watermarks: DataFrame, catalog: DataFrame
    ) -> DataFrame:
        """Prune the state to the rows that future updates may need."""

    @abstractmethod
    def update(self, lake: Lake, load: PreparedLoad, catalog: DataFrame) -> TableWrite:
        """Return the output table write. The stored state does not include the load's bars yet."""


class _FeatureLookbackView(IncrementalView):
    """A view that retains enough classified days to compute any asset's latest features."""

    def from_history(self, bronze: DataFrame, catalog: DataFrame) -> DataFrame:
        return cleaning.cast_bars(bronze)

    def from_bars(self, accepted_bars: DataFrame) -> DataFrame:
        return cleaning.cast_bars(
            accepted_bars, "false AS is_conflict", "seen_by AS run_date"
        )

    def condense(
        self, state: DataFrame, watermarks: DataFrame, catalog: DataFrame
    ) -> DataFrame:
        is_final_and_valid = (
            f"reason IS NULL AND {HAS_VALID_PRICE} AND date < date(mark)"
        )
        later_days_window = (
            Window.partitionBy("asset")
            .orderBy(F.desc("date"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            cleaning.classify_days(state.dropna(subset="date"), catalog)
            .join(watermarks, "asset", "left")
            .withColumn(
                "settled_later",
                F.count_if(F.expr(is_final_and_valid)).over(later_days_window),
            )
            .filter(F.col("settled_later") <= BARS_PER_YEAR)
            .select(self.memory.columns)
        )

    def known_bars(self, lake: Lake, load: PreparedLoad) -> DataFrame:
        """Union the stored state with the load's bars. Only the new bars have a ``run_date``."""
        new_bars = self.from_bars(load.accepted)
        return lake.read(self.memory).unionByName(new_bars, allowMissingColumns=True)


class LatestFeatures(_FeatureLookbackView):
    """The latest feature row per asset. Only assets with new bars are recomputed."""

    output = Table("latest_features", ASSET_FEATURES.types, key=("asset",))
    memory = Table("latest_features_memory", _DAY_TYPES)

    def opening_writes(self, memory: DataFrame, catalog: DataFrame) -> list[TableWrite]:
        return [replace(self.output, self._newest_features(memory, catalog))]

    def update(self, lake: Lake, load: PreparedLoad, catalog: DataFrame) -> TableWrite:
        changed_assets = self.from_bars(load.accepted).select("asset").distinct()
        bars = self.known_bars(lake, load).join(changed_assets, "asset", "left_semi")
        unchanged = lake.read(self.output).join(changed_assets, "asset", "left_anti")
        return replace(
            self.output, unchanged.unionByName(self._newest_features(bars, catalog))
        )

    def _newest_features(self, bars: DataFrame, catalog: DataFrame) -> DataFrame:
        # No deduplication is needed first, so day classification and windows can share one shuffle.
        days = cleaning.classify_days(bars.repartition("asset"), catalog)
        panel = with_status(cleaning.select_valid_days(days))
        is_latest = (
            F.lead("date").over(Window.partitionBy("asset").orderBy("date")).isNull()
        )
        return asset_features(panel, wanted=is_latest).select(self.output.columns)


class DailyTopFive(_FeatureLookbackView):
    """The point-in-time top five assets as of each run's on-time part."""

    output = Table(
        "daily_top_five",
        {
            "run_date": DATE,
            "rank_position": INT,
            "reference_date": DATE,
            "asset": STRING,
            "score": DOUBLE,
            "ranking_bucket": STRING,
            "primary_signal": STRING,
        },
        key=("run_date", "rank_position"),
    )
    memory = Table("daily_top_five_memory", _DAY_TYPES)

    def update(self, lake: Lake, load: PreparedLoad, catalog: DataFrame) -> TableWrite:
        if not (run_dates := load.arrivals.runs):
            return append(self.output, create_empty_df(lake.spark, self.output))
        version_columns = ["since", "until"]
        bars = build_history_versions(self.known_bars(lake, load))
        validity_columns = [*version_columns, "known_from"]
        days = cleaning.classify_days(
            bars.repartition("asset"), catalog, validity_columns
        )
        prices = stage_as_parquet(cleaning.select_valid_days(days, validity_columns))

        def is_visible_at(run: dt.date) -> Column:
            return (F.col("known_from") <= run) & (F.col("until") > run)

        max_date_exprs = (
            F.max(F.when(is_visible_at(run), F.col("date"))) for run in run_dates
        )
        latest_dates = zip(
            run_dates, prices.filter(HAS_VALID_PRICE).agg(*max_date_exprs).first()
        )
        runs = F.array(
            *(
                F.when(is_visible_at(run) & (F.col("date") == day), run)
                for run, day in latest_dates
            )
        )
        panel = with_status(prices, within=version_columns).withColumn(
            "runs", F.array_compact(runs)
        )
        features = asset_features(
            panel, F.size("runs") > 0, within=version_columns, keep=["runs"]
        )
        features_by_run = features.withColumn("run_date", F.explode("runs"))
        ranked = with_ranks(
            features_by_run,
            catalog.count(),
            dataclasses.replace(V1, peers=("run_date",)),
        )
        return append(self.output, ranked.filter(IS_TOP_FIVE))


def build_history_versions(bars: DataFrame) -> DataFrame:
    """Replicate each asset's bars per version of its history, valid from ``since`` to ``until``.

    An append-only run leaves earlier features unchanged, so most assets have a single version
    regardless of the number of runs in a batch. A new version starts only when a run revises
    existing history. ``known_from`` is the first run at which the bar is visible in that version.
    """
    bars = bars.withColumn("run_date", F.coalesce("run_date", F.lit(_MIN_DATE)))
    run_window = Window.partitionBy("asset").orderBy("since")
    previous_max_date = F.max("last_day").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = (
        bars.groupBy("asset", F.col("run_date").alias("since"))
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
        .withColumn("only_adds", F.col("first_day") > previous_max_date)
        .filter("only_adds IS NOT TRUE")
        .select(
            "asset",
            "since",
            F.lead("since", default=dt.date.max).over(run_window).alias("until"),
        )
    )
    return (
        join_lookup(bars, versions, ["asset"])
        .filter("run_date < until")
        .withColumn("known_from", F.greatest("run_date", "since"))
    )


@dataclasses.dataclass(frozen=True)
class DropAlerts(IncrementalView):
    """Alerts for new bars at least ``threshold`` below the peak of the preceding ``days`` days."""

    days: int = DROP_DAYS
    threshold: float = DROP_THRESHOLD

    output = Table(
        "drop_alerts",
        {
            "run_date": DATE,
            "asset": STRING,
            "date": TIMESTAMP_NTZ,
            "adj_close": DOUBLE,
            "peak_adj_close": DOUBLE,
            "fall": DOUBLE,
        },
        key=("asset", "date"),
    )
    memory = Table(
        "drop_alerts_memory", {"asset": STRING, "day": DATE, "price": DOUBLE}
    )

    def from_history(self, bronze: DataFrame, catalog: DataFrame) -> DataFrame:
        return self.from_bars(cleaning.clean_prices(bronze, catalog))

    def from_bars(self, accepted_bars: DataFrame) -> DataFrame:
        valid_bars = accepted_bars.filter(all_positive_finite("adj_close"))
        return valid_bars.selectExpr("*", "date(date) AS day", "adj_close AS price")

    def condense(
        self, state: DataFrame, watermarks: DataFrame, catalog: DataFrame
    ) -> DataFrame:
        in_lookback = f"mark IS NULL OR day >= date(mark) - {self.days}"
        return (
            state.join(watermarks, "asset", "left")
            .filter(in_lookback)
            .select(self.memory.columns)
        )

    def update(self, lake: Lake, load: PreparedLoad, catalog: DataFrame) -> TableWrite:
        new_bars = self.from_bars(load.accepted)
        asset_window = Window.partitionBy("asset").orderBy(F.unix_date("day"))
        peaks = (
            lake.read(self.memory)
            .union(new_bars.select(self.memory.columns))
            .groupBy("asset", "day")
            .agg(F.max("price").alias("highest"))
            .withColumn(
                "peak_adj_close",
                F.max("highest").over(asset_window.rangeBetween(-self.days, -1)),
            )
        )
        drawdowns = join_lookup(new_bars, peaks, ["asset", "day"]).withColumn(
            "fall", F.expr("adj_close / peak_adj_close - 1")
        )
        return append(self.output, drawdowns.filter(F.col("fall") <= -self.threshold))
