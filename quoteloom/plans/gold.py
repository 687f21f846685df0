"""Jobs that build the Gold tables from Silver."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.errors import UpstreamNotReadyError
from quoteloom.functions.times import month_number
from quoteloom.operators.features import (
    DERIVED_FEATURES,
    HAS_VALID_PRICE,
    BARS_PER_YEAR,
    asset_features,
    attach_status,
    join_status,
    get_unpriced_rows,
)
from quoteloom.operators.ranking import (
    DELTA_HORIZONS,
    rank_history,
    with_deltas,
    with_ranks,
)
from quoteloom.plans.drafts import Draft
from quoteloom.plans.month_index import GOLD_MONTHS, SILVER_MONTHS, read_asset_months
from quoteloom.quality import suites
from quoteloom.reports.inventory import monthly_summary
from quoteloom.session import bulk_shuffles, run_concurrently
from quoteloom.sources.lake import Lake, TableWrite, replace
from quoteloom.sources.scratch import (
    materialize,
    stage_as_parquet,
    packed,
    scratch_scope,
)
from quoteloom.tables import (
    ASSET_DAILY_STATUS,
    ASSET_FEATURES,
    GOLD_QUARANTINE,
    GOLD_TABLES,
    PRICES_CLEAN,
    RANKING_SNAPSHOT,
    SILVER_TABLES,
    Table,
)

# Commit metadata key for the versions of the Silver months that Gold was last built from.
GOLD_INPUTS = "gold_inputs"


def build_features(
    lake: Lake, prices: DataFrame, status: DataFrame | None = None
) -> DataFrame:
    """Build and validate the feature table, quarantining rows without a valid price.

    If ``status`` is omitted, it is derived in the same pass as the features. In both cases, a
    duplicate (asset, date) key is an error.

    Features are several times larger than the prices, so they are not persisted. They are computed
    once for validation and again on read, so the inputs must be persisted and remain available.
    """
    panel = attach_status(prices) if status is None else join_status(prices, status)
    features = asset_features(panel).select(ASSET_FEATURES.columns)
    with bulk_shuffles(lake.spark):
        _, unpriced = run_concurrently(
            lake.spark,
            lambda: suites.ASSET_FEATURES.enforce(features),
            lambda: materialize(get_unpriced_rows(prices)),
        )
    lake.publish(replace(GOLD_QUARANTINE, unpriced))
    return features


def build_ranking(features: DataFrame, universe: int | None = None) -> DataFrame:
    """Build and validate the ranking table from features that include ``eligibility_status``.

    Every input row is ranked, so duplicate keys in the features or status also fail validation here.
    """
    ranking = stage_as_parquet(
        rank_history(features, universe).select(RANKING_SNAPSHOT.columns)
    )
    suites.RANKING_SNAPSHOT.enforce(ranking)
    return ranking


def refresh_gold(lake: Lake) -> None:
    """Fully refresh both Gold tables and their quarantine from the stored Silver tables.

    All rows are recomputed, but only month partitions whose content changed are rewritten.
    """
    prices, status = _read_silver(lake)
    _validate_and_publish(
        lake,
        asset_features(join_status(prices, status)),
        universe=_largest_cross_section(prices),
        add_deltas=with_deltas,
        unpriced=get_unpriced_rows(prices),
        inputs=lake.month_editions(*SILVER_TABLES),
    )


def update_gold(
    lake: Lake,
    first_month: int | None = None,
    *,
    report: Callable[[TableWrite], TableWrite] | None = None,
) -> DataFrame:
    """Recompute Gold from ``first_month`` (``yyyymm``) onwards and return those months' ranking.

    The default is Silver's latest month, or an earlier one if Gold is further behind. Preceding
    months are neither recomputed nor rewritten. They are read only as needed for lookback: each
    asset's last year of prices for the rolling windows and its last ranking rows for the deltas,
    regardless of age. ``report`` maps the new ranking write to an extra write in the same commit.
    """
    lake.require(*SILVER_TABLES, *GOLD_TABLES)
    first_month = first_month or _first_unranked_month(lake)
    existing_months = {*lake.months(PRICES_CLEAN), *lake.months(RANKING_SNAPSHOT)}
    months = {month for month in existing_months if month >= first_month}
    prices, status = _read_silver(lake, months)
    cutoff = dt.date(*divmod(first_month, 100), 1)

    def read_lookback(table: Table, lookback_bars: int, *columns: str) -> DataFrame:
        df = read_asset_months(
            lake, table, _get_lookback_months(lake, first_month, lookback_bars)
        )
        return df.select(*table.key, *columns)

    universe, lookback_prices, lookback_ranks = run_concurrently(
        lake.spark,
        lambda: _largest_cross_section(prices),
        lambda: read_lookback(PRICES_CLEAN, BARS_PER_YEAR, "close", "adj_close"),
        # An asset has at most N rows in N days, so its last N rows cover every delta's lookback.
        lambda: read_lookback(
            RANKING_SNAPSHOT, max(DELTA_HORIZONS), "rank_position", "score"
        ),
    )
    retained_versions = {
        m: version
        for m, version in lake.note(GOLD_INPUTS, {}).items()
        if int(m) < first_month
    }
    silver_versions = lake.month_editions(*SILVER_TABLES)

    def add_deltas(ranks: DataFrame) -> DataFrame:
        combined_ranks = ranks.unionByName(lookback_ranks, allowMissingColumns=True)
        return with_deltas(combined_ranks).filter(F.col("reference_date") >= cutoff)

    panel = join_status(prices, status).unionByName(
        lookback_prices, allowMissingColumns=True
    )
    retained_quarantine = lake.read_or_empty(GOLD_QUARANTINE).filter(
        F.col("date") < cutoff
    )
    _validate_and_publish(
        lake,
        asset_features(panel, wanted=F.col("date") >= cutoff),
        universe=universe,
        add_deltas=add_deltas,
        unpriced=retained_quarantine.unionByName(get_unpriced_rows(prices)),
        inputs=retained_versions
        | {
            m: version
            for m, version in silver_versions.items()
            if int(m) >= first_month
        },
        months=months,
        report=report,
    )
    return lake.read(RANKING_SNAPSHOT, months)


def first_stale_month(lake: Lake) -> int | None:
    """Return the earliest Silver month that has changed since Gold was built, if any."""
    changed_versions = (
        lake.month_editions(*SILVER_TABLES).items() ^ lake.note(GOLD_INPUTS, {}).items()
    )
    return min((int(month) for month, _ in changed_versions), default=None)


def gold_version(lake: Lake) -> str:
    """Return a hash that changes whenever a row in either Gold table changes. Reads only metadata."""
    lake.require(*GOLD_TABLES)
    month_versions = [
        sorted(lake.month_editions(table).items()) for table in GOLD_TABLES
    ]
    return hashlib.sha256(repr(month_versions).encode()).hexdigest()[:16]


def gold_summary(lake: Lake) -> DataFrame:
    """Summarise the Gold tables by month, with complete row counts and mean volatility or score."""
    metrics_by_table = {
        ASSET_FEATURES: ("feature_status = 'complete'", "volatility_30d"),
        RANKING_SNAPSHOT: ("has_complete_features", "score"),
    }
    features, ranking = (
        monthly_summary(
            lake.read(table),
            table,
            F.expr(f"count_if({is_complete}) AS complete_rows"),
            F.avg(value_col).alias("mean_value"),
        )
        for table, (is_complete, value_col) in metrics_by_table.items()
    )
    return features.union(ranking)


def _get_lookback_months(lake: Lake, first_month: int, lookback_bars: int) -> DataFrame:
    """Return the months holding each asset's last ``lookback_bars`` bars before ``first_month``.

    Only priced bars count. Assets with none in or after ``first_month`` are excluded.
    """
    is_past = F.col("month") < first_month
    latest_first = Window.partitionBy("asset").orderBy(F.desc("month"))
    later_bars = F.sum(F.when(is_past, F.col("priced_bars"))).over(
        latest_first
    ) - F.col("priced_bars")
    is_active = F.first("month").over(latest_first) >= first_month
    entries = SILVER_MONTHS.entries(lake).filter("priced_bars > 0")
    return entries.withColumn(
        "lends", is_past & is_active & (later_bars < lookback_bars)
    ).filter("lends")


def _first_unranked_month(lake: Lake) -> int:
    last_ranked_month = max(lake.months(RANKING_SNAPSHOT), default=0)
    last_ranked_date = (
        lake.read(RANKING_SNAPSHOT, [last_ranked_month])
        .agg(F.max("reference_date"))
        .scalar()
    )
    prices, _ = _read_silver(
        lake, {m for m in lake.months(PRICES_CLEAN) if m >= last_ranked_month}
    )
    unranked = prices.filter(HAS_VALID_PRICE).filter(
        F.coalesce(F.col("date") > last_ranked_date, F.lit(True))
    )
    return (
        unranked.agg(F.min(month_number("date"))).first()[0]
        or lake.months(PRICES_CLEAN)[-1]
    )


@scratch_scope()
def _validate_and_publish(
    lake: Lake,
    features: DataFrame,
    universe: int,
    add_deltas: Callable[[DataFrame], DataFrame],
    unpriced: DataFrame,
    inputs: Mapping[str, str],
    months: Collection[int] | None = None,
    report: Callable[[TableWrite], TableWrite] | None = None,
) -> None:
    features_draft = Draft(features, ASSET_FEATURES, derived=DERIVED_FEATURES)

    def build_ranking_draft() -> Draft:
        # Ranks need all rows of a date and deltas all rows of an asset, so both can run in chunks.
        # Each chunk's shuffle data is released before the next chunk starts.
        date_chunks = [
            with_ranks(chunk, universe) for chunk in features_draft.portions()
        ]
        with packed(*date_chunks) as ranks:
            ranking = add_deltas(ranks).select(RANKING_SNAPSHOT.columns)
            chunk_id = F.pmod(F.xxhash64("asset"), F.lit(len(date_chunks)))
            asset_chunks = [
                ranking.filter(chunk_id == index) for index in range(len(date_chunks))
            ]
            return Draft(asset_chunks, RANKING_SNAPSHOT)

    (features_write,), (ranking_write,) = run_concurrently(
        lake.spark,
        lambda: features_draft.writes(lake, months),
        lambda: build_ranking_draft().writes(lake, months),
    )
    lake.publish(
        features_write,
        ranking_write,
        GOLD_MONTHS.after(lake, features_write),
        replace(GOLD_QUARANTINE, unpriced),
        *([report(ranking_write)] if report else []),
        notes={GOLD_INPUTS: inputs},
    )


def _read_silver(
    lake: Lake, months: set[int] | None = None
) -> tuple[DataFrame, DataFrame]:
    if missing_tables := [
        table.name for table in SILVER_TABLES if not lake.months(table)
    ]:
        raise UpstreamNotReadyError(missing_tables)
    return lake.read(PRICES_CLEAN, months), lake.read(ASSET_DAILY_STATUS, months)


def _largest_cross_section(prices: DataFrame) -> int:
    return prices.groupBy("date").count().agg(F.max("count")).first()[0] or 0
