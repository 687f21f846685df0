"""Deduplicate and validate raw Bronze bars into one clean bar per asset and day.

Bronze may hold any number of duplicates per day, so the first step is an aggregation that collapses
them before the shuffle. A day is then quarantined for the first of these reasons that applies:

``conflict``      its bars have different values, and none takes precedence
``placeholder``   the provider sent a close without a trading range
``uncatalogued``  the asset is not in the catalog
``invalid``       a required value is missing or negative, or the prices are inconsistent
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.bars import (
    OUT_OF_RANGE,
    IS_PLACEHOLDER,
    any_negative,
    any_null,
)
from quoteloom.functions.choices import first_match
from quoteloom.operators.joins import join_lookup
from quoteloom.session import max_group_rows
from quoteloom.tables import (
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    PRICES_CLEAN,
    SILVER_QUARANTINE,
)

DAY_KEY = ("asset", "date")
PAYLOAD = ("ticker", *BAR_VALUE_COLUMNS)

_IS_INVALID = " OR ".join(
    [
        any_null("date", "ticker", *PRICE_COLUMNS),
        any_negative(*BAR_VALUE_COLUMNS),
        OUT_OF_RANGE,
    ]
)
_QUARANTINE_REASONS = {
    "conflict": "is_conflict",
    "placeholder": IS_PLACEHOLDER,
    "uncatalogued": "asset_type IS NULL",
    "invalid": _IS_INVALID,
}


def cast_bars(bronze: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast timestamps to dates, trim asset and ticker codes, and replace NaN prices with null."""
    return bronze.selectExpr(
        "trim(asset) AS asset",
        "CAST(date AS DATE) AS date",
        "trim(ticker) AS ticker",
        *(f"nanvl({price}, NULL) AS {price}" for price in PRICE_COLUMNS),
        "volume",
        *extra_columns,
    )


def restore_typed_bars(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert clean rows back to typed bars, resetting imputed volumes to null."""
    volume = F.expr("if(is_volume_missing, NULL, volume)")
    return prices.withColumn("volume", volume).select(
        *DAY_KEY, *PAYLOAD, *extra_columns
    )


def classify_days(
    bars: DataFrame, catalog: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate typed bars to one row per asset and day, with its quarantine ``reason``, if any.

    Classified days may be passed back in along with later bars; ``is_conflict`` then stays set.
    ``within`` lists extra grouping columns, and each group is classified independently.
    """
    payload = f"struct({', '.join(PAYLOAD)})"
    is_conflict = f"min({payload}) <> max({payload})"
    if "is_conflict" in bars.columns:
        is_conflict += " OR bool_or(is_conflict)"
    days = (
        bars.groupBy(*DAY_KEY, *within)
        .agg(
            F.expr(f"min({payload}) AS least"), F.expr(f"{is_conflict} AS is_conflict")
        )
        .select(*DAY_KEY, *within, "least.*", "is_conflict")
    )
    return _with_quarantine_reason(days, catalog)


def repartition_by_asset(
    bars: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition typed bars so ``classify_days``, the catalog join and windows share one shuffle.

    A skewed asset, with too many bars for one task, is first reduced to the minimum and maximum bar
    of each day, which preserves the classification. Finding these few assets scans one column.
    """
    asset_counts = bars.groupBy("asset").count()
    skewed_assets = asset_counts.filter(
        F.col("count") > max_group_rows(bars.sparkSession)
    ).collect()
    if skewed_assets:
        is_skewed = F.coalesce(
            F.col("asset").isin([row.asset for row in skewed_assets]), F.lit(True)
        )
        payload = F.struct(*PAYLOAD)
        min_max_bars = (
            bars.filter(is_skewed)
            .groupBy(*DAY_KEY)
            .agg(F.array(F.min(payload), F.max(payload)).alias("extremes"))
            .select(*DAY_KEY, F.inline("extremes"))
        )
        bars = bars.filter(~is_skewed).unionByName(min_max_bars)
    return (
        bars.repartition(num_partitions, "asset")
        if num_partitions
        else bars.repartition("asset")
    )


def impute_volume(days: DataFrame) -> DataFrame:
    """Fill null volumes with 0 and flag them in ``is_volume_missing``."""
    return days.withColumns(
        {
            "is_volume_missing": F.expr("volume IS NULL"),
            "volume": F.expr("coalesce(volume, 0)"),
        }
    )


def select_valid_days(days: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the classified days that have no quarantine reason, as clean price rows."""
    return impute_volume(days.filter("reason IS NULL")).select(
        *PRICES_CLEAN.columns, *within
    )


def clean_prices(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the clean price table, without the quarantine output and validation that a job adds."""
    return select_valid_days(classify_days(cast_bars(bronze), catalog))


def get_quarantined_bars(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Return every distinct bar excluded from the clean table, with its quarantine reason."""
    conflicting_days = days.filter("reason = 'conflict'")
    conflicting_bars = filter_bars_by_days(
        bars, conflicting_days, conflicting_days.count()
    )
    conflicting_bars = conflicting_bars.withColumn("reason", F.lit("conflict"))
    other_quarantined = days.filter("reason <> 'conflict'")
    columns = SILVER_QUARANTINE.columns
    return (
        conflicting_bars.select(columns)
        .distinct()
        .union(other_quarantined.select(columns))
    )


def filter_bars_by_days(bars: DataFrame, days: DataFrame, day_count: int) -> DataFrame:
    """Return the typed bars that match the given distinct asset-days."""
    # A struct join key is null-safe, so bars with a null date also match.
    join_key = F.struct(*DAY_KEY).alias("day")
    keyed = bars.select("*", join_key)
    matched = join_lookup(
        keyed, days.select(join_key), ["day"], "left_semi", lookup_rows=day_count
    )
    return matched.drop("day")


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Return the distinct typed bars, each with its occurrence count in ``copies``."""
    return bars.groupBy(*DAY_KEY, *PAYLOAD).agg(F.count("*").alias("copies"))


def find_conflicting_days(distinct_bars: DataFrame) -> DataFrame:
    """Return the asset-days that still have more than one bar after deduplication."""
    return (
        distinct_bars.groupBy(*DAY_KEY)
        .agg(
            F.sum("copies").alias("total_rows"), F.count("*").alias("distinct_payloads")
        )
        .filter("distinct_payloads > 1")
    )


def find_placeholder_days(bars: DataFrame) -> DataFrame:
    """Return the asset-days that have a placeholder, with counts of placeholder and other bars."""
    return (
        bars.withColumn("is_placeholder", F.expr(IS_PLACEHOLDER))
        .groupBy(*DAY_KEY)
        .agg(
            F.expr("max(close) FILTER (WHERE is_placeholder) AS close"),
            F.expr("count_if(is_placeholder) AS placeholder_rows"),
            F.expr("count_if(NOT is_placeholder) AS other_rows"),
        )
        .filter("placeholder_rows > 0")
    )


def reconcile_row_counts(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Split each asset's Bronze row count into duplicate, quarantined (by reason) and clean rows."""
    days = (
        deduplicate_bars(bars)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("bars"),
            F.min(F.struct(*PAYLOAD)).alias("least"),
        )
        .selectExpr(*DAY_KEY, "least.*", "copies", "bars", "bars > 1 AS is_conflict")
    )
    return (
        _with_quarantine_reason(days, catalog)
        .fillna({"reason": "clean"})
        .groupBy("asset", F.col("asset_type").isNotNull().alias("in_catalog"))
        .agg(
            F.expr("sum(copies) AS bronze_rows"),
            F.expr("sum(copies - bars) AS repeated_rows"),
            *(
                F.expr(f"sum(if(reason = '{reason}', bars, 0)) AS {reason}_rows")
                for reason in (*_QUARANTINE_REASONS, "clean")
            ),
        )
    )


def _with_quarantine_reason(days: DataFrame, catalog: DataFrame) -> DataFrame:
    asset_lookup = catalog.select("asset", "asset_type", "source")
    return days.join(asset_lookup, "asset", "left").withColumn(
        "reason", first_match(_QUARANTINE_REASONS)
    )
