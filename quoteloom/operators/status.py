"""Daily scoring eligibility of each asset, with the reason when it is ineligible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.bars import OUT_OF_RANGE, any_negative, any_null
from quoteloom.functions.choices import first_match
from quoteloom.tables import ASSET_DAILY_STATUS, PRICE_COLUMNS

# The longest normal gap between two trading sessions, in calendar days.
MAX_GAP_DAYS = 5
# Minimum history lengths to flag, in bars. Scoring requires the longest.
HISTORY_THRESHOLDS = (30, 90, 252)

_INELIGIBILITY_REASONS = {
    "invalid_price": "NOT is_price_valid",
    "calendar_gap_anomaly": "has_calendar_gap_anomaly",
    "insufficient_history": "NOT has_min_history_252d",
    "volume_missing": "is_volume_missing",
}


def with_status(
    prices: DataFrame, prior_state: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Add the status columns to clean prices.

    If ``prices`` is an incremental batch, ``prior_state`` summarises each asset's earlier history:
    its row count (``earlier_rows``) and last date (``earlier_date``). ``within`` lists additional
    window partition columns that split the rows into separate histories.
    """
    asset_window = Window.partitionBy("asset", *within).orderBy("date")
    prev_date = F.lag("date").over(asset_window)
    history_length = F.row_number().over(asset_window)
    if prior_state is not None:
        prices = prices.join(prior_state, "asset", "left")
        prev_date = F.coalesce(prev_date, "earlier_date")
        history_length = history_length + F.expr("int(coalesce(earlier_rows, 0))")
    is_invalid = " OR ".join(
        [any_null(*PRICE_COLUMNS), any_negative(*PRICE_COLUMNS), OUT_OF_RANGE]
    )
    return (
        prices.withColumns(
            {"prev_date": prev_date, "history_length_days": history_length}
        )
        .selectExpr(
            "*",
            f"NOT ({is_invalid}) AS is_price_valid",
            "volume = 0 AS is_zero_volume",
            "datediff(date, prev_date) AS days_since_prev_trade",
            f"(datediff(date, prev_date) > {MAX_GAP_DAYS}) IS TRUE AS has_calendar_gap_anomaly",
            *(
                f"history_length_days >= {n} AS has_min_history_{n}d"
                for n in HISTORY_THRESHOLDS
            ),
        )
        .withColumn(
            "eligibility_status", first_match(_INELIGIBILITY_REASONS, "eligible")
        )
        .withColumn("is_feature_eligible", F.expr("eligibility_status = 'eligible'"))
    )


def daily_status(prices: DataFrame, prior_state: DataFrame | None = None) -> DataFrame:
    """Build the daily status table, with one row per clean price row."""
    return with_status(prices, prior_state).select(ASSET_DAILY_STATUS.columns)
