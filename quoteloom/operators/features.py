"""Rolling return, trend and risk features for each asset and day.

The ``d`` suffix in a feature name counts bars, not calendar days. Ineligible bars are included in
the windows, and trading gaps do not reset them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.bars import all_positive_finite
from quoteloom.functions.choices import first_match
from quoteloom.operators.joins import join_unskewed
from quoteloom.operators.rolling import TrailingStats
from quoteloom.operators.status import with_status
from quoteloom.tables import ASSET_FEATURES

# Trading sessions per year: the longest window, and the annualisation factor for daily statistics.
BARS_PER_YEAR = 252

# Returns are only defined between rows with positive, finite prices.
HAS_VALID_PRICE = all_positive_finite("close", "adj_close")

# Features computed from other columns of the same row, so staged data can omit them.
DERIVED_FEATURES = {
    "trend_ratio": "ma_20 / ma_90",
    "distance_to_ma20": "adj_close / ma_20 - 1",
    "distance_to_ma90": "adj_close / ma_90 - 1",
    "price_vs_52w_high": "drawdown_252d",
}

# Bucket thresholds. A null return is neutral, and a null volatility counts as high risk.
_MOMENTUM_BUCKETS = {"strong": "return_90d >= 0.15", "weak": "return_90d <= -0.05"}
_RISK_BUCKETS = {"low": "volatility_30d <= 0.20", "medium": "volatility_30d <= 0.35"}

_FEATURE_STATUS = f"""
    CASE WHEN eligibility_status <> 'eligible' THEN eligibility_status
         WHEN data_points_252d = {BARS_PER_YEAR} AND sharpe_like_90d IS NOT NULL THEN 'complete'
         ELSE 'insufficient_history' END
"""
_DUPLICATE_KEY_ERROR = (
    "raise_error(concat('repeated key in a one-to-one join: ', asset, ' ', {}))"
)


def join_status(df: DataFrame, status: DataFrame, date: str = "date") -> DataFrame:
    """Add ``eligibility_status`` by a one-to-one inner join. Fail on duplicate keys on either side.

    Both tables are unioned and sorted per asset, with each status just before its row. Unlike a
    join on asset and date, this reuses the shuffle that the feature windows already require.
    """
    right = status.selectExpr(
        "asset", f"date AS {date}", "eligibility_status", "1 AS side"
    )
    left = df.drop("eligibility_status")
    combined = left.withColumn("side", F.lit(2)).unionByName(
        right, allowMissingColumns=True
    )
    window = f"OVER (PARTITION BY asset ORDER BY {date}, side)"
    paired = combined.withColumns(
        {
            "side_before": F.expr(
                f"if(lag({date}) {window} = {date}, lag(side) {window}, NULL)"
            ),
            "eligibility_status": F.expr(f"lag(eligibility_status) {window}"),
        }
    )
    matched = paired.filter(
        f"if(side_before = side, {_DUPLICATE_KEY_ERROR.format(date)}, side_before < side)"
    )
    return matched.select(*left.columns, "eligibility_status")


def attach_status(prices: DataFrame) -> DataFrame:
    """Add the status like ``join_status``, but derive it from the prices instead of joining."""
    return with_status(prices).filter(
        f"if(prev_date = date, {_DUPLICATE_KEY_ERROR.format('date')}, true)"
    )


def restore_status(features: DataFrame, ranking: DataFrame) -> DataFrame:
    """Add ``eligibility_status`` to computed features, using the ranking that was built from them.

    ``feature_status`` implies it, except that an eligible row with incomplete features is also
    ``insufficient_history``. Only those ambiguous rows are looked up; no others are shuffled.
    """
    join_key = ["reference_date", "asset"]
    is_ambiguous = F.col("feature_status") == "insufficient_history"
    overrides = ranking.filter(
        "eligibility_status = 'eligible' AND NOT has_complete_features"
    )
    overrides = overrides.select(*join_key, "eligibility_status")
    resolved = join_unskewed(features.filter(is_ambiguous), overrides, join_key, "left")
    inferred_status = F.expr(
        "if(feature_status = 'complete', 'eligible', feature_status)"
    )
    return (
        features.filter(~is_ambiguous)
        .unionByName(resolved, allowMissingColumns=True)
        .withColumn(
            "eligibility_status", F.coalesce("eligibility_status", inferred_status)
        )
    )


def get_unpriced_rows(prices: DataFrame) -> DataFrame:
    """Return the clean rows excluded from features for lack of a valid price, with the reason."""
    return prices.filter(f"NOT {HAS_VALID_PRICE}").withColumn(
        "reason", F.lit("price_not_positive")
    )


def asset_features(
    panel: DataFrame,
    wanted: Column | None = None,
    within: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute features from prices with status, passing through ``eligibility_status`` and ``keep``.

    The predicate ``wanted`` filters the output without changing its values, and skips history
    outside the matching rows' lookback windows. ``within`` is as in ``status.with_status``.
    """
    partition_columns = ["asset", *within]
    df = panel.filter(HAS_VALID_PRICE)
    passthrough = [
        *partition_columns,
        "ticker",
        "asset_type",
        "close",
        "adj_close",
        "eligibility_status",
        *keep,
    ]
    if wanted is not None:
        df = _filter_to_lookback(df.withColumn("is_wanted", wanted), partition_columns)
        passthrough.append("is_wanted")
    df = _with_returns(
        df.selectExpr("date AS reference_date", *passthrough), partition_columns
    )
    df = _with_trailing_stats(df, partition_columns)
    if wanted is not None:
        df = df.filter("is_wanted")
    return df.withColumns(
        {
            **{name: F.expr(formula) for name, formula in DERIVED_FEATURES.items()},
            "momentum_bucket": first_match(_MOMENTUM_BUCKETS, "neutral"),
            "risk_bucket": first_match(_RISK_BUCKETS, "high"),
            "feature_status": F.expr(_FEATURE_STATUS),
        }
    ).select(*ASSET_FEATURES.columns, "eligibility_status", *within, *keep)


def _filter_to_lookback(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Keep the rows flagged ``is_wanted`` and the one-year lookback of each."""
    window = Window.partitionBy(*partition_columns).orderBy("date")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookahead_count = F.coalesce(
        F.lead("seen", BARS_PER_YEAR).over(window), F.max("seen").over(full_window)
    )
    return (
        df.withColumn("seen", F.count_if("is_wanted").over(running_window))
        .withColumn("in_reach", F.col("is_wanted") | (lookahead_count > F.col("seen")))
        .filter("in_reach")
    )


def _with_returns(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    trailing = TrailingStats(partition_columns, "reference_date")
    horizons = {
        "daily_return": 1,
        "return_30d": 30,
        "return_90d": 90,
        "return_252d": BARS_PER_YEAR,
    }
    lagged_prices = {
        name: trailing.earlier("adj_close", periods)
        for name, periods in horizons.items()
    }
    columns = {
        name: f"adj_close / {price} - 1" for name, price in lagged_prices.items()
    }
    columns["data_points_252d"] = f"least({trailing.row_number()}, {BARS_PER_YEAR})"
    return trailing.attach(df, columns)


def _with_trailing_stats(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    trailing = TrailingStats(partition_columns, "reference_date")
    mean_return = trailing.mean("daily_return", 90)
    stddev = {
        periods: f"sqrt({trailing.variance('daily_return', periods)})"
        for periods in (30, 90)
    }
    return trailing.attach(
        df,
        {
            "ma_20": trailing.level("adj_close", 20),
            "ma_90": trailing.level("adj_close", 90),
            "volatility_30d": f"{stddev[30]} * sqrt({BARS_PER_YEAR})",
            "sharpe_like_90d": f"try_divide({mean_return}, {stddev[90]}) * sqrt({BARS_PER_YEAR})",
            "drawdown_252d": f"adj_close / {trailing.highest('adj_close', BARS_PER_YEAR)} - 1",
            "price_vs_52w_low": f"adj_close / {trailing.lowest('adj_close', BARS_PER_YEAR)} - 1",
        },
    )
