"""Rank assets per date and compute their rank and score deltas.

``universe_size`` is an upper bound on the number of assets, such as the catalog size. ``keep``
lists feature columns to pass through, so that reports do not need to join them back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.choices import first_match
from quoteloom.operators.features import HAS_VALID_PRICE, asset_features
from quoteloom.operators.ordering import with_row_number
from quoteloom.operators.scoring import IS_SCORED, V1, ScoreModel, with_scores

# Lookback periods for rank and score deltas, in calendar days.
DELTA_HORIZONS = (7, 30)

# The rank cutoff of each top bucket. Other scored rows go to "middle", unscored rows to "tail".
_TOP_BUCKETS = {"top_3": 3, "top_5": 5}
_BUCKETS = {
    "tail": "NOT has_complete_features",
    **{bucket: f"rank_position <= {cutoff}" for bucket, cutoff in _TOP_BUCKETS.items()},
}
IS_TOP_FIVE = "ranking_bucket IN ('top_3', 'top_5')"

_PASSTHROUGH_COLUMNS = (
    "reference_date",
    "asset",
    "ticker",
    "asset_type",
    "eligibility_status",
    "feature_status",
    "primary_signal",
    "secondary_signal",
)

# Signal thresholds in priority order. The first matching signal is used.
_PRIMARY_SIGNALS = {
    "trend_strength": "trend_ratio >= 1.02 AND return_90d >= 0.05",
    "risk_adjusted_quality": "sharpe_like_90d >= 1",
    "recovery_setup": "price_vs_52w_high <= -0.15 AND return_30d > 0",
}
_SECONDARY_SIGNALS = {
    "risk_control": "risk_bucket = 'low'",
    "price_above_moving_averages": "distance_to_ma20 > 0 AND distance_to_ma90 > 0",
    "deep_drawdown": "drawdown_252d <= -0.20",
}


def bucket_sizes(scored_count: Column) -> dict[str, Column]:
    """Return the row count of each bucket, given a date's number of scored rows."""
    sizes, assigned = {}, F.lit(0)
    for bucket, cutoff in _TOP_BUCKETS.items():
        cumulative = F.least(scored_count, F.lit(cutoff))
        sizes[bucket], assigned = cumulative - assigned, cumulative
    return {**sizes, "middle": scored_count - assigned}


def with_signals(features: DataFrame) -> DataFrame:
    """Add the primary and secondary signal to every row, including unscored rows."""
    return features.withColumns(
        {
            "primary_signal": first_match(_PRIMARY_SIGNALS, "balanced_setup"),
            "secondary_signal": first_match(_SECONDARY_SIGNALS, "watchlist"),
        }
    )


def select_ranking_inputs(
    features: DataFrame, model: ScoreModel = V1, keep: Sequence[str] = ()
) -> DataFrame:
    """Select only the columns needed to build a ranking, adding the signals if they are missing."""
    if not {"primary_signal", "secondary_signal"}.issubset(features.columns):
        features = with_signals(features)
    return features.select(
        *dict.fromkeys([*_PASSTHROUGH_COLUMNS, *model.peers, *keep, *model.features])
    )


def with_ranks(
    features: DataFrame,
    universe_size: int | None = None,
    model: ScoreModel = V1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rank all rows of each date: scored rows by score, then other eligible rows, then the rest.

    Ties are broken by ascending asset code. ``features`` must hold all rows of each of its dates.
    """
    tier = F.expr(
        f"CASE WHEN {IS_SCORED} THEN 1 WHEN eligibility_status = 'eligible' THEN 2 ELSE 3 END"
    )
    order = [tier, F.desc("score"), "asset"]
    passthrough_columns = dict.fromkeys([*_PASSTHROUGH_COLUMNS, *model.peers, *keep])
    inputs = select_ranking_inputs(features, model, keep)
    scored = with_scores(inputs, universe_size, model).select(
        *passthrough_columns, "score"
    )
    return (
        with_row_number(scored, "rank_position", model.peers, order, universe_size)
        .withColumn("has_complete_features", F.expr(IS_SCORED))
        .withColumns(
            {
                "score_version": F.lit(model.version),
                "ranking_bucket": first_match(_BUCKETS, "middle"),
                "is_top_pick": F.expr("has_complete_features AND rank_position = 1"),
            }
        )
    )


def with_deltas(ranked: DataFrame) -> DataFrame:
    """Add rank and score deltas against the asset's latest rows at least 7 and 30 days earlier.

    This as-of join uses an expanding range frame, so it takes one pass over each history. Positive
    deltas are improvements. ``prior_date_Nd`` and ``prior_scored_Nd`` describe the earlier row.
    """
    asset_window = Window.partitionBy("asset").orderBy("day_no")
    lookback_columns = {
        "date": "reference_date",
        "rank": "rank_position",
        "score": "score",
        "scored": "has_complete_features",
    }
    priors, deltas = {}, {}
    for days in DELTA_HORIZONS:
        as_of_window = asset_window.rangeBetween(Window.unboundedPreceding, -days)
        for name, column in lookback_columns.items():
            priors[f"prior_{name}_{days}d"] = F.last(column).over(as_of_window)
        deltas[f"rank_delta_{days}d"] = F.expr(
            f"double(prior_rank_{days}d - rank_position)"
        )
        deltas[f"score_delta_{days}d"] = F.expr(f"score - prior_score_{days}d")
    return (
        ranked.withColumn("day_no", F.unix_date("reference_date"))
        .withColumns(priors)
        .withColumns(deltas)
    )


def rank_history(
    features: DataFrame,
    universe_size: int | None = None,
    model: ScoreModel = V1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute all ranking table columns for every feature row."""
    return with_deltas(with_ranks(features, universe_size, model, keep))


def rank_latest(panel: DataFrame, universe_size: int | None = None) -> DataFrame:
    """Compute the latest date's ranking and features from clean prices with status columns.

    Only the latest date and the lookback dates of its deltas are ranked. Finding these dates first
    scans four columns of ``panel``, so its prices should be cheap to re-read.
    """
    asset_dates = panel.filter(HAS_VALID_PRICE).select("asset", "date")
    latest = asset_dates.agg(F.max("date")).first()[0]
    lookback_dates = _get_lookback_dates(asset_dates, latest)
    features = asset_features(panel, wanted=F.col("date").isin(latest, *lookback_dates))
    is_latest = F.col("reference_date") == latest
    # Lookback dates only supply ranks and scores, so null their payload to reduce shuffle size.
    payload = F.when(is_latest, F.struct(*features.drop(*_PASSTHROUGH_COLUMNS).columns))
    ranked = rank_history(
        features.withColumn("figures", payload), universe_size, keep=["figures"]
    )
    return ranked.filter(is_latest).select("*", "figures.*").drop("figures")


def _get_lookback_dates(
    asset_dates: DataFrame, latest: dt.date | None
) -> list[dt.date]:
    """Collect the lookback dates of assets with a row on ``latest``, at most one entry per day."""
    age = F.datediff(F.lit(latest), "date")
    prior_dates = (
        F.max(F.when(age >= horizon, F.col("date"))) for horizon in DELTA_HORIZONS
    )
    return (
        asset_dates.groupBy("asset")
        .agg(F.min(age).alias("age"), F.array(*prior_dates).alias("dates"))
        .filter("age = 0")
        .select(F.explode("dates").alias("date"))
        .agg(F.collect_set("date"))
        .first()[0]
    )
