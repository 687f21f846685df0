"""Reports on the Gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.choices import first_match
from quoteloom.operators.ordering import compute_medians, top_n_per_group
from quoteloom.operators.ranking import DELTA_HORIZONS, bucket_sizes
from quoteloom.operators.scoring import IS_SCORED, V1, Factor, with_scores
from quoteloom.sources.scratch import stage_as_parquet

ID_COLUMNS = ("reference_date", "asset", "ticker", "asset_type")
DELTA_COLUMNS = ("rank_delta_7d", "rank_delta_30d", "score_delta_7d", "score_delta_30d")
SIGNAL_COLUMNS = ("primary_signal", "secondary_signal")
RETURN_COLUMNS = ("return_30d", "return_90d", "return_252d")
RETURN_AND_RISK_COLUMNS = ("return_90d", "volatility_30d", "drawdown_252d")
DISTANCE_COLUMNS = (
    "distance_to_ma20",
    "distance_to_ma90",
    "price_vs_52w_high",
    "price_vs_52w_low",
)
BUCKET_COLUMNS = ("momentum_bucket", "risk_bucket")
SUPPORTING_COLUMNS = (
    *RETURN_AND_RISK_COLUMNS,
    "trend_ratio",
    *DISTANCE_COLUMNS,
    *BUCKET_COLUMNS,
)

RECOMMENDATION_COLUMNS = (
    *ID_COLUMNS,
    "rank_position",
    "score",
    "ranking_bucket",
    *DELTA_COLUMNS,
    *SIGNAL_COLUMNS,
    "is_top_pick",
    "eligibility_status",
    *SUPPORTING_COLUMNS,
)

# Floating-point tolerance for treating two factor effects as equal.
_EFFECT_TOLERANCE = 1e-12
_MARKET_METRICS = ("return_90d", "volatility_30d")
_SCORING_COUNTS = {"scored_count": IS_SCORED, "tail_count": f"NOT {IS_SCORED}"}
_BREADTH_COUNTS = {
    "positive_trend_count": "trend_ratio > 1",
    "near_52w_high_count": "price_vs_52w_high >= -0.05",
    "near_52w_low_count": "price_vs_52w_low <= 0.05",
}


def recommendations(latest_ranking: DataFrame) -> DataFrame:
    """Return the latest ranking with its supporting metrics, ordered by rank."""
    return latest_ranking.select(*RECOMMENDATION_COLUMNS).orderBy("rank_position")


def price_history(features: DataFrame) -> DataFrame:
    """Select the columns for price and risk charts."""
    chart_columns = (
        "close",
        "adj_close",
        "ma_20",
        "ma_90",
        "drawdown_252d",
        "volatility_30d",
    )
    return features.select(
        *ID_COLUMNS, *chart_columns, *RETURN_COLUMNS, *DISTANCE_COLUMNS, *BUCKET_COLUMNS
    )


def rank_and_score_history(ranking: DataFrame) -> DataFrame:
    """Select the columns for rank and score charts."""
    status_columns = ("ranking_bucket", "eligibility_status", "is_top_pick")
    return ranking.select(
        *ID_COLUMNS, "rank_position", "score", *DELTA_COLUMNS, *status_columns
    )


def market_overview(
    features: DataFrame,
    universe_size: int | None = None,
    ranking: DataFrame | None = None,
) -> DataFrame:
    """Aggregate eligibility, bucket sizes, mean and median return and risk, and breadth by date.

    Eligibility is counted from ``ranking`` if given, which must have the same keys, and otherwise
    from ``features``. Both are aggregated by date before the join. Bucket sizes need no ranks.
    """
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in {**_SCORING_COUNTS, **_BREADTH_COUNTS}.items()
    ]
    eligible_count = F.expr(
        "count_if(eligibility_status = 'eligible') AS eligible_asset_count"
    )
    columns = [*ID_COLUMNS[:2], "feature_status", *SUPPORTING_COLUMNS]
    if ranking is None:
        counts.append(eligible_count)
        columns.append("eligibility_status")
    means = [F.avg(metric).alias(f"avg_{metric}") for metric in _MARKET_METRICS]
    overview = compute_medians(
        features.select(columns),
        {f"median_{metric}": F.col(metric) for metric in _MARKET_METRICS},
        group=["reference_date"],
        member=["asset"],
        others=[*counts, *means],
        group_rows=universe_size,
    )
    if ranking is not None:
        overview = overview.join(
            ranking.groupBy("reference_date").agg(eligible_count), "reference_date"
        )
    stat_columns = (
        f"{stat}_{metric}" for metric in _MARKET_METRICS for stat in ("avg", "median")
    )
    sizes = bucket_sizes(F.col("scored_count"))
    return overview.select(
        "reference_date",
        "eligible_asset_count",
        *(size.alias(f"{bucket}_count") for bucket, size in sizes.items()),
        "tail_count",
        *stat_columns,
        *_BREADTH_COUNTS,
    )


def market_distribution(features: DataFrame) -> DataFrame:
    """Compute daily means and approximate quantiles (0.1% rank error) of return and risk."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        features.unpivot("reference_date", list(_MARKET_METRICS), "metric", "value")
        .dropna(subset="value")
        .groupBy("reference_date", "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.percentile_approx("value", list(quantiles.values()), 1000).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )


def rank_movers(latest_ranking: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest rank gains and losses per horizon, ignoring regained eligibility."""
    horizon_structs = ", ".join(
        f"""struct(
            {days} AS horizon_days, prior_scored_{days}d AS was_scored,
            prior_date_{days}d AS prior_date,
            rank_delta_{days}d AS rank_delta, score_delta_{days}d AS score_delta)"""
        for days in DELTA_HORIZONS
    )
    movers = (
        latest_ranking.filter("has_complete_features")
        .selectExpr("asset", "rank_position", f"inline(array({horizon_structs}))")
        .filter("was_scored AND rank_delta <> 0")
        .withColumn("direction", F.expr("if(rank_delta > 0, 'up', 'down')"))
    )
    group_keys = ["horizon_days", "direction"]
    order_by = [F.abs("rank_delta").desc(), "rank_position"]
    return top_n_per_group(movers, "mover_no", group_keys, order_by, top_n).select(
        *group_keys,
        "mover_no",
        "asset",
        "rank_position",
        "prior_date",
        "rank_delta",
        "score_delta",
    )


def attribute_score_changes(
    features: DataFrame, universe_size: int | None = None
) -> DataFrame:
    """Decompose the score delta of each row and horizon into the effects of the five factors.

    Both the current and the prior row must be scored. ``main_driver`` is the first factor with
    the largest absolute effect, or null if no factor has an effect.
    """
    asset_window = Window.partitionBy("asset").orderBy(F.unix_date("reference_date"))
    score_struct = F.struct(
        "reference_date", "feature_status", "score", *V1.percentiles
    )
    prior_columns = {
        str(days): F.last(score_struct).over(
            asset_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        for days in DELTA_HORIZONS
    }
    effects = {
        factor.percentile.removesuffix("_pct"): _factor_effect(factor)
        for factor in V1.factors
    }
    max_effect = f"greatest({', '.join(f'abs({name}_effect)' for name in effects)})"
    driver_condition = f"{max_effect} >= {_EFFECT_TOLERANCE} AND {max_effect} - abs({{}}_effect) <= {_EFFECT_TOLERANCE}"
    inputs = features.select(*ID_COLUMNS[:2], "feature_status", *V1.features)
    return (
        stage_as_parquet(with_scores(inputs, universe_size).drop(*V1.features))
        .withColumns(prior_columns)
        .filter(IS_SCORED)
        .unpivot(
            [*ID_COLUMNS[:2], "score", *V1.percentiles],
            list(prior_columns),
            "horizon_days",
            "prior",
        )
        .filter(f"prior.{IS_SCORED}")
        .select(
            *ID_COLUMNS[:2],
            F.col("horizon_days").cast("int"),
            F.col("prior.reference_date").alias("prior_date"),
            F.expr("score - prior.score AS score_delta"),
            *(effect.alias(f"{name}_effect") for name, effect in effects.items()),
        )
        .withColumn(
            "main_driver",
            first_match({name: driver_condition.format(name) for name in effects}),
        )
    )


def _factor_effect(factor: Factor) -> Column:
    percentile_delta = F.col(factor.percentile) - F.col("prior")[factor.percentile]
    return percentile_delta * (-factor.weight if factor.inverted else factor.weight)
