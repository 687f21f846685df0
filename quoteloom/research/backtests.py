"""Ranking backtests. ``universe_size`` is an optional upper bound on the number of assets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.operators.ordering import (
    first_row_per_group,
    compute_medians,
    with_percentiles,
    with_row_number,
)
from quoteloom.operators.ranking import IS_TOP_FIVE
from quoteloom.operators.scoring import (
    IS_SCORED,
    SHALLOW_DRAWDOWN,
    V1,
    WITHIN_TYPE,
    ScoreModel,
    score_factors,
)
from quoteloom.operators.sessions import session_calendar
from quoteloom.sources.scratch import materialize, stage_as_parquet
from quoteloom.tables import ASSET_FEATURES

# Forward return horizon, counted in each asset's own bars.
FORWARD_BARS = 30
# Minimum number of assets per date for a cross-sectional comparison.
MIN_CROSS_SECTION = 5


def with_forward_return(features: DataFrame, horizon: int = FORWARD_BARS) -> DataFrame:
    """Add the return over the asset's next ``horizon`` bars and the end date of that period."""
    asset_window = Window.partitionBy("asset").orderBy("reference_date")
    return features.withColumns(
        {
            "forward_return": F.lead("adj_close", horizon).over(asset_window)
            / F.col("adj_close")
            - 1,
            "forward_date": F.lead("reference_date", horizon).over(asset_window),
        }
    )


def month_end_picks(
    features: DataFrame, universe_size: int | None = None, top_n: int = 5
) -> DataFrame:
    """Compare the next-month return of each month's top assets with the scored-asset average."""
    asset_window = Window.partitionBy("asset").orderBy("reference_date")
    # The asset's next month-end row provides the forward price.
    monthly_closes = materialize(
        _month_end_rows(features).withColumns(
            {
                "next_month": F.lead("month").over(asset_window),
                "change": F.lead("adj_close").over(asset_window) / F.col("adj_close")
                - 1,
            }
        )
    )
    month_ends = (
        monthly_closes.groupBy("month")
        .agg(F.max("reference_date").alias("day"))
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
        .select("days", F.posexplode("days").alias("index", "reference_date"))
        .selectExpr(
            "reference_date", "trunc(get(days, index + 1), 'month') AS following_month"
        )
    )
    # If an asset did not trade in the following month, carry its price forward (zero return).
    return_expr = "if(next_month = following_month, change, if(following_month IS NULL, NULL, 0D))"
    candidates = join_lookup(monthly_closes, month_ends, ["reference_date"]).withColumn(
        "next_month_return", F.expr(return_expr)
    )
    benchmarks = (
        candidates.filter(IS_SCORED)
        .groupBy("reference_date")
        .agg(F.avg("next_month_return").alias("benchmark_return"))
    )
    scores = score_factors(candidates, universe_size, keep=["next_month_return"])
    picks = _with_rank(scores, universe_size).filter(F.col("rank_position") <= top_n)
    return join_lookup(picks, benchmarks, ["reference_date"]).select(
        "reference_date",
        "rank_position",
        "asset",
        "score",
        "next_month_return",
        "benchmark_return",
    )


def contribution_portfolios(
    features: DataFrame, universe_size: int | None = None
) -> DataFrame:
    """Simulate buy-and-hold portfolios that invest 1 at each month end.

    ``top_pick`` buys only the top-ranked asset, and ``all_scored`` splits the contribution equally
    across scored assets. Holdings are valued at the last available price, even if it is stale.
    """
    monthly_closes = materialize(_month_end_rows(features))
    scored_counts = monthly_closes.groupBy(
        "month", F.col("reference_date").alias("month_end")
    ).agg(F.expr(f"count_if({IS_SCORED}) AS offers"))
    month_ends = materialize(
        first_row_per_group(scored_counts, ["month"], [F.desc("month_end")])
    )
    month_count, last_month = month_ends.agg(F.count("*"), F.max("month")).first()

    def with_month_end(df: DataFrame) -> DataFrame:
        return join_lookup(df, month_ends, ["month"], lookup_rows=month_count)

    candidates = with_month_end(monthly_closes).filter("reference_date = month_end")
    scores = score_factors(candidates, universe_size, keep=["offers"])
    allocations = {
        "top_pick": "if(rank_position = 1, 1, NULL)",
        "all_scored": "1 / offers",
    }
    asset_window = Window.partitionBy("asset").orderBy("month")
    units = {
        name: F.expr(f"sum({allocations[name]} / adj_close)").over(asset_window)
        for name in allocations
    }
    held_until = F.coalesce(
        F.add_months(F.lead("month").over(asset_window), -1), F.lit(last_month)
    )
    holdings = (
        monthly_closes.join(
            _with_rank(scores, universe_size), list(ASSET_FEATURES.key), "left"
        )
        .withColumns({**units, "held_until": held_until})
        .withColumn(
            "month", F.expr("explode(sequence(month, held_until, INTERVAL 1 MONTH))")
        )
        .unpivot(["month", "adj_close"], list(allocations), "strategy", "units")
        .dropna(subset="units")
        .groupBy("strategy", "month")
        .agg(
            F.count("*").alias("assets_held"),
            F.expr("sum(units * adj_close) AS portfolio_value"),
            F.expr("max(units * adj_close) / sum(units * adj_close) AS largest_share"),
        )
    )
    strategy_window = Window.partitionBy("strategy").orderBy("month")
    contribution = F.signum("offers")
    growth_factor = (F.col("portfolio_value") - contribution) / F.lag(
        "portfolio_value"
    ).over(strategy_window)
    return with_month_end(holdings).select(
        "strategy",
        F.col("month_end").alias("reference_date"),
        F.sum(contribution).over(strategy_window).alias("contributed"),
        *holdings.columns[2:],
        (growth_factor - 1).alias("monthly_return"),
    )


def top_five_spells(ranking: DataFrame) -> DataFrame:
    """Return each streak of consecutive sessions in which an asset ranked in the top five."""
    # Every session has a rank 1 row, so this subset is enough to build the full calendar.
    top_ranked = stage_as_parquet(
        ranking.select(
            "reference_date",
            "asset",
            "rank_position",
            "ranking_bucket",
            "is_top_pick",
            "score",
        ).filter("rank_position <= 5")
    )
    asset_window = Window.partitionBy("asset").orderBy("session_no")
    calendar = session_calendar(top_ranked, "reference_date")
    return (
        join_lookup(top_ranked.filter(IS_TOP_FIVE), calendar, ["reference_date"])
        .withColumn("spell", F.col("session_no") - F.row_number().over(asset_window))
        .groupBy("asset", "spell")
        .agg(
            F.min("reference_date").alias("start_date"),
            F.max("reference_date").alias("end_date"),
            F.count("*").alias("sessions"),
            F.min("rank_position").alias("best_rank"),
            F.count_if("is_top_pick").alias("top_pick_sessions"),
            F.avg("score").alias("mean_score"),
            (F.min("sessions_after") == 0).alias("is_current"),
        )
        .drop("spell")
    )


def quintile_returns(
    features: DataFrame, universe_size: int | None = None
) -> DataFrame:
    """Aggregate forward returns by year and rank quintile. Quintile 1 has the highest scores."""
    scores = score_factors(
        with_forward_return(features), universe_size, keep=["forward_return"]
    )
    ranked = materialize(
        _with_rank(scores, universe_size).select(
            "reference_date", "asset", "rank_position", "forward_return"
        )
    )
    asset_counts = ranked.groupBy("reference_date").agg(F.count("*").alias("assets"))
    forward_returns = (
        join_lookup(ranked, asset_counts, ["reference_date"])
        .filter(f"assets >= {MIN_CROSS_SECTION} AND forward_return IS NOT NULL")
        .withColumn("reference_year", F.year("reference_date"))
        .withColumn("quintile", F.expr("int(5L * (rank_position - 1) div assets) + 1"))
    )
    group_keys = ["reference_year", "quintile"]
    aggregations = {
        "observations": F.count("*"),
        "mean_forward_return": F.avg("forward_return"),
        "positive_share": F.avg((F.col("forward_return") > 0).cast("double")),
    }
    summary = compute_medians(
        forward_returns,
        {"median_forward_return": F.col("forward_return")},
        group_keys,
        member=["reference_date", "asset"],
        others=[expr.alias(name) for name, expr in aggregations.items()],
        group_rows=None if universe_size is None else (universe_size // 5 + 1) * 366,
    )
    return summary.select(
        *group_keys,
        "observations",
        "mean_forward_return",
        "median_forward_return",
        "positive_share",
    )


def predictive_power(
    features: DataFrame, universe_size: int | None = None
) -> DataFrame:
    """Compute the mean daily Spearman correlation with forward returns, per factor and month."""
    factors = [*V1.features, "score"]
    observations = score_factors(
        with_forward_return(features),
        universe_size,
        keep=[*V1.features, "forward_return"],
    ).dropna(subset="forward_return")
    ranks = with_percentiles(
        observations.drop(*V1.percentiles),
        {name: F.col(name) for name in (*factors, "forward_return")},
        ["reference_date"],
        ["asset"],
        universe_size,
    )
    correlations = (
        f"""if(min({name}) < max({name}) AND min(forward_return) < max(forward_return),
               covar_pop({name}, forward_return) / sqrt(var_pop({name}) * var_pop(forward_return)),
               NULL) AS {name}""" for name in factors
    )
    aggregations = [F.count("*").alias("assets"), *map(F.expr, correlations)]
    return (
        stage_as_parquet(ranks.groupBy("reference_date").agg(*aggregations))
        .filter(F.col("assets") >= MIN_CROSS_SECTION)
        .unpivot("reference_date", factors, "factor", "correlation")
        .dropna(subset="correlation")
        .groupBy("factor", F.trunc("reference_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("dates"),
            F.expr("greatest(-1D, least(1D, avg(correlation))) AS mean_correlation"),
        )
    )


def variant_rankings(
    features: DataFrame,
    universe_size: int | None = None,
    variants: Sequence[ScoreModel] = (SHALLOW_DRAWDOWN, WITHIN_TYPE),
) -> DataFrame:
    """Rank the scored rows under each model variant, including the V1 rank for comparison."""
    input_columns = ["asset_type", "feature_status"]
    input_columns += dict.fromkeys(
        feature for model in variants for feature in model.features
    )
    # Variants that only change the weights reuse the V1 percentiles to avoid another sort.
    reweighted_columns = {
        model: f"score_{n}"
        for n, model in enumerate(variants)
        if _differs_only_in_weights(model)
    }
    baseline = stage_as_parquet(
        _with_rank(
            score_factors(features, universe_size, keep=input_columns), universe_size
        ).select(
            "reference_date",
            "asset",
            *input_columns,
            F.col("rank_position").alias("v1_rank_position"),
            *(model.score().alias(name) for model, name in reweighted_columns.items()),
        )
    )

    def rank_variant(model: ScoreModel) -> DataFrame:
        if model in reweighted_columns:
            scores = baseline.withColumn(
                "score", F.coalesce(reweighted_columns[model], F.lit(0.0))
            )
        else:
            scores = score_factors(
                baseline, universe_size, model, ["asset_type", "v1_rank_position"]
            )
        return _with_rank(scores, universe_size, model).select(
            F.lit(model.version).alias("score_version"),
            "reference_date",
            "asset",
            "asset_type",
            "score",
            "rank_position",
            "v1_rank_position",
        )

    return reduce(DataFrame.union, map(rank_variant, variants))


def _differs_only_in_weights(model: ScoreModel) -> bool:
    v1_factors = set(zip(V1.features, V1.percentiles))
    return model.peers == V1.peers and v1_factors.issuperset(
        zip(model.features, model.percentiles)
    )


def _month_end_rows(features: DataFrame) -> DataFrame:
    """Return the latest row for each asset and ``month``."""
    month = F.trunc("reference_date", "month").alias("month")
    df = features.select(
        *ASSET_FEATURES.key, month, "adj_close", "feature_status", *V1.features
    )
    return first_row_per_group(df, ["asset", "month"], [F.desc("reference_date")])


def _with_rank(
    scores: DataFrame, universe_size: int | None, model: ScoreModel = V1
) -> DataFrame:
    """Rank the scored rows. Unscored rows sort last, so omitting them does not change the ranks."""
    return with_row_number(
        scores, "rank_position", model.peers, [F.desc("score"), "asset"], universe_size
    )
