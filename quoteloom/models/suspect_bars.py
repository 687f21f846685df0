"""Anomaly detection for bars that pass every validation rule.

The model is a per-asset baseline: the median and robust scale of daily return, range and volume,
and the rate of days without a new quote. Medians are robust to the outliers being detected, and
short histories are shrunk towards the market baseline. A bar is flagged as:

``unusable_price``    a zero or infinite price; these bars are excluded from all baselines
``price_spike``       an extreme return that reverses on the next bar
``unadjusted_split``  an extreme, persistent price change that matches a common split ratio
``price_jump``        any other extreme return
``frozen_quote``      a stale quote, repeated more times than the idle rate can explain
``wide_range``        an extreme high-low range
``volume_spike``      an extreme volume
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.bars import all_positive_finite
from quoteloom.functions.choices import first_match
from quoteloom.sources.lake import Lake, replace
from quoteloom.sources.scratch import materialize
from quoteloom.tables import BIGINT, DOUBLE, PRICE_COLUMNS, STRING, Table

SPLIT_RATIOS = (2, 3, 4, 5, 8, 10, 20, 25, 50, 100)

# Measured in robust standard deviations. Set high because real returns are heavy-tailed.
OUTLIER_THRESHOLD = 10.0
# A run of repeated quotes is stale if its probability, given the idle rate, is below 1 in 10**6.
STALE_QUOTE_LOG_ODDS = 6.0
# Weight of the market prior, as an equivalent number of the asset's own bars.
PRIOR_BARS = 20

_HAS_VALID_PRICES = all_positive_finite(*PRICE_COLUMNS)

# Maps each baseline statistic to its per-asset aggregate expression and its lower bound.
_BASELINE_STATS = {
    "move_scale": ("1.4826 * median(abs(nullif(move, 0)))", 0.002),
    "range_scale": ("1.4826 * median(nullif(spread, 0))", 0.002),
    "volume_scale": (
        "(percentile(traded, 0.75) - percentile(traded, 0.25)) / 1.349",
        0.1,
    ),
    "idle_rate": ("count_if(repeats = 1) / count_if(repeats <= 1)", 0.01),
}

BAR_HABITS = Table(
    "bar_habits",
    {
        "asset": STRING,
        "bars": BIGINT,
        **dict.fromkeys(["volume_level", *_BASELINE_STATS], DOUBLE),
    },
    key=("asset",),
)


def compute_bar_metrics(prices: DataFrame) -> DataFrame:
    """Compute the log return, range and volume, and consecutive quote repeats, of each valid bar."""
    window = Window.partitionBy("asset").orderBy("date")
    quote = F.struct("open", "high", "low", "close")
    # A return after a trading gap spans several sessions, so it is divided by sqrt(sessions).
    gap_days = F.datediff("date", F.lag("date").over(window))
    sessions = F.greatest(F.floor(gap_days * 5 / 7) - 1, F.lit(1))
    last_new_quote = F.expr("max(if(is_new_quote, bar_no, 0))").over(window)
    return (
        prices.filter(_HAS_VALID_PRICES)
        .withColumns(
            {
                "previous_adj_close": F.lag("adj_close").over(window),
                "bar_no": F.row_number().over(window),
                "is_new_quote": ~quote.eqNullSafe(F.lag(quote).over(window)),
                "sessions": sessions,
            }
        )
        .withColumn("jump", F.expr("ln(adj_close / previous_adj_close)"))
        .select(
            "asset",
            "date",
            "adj_close",
            "previous_adj_close",
            "volume",
            "jump",
            F.lag("jump").over(window).alias("previous_jump"),
            F.lead("jump").over(window).alias("next_jump"),
            F.expr("jump / sqrt(sessions) AS move"),
            F.expr("ln(high / low) AS spread"),
            F.expr("ln(nullif(volume, 0)) AS traded"),
            (F.col("bar_no") - last_new_quote).alias("repeats"),
        )
    )


def fit_baselines(metrics: DataFrame) -> DataFrame:
    """Return one row of baseline statistics per asset, shrunk towards the market median."""
    asset_stats = materialize(
        metrics.groupBy("asset").agg(
            F.count("*").alias("bars"),
            F.count_if(F.col("repeats") == 0).alias("quotes"),
            F.median("traded").alias("volume_level"),
            *(
                F.expr(aggregate).alias(name)
                for name, (aggregate, _) in _BASELINE_STATS.items()
            ),
        )
    )
    market_stats = asset_stats.agg(
        *(F.percentile_approx(name, 0.5).alias(name) for name in _BASELINE_STATS)
    ).first()
    asset_weight = F.col("quotes") / (F.col("quotes") + PRIOR_BARS)
    estimates = {}
    for name, (_, lower_bound) in _BASELINE_STATS.items():
        prior = F.lit(market_stats[name] or lower_bound)
        estimate = asset_weight * F.coalesce(name, prior) + (1 - asset_weight) * prior
        estimates[name] = F.greatest(estimate, F.lit(lower_bound))
    return asset_stats.withColumns(estimates).select(BAR_HABITS.columns)


def flag_bars(metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return outliers against each asset's baseline. ``severity`` starts at 1 at the threshold."""
    split_distances = ", ".join(
        f"abs(abs(jump) - ln({ratio}))" for ratio in SPLIT_RATIOS
    )
    is_reversal = "(abs({0} + {1}) < 0.25 * abs({0})) IS TRUE"
    anomaly_scores = {
        "move_excess": f"if({is_reversal.format('previous_jump', 'jump')}, 0, abs(move)) "
        f"/ move_scale / {OUTLIER_THRESHOLD}",
        "repeat_excess": f"-repeats * log10(idle_rate) / {STALE_QUOTE_LOG_ODDS}",
        "range_excess": f"spread / range_scale / {OUTLIER_THRESHOLD}",
        "volume_excess": f"(traded - volume_level) / volume_scale / {OUTLIER_THRESHOLD}",
    }
    reasons = {
        "price_spike": f"move_excess >= 1 AND {is_reversal.format('jump', 'next_jump')}",
        "unadjusted_split": f"move_excess >= 1 AND least({split_distances}) <= 3 * move_scale",
        "price_jump": "move_excess >= 1",
        "frozen_quote": "repeat_excess >= 1",
        "wide_range": "range_excess >= 1",
        "volume_spike": "volume_excess >= 1",
    }
    return (
        metrics.join(baselines, "asset")
        .withColumns({name: F.expr(sql) for name, sql in anomaly_scores.items()})
        .withColumns(
            {"reason": first_match(reasons), "severity": F.greatest(*anomaly_scores)}
        )
        .dropna(subset="reason")
        .select(
            "asset",
            "date",
            "reason",
            "severity",
            "adj_close",
            "previous_adj_close",
            "volume",
        )
    )


def find_suspect_bars(lake: Lake, prices: DataFrame) -> DataFrame:
    """Fit and save baselines for all assets, then flag anomalous bars using the saved model."""
    prices = materialize(prices.select("asset", "date", *PRICE_COLUMNS, "volume"))
    metrics = materialize(compute_bar_metrics(prices))
    lake.publish(replace(BAR_HABITS, fit_baselines(metrics)))
    unusable = prices.filter(f"NOT {_HAS_VALID_PRICES}").selectExpr(
        "asset",
        "date",
        "'unusable_price' AS reason",
        "1D AS severity",
        "adj_close",
        "volume",
    )
    flagged = flag_bars(metrics, lake.read(BAR_HABITS))
    return flagged.unionByName(unusable, allowMissingColumns=True)
