"""Score each asset as a weighted sum of its percentiles among the scored assets of a date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.ordering import with_percentiles
from quoteloom.operators.sketches import with_approximate_percentiles
from quoteloom.sources.scratch import materialize

IS_SCORED = "feature_status = 'complete'"


@dataclass(frozen=True)
class Factor:
    """One weighted term of a score. An ``inverted`` factor rewards low values."""

    feature: str
    percentile: str
    weight: float
    inverted: bool = False


@dataclass(frozen=True)
class ScoreModel:
    """A versioned scoring model. Percentiles are computed per group of the ``peers`` columns."""

    version: str
    factors: tuple[Factor, ...]
    peers: tuple[str, ...] = ("reference_date",)

    @property
    def features(self) -> list[str]:
        return [factor.feature for factor in self.factors]

    @property
    def percentiles(self) -> list[str]:
        return [factor.percentile for factor in self.factors]

    def score(self) -> Column:
        """Sum the terms left to right, unrounded, since a last-bit difference can change a rank."""
        terms = (
            f"{factor.weight!r}D * ({'1 - ' if factor.inverted else ''}{factor.percentile})"
            for factor in self.factors
        )
        return F.expr(" + ".join(terms))


# The default weights. Drawdowns are negative, so inverting that factor favours deeper drawdowns.
V1 = ScoreModel(
    "v1",
    (
        Factor("trend_ratio", "trend_pct", 0.30),
        Factor("return_90d", "momentum_pct", 0.30),
        Factor("sharpe_like_90d", "sharpe_pct", 0.25),
        Factor("volatility_30d", "volatility_pct", 0.10, inverted=True),
        Factor("drawdown_252d", "drawdown_pct", 0.05, inverted=True),
    ),
)
SHALLOW_DRAWDOWN = ScoreModel(
    "shallow_drawdown", (*V1.factors[:-1], replace(V1.factors[-1], inverted=False))
)
WITHIN_TYPE = ScoreModel(
    "within_type", V1.factors, peers=("reference_date", "asset_type")
)


def with_scores(
    features: DataFrame, universe_size: int | None = None, model: ScoreModel = V1
) -> DataFrame:
    """Add the percentiles and the score. Unscored rows get null percentiles and a score of 0.

    ``universe_size`` is an upper bound on the number of assets, if known.
    """
    values = {
        factor.percentile: F.expr(f"if({IS_SCORED}, {factor.feature}, NULL)")
        for factor in model.factors
    }
    percentiles = with_percentiles(
        features, values, model.peers, ["asset"], universe_size
    )
    return percentiles.withColumn("score", F.coalesce(model.score(), F.lit(0.0)))


def score_factors(
    features: DataFrame,
    universe_size: int | None = None,
    model: ScoreModel = V1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the scored rows with their factor percentiles and ``keep`` columns, for auditing."""
    input_columns = dict.fromkeys(
        [*model.peers, "asset", "feature_status", *model.features, *keep]
    )
    scored = with_scores(
        features.filter(IS_SCORED).select(*input_columns), universe_size, model
    )
    return scored.select("reference_date", "asset", *model.percentiles, "score", *keep)


def approximate_score_factors(features: DataFrame, model: ScoreModel = V1) -> DataFrame:
    """Approximate ``score_factors`` to within about 0.01, without sorting or shuffling the rows."""
    scored = materialize(
        features.filter(IS_SCORED).select("reference_date", "asset", *model.features)
    )
    columns = dict(zip(model.percentiles, model.features))
    return with_approximate_percentiles(scored, columns, "reference_date").select(
        "reference_date", "asset", *model.percentiles, model.score().alias("score")
    )
