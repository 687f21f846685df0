"""Factor weights fitted by least squares, for comparison with the manually chosen weights."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.models.holdout import Holdout
from quoteloom.operators.scoring import V1, score_factors
from quoteloom.research.backtests import with_forward_return
from quoteloom.sources.lake import Lake, replace
from quoteloom.sources.scratch import materialize
from quoteloom.tables import BIGINT, DATE, DOUBLE, STRING, Table

SCORE_WEIGHTS = Table(
    "score_weights",
    {
        "term": STRING,
        "coefficient": DOUBLE,
        "train_rows": BIGINT,
        "test_rows": BIGINT,
        "test_rmse": DOUBLE,
        "cutoff": DATE,
    },
    key=("term",),
)

# Percentiles lie in (0, 1]. A linear combination with a lower variance is numerically constant.
_MIN_VARIANCE = 1e-13


def fit_score_weights(
    lake: Lake, features: DataFrame, universe_size: int | None = None
) -> DataFrame:
    """Regress the forward return on the five percentiles; save and return one row per term.

    If the fit is not unique, the coefficients and the test RMSE are null.
    """
    label_columns = ["forward_return", "forward_date"]
    labelled = materialize(
        with_forward_return(features).select(
            "reference_date", "asset", "feature_status", *V1.features, *label_columns
        )
    )
    holdout = Holdout.last_days(labelled)
    examples = materialize(
        score_factors(labelled, universe_size, keep=label_columns).dropna(
            subset=label_columns
        )
    )
    train_rows, coefficients = fit_least_squares(
        examples.filter(holdout.is_training), V1.percentiles, "forward_return"
    )
    weights = {
        term: F.lit(coefficients.get(term)).cast("double")
        for term in ("intercept", *V1.percentiles)
    }
    prediction = sum(
        (weights[name] * F.col(name) for name in V1.percentiles), weights["intercept"]
    )
    terms = (
        F.struct(F.lit(term).alias("term"), weight.alias("coefficient"))
        for term, weight in weights.items()
    )
    model = (
        examples.filter(holdout.is_test)
        .agg(
            F.count("*").alias("test_rows"),
            F.sqrt(F.avg((prediction - F.col("forward_return")) ** 2)).alias(
                "test_rmse"
            ),
        )
        .select("*", F.inline(F.array(*terms)))
        .withColumns({"train_rows": F.lit(train_rows), "cutoff": F.lit(holdout.cutoff)})
    )
    lake.publish(replace(SCORE_WEIGHTS, model))
    return lake.read(SCORE_WEIGHTS)


def fit_least_squares(
    df: DataFrame, predictors: list[str], target: str
) -> tuple[int, dict[str, float]]:
    """Fit an OLS regression and return the row count and the coefficients, including ``intercept``.

    The coefficient dict is empty if the solution is not unique. A single aggregation computes the
    means and covariances; only that small system is solved on the driver.
    """
    columns = [*predictors, target]
    pairs = combinations_with_replacement(columns, 2)
    row_count, means, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(*pair) for pair in pairs)),
    ).first()
    if row_count <= len(predictors):
        return row_count, {}
    cov_matrix = np.zeros((len(columns), len(columns)))
    cov_matrix[np.triu_indices(len(columns))] = covariances
    cov_matrix += np.triu(cov_matrix, 1).T
    if np.linalg.eigvalsh(cov_matrix[:-1, :-1])[0] < _MIN_VARIANCE:
        return row_count, {}
    slopes = np.linalg.solve(cov_matrix[:-1, :-1], cov_matrix[:-1, -1])
    intercept = float(means[-1] - slopes @ means[:-1])
    return row_count, {"intercept": intercept, **dict(zip(predictors, slopes.tolist()))}
