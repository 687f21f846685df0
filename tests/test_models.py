import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteloom.errors import ConvergenceError
from quoteloom.models import drop_risk, profiles, score_weights, suspect_bars
from quoteloom.plans.market import open_market
from quoteloom.queries.definitions import load_sql_definition
from quoteloom.sources.scratch import materialize
from quoteloom.tables import ASSET_FEATURES
from tests.builders import (
    make_clean_prices,
    make_df,
    make_history,
    row_multiset,
    random_walk,
    session,
    values,
)
from tests.compare import run_sql


@pytest.fixture(scope="module")
def features(spark, small):
    return materialize(open_market(spark, small).features)


@pytest.fixture(scope="module")
def cutoff(features):
    return features.agg(F.max("reference_date")).first()[0] - dt.timedelta(days=180)


def test_fitted_weights_match_numpy_least_squares(lake, small, features, cutoff):
    join_sql = f"FROM ({load_sql_definition('score_factors')}) NATURAL JOIN ({load_sql_definition('forward_returns')})"
    examples_pdf = run_sql(small, join_sql).to_pandas().assign(intercept=1.0)
    train_pdf = examples_pdf[examples_pdf.forward_date <= cutoff]
    test_pdf = examples_pdf[examples_pdf.reference_date > cutoff]
    model_pdf = score_weights.fit_score_weights(lake, features, 1000).toPandas()
    weights = np.linalg.lstsq(train_pdf[model_pdf.term], train_pdf.forward_return)[0]
    np.testing.assert_allclose(model_pdf.coefficient, weights, atol=1e-9)
    residuals = test_pdf[model_pdf.term] @ weights - test_pdf.forward_return
    np.testing.assert_allclose(model_pdf.test_rmse, np.sqrt(np.mean(residuals**2)))
    splits = set(zip(model_pdf.train_rows, model_pdf.test_rows, model_pdf.cutoff))
    assert splits == {(len(train_pdf), len(test_pdf), cutoff)}


def test_rank_deficient_fit_returns_null_weights(lake, features):
    collinear_df = features.withColumn("return_90d", F.col("trend_ratio"))
    for df in (collinear_df, features.limit(0)):
        model_df = score_weights.fit_score_weights(lake, df, 1000)
        assert values(model_df, "coefficient", "test_rmse") == 6 * [(None, None)]


def test_drop_risk_outperforms_base_rate_on_holdout_dates(lake, features, cutoff):
    pdf = features.toPandas().sort_values(["asset", "reference_date"])
    forward_min = pdf.groupby("asset").adj_close.transform(
        lambda p: p.rolling(30).min().shift(-30)
    )
    pdf["fall"] = forward_min / pdf.adj_close - 1
    holdout_pdf = pdf[
        (pdf.feature_status == "complete") & (pdf.reference_date > cutoff)
    ]

    forecast_pdf = (
        drop_risk.forecast_drops(lake, features).orderBy(*ASSET_FEATURES.key).toPandas()
    )

    assert forecast_pdf.dropped.tolist() == [
        None if np.isnan(f) else f <= -0.1 for f in holdout_pdf.fall
    ]
    assert forecast_pdf.probability.between(0, 1).all()
    labelled_pdf = forecast_pdf.dropna()
    labels = labelled_pdf.dropped.astype(bool)
    ranks = labelled_pdf.probability.rank()
    roc_auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    base_rate = lake.read(drop_risk.DROP_RISK_MODEL).first().drop_rate
    assert roc_auc >= 0.7
    assert np.mean((labelled_pdf.probability - labels) ** 2) < np.mean(
        (base_rate - labels) ** 2
    )


def test_drop_risk_training_does_not_leak_data_after_cutoff(lake, features, cutoff):
    def fit_model(df):
        drop_risk.forecast_drops(lake, df)
        return lake.read(drop_risk.DROP_RISK_MODEL).first()[1:]

    is_after_cutoff = F.col("reference_date") > cutoff
    input_columns = ("adj_close", "daily_return")
    perturbed_columns = {
        name: F.when(is_after_cutoff, 0.01).otherwise(F.col(name))
        for name in input_columns
    }
    assert fit_model(features.withColumns(perturbed_columns)) == pytest.approx(
        fit_model(features), rel=1e-6
    )


def test_drop_risk_predicts_50_percent_without_training_examples(
    lake, features, cutoff
):
    recent_df = features.filter(
        F.col("reference_date") > cutoff + dt.timedelta(days=100)
    )
    assert set(values(drop_risk.forecast_drops(lake, recent_df), "probability")) == {
        0.5
    }


def make_features_from_points(points):
    feature_rows = (
        dict(zip(profiles.PROFILE_FEATURES.values(), map(float, point)))
        for point in points
    )
    asset_rows = (
        {"asset": f"A{n}", "feature_status": "complete", **row}
        for n, row in enumerate(feature_rows)
    )
    return make_df(ASSET_FEATURES, asset_rows)


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(1).normal(size=(300, 3)),
        np.random.default_rng(2).lognormal(0, 2, size=(9, 3)),
        [
            *500 * [(0.1, 0.1, 0)],
            (0.1, 0.2, 0),
            (0.1, 0.3, 0),
            (0.1, 0.4, 0),
            (0.1, 90, 0),
        ],
        [(1, 2, 3), (1, 2, 3), (3, 1, 2)],
        3 * [(0.1, 0.2, 0.3)],
    ],
    ids=["cloud", "few", "crowd", "two_points", "one_point"],
)
def test_profile_clusters_are_compact_converged_and_ordered_by_volatility(lake, points):
    profiles_pdf = profiles.fit_profiles(
        lake, make_features_from_points(points)
    ).toPandas()
    z_scores = profiles_pdf[list(profiles.PROFILE_FEATURES)]
    centroids = z_scores.groupby(profiles_pdf.cluster).mean()
    assert centroids.index.tolist() == list(
        range(1, min(len(np.unique(points, axis=0)), 4) + 1)
    )
    assert centroids.volatility_z.is_monotonic_increasing
    np.testing.assert_allclose(
        z_scores.std(ddof=0), np.ptp(points, axis=0) > 0, atol=1e-9
    )
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        profiles_pdf.distance,
        distances[profiles_pdf.index, profiles_pdf.cluster - 1],
        atol=1e-9,
    )
    np.testing.assert_allclose(profiles_pdf.distance, distances.min(axis=1), atol=1e-9)
    assert (profiles_pdf.distance**2).sum() <= 0.6 * (z_scores**2).to_numpy().sum()
    stored_centroids = lake.read(profiles.PROFILE_CENTRES).orderBy("cluster").toPandas()
    np.testing.assert_allclose(
        stored_centroids[list(profiles.PROFILE_FEATURES)], centroids, atol=1e-9
    )


def test_fit_profiles_raises_when_centroids_do_not_converge(lake, monkeypatch):
    monkeypatch.setattr(profiles, "_MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        profiles.fit_profiles(
            lake,
            make_features_from_points(np.random.default_rng(1).normal(size=(300, 3))),
        )


def test_fit_profiles_returns_empty_result_for_empty_input(lake):
    assert profiles.fit_profiles(lake, make_features_from_points([])).isEmpty()


def test_flags_injected_anomalies_but_not_normal_bars(lake):
    # Synthetic price histories, eight of them with an anomaly injected at session 200.
    prices_pdf = pd.DataFrame(
        {f"A{seed}": random_walk(seed, 400) for seed in range(30)}
    )
    prices_pdf.loc[200:, "A0"] /= 2
    prices_pdf.loc[200, "A1"] *= 1.6
    prices_pdf.loc[200:, "A2"] *= 0.7
    prices_pdf.loc[197:200, "A3"] = prices_pdf.A3[196]
    prices_pdf.loc[200, ["A6", "A7"]] = 0, np.inf
    bars_by_asset = {
        asset: make_history(asset, prices_pdf[asset]) for asset in prices_pdf
    }
    bars_by_asset["A4"][200]["high"] *= 3
    bars_by_asset["A5"][200]["volume"] = 10**7

    flagged_df = suspect_bars.find_suspect_bars(
        lake, make_clean_prices(sum(bars_by_asset.values(), []))
    )

    assert sorted(
        values(flagged_df.filter(F.col("date") == session(200)), "asset", "reason")
    ) == [
        ("A0", "unadjusted_split"),
        ("A1", "price_spike"),
        ("A2", "price_jump"),
        ("A3", "frozen_quote"),
        ("A4", "wide_range"),
        ("A5", "volume_spike"),
        ("A6", "unusable_price"),
        ("A7", "unusable_price"),
    ]
    assert set(values(flagged_df.filter(F.col("date") != session(200)), "asset")) <= {
        "A3"
    }
    assert len(row_multiset(lake.read(suspect_bars.BAR_HABITS))) == 30
