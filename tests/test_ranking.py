import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.operators import ranking, scoring
from quoteloom.operators.features import asset_features
from quoteloom.tables import ASSET_FEATURES, RANKING_SNAPSHOT, STRING, Table
from tests.builders import (
    make_df,
    make_history,
    row_multiset,
    make_panel,
    random_walk,
    session,
    values,
)

FEATURES = Table("features", {**ASSET_FEATURES.types, "eligibility_status": STRING})


def scored(asset, **overrides):
    """Build a feature row for the first session, with all factors 0 unless overridden."""
    statuses = {"feature_status": "complete", "eligibility_status": "eligible"}
    factors = dict.fromkeys(scoring.V1.features, 0.0)
    return {
        "reference_date": session(0),
        "asset": asset,
        **statuses,
        **factors,
        **overrides,
    }


def scores(rows, model=scoring.V1):
    return values(
        scoring.score_factors(make_df(FEATURES, rows), 99, model).orderBy("asset"),
        "score",
    )


def test_tied_values_get_average_rank(either_size):
    rows = [
        scored(asset, trend_ratio=value) for asset, value in zip("ABCD", (1, 2, 2, 5))
    ]
    rows.append(scored("E", trend_ratio=3, feature_status="volume_missing"))
    factors_df = scoring.score_factors(make_df(FEATURES, rows), len(rows)).orderBy(
        "asset"
    )
    assert values(factors_df, "trend_pct") == [0.25, 0.625, 0.625, 1]


def test_single_asset_score_equals_total_weight_of_positive_factors():
    assert scores([scored("A")]) == [0.85]


def test_scoring_models_differ_on_drawdown_and_asset_type():
    rows = [
        scored("DEEP", drawdown_252d=-0.3, asset_type="stock"),
        scored("MILD", drawdown_252d=-0.1, asset_type="fii"),
    ]
    assert -np.diff(scores(rows)) == pytest.approx(0.025)
    assert np.diff(scores(rows, scoring.SHALLOW_DRAWDOWN)) == pytest.approx(0.025)
    assert scores(rows, scoring.WITHIN_TYPE) == [0.85, 0.85]


def test_ranks_scored_then_eligible_rows_and_breaks_ties_by_code_point(either_size):
    unscored = {"feature_status": "insufficient_history"}
    rows = [scored(asset) for asset in "bHGFEDC"]
    rows += [
        scored("B", **unscored),
        scored("A", **unscored, eligibility_status="volume_missing"),
    ]
    rows += [scored("A", **unscored, reference_date=session(1))]
    ranked_df = ranking.with_ranks(make_df(FEATURES, rows), 9).orderBy(
        "reference_date", "rank_position"
    )
    assert "".join(values(ranked_df, "asset")) == "CDEFGHbBAA"
    expected_buckets = 3 * ["top_3"] + 2 * ["top_5"] + 2 * ["middle"] + 3 * ["tail"]
    assert values(ranked_df, "ranking_bucket") == expected_buckets
    assert values(ranked_df, "is_top_pick") == [True] + 9 * [False]
    assert values(ranked_df, "score")[-3:] == [0, 0, 0]


def test_deltas_use_latest_row_as_of_lookback_date():
    rows = [
        {
            "asset": "A",
            "reference_date": session(0) + dt.timedelta(days=day),
            "rank_position": 100 - day,
            "score": float(day),
        }
        for day in (0, 3, 7, 9, 10, 60)
    ]
    deltas_df = ranking.with_deltas(make_df(RANKING_SNAPSHOT, rows)).orderBy(
        "reference_date"
    )
    assert values(deltas_df, "rank_delta_7d") == [None, None, 7, 9, 7, 50]
    assert values(deltas_df, "score_delta_30d") == [None, None, None, None, None, 50]


def test_first_matching_signal_takes_precedence():
    trending = {"trend_ratio": 1.02, "sharpe_like_90d": 1}
    above_ma = {"distance_to_ma20": 0.1, "distance_to_ma90": 0.1, "drawdown_252d": -0.2}
    rows = [
        scored("A", return_90d=0.05, risk_bucket="low", **trending, **above_ma),
        scored("B", return_90d=None, **trending, **above_ma),
        scored("C", price_vs_52w_high=-0.15, return_30d=0.01, drawdown_252d=-0.2),
        {"asset": "D"},
    ]
    signals_df = ranking.with_signals(make_df(FEATURES, rows)).orderBy("asset")
    assert values(signals_df, "primary_signal", "secondary_signal") == [
        ("trend_strength", "risk_control"),
        ("risk_adjusted_quality", "price_above_moving_averages"),
        ("recovery_setup", "deep_drawdown"),
        ("balanced_setup", "watchlist"),
    ]


@pytest.fixture(scope="module")
def uneven_market():
    """Return bars for two active assets, one delisted, and one that resumes on the last day."""
    return [
        *make_history("A", random_walk(1, 700)),
        *make_history("B", random_walk(2, 690), start=10),
        *make_history("GONE", random_walk(3, 320)),
        *make_history("BACK", random_walk(4, 300)),
        *make_history("BACK", [40.0], start=699),
    ]


def test_rank_latest_matches_last_date_of_rank_history(uneven_market):
    panel_df = make_panel(uneven_market)
    history_df = ranking.rank_history(
        asset_features(panel_df), 4, keep=ASSET_FEATURES.columns
    )
    last_day_df = history_df.filter(F.col("reference_date") == session(699))
    assert row_multiset(
        ranking.rank_latest(panel_df, 4).select(history_df.columns)
    ) == row_multiset(last_day_df)


def test_past_ranks_are_unaffected_by_later_bars_row_order_and_duplicates(
    uneven_market,
):
    early_bars = [row for row in uneven_market if row["date"].date() <= session(310)]
    before_df = ranking.rank_history(asset_features(make_panel(early_bars)), 4)
    after_df = ranking.rank_history(
        asset_features(make_panel(uneven_market[::-1] + early_bars)), 4
    )
    assert row_multiset(
        after_df.filter(F.col("reference_date") <= session(310))
    ) == row_multiset(before_df)


@pytest.mark.parametrize("sizes", [range(1, 70), [20_000]])
def test_approximate_percentiles_are_within_tolerance_and_monotonic(sizes):
    rng = np.random.default_rng(5)
    rows = [
        scored(
            f"A{i}",
            reference_date=session(day),
            trend_ratio=rng.lognormal(0, 3),
            return_90d=float(rng.integers(3)),
            sharpe_like_90d=float(i),
            drawdown_252d=min(rng.normal(), 0),
        )
        for day, size in enumerate(sizes)
        for i in range(size)
    ]
    features_df = make_df(FEATURES, rows).repartition(7)
    key_cols = ["reference_date", "asset"]
    exact_pdf = (
        scoring.score_factors(features_df, max(sizes))
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    approx_pdf = (
        scoring.approximate_score_factors(features_df)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert approx_pdf.index.equals(exact_pdf.index)
    assert (approx_pdf - exact_pdf).abs().max().max() <= 0.01
    assert 0 <= approx_pdf.min().min() and approx_pdf.max().max() <= 1
    for column in scoring.V1.percentiles:
        by_value = approx_pdf[column].groupby(
            [approx_pdf.index.get_level_values(0), exact_pdf[column]]
        )
        assert (by_value.nunique() == 1).all()
        assert by_value.first().groupby(level=0).is_monotonic_increasing.all()
