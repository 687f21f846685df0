import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quoteloom.errors import QualityError
from quoteloom.operators.features import asset_features, join_status, restore_status
from quoteloom.operators.ranking import rank_history
from quoteloom.operators.status import daily_status, with_status
from quoteloom.plans.gold import build_features, build_ranking
from quoteloom.sources.scratch import stage
from quoteloom.tables import ASSET_FEATURES, GOLD_QUARANTINE, RANKING_SNAPSHOT
from tests.builders import (
    INF,
    make_bar,
    make_clean_prices,
    make_history,
    row_multiset,
    make_panel,
    random_walk,
    session,
    values,
)


def features_of(prices):
    return (
        asset_features(make_panel(make_history("A", prices)))
        .orderBy("reference_date")
        .collect()
    )


def test_features_for_linearly_increasing_prices():
    expected = {
        "adj_close": 67.42,
        "daily_return": 0.002677,
        "return_30d": 0.087069,
        "return_90d": 0.316283,
        "return_252d": 2.056210,
        "ma_20": 65.71,
        "ma_90": 59.41,
        "trend_ratio": 1.106043,
        "volatility_30d": 0.001067,
        "sharpe_like_90d": 199.557529,
        "drawdown_252d": 0,
        "price_vs_52w_low": 2.031475,
        "momentum_bucket": "strong",
        "risk_bucket": "low",
        "feature_status": "complete",
    }
    latest = features_of(10 + 0.18 * index for index in range(320))[-1]
    assert {name: latest[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_features_are_null_until_window_is_full():
    rows = features_of(random_walk(1, 253))
    min_periods_by_feature = {
        "drawdown_252d": 1,
        "daily_return": 2,
        "ma_20": 20,
        "volatility_30d": 31,
        "trend_ratio": 90,
        "sharpe_like_90d": 91,
        "return_252d": 253,
    }
    for name, min_periods in min_periods_by_feature.items():
        assert [row[name] is not None for row in rows] == [
            n >= min_periods for n in range(1, 254)
        ], name
    assert [row.feature_status for row in rows[250:252]] == [
        "insufficient_history",
        "complete",
    ]
    assert (rows[0].momentum_bucket, rows[0].risk_bucket) == ("neutral", "high")


def test_flat_prices_stay_eligible_with_incomplete_features():
    latest = features_of([*random_walk(2, 169), *[10.1] * 91])[-1]
    assert (latest.volatility_30d, latest.sharpe_like_90d) == (0, None)
    assert (latest.trend_ratio, latest.distance_to_ma20, latest.distance_to_ma90) == (
        1,
        0,
        0,
    )
    assert (latest.eligibility_status, latest.feature_status) == (
        "eligible",
        "insufficient_history",
    )


def test_invalid_prices_are_quarantined_and_excluded_from_windows(lake):
    prices_df = make_clean_prices(
        [
            make_bar("A", 0),
            make_bar("A", 1, 0.0),
            make_bar("A", 2, adj_close=INF),
            make_bar("A", 3, 15.0),
        ]
    )
    features_df = build_features(lake, prices_df, daily_status(prices_df)).orderBy(
        "reference_date"
    )
    assert features_df.dtypes == lake.read_or_empty(ASSET_FEATURES).dtypes
    assert values(features_df, "daily_return", "data_points_252d") == [
        (None, 1),
        (0.5, 2),
    ]
    assert sorted(values(lake.read(GOLD_QUARANTINE), "date")) == [
        session(1),
        session(2),
    ]


def test_duplicate_key_in_either_input_raises(lake):
    prices_df = make_clean_prices([make_bar("A", 0)])
    status_df = daily_status(prices_df)
    unmatched_df = daily_status(make_clean_prices([make_bar("B", 0)]))
    for inputs in (
        (prices_df.union(prices_df), status_df),
        (prices_df, status_df.union(status_df)),
        (prices_df, status_df.union(unmatched_df).union(unmatched_df)),
    ):
        with pytest.raises(SparkRuntimeException, match="repeated key .* 2024-01-01"):
            build_features(lake, *inputs)
    features_df = asset_features(make_panel([make_bar("A", 0)]))
    with pytest.raises(QualityError, match="duplicate_key"):
        build_ranking(features_df.union(features_df), 2)


def test_join_status_keeps_only_rows_matching_on_asset_and_date():
    prices_df = make_clean_prices(
        [make_bar("A", 0), make_bar("A", 9), make_bar("A", 11), make_bar("B", 9)]
    )
    status_df = daily_status(
        make_clean_prices(
            [make_bar("A", 1), make_bar("A", 9), make_bar("A", 10), make_bar("C", 9)]
        )
    )
    joined_rows = values(
        join_status(prices_df, status_df), "asset", "date", "eligibility_status"
    )
    assert joined_rows == [("A", session(9), "calendar_gap_anomaly")]
    features_df = join_status(
        asset_features(with_status(prices_df)), status_df, date="reference_date"
    )
    assert (
        values(features_df, "asset", "reference_date", "eligibility_status")
        == joined_rows
    )


def test_restore_status_distinguishes_flat_prices_from_insufficient_history(
    either_size,
):
    bars = make_history("FLAT", [10] * 253) + make_history("A", random_walk(5, 253))
    features_df = stage(
        asset_features(
            make_panel([*bars, make_bar("A", 253, volume=None), make_bar("A", 270)])
        )
    )
    ranking_df = stage(rank_history(features_df, 2).select(RANKING_SNAPSHOT.columns))
    restored_df = restore_status(features_df.select(ASSET_FEATURES.columns), ranking_df)

    assert row_multiset(restored_df) == row_multiset(features_df)
    assert set(values(restored_df, "feature_status", "eligibility_status")) == {
        ("complete", "eligible"),
        ("insufficient_history", "eligible"),
        ("insufficient_history", "insufficient_history"),
        ("volume_missing", "volume_missing"),
        ("calendar_gap_anomaly", "calendar_gap_anomaly"),
    }


def test_features_for_selected_rows_match_full_computation():
    panel_df = make_panel(
        make_history("A", random_walk(3, 600))
        + make_history("B", random_walk(4, 100), start=450)
    )
    dates = [session(500), session(599)]
    expected_df = asset_features(panel_df).filter(F.col("reference_date").isin(dates))
    assert row_multiset(
        asset_features(panel_df, wanted=F.col("date").isin(dates))
    ) == row_multiset(expected_df)
