"""Tests comparing the similarity searches and factor decomposition with brute-force results."""

from itertools import combinations

import numpy as np
import pytest

from quoteloom.operators.graph import connected_components
from quoteloom.research import comovement, renames, series
from quoteloom.research.renames import instrument_groups
from quoteloom.tables import ASSET_FEATURES
from tests.builders import (
    make_bar,
    make_clean_prices,
    make_df,
    make_history,
    session,
    values,
)


def recent_features(returns: np.ndarray):
    """Build features for assets A000, A001, ..., skipping NaNs, plus three that must be excluded."""
    rows = [
        (f"A{asset:03d}", day, value, "complete")
        for (asset, day), value in np.ndenumerate(returns)
        if not np.isnan(value)
    ]
    for day, value in enumerate(np.nan_to_num(returns[0])):
        rows += [
            ("FLAT", day, 0.1, "complete"),
            ("UNSCORED", day, value, "volume_missing"),
        ]
        rows += (
            [("STALE", day, value, "complete")] if day < returns.shape[1] - 1 else []
        )
    schema = (
        "asset string, reference_date date, daily_return double, feature_status string"
    )
    return make_df(schema, [(asset, session(day), *rest) for asset, day, *rest in rows])


@pytest.fixture(scope="module")
def returns():
    """Generate market returns with 40 identical series and 60 pairs near the correlation threshold."""
    rng = np.random.default_rng(7)
    matrix = rng.normal(size=(400, 90)) + 0.6 * rng.normal(size=90)
    matrix[1:40] = matrix[0]
    noise = rng.normal(size=(60, 90)) * np.linspace(0.4, 0.65, 60)[:, None]
    matrix[100:160] = matrix[40:100] + noise
    matrix[200:, 10:80:9] = np.nan
    return matrix / 100


@pytest.mark.parametrize("tile", [512, 8])
def test_correlated_pairs_have_exact_values_high_recall_and_no_false_positives(
    returns, tile
):
    corr_matrix = np.corrcoef(np.nan_to_num(returns))
    pair_indices = zip(*np.nonzero(np.triu(corr_matrix >= 0.9, 1)))
    expected = {(f"A{a:03d}", f"A{b:03d}"): corr_matrix[a, b] for a, b in pair_indices}
    vectors = comovement.build_return_vectors(recent_features(returns))
    actual = values(comovement.find_correlated_pairs(vectors, tile=tile))
    assert (
        len({pair[:2] for pair in actual})
        == len(actual)
        >= len(expected) - 1
        > 40 * 39 / 2 + 20
    )
    assert [value for *_, value in actual] == pytest.approx(
        [expected[pair[:2]] for pair in actual]
    )


def test_factor_loadings_match_full_eigendecomposition(returns):
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(np.nan_to_num(returns)))
    first_component = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    actual = comovement.factor_loadings(
        comovement.build_return_vectors(recent_features(returns))
    )
    actual = actual.orderBy("asset").toPandas()
    np.testing.assert_allclose(
        actual["loading"], first_component * np.sqrt(eigenvalues[-1]), atol=1e-9
    )
    np.testing.assert_allclose(
        actual["explained_share"], eigenvalues[-1] / len(returns)
    )


def test_comovement_results_are_empty_without_scored_assets():
    vectors = comovement.build_return_vectors(make_df(ASSET_FEATURES, []))
    assert comovement.find_correlated_pairs(vectors).isEmpty()
    assert comovement.factor_loadings(vectors).isEmpty()


def test_chained_renames_form_one_instrument_group():
    quotes = 10 + np.arange(60.0)
    bars = make_history("OLD", quotes[:20]) + make_history("MID", quotes[15:40], 15)
    bars += make_history("NEW", quotes[35:], 35) + make_history("FOUR_DAYS", quotes[:4])
    bars += [
        make_bar(asset, day, volume=0)
        for asset in ("IDLE", "IDLER")
        for day in range(9)
    ]
    assert sorted(values(instrument_groups(make_clean_prices(bars)))) == [
        ("MID", "MID", 3, "NEW", 25, 60),
        ("NEW", "MID", 3, "NEW", 25, 60),
        ("OLD", "MID", 3, "NEW", 20, 60),
    ]


def test_long_chain_forms_one_component_with_bounded_size_estimate(spark):
    components_df = connected_components(spark.range(300).selectExpr("id", "id + 1"))
    assert sorted(values(components_df)) == [(node, 0) for node in range(301)]
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**6
    )


def test_large_bucket_of_unlinked_assets_is_split_instead_of_compared_pairwise(
    spark, monkeypatch
):
    calls, original_fn = [], renames._links_with_hubs
    monkeypatch.setattr(
        renames,
        "_links_with_hubs",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    # All assets share two bars. Later bars follow distinct lines mod 47, which intersect at most once.
    price_expr = "if(day < 2, 0, (id % 47 * day + id div 47) % 47)"
    prices_df = spark.range(2000).selectExpr("id", "explode(sequence(0, 7)) AS day")
    prices_df = prices_df.selectExpr(
        "string(id) AS asset",
        "DATE '2024-01-01' + day AS date",
        *(
            f"1 + {price_expr} AS {column}"
            for column in ("open", "high", "low", "close", "volume")
        ),
    )
    monkeypatch.setattr(renames, "_CROWD", 8)
    assert instrument_groups(prices_df).isEmpty()
    assert len(calls) <= 3


@pytest.mark.parametrize("crowd", [64, 3])
def test_instrument_groups_match_brute_force_on_skewed_data(
    monkeypatch, either_size, crowd
):
    monkeypatch.setattr(renames, "_CROWD", crowd)
    quotes = np.random.default_rng(3).integers(1, 10, size=(70, 12))
    quotes[50:] = quotes[49]
    for chain_start in (20, 25, 40):
        quotes[chain_start + 1, :5] = quotes[chain_start, :5]
        quotes[chain_start + 2, 7:] = quotes[chain_start + 1, 7:]
    labels = list(range(len(quotes)))
    for a, b in combinations(range(len(quotes)), 2):
        if (quotes[a] == quotes[b]).sum() >= 5:
            labels = [
                min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
                for label in labels
            ]
    expected = {
        f"A{n:02d}": f"A{label:02d}"
        for n, label in enumerate(labels)
        if labels.count(label) > 1
    }
    bars = [
        row
        for n, prices in enumerate(quotes)
        for row in make_history(f"A{n:02d}", prices)
    ]
    assert (
        dict(values(instrument_groups(make_clean_prices(bars)), "asset", "group_asset"))
        == expected
    )
    assert len(set(expected.values())) > 3


def test_drawdown_episode_spans_peak_to_recovery():
    closes = [10, 10, 7, 9, 7, 10, 9, 12, 6]
    rows = [("A", session(day), close) for day, close in enumerate(closes)]
    prices_df = make_df("asset string, reference_date date, adj_close double", rows)
    assert sorted(values(series.drawdown_episodes(prices_df))) == [
        ("A", session(1), session(2), session(5), 7 / 10 - 1, 3),
        ("A", session(7), session(8), None, -0.5, 1),
    ]
