"""Tests for the built-in queries, with DuckDB as the reference for those expressible in SQL."""

import json
import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from quoteloom.plans.gold import refresh_gold
from quoteloom.plans.market import open_market
from quoteloom.plans.silver import refresh_silver
from quoteloom.queries.index import QUERIES
from quoteloom.queries.trial import create_lake_with_history
from quoteloom.sources.lake import replace
from quoteloom.tables import ASSET_REQUESTS, PROVIDER_BARS
from tests.builders import row_multiset, settings, values
from tests.odd_market import write_edge_case_market


def run_selected_queries(request, spark, data_dir) -> dict[str, Future]:
    """Concurrently run the queries of all selected tests that use the requesting fixture."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_results(request, spark, small):
    return run_selected_queries(request, spark, small)


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def odd_results(request, spark, odd):
    with settings({"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        return run_selected_queries(request, spark, odd)


@pytest.mark.parametrize(
    ("name", "key"),
    {
        "bronze_asset_layout": "asset",
        "bronze_profile_approx": "period",
        "score_approx": "reference_date asset",
        "market_overview_approx": "reference_date metric",
        "correlated_pairs_approx": "asset_a asset_b",
        "market_factor_loadings": "asset",
        "learned_score_weights": "term",
        "drop_risk_model": "asset reference_date",
        "risk_return_clusters": "asset",
        "suspect_bar_model": "asset date",
    }.items(),
)
def test_non_sql_query_returns_unique_keys_on_edge_case_data(spark, odd, name, key):
    keys = values(QUERIES[name](spark, odd), *key.split())
    assert len(set(keys)) == len(keys) > 0


@pytest.fixture(scope="module")
def stored(spark, tiny) -> str:
    market = open_market(spark, tiny)
    lake = create_lake_with_history(market)
    refresh_silver(lake, market.bronze, market.catalog)
    refresh_gold(lake)
    lake.publish(
        *(
            replace(table, market.read(table))
            for table in (ASSET_REQUESTS, PROVIDER_BARS)
        )
    )
    return lake.root


@pytest.mark.parametrize("sessions", [1, 90])
def test_recent_features_from_lake_match_computed_features(
    spark, tiny, stored, sessions
):
    computed_df, stored_df = (
        open_market(spark, path).recent_features(sessions) for path in (tiny, stored)
    )
    assert row_multiset(stored_df) == row_multiset(computed_df)
    assert len(set(values(stored_df, "reference_date"))) == sessions


def test_documented_queries_match_registry():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == QUERIES.keys()
