import json
import math
from pathlib import Path

import numpy as np
import pytest
from quoteloom.plans.market import open_market
from quoteloom.queries import gold
from quoteloom.reports import rankings
from quoteloom.tables import ASSET_CATALOG, ASSET_REQUESTS, BRONZE_PRICES, SAVED_SCREENS
from tests.builders import entry, make_history, session, values, write_input


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Build a market of rising, falling, null-volume and stale assets; two codes differ only by case."""
    uptrend = 10 + 0.18 * np.arange(320)
    bars = (
        make_history("UP", uptrend)
        + make_history("up", uptrend[::-1])
        + make_history("low", uptrend / 2 + 50)
    )
    bars += make_history("FELL", [*uptrend[:-5], *uptrend[-5:] * 0.7]) + make_history(
        "STALE", uptrend[:180]
    )
    bars += make_history("QUIET", uptrend)
    bars[-1]["volume"] = None
    data_dir = tmp_path_factory.mktemp("market")
    write_input(data_dir, BRONZE_PRICES, bars)
    stocks = map(entry, ["UP", "up", "FELL", "STALE", "NEVER"])
    write_input(
        data_dir, ASSET_CATALOG, [*stocks, entry("low", "fii"), entry("QUIET", "fii")]
    )
    return open_market(spark, str(data_dir))


def test_recommendations_cover_latest_date_in_rank_order(market):
    latest_df = rankings.recommendations(market.latest)
    assert values(latest_df, "rank_position") == [1, 2, 3, 4, 5]
    assert values(latest_df, "asset", "is_top_pick", "eligibility_status")[::4] == [
        ("UP", True, "eligible"),
        ("QUIET", False, "volume_missing"),
    ]


def test_single_asset_history_is_ranked_against_all_assets(spark, market):
    for query in (gold.ranking_history, gold.price_history_panel):
        expected_df = query(spark, market.folder).filter("asset = 'up'")
        assert values(query(spark, market.folder, "up")) == values(expected_df)


def test_approximate_quantiles_are_within_one_percent_rank_error(spark):
    features_df = spark.range(60_000, numPartitions=7).selectExpr(
        "DATE '2024-01-01' + int(log(8, id + 1)) AS reference_date",
        "exp(3 * randn(1)) AS return_90d",
        "if(id % 3 = 0, NULL, double(id % 5)) AS volatility_30d",
    )
    features_pdf = features_df.toPandas()
    for row in rankings.market_distribution(features_df).collect():
        day_pdf = features_pdf[features_pdf.reference_date == row.reference_date]
        sorted_values = np.sort(day_pdf[row.metric].dropna())
        size = len(sorted_values)
        assert (row.value_count, row.mean_value) == (
            size,
            pytest.approx(sorted_values.mean()),
        )
        for quantile, actual in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            assert (
                sorted_values[min_rank - 1]
                <= actual
                <= sorted_values[math.ceil((quantile + 0.01) * size) - 1]
            )
