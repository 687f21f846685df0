"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from quoteloom.operators.features import asset_features, attach_status, join_status
from quoteloom.operators.ordering import top_n_per_group
from quoteloom.plans.market import Market, open_market
from quoteloom.queries import bronze, gold
from quoteloom.queries.trial import with_stored_gold
from quoteloom.sources.lake import replace
from quoteloom.tables import ASSET_DAILY_STATUS, PRICES_CLEAN
from tests.builders import row_multiset, settings, values


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture(scope="module")
def market(spark, tiny):
    return open_market(spark, tiny)


@pytest.fixture(scope="module")
def stored(market):
    return with_stored_gold(market)


def get_shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning of each shuffle, in execution order."""
    return re.findall(r" Exchange (SinglePartition|\w+\(.*?), ?(?:\d+\)|[A-Z])", plan)[
        ::-1
    ]


def test_ranking_from_bronze_uses_four_shuffles_and_no_python_udfs(plan_of, market):
    plan = plan_of(market.ranking)
    keys = ["asset, date", "asset", "reference_date", "asset"]
    assert get_shuffle_partitionings(plan) == [
        f"hashpartitioning({key}" for key in keys
    ]
    assert "partial_min" in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [gold.latest_recommendations, gold.asset_features])
def test_bronze_is_scanned_once(spark, monkeypatch, market, tiny, query):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    bronze_df = market.bronze
    monkeypatch.setattr(
        Market, "bronze", bronze_df.mapInArrow(count_rows, bronze_df.schema)
    )
    query(spark, tiny).collect()
    assert rows_scanned.value == bronze_df.count()


def test_computing_status_with_features_needs_no_join(plan_of, market):
    plan = plan_of(asset_features(attach_status(market.reusable(market.prices))))
    assert get_shuffle_partitionings(plan) == ["hashpartitioning(asset"]
    assert not re.search("Join|Union", plan)


def test_unselected_features_are_pruned(plan_of, market):
    assert "Window" not in plan_of(
        market.features.select("asset", "reference_date", "adj_close")
    )


def test_stored_silver_join_and_feature_windows_share_one_shuffle(
    plan_of, market, lake
):
    lake.publish(
        replace(PRICES_CLEAN, market.prices), replace(ASSET_DAILY_STATUS, market.status)
    )
    features_df = asset_features(
        join_status(lake.read(PRICES_CLEAN), lake.read(ASSET_DAILY_STATUS))
    )
    assert get_shuffle_partitionings(plan_of(features_df)) == ["hashpartitioning(asset"]


def test_lake_overview_aggregates_by_date_before_joining(plan_of, stored):
    plan = plan_of(stored.overview())
    assert set(get_shuffle_partitionings(plan)) == {"hashpartitioning(reference_date"}
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*Aggregate.*partial_", plan))
        == 2
    )
    assert re.findall(r"Join (\[.*?\])", plan) == ["[reference_date]"]


def test_adding_status_to_stored_features_needs_no_shuffle(plan_of, market, stored):
    assert get_shuffle_partitionings(plan_of(stored.features_with_status)) == []
    assert row_multiset(stored.features_with_status) == row_multiset(
        market.features_with_status
    )


def test_reading_selected_months_prunes_partitions(plan_of, market, lake):
    lake.publish(replace(PRICES_CLEAN, market.prices))
    january_df = lake.read(PRICES_CLEAN, [202501])
    assert re.search(r"PartitionFilters: \[[^\]]*202501", plan_of(january_df))
    assert {day.replace(day=1).isoformat() for day in values(january_df, "date")} == {
        "2025-01-01"
    }


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, spark, tiny):
    assert "EqualTo(asset,ABC)" in plan_of(
        bronze.bronze_rows_for_asset(spark, tiny, "ABC")
    )
    date_ranges_df = bronze.bronze_date_range_by_asset(spark, tiny)
    assert "ReadSchema: struct<date:timestamp_ntz,asset:string>" in plan_of(
        date_ranges_df
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, market):
    plan = plan_of(top_n_per_group(market.bronze, "n", ["asset"], ["date"], 5))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .* 5, Partial", plan)
