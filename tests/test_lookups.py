"""Tests for file pruning and row skipping in single-asset lake lookups."""

import pyarrow.parquet as pq
import pytest

from quoteloom.plans.gold import refresh_gold
from quoteloom.plans.market import StoredMarket
from quoteloom.plans.silver import refresh_silver
from quoteloom.queries.bronze import bronze_rows_for_asset
from quoteloom.sources.lake import Lake, append, replace, replace_months
from quoteloom.sources.lookups import read_matching
from quoteloom.tables import BRONZE_PRICES, RANKING_SNAPSHOT
from tests.builders import (
    LARGE_SCALE_CONF,
    make_bar,
    bronze,
    catalog,
    row_multiset,
    settings,
    write_input,
)

ASSETS = [f"A{i:04d}" for i in range(1000)]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Build a stored market with 1,000 assets in January 2024 and two others in February."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("wide")))
    bars = [
        make_bar(asset, day, 10 + n % 7)
        for n, asset in enumerate(ASSETS)
        for day in range(20)
    ]
    refresh_silver(
        lake,
        bronze([*bars, make_bar("A", 30), make_bar("B", 30)]),
        catalog(*ASSETS, "A", "B"),
    )
    refresh_gold(lake)
    return StoredMarket(lake)


def count_scanned_rows(df) -> int:
    """Run the query and return the number of rows output by its Parquet scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_gold_asset_lookup_prunes_partitions_and_skips_most_rows(market):
    for read_asset, full_df in (
        (market.features_of, market.features),
        (market.ranking_of, market.ranking),
    ):
        asset_df = read_asset("A0500")
        assert (
            len(asset_df.inputFiles()) == 1
            and 20 <= count_scanned_rows(asset_df) <= 2000
        )
        assert row_multiset(asset_df) == row_multiset(full_df.filter("asset = 'A0500'"))
        assert read_asset("a0500").isEmpty() and read_asset(None).isEmpty()


def test_lookup_in_large_partition_prunes_files_by_asset_range(market, lake):
    with settings(LARGE_SCALE_CONF):
        lake.publish(replace(RANKING_SNAPSHOT, market.ranking))
    asset_dfs = (
        read_matching(lake, RANKING_SNAPSHOT, asset, [202401])
        for asset in ASSETS[50::300]
    )
    file_counts = [len(df.inputFiles()) for df in asset_dfs]
    assert len(lake.read(RANKING_SNAPSHOT).inputFiles()) >= 8
    assert min(file_counts) == 1 and max(file_counts) <= 2


def test_lookup_reads_only_matching_files_after_many_appends(spark, lake):
    batches = [
        [make_bar(asset, 3 * n) for asset in ASSETS[n % 10 :][:2]] for n in range(20)
    ]
    for batch in batches:
        lake.publish(append(BRONZE_PRICES, bronze(batch), row_bound=2))
    asset_df = bronze_rows_for_asset(spark, lake.root, "A0005")

    expected = [row for batch in batches for row in batch if row["asset"] == "A0005"]
    assert row_multiset(asset_df) == row_multiset(bronze(expected))
    scanned_files = [
        pq.ParquetFile(path.removeprefix("file://")).read()
        for path in asset_df.inputFiles()
    ]
    assert len(scanned_files) == 4 and all(
        "A0005" in file["asset"].to_pylist() for file in scanned_files
    )


def test_lookup_includes_adopted_files_and_null_dates(lake, tmp_path):
    adopted_bars = [make_bar("A", 0), make_bar("B", 0)]
    appended_bars = [make_bar("A", 1), make_bar("A", 0, date=None)]
    lake.adopt(BRONZE_PRICES, write_input(tmp_path, BRONZE_PRICES, adopted_bars))
    assert read_matching(lake, BRONZE_PRICES, "B").count() == 1
    lake.publish(append(BRONZE_PRICES, bronze(appended_bars)))
    asset_df = read_matching(lake, BRONZE_PRICES, "A")
    assert row_multiset(asset_df) == row_multiset(
        bronze([adopted_bars[0], *appended_bars])
    )


def test_lookup_excludes_overwritten_partitions(lake):
    lake.publish(replace(BRONZE_PRICES, bronze([make_bar("A", 0), make_bar("A", 25)])))
    lake.publish(replace_months(BRONZE_PRICES, bronze([make_bar("A", 26)]), [202402]))
    asset_df = read_matching(lake, BRONZE_PRICES, "A")
    assert row_multiset(asset_df) == row_multiset(
        bronze([make_bar("A", 0), make_bar("A", 26)])
    )
