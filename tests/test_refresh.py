"""Tests that rebuilds validate rows inline and write only the changed month partitions."""

from pathlib import Path

import pytest
from quoteloom.operators.features import asset_features
from quoteloom.operators.ranking import rank_history
from quoteloom.plans.gold import gold_version, refresh_gold
from quoteloom.plans.month_index import SILVER_MONTHS
from quoteloom.plans.silver import refresh_silver
from quoteloom.quality.rules import Suite
from quoteloom.sources.lake import append
from quoteloom.tables import (
    ASSET_FEATURES,
    BRONZE_PRICES,
    GOLD_TABLES,
    PRICES_CLEAN,
    SILVER_QUARANTINE,
    SILVER_TABLES,
)
from tests.builders import (
    make_bar,
    bronze,
    catalog,
    make_clean_prices,
    make_history,
    row_multiset,
    make_panel,
    random_walk,
    session,
    values,
)

# January to April 2024, with a conflicting bar in January.
HISTORY = [
    *make_history("A", random_walk(1, 70)),
    *make_history("B", random_walk(2, 70)),
    make_bar("B", 3, 1.0),
]


def rebuild(lake, bars):
    refresh_silver(lake, bronze(bars), catalog("A", "B"))
    refresh_gold(lake)


def list_partition_files(lake):
    return set(Path(lake.root).glob("*/batch=*/*year=*/*month=*/*.parquet"))


def test_rebuild_after_one_new_day_writes_only_affected_partition(lake):
    rebuild(lake, HISTORY)
    files_before, updated_bars = list_partition_files(lake), [
        *HISTORY,
        make_bar("A", 70),
    ]
    rebuild(lake, updated_bars)

    written_partitions = {
        (path.parts[-5], path.parts[-2][-2:])
        for path in list_partition_files(lake) - files_before
    }
    assert written_partitions == {
        (table.name, "04") for table in (*SILVER_TABLES, *GOLD_TABLES)
    }
    ranked_df = rank_history(
        asset_features(make_panel(updated_bars)), 2, keep=ASSET_FEATURES.columns
    )
    for tables, expected_df in (
        (SILVER_TABLES, make_panel(updated_bars)),
        (GOLD_TABLES, ranked_df),
    ):
        for table in tables:
            assert row_multiset(lake.read(table)) == row_multiset(
                expected_df.select(table.columns)
            )

    files_before, version = list_partition_files(lake), gold_version(lake)
    rebuild(lake, 2 * updated_bars[::-1])
    assert (list_partition_files(lake), gold_version(lake)) == (files_before, version)


def test_rebuild_drops_missing_partitions_and_overwrites_changed_ones(lake):
    january = make_bar("A", 0)
    february = make_bar("A", 25)
    march = make_bar("B", 50)
    refresh_silver(lake, bronze([january, february, march]), catalog("A", "B"))
    march_version = lake.month_editions(*SILVER_TABLES)["202403"]
    updated_bars = [january | {"volume": 1001}, march]
    refresh_silver(lake, bronze(updated_bars), catalog("A", "B"))

    assert row_multiset(lake.read(PRICES_CLEAN)) == row_multiset(
        make_clean_prices(updated_bars)
    )
    assert lake.month_editions(*SILVER_TABLES)["202403"] == march_version
    assert sorted(values(SILVER_MONTHS.entries(lake), "month")) == [202401, 202403]


def test_valid_rows_are_rescanned_only_for_rank_order_rules(lake, monkeypatch):
    enforced_rules = []
    monkeypatch.setattr(
        Suite, "enforce", lambda suite, df: enforced_rules.extend(suite.rules)
    )
    rebuild(lake, HISTORY)
    assert [rule.name for rule in enforced_rules] == [
        "ranks_not_contiguous",
        "score_order",
    ]
