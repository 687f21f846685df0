"""Tests for the Gold jobs and the daily run against a lake."""

from pathlib import Path

import pytest

from quoteloom.errors import UpstreamNotReadyError, QualityError
from quoteloom.operators.features import asset_features
from quoteloom.operators.ranking import rank_history
from quoteloom.plans.gold import refresh_gold, update_gold
from quoteloom.plans.market import StoredMarket
from quoteloom.plans.silver import refresh_silver
from quoteloom.sources.lake import append, replace
from quoteloom.tables import (
    ASSET_FEATURES,
    ASSET_REQUESTS,
    BRONZE_PRICES,
    GOLD_QUARANTINE,
    GOLD_TABLES,
    PRICES_CLEAN,
    RANKING_SNAPSHOT,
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

# Session 600 is 2026-04-20. BACK has been suspended for over a year.
HISTORY = [
    *make_history("A", random_walk(1, 601)),
    *make_history("B", random_walk(2, 301), start=300),
    *make_history("BACK", [0.0, *random_walk(3, 299)]),
]


def make_test_catalog():
    return catalog("A", "B", "BACK", "NEW")


def assert_gold_matches_rebuild(lake, bars):
    rebuilt_df = rank_history(
        asset_features(make_panel(bars)), 4, keep=ASSET_FEATURES.columns
    )
    for table in GOLD_TABLES:
        assert row_multiset(lake.read(table)) == row_multiset(
            rebuilt_df.select(table.columns)
        )


def test_gold_refresh_reports_missing_or_empty_silver_tables(lake):
    lake.publish(replace(PRICES_CLEAN, make_clean_prices([])))
    with pytest.raises(UpstreamNotReadyError, match="prices_clean, asset_daily_status"):
        refresh_gold(lake)


def test_no_gold_table_is_written_when_quality_check_fails(lake):
    # The second bar's return overflows a double.
    refresh_silver(
        lake,
        bronze([make_bar("A", 0, 1e-200), make_bar("A", 1, 1e200)]),
        make_test_catalog(),
    )
    with pytest.raises(QualityError, match="asset_features breaks rule not_finite"):
        refresh_gold(lake)
    assert not any(Path(lake.root, table.name).exists() for table in GOLD_TABLES)


def test_incremental_update_looks_back_across_gaps_and_preserves_earlier_partitions(
    lake,
):
    refresh_silver(lake, bronze(HISTORY), make_test_catalog())
    refresh_gold(lake)
    initial_versions = lake.month_editions(*GOLD_TABLES)
    (ranking_dir,) = lake.folders(RANKING_SNAPSHOT)
    assert Path(ranking_dir, "reference_year=2024/reference_month=01").is_dir()

    updated_bars = [
        *HISTORY,
        make_bar("A", 601),
        make_bar("B", 601, 0.0),
        make_bar("BACK", 601),
        make_bar("NEW", 601),
    ]
    refresh_silver(lake, bronze(updated_bars), make_test_catalog())
    for _ in range(2):
        update_gold(lake)
        assert_gold_matches_rebuild(lake, updated_bars)
        assert sorted(values(lake.read(GOLD_QUARANTINE), "asset")) == ["B", "BACK"]
    assert dict(
        lake.month_editions(*GOLD_TABLES).items() - initial_versions.items()
    ).keys() == {"202604"}
    prior_dates = dict(
        values(StoredMarket(lake).latest_moves, "asset", "prior_date_7d")
    )
    assert prior_dates == {"A": session(596), "BACK": session(299), "NEW": None}


def test_incremental_update_backfills_missing_months(lake):
    refresh_silver(lake, bronze(HISTORY[:550]), make_test_catalog())
    refresh_gold(lake)
    refresh_silver(lake, bronze(HISTORY[:601]), make_test_catalog())
    update_gold(lake)
    assert_gold_matches_rebuild(lake, HISTORY[:601])


def corrupt_months_before(lake, cutoff_month, excluded_months=()):
    """Overwrite files in earlier monthly partitions with invalid bytes so that reading them fails."""
    for path in Path(lake.root).glob("*/batch=*/*year=*/*month=*/*.parquet"):
        partition_month = int(path.parts[-3][-4:] + path.parts[-2][-2:])
        if partition_month < cutoff_month and partition_month not in excluded_months:
            path.write_bytes(b"spoilt on purpose")
