"""Tests that migration shuffles bars in chunks and limits the number of rows per task."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from quoteloom.plans.bronze import migrate
from quoteloom.session import MAX_GROUP_ROWS
from quoteloom.sources.file_ranges import read_ranges
from quoteloom.sources.lookups import read_matching
from quoteloom.tables import BRONZE_PRICES
from tests.builders import (
    INF,
    NAN,
    make_arrow_table,
    make_bar,
    bronze,
    row_multiset,
    settings,
    values,
)

JANUARY = [make_bar(f"A{i:03d}", day, 10 + i) for i in range(600) for day in range(20)]


@pytest.fixture
def old_store(tmp_path):
    def write_files(*files):
        store_dir = tmp_path / "old"
        store_dir.mkdir()
        for file_index, bars in enumerate(files):
            pq.write_table(
                make_arrow_table(BRONZE_PRICES, bars),
                store_dir / f"{file_index}.parquet",
            )
        return str(store_dir)

    return write_files


def count_rows_per_file(lake):
    return values(read_ranges(lake.spark, lake.folders(BRONZE_PRICES)), "rows")


def test_bars_are_shuffled_once_in_chunks(spark, lake, old_store, monkeypatch):
    dataframe_cls = type(spark.range(0))
    shuffle_row_counts = []
    original_repartition = dataframe_cls.repartitionByRange

    def record_row_count(df, *args):
        shuffle_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", record_row_count)
    migrate(lake, old_store(JANUARY[::2], JANUARY[1::2]))
    assert shuffle_row_counts == [24] and count_rows_per_file(lake) == [12_000]
    assert row_multiset(lake.read(BRONZE_PRICES)) == row_multiset(bronze(JANUARY))


def test_large_partition_is_split_into_asset_ranges_by_row_count(lake, old_store):
    sorted_bars = sorted(JANUARY, key=lambda row: row["date"])
    with settings({MAX_GROUP_ROWS: "2001"}):
        migrate(lake, old_store(sorted_bars[:7000], sorted_bars[7000:]))
    assert count_rows_per_file(lake) == 6 * [2000]
    for asset_index in (0, 105, 300, 599):
        asset_df = read_matching(lake, BRONZE_PRICES, f"A{asset_index:03d}")
        assert len(asset_df.inputFiles()) <= 2
        assert row_multiset(asset_df) == row_multiset(
            bronze(JANUARY[20 * asset_index :][:20])
        )


def test_heavily_duplicated_bar_is_split_across_files(lake, old_store):
    with settings({MAX_GROUP_ROWS: "2001"}):
        migrate(lake, old_store(*(6 * [1000 * [make_bar("A", 0)]])))
    assert count_rows_per_file(lake) == 3 * [2000]


def test_invalid_bars_in_mixed_month_file_are_written_to_correct_partitions(
    lake, old_store, either_size
):
    # Synthetic invalid bars.
    bars_by_month = {
        202402: [
            make_bar("Ä ", 25, open=NAN, high=INF, low=-0.0),
            make_bar("A", 26) | {"asset": None},
        ],
        0: [make_bar("A", 0, date=None, volume=2**63 - 1), {}],
        196912: 2
        * [make_bar("A", 0, date=dt.datetime(1969, 12, 31, 23, 59, 59, 999999))],
    }
    migrate(
        lake,
        old_store([row for group in zip(*bars_by_month.values()) for row in group], []),
    )
    assert lake.months(BRONZE_PRICES) == sorted(bars_by_month)
    for month, bars in bars_by_month.items():
        assert row_multiset(lake.read(BRONZE_PRICES, [month])) == row_multiset(
            bronze(bars)
        )
