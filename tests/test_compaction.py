import math
import random
from pathlib import Path

import pytest
from quoteloom.plans.asset_layout import (
    read_asset_history,
    describe_layout,
    cluster_by_asset,
)
from quoteloom.plans.bronze import ingest
from quoteloom.plans.compaction import GROWTH_FACTOR, compact, find_merge_start
from quoteloom.queries.bronze import bronze_compaction
from quoteloom.queries.definitions import load_sql_definition
from quoteloom.sources.lake import append
from quoteloom.tables import BRONZE_WATERMARKS, BRONZE_PRICES, LOAD_AUDIT, PRICES_CLEAN
from tests.builders import (
    make_timestamp,
    make_bar,
    bronze,
    catalog,
    make_provider_bars_df,
    make_provider_bar,
    session,
    values,
)
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("loads", [50, 5000])
def test_folder_count_and_write_amplification_grow_logarithmically(loads):
    rng = random.Random(0)
    sizes = []
    total_rewritten = 0
    for _ in range(loads):
        sizes.append(rng.randint(50, 150))
        while merged_sizes := sizes[
            (merge_start := find_merge_start(sizes, GROWTH_FACTOR)) :
        ]:
            sizes[merge_start:] = [sum(merged_sizes)]
            total_rewritten += sum(merged_sizes)
        assert len(sizes) <= GROWTH_FACTOR * math.log(loads, GROWTH_FACTOR)
    assert total_rewritten <= sum(sizes) * math.log(loads, GROWTH_FACTOR)


def test_clustered_store_prunes_files_by_asset_before_and_after_compaction(lake):
    assets = [f"A{index:04d}" for index in range(1200)]
    cluster_by_asset(lake, bronze(make_bar(asset, 0) for asset in assets))
    for run in (2, 3):
        provider_bars = (
            make_provider_bar(run, asset, run - 1)
            for asset in assets
            if not asset.endswith("5")
        )
        ingest(lake, make_provider_bars_df(provider_bars), catalog(*assets))

    file_counts = []
    for _ in ("appended", "compacted"):
        layout_pdf = describe_layout(lake).toPandas().set_index("asset")
        assert layout_pdf.lookup_added_rows.mean() <= layout_pdf.added_rows.sum() / 3
        assert layout_pdf.lookup_rows.mean() <= layout_pdf.total_rows.sum() / 4
        for asset, expected_count in (("A0000", 3), ("A0455", 1), ("A1199", 3)):
            history_df = read_asset_history(lake, asset)
            input_files = history_df.inputFiles()
            assert len(input_files) == layout_pdf.lookup_files[asset]
            assert (
                lake.spark.read.parquet(*input_files).count()
                == layout_pdf.lookup_rows[asset]
            )
            assert history_df.count() == layout_pdf.total_rows[asset] == expected_count
        file_counts.append(set(layout_pdf.store_files))
        compact(lake, growth=1)
    assert file_counts == [{16 + 2 * 4}, {16 + 4}]

    appended_df = ingest(
        lake,
        make_provider_bars_df(
            [make_provider_bar(4, "A0000", 2), make_provider_bar(4, "A0000", 3)]
        ),
        catalog("A0000"),
    )
    assert values(appended_df, "date") == [make_timestamp(session(3))]


def test_compaction_preserves_sample_row_counts_and_reduces_file_count(spark, tiny):
    layout_df = bronze_compaction(spark, tiny)
    growth_sql = load_sql_definition("bronze_growth_by_asset")
    expected = run_sql(
        tiny, f"SELECT asset, total_rows, added_rows, max_date mark FROM ({growth_sql})"
    )
    for stage in ("appended", "compacted"):
        stage_df = layout_df.filter(layout_df.stage == stage).select(
            expected.column_names
        )
        assert_same_rows(stage_df.toArrow(), expected)
    file_counts = dict(values(layout_df, "stage", "store_files"))
    assert file_counts["compacted"] < file_counts["appended"]
