"""Tests for job disk usage, shuffle volume and per-task data size."""

import re
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quoteloom.operators import cleaning, ingestion, joins
from quoteloom.operators.features import asset_features
from quoteloom.operators.ranking import rank_history, select_ranking_inputs, with_ranks
from quoteloom.operators.scoring import SHALLOW_DRAWDOWN, score_factors
from quoteloom.plans import asset_layout
from quoteloom.plans.gold import refresh_gold
from quoteloom.plans.market import open_market
from quoteloom.plans.month_index import SILVER_MONTHS
from quoteloom.plans.silver import refresh_silver
from quoteloom.queries.index import QUERIES
from quoteloom.queries.trial import with_stored_gold
from quoteloom.research.backtests import variant_rankings
from quoteloom.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, bulk_shuffles
from quoteloom.sources.file_ranges import in_ranges
from quoteloom.sources.lake import replace
from quoteloom.sources.scratch import ScratchFolder, stage_as_parquet
from quoteloom.streaming.views import LatestFeatures
from quoteloom.tables import (
    ASSET_CATALOG,
    ASSET_FEATURES,
    BRONZE_PRICES,
    PRICES_CLEAN,
    PROVIDER_BARS,
    RANKING_SNAPSHOT,
    SILVER_TABLES,
)
from tests.builders import (
    make_timestamp,
    make_bar,
    bronze,
    catalog,
    make_clean_prices,
    entry,
    make_df,
    make_history,
    row_multiset,
    make_provider_bar,
    make_panel,
    random_walk,
    session,
    settings,
    values,
    write_input,
)

BARS = [
    *make_history("A", random_walk(1, 270)),
    *make_history("B", random_walk(2, 270)),
]


@pytest.fixture
def scratch(tmp_path):
    allow_core_confs = settings(
        {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    with allow_core_confs, settings(
        {"spark.checkpoint.dir": str(tmp_path / "scratch")}
    ):
        yield tmp_path / "scratch"


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("inputs")
    write_input(input_dir, BRONZE_PRICES, BARS)
    write_input(input_dir, ASSET_CATALOG, map(entry, "AB"))
    write_input(input_dir, PROVIDER_BARS, [make_provider_bar(271, "A", 270)])
    return str(input_dir)


def get_checkpoint_bytes(scratch: Path) -> int:
    return sum(path.stat().st_size for path in scratch.glob("*/rdd-*/part-*"))


def list_staging_dirs(scratch: Path) -> list[Path]:
    return [*scratch.glob("packed-*"), *scratch.glob("stage-*")]


def test_storing_gold_cleans_up_checkpoints_and_staging_dirs(spark, scratch, inputs):
    market = with_stored_gold(open_market(spark, inputs))
    assert (get_checkpoint_bytes(scratch), list_staging_dirs(scratch)) == (0, [])
    assert market.features.count() == market.ranking.count() == len(BARS)


def test_staging_sizes_tasks_by_bytes_despite_low_shuffle_partition_count(spark):
    df = spark.range(0, 50_000, numPartitions=2)
    ranked_df = df.withColumn(
        "n", F.rank().over(Window.partitionBy(df.id % 500).orderBy("id"))
    )
    small_task_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    small_task_conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
    with settings({"spark.sql.shuffle.partitions": "2", **small_task_conf}):
        staged_df = stage_as_parquet(
            ranked_df.withColumn("task", F.spark_partition_id())
        )
    partition_sizes = values(staged_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 10_000


def test_bulk_shuffle_conf_is_restored_when_outermost_context_exits(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_conf = spark.conf.getAll
    with bulk_shuffles(spark):
        stage_as_parquet(spark.range(1))
        assert spark.conf.get(cleanup_key) == "true"
    assert spark.conf.getAll == original_conf


def test_large_refresh_deletes_staged_data_after_each_batch(lake, scratch, monkeypatch):
    original_remove = ScratchFolder.remove
    month_counts = []

    def record_progress(folder, child=None):
        if child:
            month_counts.append(
                len(list(Path(lake.root).glob("prices_clean/*/year=*/month=*")))
            )
        original_remove(folder, child)

    monkeypatch.setattr(ScratchFolder, "remove", record_progress)
    with settings({MAX_GROUP_ROWS: "100"}):
        refresh_silver(lake, bronze(BARS), catalog("A", "B"))
    assert len(month_counts) == 4 and month_counts[0] < month_counts[-1] == 13
    assert list_staging_dirs(scratch) == []
    assert sum(values(SILVER_MONTHS.entries(lake), "bars")) == len(BARS)
    for table in SILVER_TABLES:
        assert row_multiset(lake.read(table)) == row_multiset(
            make_panel(BARS).select(table.columns)
        )


def test_incremental_gold_update_does_not_retain_history_copy(spark, scratch, inputs):
    added_df = QUERIES["gold_incremental_update"](spark, inputs)
    assert list_staging_dirs(scratch) == [] and get_checkpoint_bytes(
        scratch
    ) < 20 * len(BARS)
    assert added_df.count() == sum(row["date"].year == 2025 for row in BARS)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_join_days_prunes_by_date_range_above_broadcast_limit(how):
    schema = "asset string, date date"
    join_keys = ["asset", "date"]
    edge_cases = [(None, session(97)), ("A", None), ("A", session(99))]
    df = make_df(
        schema,
        [*((asset, session(n)) for asset in "ABC" for n in range(100)), *edge_cases],
    )
    days_df = make_df(schema, [("A", session(97)), ("B", session(98)), *edge_cases])
    with settings({MAX_BROADCAST_ROWS: "2"}):
        in_range_df, out_of_range_df = joins.split_by_date_range(
            df, days_df, join_keys, 5
        )
        joined_df = joins.join_days(df, days_df, join_keys, how, lookup_rows=5)
    assert in_range_df.count() <= 11 and row_multiset(
        in_range_df.union(out_of_range_df)
    ) == row_multiset(df)
    assert row_multiset(joined_df) == row_multiset(df.join(days_df, join_keys, how))


def test_ranking_requires_only_five_numeric_features():
    features_df = stage_as_parquet(asset_features(make_panel(BARS)))
    pruned_df = stage_as_parquet(select_ranking_inputs(features_df))
    assert sum(dtype == "double" for _, dtype in pruned_df.dtypes) == 5
    assert row_multiset(rank_history(pruned_df, 2)) == row_multiset(
        rank_history(features_df, 2)
    )


def test_tracing_many_ignored_rows_prunes_stored_keys_by_date_range(monkeypatch):
    join_row_counts = []

    def record_row_count(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return joins.join_lookup(df, *args, **kwargs)

    monkeypatch.setattr(ingestion, "join_lookup", record_row_count)
    timestamps = [
        make_timestamp(session(5)),
        make_timestamp(session(5), 9),
        make_timestamp(session(6)),
    ]
    schema = "asset string, date timestamp_ntz, fate string, outcome string, failed_rule string"
    ignored_df = make_df(
        schema, [("A", timestamp, "ignored", "nothing_new") for timestamp in timestamps]
    )
    with settings({MAX_BROADCAST_ROWS: "2"}):
        traced_df = ingestion.with_failure_reasons(
            ignored_df, ignored_df.select("asset", "date"), bronze(BARS[:99]), 3
        )
    assert values(traced_df.orderBy("date"), "failed_rule") == [
        None,
        "behind_mark",
        None,
    ]
    assert max(join_row_counts) <= 3


def test_latest_features_view_shuffles_state_once(spark, inputs, capsys):
    view = LatestFeatures()
    state_df = make_df(
        view.memory, [row | {"date": row["date"].date()} for row in BARS]
    )
    (write,) = view.opening_writes(state_df, open_market(spark, inputs).catalog)
    write.rows.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_ranking_history_leaves_no_uncompressed_checkpoint(spark, scratch, inputs):
    assert QUERIES["ranking_history"](spark, inputs).count() == len(BARS)
    assert get_checkpoint_bytes(scratch) == 0


def test_price_panel_is_sorted_without_shuffling_features(spark, inputs, capsys):
    panel_df = QUERIES["price_history_panel"](spark, inputs)
    panel_df.explain()
    *downstream_ops, first_op = re.findall(
        r"Exchange \w+|Window", capsys.readouterr().out
    )
    assert (first_op, set(downstream_ops)) == ("Exchange rangepartitioning", {"Window"})
    assert values(panel_df, "asset", "reference_date") == [
        (b["asset"], b["date"].date()) for b in BARS
    ]


def test_reweighted_score_is_sorted_only_for_ranking(capsys):
    features_df = stage_as_parquet(asset_features(make_panel(BARS)))
    ranked_df = variant_rankings(features_df, 2, [SHALLOW_DRAWDOWN])
    ranked_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    scores_df = score_factors(features_df, 2, SHALLOW_DRAWDOWN).select(
        "reference_date", "asset", "score"
    )
    assert row_multiset(ranked_df.select(scores_df.columns)) == row_multiset(scores_df)


def test_gold_refresh_cleans_up_staging_dirs(lake, scratch):
    refresh_silver(lake, bronze(BARS[:3]), catalog("A"))
    refresh_gold(lake)
    assert list_staging_dirs(scratch) == []


def test_stored_prices_are_compressed_with_zstd(lake):
    lake.publish(replace(PRICES_CLEAN, make_clean_prices(BARS[:3])))
    (file_path,) = lake.read(PRICES_CLEAN).inputFiles()
    assert file_path.endswith(".zstd.parquet")


@pytest.mark.parametrize(
    "name",
    [
        "top_five_spells",
        "factor_predictive_power",
        "ranking_snapshot",
        "score_change_attribution",
        "asset_features",
    ],
)
def test_full_history_queries_read_from_staged_parquet(spark, inputs, name):
    input_files = QUERIES[name](spark, inputs).inputFiles()
    assert input_files and all("/packed-" in path for path in input_files)


def test_restart_deletes_features_of_interrupted_run(spark, scratch, inputs):
    original_paths = set(Path(inputs).rglob("*"))
    summary_df = QUERIES["daily_run_restart"](spark, inputs)
    assert len(list(scratch.glob("lake-*/asset_features/batch=*"))) == 1
    assert values(summary_df, "row_count") == 5 * [len(BARS) + 1]
    assert set(Path(inputs).rglob("*")) == original_paths


def count_partition_copies(scratch: Path) -> set[int]:
    """Return the distinct counts of on-disk copies per table and month across the scratch lakes."""
    partition_dirs = scratch.glob("lake-*/*/batch=*/*year=*/*month=*")
    partitions = [(path.parts[-4], *path.parts[-2:]) for path in partition_dirs]
    return set(map(partitions.count, partitions))


def test_editions_are_compressed_and_lake_retains_only_latest_version(
    spark, scratch, inputs
):
    summary_df = QUERIES["edition_publish"](spark, inputs)
    assert count_partition_copies(scratch) == {1}
    assert {path.suffixes[-2] for path in scratch.glob("editions-*/**/*.parquet")} == {
        ".zstd"
    }
    totals = dict(summary_df.groupBy("edition").sum("row_count").collect())
    assert totals == {1: 4 * len(BARS), 2: 4 * (len(BARS) + 1)}


def test_features_are_staged_in_eight_batches_without_derived_columns(
    spark, lake, monkeypatch
):
    original_remove = ScratchFolder.remove
    staged_columns = []

    def record_columns(folder, child=None):
        if child:
            staged_columns.append(spark.read.parquet(f"{folder.path}/{child}").columns)
        original_remove(folder, child)

    refresh_silver(lake, bronze(BARS), catalog("A", "B"))
    monkeypatch.setattr(ScratchFolder, "remove", record_columns)
    with settings({MAX_GROUP_ROWS: "100"}):
        refresh_gold(lake)
    assert [
        "trend_ratio" in columns for columns in staged_columns if "ma_20" in columns
    ] == 8 * [False]
    expected_df = asset_features(make_panel(BARS)).select(ASSET_FEATURES.columns)
    assert row_multiset(lake.read(ASSET_FEATURES)) == row_multiset(expected_df)


def test_features_are_shuffled_in_half_batches_and_written_with_full_schema(
    spark, lake, monkeypatch
):
    shuffles = []

    def record_shuffle(df, order):
        if "ma_20" in df.columns:
            shuffles.append((df.count(), "trend_ratio" in df.columns))
        return in_ranges(df, order)

    # January and September 2024 share a staging batch. The single August day is in its own batch.
    bars = [*BARS[:20], BARS[160], *BARS[175:190]]
    refresh_silver(lake, bronze(bars), catalog("A"))
    monkeypatch.setattr("quoteloom.sources.lake.in_ranges", record_shuffle)
    with settings({MAX_GROUP_ROWS: "5"}):
        refresh_gold(lake)
    assert shuffles == [(20, False), (15, False), (1, False)]
    stored_df = spark.read.parquet(*lake.read(ASSET_FEATURES).inputFiles())
    assert stored_df.schema == ASSET_FEATURES.schema
    assert row_multiset(stored_df) == row_multiset(
        asset_features(make_panel(bars)).select(stored_df.columns)
    )


def test_repair_deletes_replaced_partitions_and_staged_changes(
    spark, scratch, tmp_path
):
    write_input(tmp_path, BRONZE_PRICES, BARS[:30])
    write_input(tmp_path, ASSET_CATALOG, map(entry, "A"))
    write_input(tmp_path, PROVIDER_BARS, [make_provider_bar(40, "A", 25)])
    QUERIES["restatement_gold_repair"](spark, str(tmp_path)).collect()
    assert (count_partition_copies(scratch), list_staging_dirs(scratch)) == ({1}, [])
    (lake_root,) = scratch.glob("lake-*")
    closes = values(
        open_market(spark, str(lake_root)).features.orderBy("reference_date"), "close"
    )
    assert closes == [
        10.0 if day == 25 else row["close"] for day, row in enumerate(BARS[:30])
    ]


def test_features_are_computed_from_staged_prices_without_shuffle(
    spark, scratch, inputs, either_size, capsys
):
    features_df = QUERIES["asset_features"](spark, inputs)
    features_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    (staging_dir,) = list_staging_dirs(scratch)
    assert spark.read.parquet(str(staging_dir / "rows")).columns == PRICES_CLEAN.columns
    assert not spark.catalog.listTables(pattern="quoteloom_packed_*")
    expected_df = asset_features(make_panel(BARS)).select(ASSET_FEATURES.columns)
    assert row_multiset(features_df) == row_multiset(expected_df)


def test_repartition_by_asset_prunes_skewed_duplicates_and_preserves_classification():
    conflicting_bars = [make_bar("A", 1, float(price)) for price in range(1, 60)]
    edge_cases = [
        make_bar("A", 2),
        make_bar("A", 2, volume=None),
        make_bar("A", 3) | {"date": None},
        make_bar("B", 0),
    ]
    bars_df = cleaning.cast_bars(
        bronze([*(60 * [make_bar("A", 0)]), *conflicting_bars, *edge_cases])
    )
    with settings({MAX_GROUP_ROWS: "100"}):
        repartitioned_df = cleaning.repartition_by_asset(bars_df)
    assert repartitioned_df.count() == 9
    actual_df, expected_df = (
        cleaning.classify_days(df, catalog("A", "B"))
        for df in (repartitioned_df, bars_df)
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


def test_staging_splits_large_file_across_tasks_despite_low_parallelism(
    spark, tmp_path
):
    noise_df = spark.range(0, 5_000_000, numPartitions=1).select(
        F.xxhash64("id").alias("value")
    )
    noise_df.write.option("parquet.block.size", 2**20).parquet(str(tmp_path / "noise"))
    with settings({"spark.sql.files.minPartitionNum": "1"}):
        df = spark.read.parquet(str(tmp_path / "noise"))
        task_counts_df = stage_as_parquet(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    partition_sizes = values(task_counts_df, "count")
    assert (len(partition_sizes), sum(partition_sizes)) == (2, 5_000_000)


def test_describe_layout_avoids_object_hash_aggregate_on_bars(
    lake, monkeypatch, capsys
):
    with_running_totals = asset_layout.with_running_totals

    def explain_events(df, *args):
        df.explain()
        return with_running_totals(df, *args)

    monkeypatch.setattr(asset_layout, "with_running_totals", explain_events)
    null_date_bars = [make_bar(asset, 0) | {"date": None} for asset in "AB"]
    asset_layout.cluster_by_asset(lake, bronze([*BARS[:30], *null_date_bars]))
    layout_df = asset_layout.describe_layout(lake).orderBy("asset")
    assert "ObjectHashAggregate" not in capsys.readouterr().out
    assert values(layout_df, "total_rows", "months", "added_rows") == [
        (31, 2, 0),
        (1, 0, 0),
    ]


def test_latest_ranking_shuffles_only_ranked_dates(spark, inputs, monkeypatch, capsys):
    monkeypatch.setattr("quoteloom.plans.market.materialize", lambda df: df)
    latest_df = open_market(spark, inputs).latest
    latest_df.explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out
    )
    assert shuffle_keys == ["asset", "reference_date"]
    features_df = asset_features(make_panel(BARS))
    ranked_df = rank_history(features_df, 2, keep=features_df.columns)
    expected_df = ranked_df.filter(F.col("reference_date") == session(269))
    assert sorted(latest_df.columns) == sorted(expected_df.columns)
    assert row_multiset(latest_df.select(expected_df.columns)) == row_multiset(
        expected_df
    )


def test_bulk_ranking_is_range_partitioned_by_date(spark, inputs, capsys):
    market = open_market(spark, inputs)
    ranking_df = market.ranking_in_bulk()
    ranking_df.explain()
    shuffles = re.findall(r"Exchange (\w+)partitioning\((\w+)", capsys.readouterr().out)
    assert shuffles == [("hash", "asset"), ("range", "reference_date")]
    assert row_multiset(ranking_df) == row_multiset(market.ranking)
