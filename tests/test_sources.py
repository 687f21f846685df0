import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteloom.errors import ConcurrentWriteError, MissingInputError, SchemaError
from quoteloom.plans.bronze import migrate
from quoteloom.queries.bronze import bronze_store_audit
from quoteloom.sources import files
from quoteloom.sources.inputs import read_parquet
from quoteloom.sources.lake import Lake, append, replace, replace_months
from quoteloom.sources.scratch import materialize, get_scratch_root
from quoteloom.tables import ASSET_CATALOG, BRONZE_PRICES
from tests.builders import (
    NAN,
    make_arrow_table,
    make_bar,
    bronze,
    catalog,
    row_multiset,
    settings,
    values,
)

JANUARY = make_bar("A", 0)
FEBRUARY = make_bar("A", 25)
MARCH = make_bar("A", 50)


def test_missing_or_empty_input_directory_raises(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError, match="bronze_prices"):
            read_parquet(spark, str(path), BRONZE_PRICES)


def test_schema_is_validated_before_reading(spark, tmp_path):
    def round_trip(name, df, **options):
        df.write.parquet(str(tmp_path / name))
        return read_parquet(spark, str(tmp_path / name), BRONZE_PRICES, **options)

    df = bronze([JANUARY])
    with pytest.raises(SchemaError, match="lacks columns: low, volume"):
        round_trip("short", df.drop("low", "volume"))
    with pytest.raises(SchemaError, match="close is string"):
        round_trip("text", df.withColumn("close", F.lit("10")))
    with pytest.raises(SchemaError, match="unexpected columns: note"):
        round_trip("exact", df.withColumn("note", F.lit(1)), exact=True)
    utc_timestamp = F.expr("TIMESTAMP '2024-01-01 00:00:00Z'")
    compatible_df = df.withColumns(
        {"note": F.lit(1), "volume": F.lit(999.5), "date": utc_timestamp}
    )
    assert row_multiset(round_trip("loose", compatible_df)) == row_multiset(df)


def test_reads_nested_and_partitioned_directories(spark, tmp_path):
    df = bronze([JANUARY, make_bar("B", 1)])
    df.write.parquet(str(tmp_path / "nested" / "first"))
    df.write.partitionBy("asset").parquet(str(tmp_path / "partitioned"))
    for name in ("nested", "partitioned"):
        assert row_multiset(
            read_parquet(spark, str(tmp_path / name), BRONZE_PRICES)
        ) == row_multiset(df)


def test_dated_tables_are_partitioned_by_year_and_zero_padded_month(lake):
    df = bronze([JANUARY, MARCH, make_bar("A", 0, date=None)])
    lake.publish(append(BRONZE_PRICES, df))
    (batch_dir,) = lake.folders(BRONZE_PRICES)
    (march_file,) = Path(batch_dir, "year=2024", "month=03").glob("*.parquet")
    assert pq.read_schema(march_file).names == BRONZE_PRICES.columns
    assert lake.months(BRONZE_PRICES) == [0, 202401, 202403]
    assert row_multiset(lake.read(BRONZE_PRICES)) == row_multiset(df)
    assert row_multiset(lake.read(BRONZE_PRICES, [202403])) == row_multiset(
        bronze([MARCH])
    )


@pytest.mark.parametrize(
    "row_bound, is_shared", [(24, True), (10**12, False), (None, False)]
)
def test_write_with_small_row_bound_distributes_months_across_tasks(
    lake, row_bound, is_shared
):
    df = bronze([make_bar(asset, 25 * step) for asset in "AB" for step in range(12)])
    lake.publish(append(BRONZE_PRICES, df, row_bound=row_bound))
    (batch_dir,) = lake.folders(BRONZE_PRICES)
    task_ids = [path.name.split("-")[1] for path in Path(batch_dir).rglob("*.parquet")]
    assert len(task_ids) == len(lake.months(BRONZE_PRICES)) == 12
    assert (len(set(task_ids)) > 1) == is_shared
    assert row_multiset(lake.read(BRONZE_PRICES)) == row_multiset(df)


def test_replace_overwrites_entire_table(lake):
    lake.publish(replace(BRONZE_PRICES, bronze([JANUARY, FEBRUARY])))
    previous_dirs = lake.folders(BRONZE_PRICES)
    lake.publish(replace(BRONZE_PRICES, bronze([MARCH])))
    assert row_multiset(lake.read(BRONZE_PRICES)) == row_multiset(bronze([MARCH]))
    assert lake.unused_folders() == previous_dirs


def test_replace_months_overwrites_or_drops_only_listed_partitions(lake):
    lake.publish(replace(BRONZE_PRICES, bronze([JANUARY, FEBRUARY, MARCH])))
    lake.publish(
        replace_months(BRONZE_PRICES, bronze([make_bar("B", 26)]), [202402, 202403])
    )
    assert row_multiset(lake.read(BRONZE_PRICES)) == row_multiset(
        bronze([JANUARY, make_bar("B", 26)])
    )
    assert lake.months(BRONZE_PRICES) == [202401, 202402]
    first_batch = lake.folders(BRONZE_PRICES)[0]
    assert lake.unused_folders() == [
        f"{first_batch}/year=2024/month={month}" for month in ("02", "03")
    ]


def test_external_table_with_extra_column_fails_audit(spark, lake, tmp_path):
    bronze([JANUARY]).withColumn("note", F.lit(1)).write.parquet(str(tmp_path / "wide"))
    lake.adopt(BRONZE_PRICES, str(tmp_path / "wide"))
    with pytest.raises(SchemaError, match="unexpected columns: note"):
        bronze_store_audit(spark, lake.root)


def test_concurrent_writes_conflict_only_on_same_table(spark, lake):
    bronze_writer = Lake(spark, lake.root)
    conflicting_writer = Lake(spark, lake.root)
    lake.publish(replace(ASSET_CATALOG, catalog("A")))
    bronze_writer.publish(append(BRONZE_PRICES, bronze([JANUARY])))
    with pytest.raises(ConcurrentWriteError):
        conflicting_writer.publish(replace(ASSET_CATALOG, catalog("B")))
    assert values(bronze_writer.read(ASSET_CATALOG), "asset") == ["A"]


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=str, setCheckpointDir=configured_dirs.append
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    configured_dirs = []
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session(None))
    assert (
        [get_scratch_root(make_cluster_session("hdfs:///scratch"))]
        == configured_dirs
        == ["hdfs:///scratch"]
    )


def test_checkpoints_are_written_to_configured_directory(spark, tmp_path):
    allow_core_confs = settings(
        {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    with allow_core_confs, settings({"spark.checkpoint.dir": str(tmp_path)}):
        assert materialize(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*"))


def test_migration_reads_each_file_with_its_own_schema(lake, tmp_path):
    def write_legacy_file(subdir, bars, **converters):
        table = make_arrow_table(BRONZE_PRICES, bars)
        for column, convert in converters.items():
            table = table.drop_columns(column).append_column(
                column, convert(table[column])
            )
        (legacy_dir / subdir).mkdir(parents=True)
        pq.write_table(table, legacy_dir / subdir / "bars.parquet")

    def to_nanoseconds(timestamps):
        return timestamps.cast(pa.timestamp("ns"))

    legacy_dir = tmp_path / "old"
    evening_bar = make_bar("A", 1, date=dt.datetime(2024, 1, 2, 21, 30, 0, 7), open=NAN)
    null_date_bar = make_bar("B ", 0, date=None, volume=2**53 + 1, ticker=None)
    nullable_volume_bars = [
        make_bar("A", 25, volume=None),
        make_bar("A", 26, volume=2),
        make_bar("A", 27, volume=None),
    ]
    write_legacy_file(
        "asset=A/year=2024/month=01",
        [JANUARY, JANUARY, evening_bar],
        date=to_nanoseconds,
    )
    write_legacy_file(
        "asset=A/year=2024/month=02",
        nullable_volume_bars,
        volume=lambda _: pa.array([NAN, 2.5, None]),
    )
    write_legacy_file(
        "other",
        [MARCH, null_date_bar],
        date=lambda ts: to_nanoseconds(ts).cast(pa.int64()),
    )
    original_contents = {
        path: path.read_bytes() for path in legacy_dir.rglob("*.parquet")
    }

    with pytest.raises(SchemaError, match="NANOS"):
        lake.adopt(BRONZE_PRICES, str(legacy_dir / "asset=A"))
    migrate(lake, str(legacy_dir))

    expected_df = bronze(
        [JANUARY, JANUARY, evening_bar, *nullable_volume_bars, MARCH, null_date_bar]
    )
    assert row_multiset(lake.read(BRONZE_PRICES)) == row_multiset(expected_df)
    assert {
        path: path.read_bytes() for path in legacy_dir.rglob("*") if path.is_file()
    } == original_contents
    with pytest.raises(ConcurrentWriteError):
        migrate(lake, str(legacy_dir))


def test_create_if_absent_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    barrier = Barrier(8)

    def try_create(path, writer_id):
        barrier.wait(timeout=60)
        return files.create_text_if_absent(spark, str(path), str(writer_id))

    paths = [tmp_path / f"manifest {i}" for i in range(40)]
    with ThreadPoolExecutor(barrier.parties) as pool:
        for path in paths:
            created = list(pool.map(partial(try_create, path), range(barrier.parties)))
            assert created.count(True) == 1
            assert files.read_text(spark, str(path)) == str(created.index(True))
    assert set(tmp_path.iterdir()) == set(paths)
