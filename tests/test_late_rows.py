"""Tests for collection runs that arrive in multiple parts and out of order."""

import pytest
from pyspark.sql import functions as F

from quoteloom.errors import RejectedResponseError
from quoteloom.plans.arrivals import get_finished_runs, order_parts, with_source_file
from quoteloom.plans.bronze import ingest
from quoteloom.sources.inputs import read_parquet
from quoteloom.sources.lake import Lake, append
from quoteloom.streaming.provider_runs import start_provider_runs_stream
from quoteloom.streaming.views import DailyTopFive, LatestFeatures
from quoteloom.tables import (
    BRONZE_PRICES,
    BRONZE_QUARANTINE,
    LANDED_FILES,
    LOAD_AUDIT,
    PROVIDER_BARS,
    RESPONSE_AUDIT,
)
from tests.builders import (
    make_timestamp,
    make_bar,
    bronze,
    catalog,
    uncommit_last_batch,
    make_history,
    make_provider_bars_df,
    make_provider_bar,
    random_walk,
    session,
    values,
    write_input,
)

# The second part of run 5 arrives after run 6. For A it contains an already stored day, a missing
# day (duplicated) and a null date. It also has a new day for B, an invalid bar for C and an
# unknown ticker.
DELIVERIES = {
    "9": [make_provider_bar(5, "A", 1)],
    "10": [make_provider_bar(6, "A", 3)],
    "11": [
        *(make_provider_bar(5, "A", day) for day in (1, 2, 2)),
        make_provider_bar(5, "A", 2, date=None),
        *(
            make_provider_bar(5, "B", 2),
            make_provider_bar(5, "C", 2, volume=-1),
            make_provider_bar(5, "ALIEN", 2),
        ),
    ],
    "12": [make_provider_bar(7, "A", 4)],
}


def write_deliveries(landing, *names):
    for name in names:
        write_input(landing / name, PROVIDER_BARS, DELIVERIES[name])


def run_batch_job(lake, landing, **options):
    bars_df = with_source_file(
        read_parquet(lake.spark, str(landing), PROVIDER_BARS), str(landing)
    )
    return ingest(lake, bars_df, catalog("A", "B", "C"), **options)


def run_stream(lake, landing, *views):
    reopened_lake = Lake(lake.spark, lake.root)
    start_provider_runs_stream(
        reopened_lake, str(landing), catalog("A", "B", "C"), views
    ).awaitTermination()
    lake.catch_up()


def test_late_parts_are_ordered_by_arrival_and_on_time_parts_by_run():
    def get_processing_order(deliveries, finished=()):
        part_sizes = [(name, session(run), 1) for name, run in deliveries]
        parts = order_parts(part_sizes, [str(session(run)) for run in finished])
        return [part.delivery + "!" * part.is_late for part in parts]

    assert get_processing_order([("d11", 1), ("d9", 1), ("d10", 2), ("d12", 3)]) == [
        "d9",
        "d10",
        "d11!",
        "d12",
    ]
    assert get_processing_order([("d11", 1), ("d12", 3)], finished=[1, 2]) == [
        "d11!",
        "d12",
    ]
    assert get_processing_order([("a", 3), ("b", 1), ("c", 2)]) == ["b", "c", "a"]
    assert get_processing_order([("1", 2), ("2-late", 1)]) == ["1", "2-late!"]


@pytest.mark.parametrize(
    "job, lots",
    [(run_batch_job, [list(DELIVERIES)]), (run_stream, [["9", "10"], ["11"], ["12"]])],
)
def test_late_rows_are_processed_exactly_once_regardless_of_batching(
    lake, tmp_path, job, lots
):
    landing = tmp_path / "landing area"
    lake.publish(append(BRONZE_PRICES, bronze([make_bar("A", 0)])))
    for batch in lots:
        write_deliveries(landing, *batch)
        job(lake, landing)
    version = lake.version
    if job is run_stream:
        uncommit_last_batch(lake, "provider_runs")
        run_stream(lake, landing)
    assert run_batch_job(lake, landing).isEmpty() and lake.version == version

    audit_df = lake.read(RESPONSE_AUDIT)
    assert set(values(audit_df, "run_date", "is_late")) == {(session(5), True)}
    assert values(audit_df.orderBy("ticker").drop("run_date", "is_late", "ticker")) == [
        ("A", 4, 4, 0, 0, "nothing_new", make_timestamp(session(3)), 2),
        (None, 1, 0, 1, 0, "unknown_ticker", None, 0),
        ("B", 1, 0, 0, 1, "written", make_timestamp(session(2)), 0),
        ("C", 1, 0, 1, 0, "rejected", None, 0),
    ]
    assert sorted(values(lake.read(BRONZE_QUARANTINE), "ticker", "failed_rule")) == [
        *[("A.X", "behind_mark")] * 2,
        ("ALIEN.X", "unknown_ticker"),
        ("C.X", "negative_volume"),
    ]
    expected_keys = [("A", 0), ("A", 1), ("A", 3), ("A", 4), ("B", 2)]
    actual_keys = sorted(values(lake.read(BRONZE_PRICES), "asset", "date"))
    assert actual_keys == [
        (asset, make_timestamp(session(day))) for asset, day in expected_keys
    ]
    on_time_df = lake.read(LOAD_AUDIT).orderBy("run_date")
    assert values(on_time_df.filter("asset = 'B'"), "mark_after") == [
        None,
        None,
        make_timestamp(session(2)),
    ]
    fetched_counts = values(on_time_df, "fetched_rows") + values(
        audit_df, "fetched_rows"
    )
    assert (
        sum(fetched_counts) == sum(values(lake.read(LANDED_FILES), "file_rows")) == 10
    )


def test_new_or_extended_file_in_processed_delivery_is_late(lake, tmp_path):
    landing = tmp_path / "landing"
    deliveries = [
        ("9", [make_provider_bar(5, "A", 1)]),
        ("9/more", [make_provider_bar(5, "B", 1)]),
        ("9", [make_provider_bar(5, "A", 1), make_provider_bar(5, "C", 1)]),
    ]
    for (folder, provider_bars), asset in zip(deliveries, "ABC"):
        write_input(landing / folder, PROVIDER_BARS, provider_bars)
        assert values(run_batch_job(lake, landing), "asset") == [asset]
    assert sorted(values(lake.read(RESPONSE_AUDIT), "asset")) == ["A", "B", "C"]
    assert get_finished_runs(lake) == [str(session(5))]


def test_run_ingested_without_file_tracking_is_not_reprocessed(lake, tmp_path):
    ingest(lake, make_provider_bars_df(DELIVERIES["9"]), catalog("A"))
    write_deliveries(tmp_path / "landing", "9", "10")
    assert values(run_batch_job(lake, tmp_path / "landing"), "run_date") == [session(6)]
    assert not lake.has(RESPONSE_AUDIT)


def test_trace_all_audits_on_time_backfills(lake):
    lake.publish(
        append(
            BRONZE_PRICES,
            bronze([make_bar("A", 0), make_bar("a", 1), make_bar("A", 30)]),
        )
    )
    ingest(
        lake,
        make_provider_bars_df(make_provider_bar(40, "A", day) for day in (0, 1, 31)),
        catalog("A"),
        trace_all=True,
    )
    audit_columns = ("is_late", "ignored_rows", "unstored_rows", "written_rows")
    assert values(lake.read(RESPONSE_AUDIT), *audit_columns) == [(False, 2, 1, 1)]
    assert values(lake.read(BRONZE_QUARANTINE), "date") == [make_timestamp(session(1))]


def test_strict_mode_leaves_late_part_pending_on_rejected_response(lake, tmp_path):
    write_deliveries(tmp_path / "landing", *DELIVERIES)
    with pytest.raises(
        RejectedResponseError, match=f"{session(5)}.* C .*negative_volume"
    ):
        run_batch_job(lake, tmp_path / "landing", strict=True)
    assert lake.read(LANDED_FILES).count() == 2
    assert sorted(values(run_batch_job(lake, tmp_path / "landing"), "asset")) == [
        "A",
        "B",
    ]


@pytest.mark.parametrize("stops", [(4,), (2, 3, 4)])
def test_views_include_late_bars_without_republishing_runs(lake, tmp_path, stops):
    existing_bars = make_history("A", random_walk(1, 260)) + make_history(
        "B", random_walk(2, 260)
    )
    parts = [
        make_provider_bar(261, "A", 260),
        make_provider_bar(262, "A", 260),
        make_provider_bar(261, "B", 260),
        make_provider_bar(263, "A", 260),
    ]
    lake.publish(
        append(BRONZE_PRICES, bronze(existing_bars), row_bound=len(existing_bars))
    )
    for delivery_id, row in enumerate(parts, start=1):
        write_input(tmp_path / "landing" / str(delivery_id), PROVIDER_BARS, [row])
        if delivery_id in stops:
            run_stream(lake, tmp_path / "landing", DailyTopFive(), LatestFeatures())

    run_counts_df = lake.read(DailyTopFive.output).groupBy("run_date").agg(F.count("*"))
    assert sorted(values(run_counts_df)) == [
        (session(261), 1),
        (session(262), 1),
        (session(263), 2),
    ]
    assert (
        values(lake.read(LatestFeatures.output), "reference_date") == [session(260)] * 2
    )
