import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quoteloom.operators.cleaning import cast_bars
from quoteloom.operators.features import asset_features
from quoteloom.operators.ordering import first_row_per_group
from quoteloom.operators.ranking import IS_TOP_FIVE, rank_latest
from quoteloom.plans.arrivals import get_finished_runs
from quoteloom.plans.bronze import ingest
from quoteloom.sources.lake import Lake, append
from quoteloom.streaming import views
from quoteloom.streaming.feed_quality import FEED_QUALITY, start_feed_quality_stream
from quoteloom.streaming.provider_runs import start_provider_runs_stream
from quoteloom.streaming.views import DailyTopFive, DropAlerts, LatestFeatures
from quoteloom.tables import (
    BRONZE_PRICES,
    BRONZE_QUARANTINE,
    PRICES_CLEAN,
    PROVIDER_BARS,
)
from tests.builders import (
    NAN,
    make_timestamp,
    make_bar,
    bronze,
    catalog,
    uncommit_last_batch,
    make_df,
    make_history,
    make_provider_bars_df,
    row_multiset,
    make_provider_bar,
    make_panel,
    random_walk,
    session,
    values,
    write_input,
)

HISTORY = [
    *make_history("A", 99 + random_walk(0, 300) / 99),
    *make_history("B", 99 + random_walk(1, 300) / 99),
    *make_history("C", 99 + random_walk(2, 300) / 99),
    *make_history("IDLE", random_walk(9, 280)),
]

# In the second run, evening bars conflict with A's latest date and C's last stored date.
ACCEPTED = [
    [make_provider_bar(301, "A", 300, 100.0), make_provider_bar(301, "B", 300, 85.0)],
    [
        make_provider_bar(302, "A", 300, 120.0, hour=20),
        make_provider_bar(302, "C", 299, 99.0, hour=20),
    ],
    [
        make_provider_bar(303, "A", 302, 105.0),
        make_provider_bar(303, "NEW", 5, 10.0),
        make_provider_bar(303, "NEW", 6, 8.0),
    ],
]
REJECTED = [make_provider_bar(303, "B", 302, 50.0, volume=None)]
RUNS = [*ACCEPTED[:2], ACCEPTED[2] + REJECTED]


def make_test_catalog():
    return catalog("A", "B", "C", "IDLE", "NEW")


@pytest.fixture(scope="module")
def expected_top_five():
    ingested_bars, expected = list(HISTORY), None
    for run in ACCEPTED:
        ingested_bars += run
        top_five = rank_latest(make_panel(ingested_bars), 5).filter(IS_TOP_FIVE)
        top_five = top_five.withColumn("run_date", F.lit(run[0]["run_date"]))
        top_five = row_multiset(top_five.select(DailyTopFive.output.columns))
        expected = top_five if expected is None else expected + top_five
    return expected


@pytest.mark.parametrize(
    "batches", [RUNS, [sum(RUNS, [])]], ids=["run_by_run", "all_at_once"]
)
def test_views_do_not_depend_on_batching_restarts_or_replays(
    spark, lake, tmp_path, monkeypatch, expected_top_five, batches
):
    def run_stream():
        all_views = [LatestFeatures(), DailyTopFive(), DropAlerts()]
        reopened_lake = Lake(spark, lake.root)
        start_provider_runs_stream(
            reopened_lake, str(landing_dir), make_test_catalog(), all_views
        ).awaitTermination()

    monkeypatch.setattr(views, "MAX_MEMORY_FOLDERS", 3)
    landing_dir = tmp_path / "landing"
    lake.publish(append(BRONZE_PRICES, bronze(HISTORY)))
    for batch_id, batch in enumerate(batches):
        write_input(landing_dir / str(batch_id), PROVIDER_BARS, batch)
        run_stream()
    uncommit_last_batch(lake, "provider_runs")
    run_stream()
    lake.catch_up()

    ingested_bars = HISTORY + sum(ACCEPTED, [])
    assert row_multiset(lake.read(BRONZE_PRICES)) == row_multiset(bronze(ingested_bars))
    assert values(lake.read(BRONZE_QUARANTINE), "asset") == ["B"]
    latest_df = first_row_per_group(
        asset_features(make_panel(ingested_bars)), ["asset"], [F.desc("reference_date")]
    )
    assert row_multiset(lake.read(LatestFeatures.output)) == row_multiset(
        latest_df.drop("eligibility_status")
    )
    assert row_multiset(lake.read(DailyTopFive.output)) == expected_top_five
    alerts_df = lake.read(DropAlerts.output).orderBy("asset")
    assert values(alerts_df, "asset", "date") == [
        ("A", make_timestamp(session(302))),
        ("B", make_timestamp(session(300))),
        ("NEW", make_timestamp(session(6))),
    ]
    assert alerts_df.first().peak_adj_close == 120


def test_multi_run_batch_duplicates_history_only_for_revised_assets():
    new_bars = [
        make_provider_bar(300 + run, asset, 299 + run)
        for run in range(1, 11)
        for asset in "ABC"
    ]
    new_bars.append(make_provider_bar(305, "C", 303, hour=20))
    raw_df = make_df(
        f"{BRONZE_PRICES.schema.toDDL()}, run_date date", HISTORY + new_bars
    )
    bars_df = cast_bars(raw_df, "run_date")
    row_counts = dict(
        values(views.build_history_versions(bars_df).groupBy("asset").count())
    )
    assert row_counts == {"A": 310, "B": 310, "C": 304 + 311, "IDLE": 280}


def test_view_rebuilds_state_from_lake_after_missed_run(lake, tmp_path):
    lake.publish(append(BRONZE_PRICES, bronze([make_bar("A", 0)])))
    LatestFeatures().prime(lake, make_test_catalog())
    ingest(
        lake,
        make_provider_bars_df([make_provider_bar(2, "A", 1, 20.0)]),
        make_test_catalog(),
    )
    write_input(
        tmp_path / "landing", PROVIDER_BARS, [make_provider_bar(3, "A", 2, 30.0)]
    )
    query = start_provider_runs_stream(
        lake, str(tmp_path / "landing"), make_test_catalog(), [LatestFeatures()]
    )
    query.awaitTermination()
    assert values(lake.read(LatestFeatures.output), "daily_return") == [0.5]


def test_running_stream_ingests_new_runs_on_arrival(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = start_provider_runs_stream(
        lake, str(landing_dir), make_test_catalog(), interval="200 milliseconds"
    )
    try:
        for run in (1, 2):
            write_input(
                tmp_path / "staged",
                PROVIDER_BARS,
                [make_provider_bar(run, "A", run - 1)],
            )
            (tmp_path / "staged").rename(landing_dir / str(run))
            deadline = time.monotonic() + 60
            while len(get_finished_runs(lake)) < run and time.monotonic() < deadline:
                query.processAllAvailable()
    finally:
        query.stop()
    assert lake.read(BRONZE_PRICES).count() == 2


def test_feed_quality_counts_accumulate_across_batches_and_replay_is_idempotent(
    lake, tmp_path
):
    batches = [
        [
            make_provider_bar(9, "A", 8),
            make_provider_bar(9, "A", 0, low=-1.0, close=NAN),
            make_provider_bar(30, "ALIEN", 29, high=1.0),
        ],
        [make_provider_bar(9, "A", 8), make_provider_bar(9, "B", 8, date=None)],
    ]
    for batch_id, batch in enumerate(batches):
        write_input(tmp_path / "landing" / str(batch_id), PROVIDER_BARS, batch)
        start_feed_quality_stream(
            lake, str(tmp_path / "landing"), make_test_catalog()
        ).awaitTermination()
    uncommit_last_batch(lake, "feed_quality")
    start_feed_quality_stream(
        lake, str(tmp_path / "landing"), make_test_catalog()
    ).awaitTermination()
    assert sorted(values(lake.read(FEED_QUALITY))) == [
        (session(9), "feed", 4, 2, 1, 2, 1, 0),
        (session(30), None, 1, 1, 0, 0, 0, 1),
    ]
    assert not Path(lake.root, "_streams", "feed_quality", "state").exists()
