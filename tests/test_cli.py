"""End-to-end CLI tests, from an empty directory to the ranking output."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quoteloom.cli import main
from quoteloom.sources.lake import Lake
from quoteloom.streaming.feed_quality import FEED_QUALITY
from quoteloom.streaming.views import DropAlerts
from quoteloom.tables import (
    ASSET_REQUESTS,
    BRONZE_PRICES,
    PRICES_CLEAN,
    PROVIDER_BARS,
    PROVIDER_FILES,
)
from tests.builders import (
    make_timestamp,
    make_bar,
    make_history,
    make_provider_bar,
    random_walk,
    session,
    values,
    write_input,
)


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def built(tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("cli")
    lake = base_dir / "lake"
    watch_list = base_dir / "assets.txt"
    watch_list.write_text("# made up\nA|stock|feed|A.X\nB|fii|feed|B.X\n")
    store_dir = write_input(
        base_dir, BRONZE_PRICES, make_history("A", random_walk(1, 260))
    )
    landing_dir = write_input(
        base_dir,
        PROVIDER_BARS,
        [make_provider_bar(261, "A", 260), make_provider_bar(261, "B", 260)],
    )
    assert run("catalog", "--lake", lake, "--file", watch_list, "--strict") == 0
    assert run("adopt", "--lake", lake, "--store", store_dir) == 0
    assert run("daily", "--lake", lake, "--landing", landing_dir, "--strict") == 0
    return lake


def test_next_load_range_starts_after_latest_ingested_bars(built, capsys):
    assert run("query", "next_load_range", "--data", built) == 0
    assert capsys.readouterr().out.count("2024-12-31") == 2


def test_ask_prints_json_response(built, capsys):
    def run_ask(*args):
        assert run("ask", *args, "--data", built) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    (drop,) = run_ask("drop", "a", "--days", 5, "--threshold", 25)
    assert (drop["window_days"], drop["threshold"], drop["drop_detected"]) == (
        5,
        0.25,
        True,
    )
    (explanation,) = run_ask("explain", "B")
    assert (explanation["primary_signal_label"], explanation["return_90d"]) == (
        "balanced_setup",
        None,
    )
    order = {
        row["code"]: row["comparison_order"] for row in run_ask("compare", "b,nobody,a")
    }
    assert order == {"A": 1, "B": 2, "NOBODY": None}


def test_layers_can_be_run_and_checked_independently(built, capsys):
    for command in ("silver", "gold", "update-gold", "export", "log"):
        assert run(command, "--lake", built) == 0
    assert run("check", "ranking_snapshot", "--store", built, "--strict") == 0
    capsys.readouterr()
    assert run("unused", "--lake", built) == 0
    assert "prices_clean/batch=" in capsys.readouterr().out


def test_publish_answers_preview_and_compact_print_expected_output(
    built, tmp_path, capsys
):
    watch_list = tmp_path / "assets.txt"
    watch_list.write_text("B|fii|feed|B.X\n")
    commands = {
        "ranking_snapshot 262": (
            "publish",
            "--lake",
            built,
            "--target",
            tmp_path / "edition",
        ),
        "|false    |": ("answers", "--lake", built, "--target", tmp_path / "answers"),
        "|true     |": ("answers", "--lake", built, "--target", tmp_path / "answers"),
        "|removed": (
            "preview",
            "--data",
            built,
            "--file",
            watch_list,
            "--target",
            tmp_path / "trial",
        ),
        "0 folders merged": ("compact", "--lake", built, "--full"),
    }
    for expected, command in commands.items():
        assert run(*command) == 0
        assert expected in capsys.readouterr().out


def test_migrated_lake_ingests_downloads_streams_and_restatements(spark, tmp_path):
    def run_on_lake(command, *args):
        assert run(command, "--lake", tmp_path / "lake", *args) == 0

    def write_source(name, table, rows):
        write_input(tmp_path / name, table, rows)
        return tmp_path / name

    watch_list = tmp_path / "assets.txt"
    watch_list.write_text("A|stock|feed|A.X\n")
    download = (
        1,
        "A.X",
        make_timestamp(session(2)),
        "Date,Open,High,Low,Close,Volume\n2024-01-02,9,9,9,9,5",
    )
    downloads_dir = write_source("downloads", PROVIDER_FILES, [download])
    runs_dir = write_source(
        "runs",
        PROVIDER_BARS,
        [make_provider_bar(3, "A", 0, 11.0), make_provider_bar(3, "A", 2, 5.0)],
    )

    run_on_lake("catalog", "--file", watch_list, "--merge")
    run_on_lake(
        "migrate", "--store", write_source("old", BRONZE_PRICES, [make_bar("A", 0)])
    )
    run_on_lake("load-files", "--landing", downloads_dir)
    run_on_lake("ingest-files", "--landing", downloads_dir)
    run_on_lake("stream-runs", "--landing", runs_dir, "--view", "drop_alerts")
    run_on_lake("stream-quality", "--landing", runs_dir)
    run_on_lake("silver")
    run_on_lake("restate", "--landing", runs_dir)
    run_on_lake(
        "stream-prices",
        "--landing",
        write_source("late", BRONZE_PRICES, [make_bar("A", 3, 6.0)]),
    )

    lake = Lake(spark, str(tmp_path / "lake"))
    assert values(lake.read(PRICES_CLEAN).orderBy("date"), "close") == [11, 9, 5, 6]
    assert values(lake.read(DropAlerts.output), "fall") == [-0.5]
    assert values(lake.read(FEED_QUALITY), "total_rows") == [2]


def test_sql_can_join_lake_tables(built, tmp_path, capsys):
    sql_file = tmp_path / "count.sql"
    sql_file.write_text(
        "SELECT count(*) FROM bronze_prices JOIN asset_catalog USING (asset);\n"
    )
    assert run("sql", "--file", sql_file, "--store", built) == 0
    assert "262" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (None, "no SQL file"),
        (" \n", "is blank"),
        ("SELEKT 1", "Syntax error"),
        ("SELECT nothing FROM bronze_prices", "`nothing` cannot be resolved"),
    ],
)
def test_invalid_sql_fails_with_error_message(built, tmp_path, capsys, text, message):
    sql_file = tmp_path / "query.sql"
    if text is not None:
        sql_file.write_text(text)
    assert run("sql", "--file", sql_file, "--store", built) == 1
    assert message in capsys.readouterr().err


def test_failed_jobs_return_nonzero_exit_code(built, tmp_path, capsys):
    sql_file = tmp_path / "query.sql"
    sql_file.write_text("SELECT 1")
    empty_store = write_input(tmp_path / "empty", BRONZE_PRICES, [])
    invalid_store = write_input(tmp_path, BRONZE_PRICES, [make_bar("A", 0, volume=-1)])
    landing_dir = write_input(
        tmp_path, PROVIDER_BARS, [make_provider_bar(300, "A", 299, close=None)]
    )
    failures = {
        "bronze_prices is empty": ("sql", "--file", sql_file, "--store", empty_store),
        "negative_volume": (
            "check",
            "bronze_prices",
            "--store",
            invalid_store,
            "--strict",
        ),
        "null_value": ("ingest", "--lake", built, "--landing", landing_dir, "--strict"),
        "no Parquet files": ("silver", "--lake", tmp_path / "nowhere"),
        "not ready": ("gold", "--lake", tmp_path / "nowhere"),
        "takes no --asset": (
            "query",
            "market_overview",
            "--data",
            built,
            "--asset",
            "A",
        ),
    }
    for message, args in failures.items():
        assert run(*args) == 1
        assert message in capsys.readouterr().err


def test_rejects_invalid_option_values(built):
    with pytest.raises(SystemExit):
        run("update-gold", "--lake", built, "--from-month", 202413)
    with pytest.raises(SystemExit):
        run("query", "market_overview", "--data", built, "--limit", 0)
