"""Command-line interface. Commands exit with status 0, or with 1 and a message on stderr."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from quoteloom import tables
from quoteloom.errors import QuoteloomError
from quoteloom.plans import (
    adhoc,
    bronze,
    catalog,
    daily,
    export,
    gold,
    silver,
    silver_updates,
)
from quoteloom.plans.answer_cache import current_answers
from quoteloom.plans.arrivals import with_source_file
from quoteloom.plans.asset_layout import cluster_by_asset
from quoteloom.plans.compaction import GROWTH_FACTOR, compact
from quoteloom.plans.dashboard import build_dashboard, describe_dashboard
from quoteloom.plans.editions import publish_edition
from quoteloom.plans.market import StoredMarket, open_market
from quoteloom.plans.preview import preview_watch_list
from quoteloom.plans.repair import repair
from quoteloom.quality.suites import SUITES
from quoteloom.queries.answers import BY_TOOL
from quoteloom.queries.index import QUERIES
from quoteloom.reports.dashboard import Screen
from quoteloom.reports.requests import one_request
from quoteloom.session import build_session
from quoteloom.sources.inputs import read_parquet
from quoteloom.sources.lake import Lake, read_location
from quoteloom.sources.scratch import create_workspace
from quoteloom.sources.watch_list import read_lines
from quoteloom.streaming.clean_prices import follow_bronze
from quoteloom.streaming.feed_quality import start_feed_quality_stream
from quoteloom.streaming.provider_runs import start_provider_runs_stream
from quoteloom.streaming.replies import follow_requests
from quoteloom.streaming.views import DailyTopFive, DropAlerts, LatestFeatures

Command = Callable[[SparkSession, Namespace], None]

_VIEWS = {
    view.output.name: view for view in (LatestFeatures(), DailyTopFive(), DropAlerts())
}


def positive(text: str) -> int:
    """Parse an option value as a positive integer."""
    if int(text) <= 0:
        raise ValueError(text)
    return int(text)


def month(text: str) -> int:
    """Parse an option value as a month in ``yyyymm`` format."""
    return int(dt.datetime.strptime(text, "%Y%m").strftime("%Y%m"))


_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the stored tables"},
    "--landing": {"required": True, "help": "Parquet file or folder with the new rows"},
    "--catalog": {
        "help": "Parquet catalog, or a lake that has one (default: this lake's)"
    },
    "--bronze": {
        "help": "Parquet Bronze store, or a lake that has one (default: this lake's)"
    },
    "--store": {"required": True, "help": "Parquet file or folder, or a lake"},
    "--data": {
        "required": True,
        "help": "a lake, or a folder of <table>.parquet inputs",
    },
    "--file": {"required": True, "help": "the file to read"},
    "--strict": {
        "action": "store_true",
        "help": "fail instead of setting faulty rows aside",
    },
    "--merge": {"action": "store_true", "help": "upsert instead of replacing"},
    "--incremental": {
        "action": "store_true",
        "help": "recompute only the months that need it",
    },
    "--trace-all": {
        "action": "store_true",
        "help": "audit all responses as fully as late ones",
    },
    "--full": {"action": "store_true", "help": "merge all loads, whatever their sizes"},
    "--target": {
        "required": True,
        "help": "a folder apart from the lake, for what is stored",
    },
    "--from-month": {
        "type": month,
        "metavar": "YYYYMM",
        "help": "default: where Gold ends",
    },
    "--view": {
        "action": "append",
        "choices": _VIEWS,
        "help": "keep this table current as well",
    },
    "--every": {"metavar": "INTERVAL", "help": "keep running, such as '5 minutes'"},
    "--asset": {"help": "the asset, for a query about one"},
    "--types": {
        "nargs": "*",
        "metavar": "TYPE",
        "help": "screen for these asset types",
    },
    "--show-ineligible": {
        "action": "store_true",
        "help": "let the screen pass ineligible assets",
    },
    "--days": {
        "type": positive,
        "help": "calendar days, for a query about a trailing period",
    },
    "--threshold": {
        "type": float,
        "help": "the fall that counts as a drop, as a fraction",
    },
    "--limit": {"type": positive, "default": 20, "help": "rows to print (default: 20)"},
    "--output": {"help": "write the whole result to this new Parquet folder instead"},
    "tool": {"choices": BY_TOOL},
    "assets": {"help": "an asset code, or for compare a comma list"},
    "table": {"choices": SUITES},
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
}
_SCREEN_OPTIONS = ("--types", "--show-ineligible")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="quoteloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or _start_session(), args)
    except (QuoteloomError, PySparkException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _start_session() -> SparkSession:
    """Start a session with a temporary checkpoint directory that does not outlive the command."""
    spark = build_session()
    spark.sparkContext.setCheckpointDir(create_workspace(spark, "checkpoints"))
    return spark


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command(
    "daily", "--lake", "--landing", "--catalog", "--strict", "--incremental"
)
def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest provider runs from the landing zone, then refresh Silver and Gold."""
    daily.run_daily(
        Lake(spark, args.lake),
        _read_landed_runs(spark, args),
        _read_catalog(spark, args),
        strict=args.strict,
        incremental=args.incremental,
    )


@_register_command("catalog", "--lake", "--file", "--merge", "--strict")
def _load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load the watch-list file as the lake's catalog."""
    load = catalog.merge_catalog if args.merge else catalog.load_catalog
    load(Lake(spark, args.lake), read_lines(spark, args.file), strict=args.strict)


@_register_command("adopt", "--lake", "--store")
def _adopt_parquet(spark: SparkSession, args: Namespace) -> None:
    """Initialize Bronze from existing Parquet data without copying it."""
    Lake(spark, args.lake).adopt(tables.BRONZE_PRICES, args.store)


@_register_command("migrate", "--lake", "--store")
def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Initialize Bronze by rewriting a dataset of small files with inconsistent column types."""
    bronze.migrate(Lake(spark, args.lake), args.store)


@_register_command("layout", "--lake", "--store")
def _cluster_by_asset(spark: SparkSession, args: Namespace) -> None:
    """Initialize Bronze as a copy of a dataset, clustered by asset for fast lookups."""
    cluster_by_asset(
        Lake(spark, args.lake), read_location(spark, args.store, tables.BRONZE_PRICES)
    )


@_register_command("load-files", "--lake", "--landing", "--catalog")
def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Parse a table of downloaded price files into bars."""
    files_df = read_parquet(spark, args.landing, tables.PROVIDER_FILES)
    bronze.load_files(Lake(spark, args.lake), files_df, _read_catalog(spark, args))


@_register_command(
    "ingest", "--lake", "--landing", "--catalog", "--strict", "--trace-all"
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append new provider runs and late-arriving data from earlier runs to Bronze."""
    lake = Lake(spark, args.lake)
    bars = _read_landed_runs(spark, args)
    bronze.ingest(
        lake,
        bars,
        _read_catalog(spark, args),
        strict=args.strict,
        trace_all=args.trace_all,
    )


@_register_command("compact", "--lake", "--full")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small per-load directories of Bronze and its audit tables."""
    print(
        compact(Lake(spark, args.lake), growth=1 if args.full else GROWTH_FACTOR),
        "folders merged",
    )


@_register_command("ingest-files", "--lake", "--landing", "--catalog", "--strict")
def _ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Append a table of downloaded price files to Bronze."""
    files_df = read_parquet(spark, args.landing, tables.PROVIDER_FILES)
    bronze.ingest_files(
        Lake(spark, args.lake), files_df, _read_catalog(spark, args), strict=args.strict
    )


@_register_command("silver", "--lake", "--bronze", "--catalog", "--strict")
def _rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from Bronze."""
    bars = read_location(spark, args.bronze or args.lake, tables.BRONZE_PRICES)
    lake = Lake(spark, args.lake)
    silver.refresh_silver(lake, bars, _read_catalog(spark, args), strict=args.strict)
    silver.silver_summary(lake).filter("period = 'all'").show()


@_register_command("restate", "--lake", "--landing", "--catalog")
def _restate(spark: SparkSession, args: Namespace) -> None:
    """Apply the provider's corrections and backfills to Silver."""
    bars = read_parquet(spark, args.landing, tables.PROVIDER_BARS)
    silver_updates.apply_restatements(
        Lake(spark, args.lake), bars, _read_catalog(spark, args)
    )


@_register_command("repair", "--lake", "--landing", "--catalog", "--limit", "--output")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Propagate the provider's corrections to Silver and Gold, and list the changed ranks."""
    bars = read_parquet(spark, args.landing, tables.PROVIDER_BARS)
    _write_or_show(
        repair(Lake(spark, args.lake), bars, _read_catalog(spark, args)), args
    )


@_register_command("gold", "--lake")
def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Gold from Silver."""
    lake = Lake(spark, args.lake)
    gold.refresh_gold(lake)
    gold.gold_summary(lake).filter("period = 'all'").show()


@_register_command("update-gold", "--lake", "--from-month")
def _update_gold(spark: SparkSession, args: Namespace) -> None:
    """Recompute only the latest months of Gold."""
    gold.update_gold(Lake(spark, args.lake), args.from_month)


@_register_command(
    "stream-runs",
    "--lake",
    "--landing",
    "--catalog",
    "--view",
    "--every",
    "--trace-all",
)
def _stream_runs(spark: SparkSession, args: Namespace) -> None:
    """Stream provider runs from the landing zone into Bronze."""
    lake = Lake(spark, args.lake)
    views = [_VIEWS[name] for name in set(args.view or ())]
    start_provider_runs_stream(
        lake,
        args.landing,
        _read_catalog(spark, args),
        views,
        args.every,
        trace_all=args.trace_all,
    ).awaitTermination()


@_register_command("stream-prices", "--lake", "--landing", "--catalog", "--every")
def _stream_prices(spark: SparkSession, args: Namespace) -> None:
    """Merge Bronze rows into Silver as they arrive."""
    lake = Lake(spark, args.lake)
    follow_bronze(
        lake, args.landing, _read_catalog(spark, args), args.every
    ).awaitTermination()


@_register_command("stream-quality", "--lake", "--landing", "--catalog", "--every")
def _stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Count late and invalid bars per feed as they arrive."""
    lake = Lake(spark, args.lake)
    start_feed_quality_stream(
        lake, args.landing, _read_catalog(spark, args), args.every
    ).awaitTermination()


@_register_command("stream-replies", "--lake", "--landing", "--every")
def _stream_replies(spark: SparkSession, args: Namespace) -> None:
    """Write a JSON response for each request as it arrives."""
    lake = Lake(spark, args.lake)
    market = open_market(spark, args.lake)
    follow_requests(lake, args.landing, market, args.every).awaitTermination()


@_register_command(
    "dashboard", "--lake", *_SCREEN_OPTIONS, "--asset", "--limit", "--output"
)
def _build_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Materialize the dashboard datasets for an asset screen, and list the matching assets."""
    lake = Lake(spark, args.lake)
    screen = Screen(args.types, args.show_ineligible)
    datasets = build_dashboard(lake, StoredMarket(lake), screen, args.asset)
    _write_or_show(describe_dashboard(datasets).orderBy("rank_position"), args)


@_register_command("check", "table", "--store", "--strict")
def _check_quality(spark: SparkSession, args: Namespace) -> None:
    """Count a table's data quality violations, or fail on the first one with --strict."""
    suite = SUITES[args.table]
    df = read_location(spark, args.store, suite.table)
    if args.strict:
        suite.enforce(df)
    else:
        suite.report(df).show(len(suite.rules), truncate=False)


@_register_command(
    "query",
    "query",
    "--data",
    "--asset",
    "--days",
    "--threshold",
    *_SCREEN_OPTIONS,
    "--limit",
    "--output",
)
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    query = QUERIES[args.query]
    options = {"asset": args.asset, "days": args.days, "threshold": args.threshold}
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if args.types is not None or args.show_ineligible:
        query_kwargs["screen"] = Screen(args.types, args.show_ineligible)
    for name in query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise QuoteloomError(f"{args.query} takes no {'--' * (name in options)}{name}")
    _write_or_show(query(spark, args.data, **query_kwargs), args)


@_register_command("ask", "tool", "assets", "--data", "--days", "--threshold")
def _answer_request(spark: SparkSession, args: Namespace) -> None:
    """Answer a single asset request and print the response as JSON Lines."""
    request_df = one_request(spark, args.tool, args.assets, args.days, args.threshold)
    answer_df = BY_TOOL[args.tool](spark, args.data, request_df).drop("request_id")
    for row in export.json_records(answer_df).take(args.assets.count(",") + 1):
        print(row.record)


@_register_command("sql", "--file", "--store", "--limit", "--output")
def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL file against Bronze, or against all tables of a lake."""
    _write_or_show(adhoc.run_sql_file(spark, args.file, args.store), args)


@_register_command("export", "--lake")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the latest ranking as JSON Lines, and print the output directory."""
    lake = Lake(spark, args.lake)
    print(export.export_recommendations(lake, StoredMarket(lake).latest))


@_register_command("publish", "--lake", "--target")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a snapshot of Silver and Gold to a new directory as plain Parquet."""
    for name, row_count in publish_edition(Lake(spark, args.lake), args.target).items():
        print(name, row_count)


@_register_command("answers", "--lake", "--catalog", "--target", "--limit", "--output")
def _show_answers(spark: SparkSession, args: Namespace) -> None:
    """Show the cached answers for all watch-list assets, refreshing them if Gold has changed."""
    _write_or_show(
        current_answers(
            Lake(spark, args.target), args.lake, _read_catalog(spark, args)
        ),
        args,
    )


@_register_command("preview", "--data", "--file", "--target", "--limit", "--output")
def _preview_catalog(spark: SparkSession, args: Namespace) -> None:
    """Preview how an edited watch-list file would change each asset's ranks."""
    lines = read_lines(spark, args.file)
    market = open_market(spark, args.data)
    changes_df = preview_watch_list(Lake(spark, args.target), lines, market)
    _write_or_show(changes_df.orderBy("action", "asset"), args)


@_register_command("log", "--lake", "--limit", "--output")
def _show_run_log(spark: SparkSession, args: Namespace) -> None:
    """Show the start time, end time and status of each layer in the daily runs."""
    _write_or_show(daily.run_log(Lake(spark, args.lake)), args)


@_register_command("unused", "--lake")
def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the directories that no current table references."""
    for folder in Lake(spark, args.lake).unused_folders():
        print(folder)


def _read_landed_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    return with_source_file(
        read_parquet(spark, args.landing, tables.PROVIDER_BARS), args.landing
    )


def _read_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_location(spark, args.catalog or args.lake, tables.ASSET_CATALOG)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.limit, truncate=False)
