"""Ingestion jobs for the append-only Bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom import tables
from quoteloom.errors import (
    ConcurrentWriteError,
    MissingInputError,
    RejectedResponseError,
)
from quoteloom.functions.times import month_number
from quoteloom.operators import ingestion, provider_files
from quoteloom.operators.ordering import top_n_per_group
from quoteloom.plans.arrivals import Arrivals, find_arrivals
from quoteloom.plans.asset_layout import append_bars
from quoteloom.plans.compaction import HISTORY_FOLDERS, MAX_FOLDERS, compact
from quoteloom.session import max_group_rows
from quoteloom.sources.inputs import create_empty_df, require_non_empty
from quoteloom.sources.lake import Lake, CommitMetadata, TableWrite, append, replace
from quoteloom.sources.legacy_bronze import count_legacy_rows, read_legacy_bronze
from quoteloom.sources.scratch import materialize

LOADS_APPLIED = "loads_applied"

# Limit per ticker. A ticker's files must be applied in order, so a larger backlog takes several passes.
FILES_PER_PASS = 1000


@dataclass(frozen=True)
class PreparedLoad:
    """Validated parts of collection runs, ready to be committed."""

    arrivals: Arrivals
    verdicts: DataFrame
    accepted: DataFrame
    writes: Sequence[TableWrite]


def ingest(
    lake: Lake,
    provider_bars: DataFrame,
    catalog: DataFrame,
    *,
    strict: bool = False,
    trace_all: bool = False,
    max_folders: float = MAX_FOLDERS,
) -> DataFrame:
    """Ingest unprocessed landed bars in run order and return the appended bars.

    Bars tagged by ``arrivals.with_source_file`` may arrive late or in several parts. Untagged bars
    must arrive as complete runs. Bars, quarantine, audits, watermarks and progress are committed
    atomically, so the job is safe to rerun after a failure at any point.

    With ``strict``, only the parts before the first rejected response are committed, and then
    ``RejectedResponseError`` is raised. See ``prepare_load`` for ``trace_all``. Tables with more
    than ``max_folders`` folders after the load are compacted.
    """
    arrivals = find_arrivals(lake, provider_bars)
    load = prepare_load(lake, arrivals, catalog, trace_all)
    rejected = load.verdicts.filter("outcome = 'rejected'")
    if strict and (first_rejected := rejected.orderBy("turn", "asset").first()):
        publish_load(
            lake,
            prepare_load(
                lake, arrivals.before(first_rejected.turn), catalog, trace_all
            ),
        )
        run_date = next(
            part.run_date for part in arrivals.parts if part.turn == first_rejected.turn
        )
        raise RejectedResponseError(
            f"run {run_date}: the response for {first_rejected.asset} breaks {first_rejected.failed_rule}"
        )
    publish_load(lake, load)
    compact(lake, max_folders=max_folders)
    return load.accepted.drop("seen_by")


def get_load_count(lake: Lake) -> int:
    """Return the number of run or file loads committed to Bronze."""
    return lake.note(LOADS_APPLIED, 0)


def read_watermarks(lake: Lake) -> DataFrame:
    """Return each asset's watermark. Only the first load has to scan the history to compute them."""
    if lake.has(tables.BRONZE_WATERMARKS):
        return lake.read(tables.BRONZE_WATERMARKS)
    return materialize(
        ingestion.compute_watermarks(lake.read_or_empty(tables.BRONZE_PRICES))
    )


def prepare_load(
    lake: Lake, arrivals: Arrivals, catalog: DataFrame, trace_all: bool = False
) -> PreparedLoad:
    """Validate the arrivals against the current state of Bronze without writing anything.

    The load audit covers the on-time parts. Late parts are *traced*: each response gets a row in
    the response audit, and every row that would not be stored anywhere is quarantined, even if it
    was only behind its asset's watermark. Tracing reads the existing keys for those rows' months,
    so on-time parts are traced only with ``trace_all``.
    """
    asset_count = require_non_empty(catalog, tables.ASSET_CATALOG).count()
    parts = arrivals.parts
    bars = ingestion.normalise_bars(arrivals.bars)
    watermarks = read_watermarks(lake)
    validations = materialize(
        ingestion.validate_responses(
            bars, catalog, watermarks, ingestion.PART_RESPONSE_KEY
        )
    )
    outcomes = ingestion.with_load_outcomes(
        bars, validations, ingestion.PART_RESPONSE_KEY, asset_count * len(parts)
    )
    accepted = outcomes.filter("fate = 'written'")
    accepted = accepted.select("run_date", *tables.BRONZE_PRICES.columns, "seen_by")
    run_dates = {part.turn: None if part.is_late else part.run_date for part in parts}
    writes = [
        append_bars(lake, accepted, row_bound=sum(part.rows for part in parts)),
        append(
            tables.LOAD_AUDIT,
            ingestion.load_audit(outcomes, catalog, watermarks, run_dates),
        ),
        replace(
            tables.BRONZE_WATERMARKS,
            ingestion.advance_watermarks(watermarks, validations),
        ),
    ]
    quarantined = outcomes.filter("fate = 'rejected'")
    if trace_all or any(part.is_late for part in parts):
        is_traced = F.col("is_late") | trace_all
        traced = _trace_failures(lake, outcomes.filter(is_traced), accepted)
        failed = traced.dropna(subset="failed_rule")
        quarantined = quarantined.filter(~is_traced).unionByName(failed)
        writes.append(append(tables.RESPONSE_AUDIT, ingestion.response_audit(traced)))
    writes.append(append(tables.BRONZE_QUARANTINE, quarantined))
    return PreparedLoad(arrivals, validations, accepted, writes)


def publish_load(
    lake: Lake,
    load: PreparedLoad,
    *extra_writes: TableWrite,
    notes: CommitMetadata | None = None,
) -> None:
    """Atomically commit a load and its progress, along with any extra writes and metadata."""
    if load.arrivals.parts:
        progress_writes, progress_metadata = load.arrivals.progress(lake)
        notes = {**(notes or {}), **progress_metadata, **_load_counters(lake)}
        lake.publish(*load.writes, *progress_writes, *extra_writes, notes=notes)


def load_files(lake: Lake, files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse downloaded files, write their bars and the list of refused files, and return the bars."""
    parsed_files = materialize(
        provider_files.parse_files(files, catalog, catalog.count())
    )
    lake.publish(
        replace(tables.FILE_BARS, provider_files.extract_bars(parsed_files)),
        replace(tables.REFUSED_FILES, provider_files.get_refused_files(parsed_files)),
    )
    return lake.read(tables.FILE_BARS)


def ingest_files(
    lake: Lake, files: DataFrame, catalog: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Ingest downloaded files with no recorded outcome, oldest first, and return the appended bars.

    Each file is a separate response, validated against the watermark left by earlier files. Its
    outcome is committed with its bars, so it is processed exactly once, however late it arrives.
    With ``strict``, the job commits the files before the first rejected one and then fails.
    """
    asset_count = require_non_empty(catalog, tables.ASSET_CATALOG).count()
    appended = create_empty_df(lake.spark, tables.FILE_BARS)
    while True:
        pending = files.join(
            lake.read_or_empty(tables.FILE_OUTCOMES), "file_id", "left_anti"
        )
        batch = top_n_per_group(
            pending, "place", ["ticker"], ingestion.FILE_RESPONSE_KEY, FILES_PER_PASS
        )
        parsed_files = materialize(
            provider_files.parse_files(batch, catalog, asset_count)
        )
        if parsed_files.isEmpty():
            compact(lake, max_folders=MAX_FOLDERS)
            return appended
        appended = appended.unionByName(
            _apply_files(lake, parsed_files, catalog, strict)
        )


def migrate(lake: Lake, legacy_path: str) -> None:
    """Migrate a legacy store of small, mixed-type files to the lake's Bronze table.

    Rows are not cleaned and the legacy store is not modified. The new table is committed only if
    its written row count matches the legacy store's.
    """
    if lake.has(tables.BRONZE_PRICES):
        raise ConcurrentWriteError(f"{lake.root} already has a Bronze store")
    if not (legacy_count := count_legacy_rows(lake.spark, legacy_path)):
        raise MissingInputError(f"the store at {legacy_path} is empty")
    # Size tasks by row count, since duplicate bars compress to almost nothing in the shuffle.
    legacy_bars = read_legacy_bronze(
        lake.spark, legacy_path, legacy_count // max_group_rows(lake.spark) + 1
    )
    lake.publish(
        TableWrite(
            tables.BRONZE_PRICES,
            legacy_bars,
            expected_rows=legacy_count,
            is_gathered=True,
        )
    )


def _trace_failures(lake: Lake, outcomes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add failure reasons, checking the keys of ignored bars against stored and accepted bars.

    Appended bars are newer than the watermark, so a key that was missing when its bar was ignored
    is still missing after the load.
    """
    keys = outcomes.filter("fate = 'ignored'").select(*tables.BRONZE_PRICES.key)
    ignored_keys = materialize(keys.dropna().distinct())
    key_count, months = ignored_keys.agg(
        F.count("*"), F.collect_set(month_number("date"))
    ).first()
    stored_bars = lake.read_or_empty(tables.BRONZE_PRICES, months)
    stored_bars = stored_bars.unionByName(accepted, allowMissingColumns=True)
    return ingestion.with_failure_reasons(
        outcomes, ignored_keys, stored_bars, key_count
    )


def _load_counters(lake: Lake) -> CommitMetadata:
    counters = {LOADS_APPLIED: get_load_count(lake) + 1}
    if not get_load_count(lake):
        counters[HISTORY_FOLDERS] = lake.appends(tables.BRONZE_PRICES)
    return counters


def _apply_files(
    lake: Lake, parsed_files: DataFrame, catalog: DataFrame, strict: bool
) -> DataFrame:
    bars = provider_files.extract_bars(parsed_files, "fetched_at").drop("asset")
    watermarks = read_watermarks(lake)
    validations = materialize(
        ingestion.validate_responses(
            bars, catalog, watermarks, ingestion.FILE_RESPONSE_KEY
        )
    )
    rejected = validations.filter("outcome = 'rejected'")
    if strict and (
        first_rejected := rejected.orderBy(*ingestion.FILE_RESPONSE_KEY).first()
    ):
        sort_key = F.struct(*ingestion.FILE_RESPONSE_KEY)
        _apply_files(
            lake,
            parsed_files.filter(sort_key < rejected.agg(F.min(sort_key)).scalar()),
            catalog,
            False,
        )
        raise RejectedResponseError(
            f"file {first_rejected.file_id}: the response for {first_rejected.asset} breaks {first_rejected.failed_rule}"
        )
    outcomes = ingestion.with_load_outcomes(
        bars, validations, ["file_id"], validations.count()
    )
    accepted = outcomes.filter("fate = 'written'").select(tables.FILE_BARS.columns)
    quarantined = outcomes.filter("fate = 'rejected'").withColumn(
        "run_date", F.to_date("fetched_at")
    )
    lake.publish(
        append_bars(lake, accepted, row_bound=bars.count()),
        append(tables.BRONZE_QUARANTINE, quarantined),
        append(
            tables.FILE_OUTCOMES,
            provider_files.summarise_file_outcomes(parsed_files, outcomes),
        ),
        replace(
            tables.BRONZE_WATERMARKS,
            ingestion.advance_watermarks(watermarks, validations),
        ),
        notes=_load_counters(lake),
    )
    return accepted
