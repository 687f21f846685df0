"""Find landed bars that a lake has not processed yet, and determine their processing order.

A *delivery* is a directory directly under the landing directory, and a *part* is one collection
run's data within one delivery. A run's first part is on time. Subsequent parts are *late*, as are
files added to a delivery after it was applied, and deliveries whose names end in ``-late``.

On-time parts are applied in run order. A late part is applied after everything that landed before
it, so delivery names should sort in arrival order, e.g. by timestamp or sequence number.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.sources.files import qualify_path
from quoteloom.sources.lake import Lake, CommitMetadata, TableWrite, append
from quoteloom.sources.scratch import materialize
from quoteloom.tables import LANDED_FILES

log = logging.getLogger(__name__)

# (delivery, run date, row count of that run in the delivery)
FileRunSize = tuple[str, dt.date, int]

FINISHED_RUNS = "finished_runs"
# Metadata key for the row counts of runs that were applied without file-level tracking.
RUN_SIZES = "run_sizes"
LATE_SUFFIX = "-late"

_PART_LOOKUP_SCHEMA = "map<string, struct<turn: int, is_late: boolean, seen_by: date>>"


@dataclass(frozen=True)
class RunPart:
    """One part of a run. Parts are applied in ascending ``turn`` order."""

    turn: int
    run_date: dt.date
    rows: int
    is_late: bool = False
    delivery: str = ""


@dataclass(frozen=True)
class Arrivals:
    """Pending ``parts`` and their ``bars``. ``files`` lists their source files, if known.

    Each bar has its part's ``turn`` and ``is_late``. ``seen_by`` is the first on-time run the bar
    is visible to: its own run or, for a late bar, that of the next on-time part in ``parts``.
    """

    parts: Sequence[RunPart]
    bars: DataFrame
    files: DataFrame | None = None

    @property
    def runs(self) -> list[dt.date]:
        """The run dates of the on-time parts."""
        return [part.run_date for part in self.parts if not part.is_late]

    def before(self, turn: int) -> Arrivals:
        """Return only the arrivals that precede ``turn`` in processing order."""
        parts = [part for part in self.parts if part.turn < turn]
        is_earlier = F.col("turn") < turn
        files = None if self.files is None else self.files.filter(is_earlier)
        return Arrivals(parts, self.bars.filter(is_earlier), files)

    def progress(self, lake: Lake) -> tuple[list[TableWrite], CommitMetadata]:
        """Return the writes and metadata to commit with the bars to prevent reprocessing."""
        metadata = {
            FINISHED_RUNS: sorted([*get_finished_runs(lake), *map(str, self.runs)])
        }
        if self.files is not None:
            return [append(LANDED_FILES, self.files)], metadata
        sizes = {str(part.run_date): part.rows for part in self.parts}
        return [], metadata | {RUN_SIZES: lake.note(RUN_SIZES, {}) | sizes}


def with_source_file(bars: DataFrame, landing_dir: str) -> DataFrame:
    """Add ``file`` and ``delivery`` columns to bars read or streamed from ``landing_dir``."""
    depth = len(re.split("/+", qualify_path(bars.sparkSession, landing_dir)))
    file_path = F.col("_metadata.file_path")
    delivery = F.regexp_extract(file_path, f"^(?:[^/]+/+){{{depth}}}([^/]+)/", 1)
    return bars.withColumns({"file": file_path, "delivery": delivery})


def find_arrivals(lake: Lake, provider_bars: DataFrame) -> Arrivals:
    """Find the pending bars. With ``with_source_file``, progress is tracked per file and run.

    A file rewritten with a different row count for a run is treated as new. Bars without a source
    file can only be tracked by run, so a finished run that has grown only logs a warning.
    """
    if "file" not in provider_bars.columns:
        return _find_whole_run_arrivals(lake, provider_bars)
    row_counts = provider_bars.groupBy("file", "delivery", "run_date").count().dropna()
    landed = row_counts.withColumnRenamed("count", "file_rows")
    pending = materialize(
        landed.join(lake.read_or_empty(LANDED_FILES), LANDED_FILES.columns, "anti")
    )
    sizes = (
        pending.groupBy("delivery", "run_date")
        .agg(F.sum("file_rows"), F.count("*"))
        .collect()
    )
    parts = order_parts(
        _filter_unapplied(lake, [size[:3] for size in sizes]), get_finished_runs(lake)
    )

    part_lookup = F.from_json(F.lit(_serialize_part_lookup(parts)), _PART_LOOKUP_SCHEMA)
    part_info = part_lookup[F.concat_ws("/", "run_date", "delivery")].alias("place")
    files = (
        pending.select("*", part_info)
        .dropna(subset="place")
        .select(*LANDED_FILES.columns, "place.*")
    )
    bars = provider_bars.filter(
        F.col("run_date").isin(*{part.run_date for part in parts})
    )
    max_files = sum(file_count for *_, file_count in sizes)
    bars = join_lookup(
        bars, files.drop("file_rows"), ["file", "run_date"], lookup_rows=max_files
    )
    return Arrivals(parts, bars.drop("file", "delivery"), files)


def order_parts(
    sizes: Iterable[FileRunSize], finished_runs: Iterable[str]
) -> list[RunPart]:
    """Assign each part its processing order. Parts of ``finished_runs`` are always late."""
    seen_runs = set(finished_runs)
    latest = dt.date.min
    entries = []
    for delivery, run, rows in sorted(
        sizes, key=lambda size: (_natural_sort_key(size[0]), size[1])
    ):
        is_late = str(run) in seen_runs or delivery.endswith(LATE_SUFFIX)
        if not is_late:
            seen_runs.add(str(run))
            latest = max(latest, run)
        entries.append(
            ((latest if is_late else run, len(entries)), run, rows, is_late, delivery)
        )
    return [RunPart(index, *part) for index, (_, *part) in enumerate(sorted(entries))]


def get_run_sizes(provider_bars: DataFrame) -> dict[dt.date, int]:
    """Return the row count of each landed run, oldest first."""
    sizes = provider_bars.groupBy("run_date").count().dropna()
    return dict(sorted(sizes.agg(F.collect_list(F.struct("*"))).first()[0]))


def get_run_dates(provider_bars: DataFrame) -> list[dt.date]:
    """Return the dates of the landed runs, oldest first."""
    return list(get_run_sizes(provider_bars))


def get_finished_runs(lake: Lake) -> list[str]:
    """Return the runs whose on-time part has been applied to the lake, as ``yyyy-mm-dd``."""
    return lake.note(FINISHED_RUNS, [])


def _find_whole_run_arrivals(lake: Lake, provider_bars: DataFrame) -> Arrivals:
    finished_runs = set(get_finished_runs(lake))
    applied_sizes = lake.note(RUN_SIZES, {})
    sizes = get_run_sizes(provider_bars)
    for run, rows in sizes.items():
        if (applied_rows := applied_sizes.get(str(run), rows)) != rows:
            log.warning(
                "run %s has %d rows, but was finished with %d", run, rows, applied_rows
            )
    pending = {
        run: rows for run, rows in sizes.items() if str(run) not in finished_runs
    }
    bars = provider_bars.filter(F.col("run_date").isin(*pending)).selectExpr(
        "*", "unix_date(run_date) AS turn", "false AS is_late", "run_date AS seen_by"
    )
    parts = [
        RunPart((run - dt.date(1970, 1, 1)).days, run, rows)
        for run, rows in pending.items()
    ]
    return Arrivals(parts, bars)


def _filter_unapplied(lake: Lake, sizes: list[FileRunSize]) -> list[FileRunSize]:
    """Exclude runs applied without file-level tracking, unless their row count has changed."""
    totals = Counter()
    applied_sizes = lake.note(RUN_SIZES, {})
    for _, run, rows in sizes:
        totals[run] += rows
    return [
        size for size in sizes if totals[size[1]] != applied_sizes.get(str(size[1]))
    ]


def _serialize_part_lookup(parts: Sequence[RunPart]) -> str:
    part_lookup, seen_by = {}, dt.date.max
    for part in reversed(parts):
        seen_by = seen_by if part.is_late else part.run_date
        part_info = {
            "turn": part.turn,
            "is_late": part.is_late,
            "seen_by": str(seen_by),
        }
        part_lookup[f"{part.run_date}/{part.delivery}"] = part_info
    return json.dumps(part_lookup)


def _natural_sort_key(name: str) -> list[str | int]:
    """Return a sort key that orders ``delivery-9`` before ``delivery-10``."""
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split("([0-9]+)", name))
    ]
