"""Compaction of the folders that loads append to Bronze and its audit tables.

Only adjacent folders are merged, which preserves arrival order. A merge never crosses the end of
the initial history or the last folder processed by Silver, so an incremental run still reads
exactly the unprocessed bars. Data files are immutable. Readers switch to the merged folder
atomically once its row count is verified, so an interruption never loses or duplicates rows.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from quoteloom import tables
from quoteloom.plans.asset_layout import append_bars
from quoteloom.plans.silver import SILVER_INPUTS
from quoteloom.session import run_concurrently
from quoteloom.sources import files
from quoteloom.sources.lake import Lake, TableSegment, TableWrite, append
from quoteloom.tables import BRONZE_PRICES, Table

LOADED_TABLES = (
    BRONZE_PRICES,
    tables.BRONZE_QUARANTINE,
    tables.LOAD_AUDIT,
    tables.RESPONSE_AUDIT,
    tables.LANDED_FILES,
    tables.FILE_OUTCOMES,
)
# Commit metadata key for the number of folders Bronze had before its first load.
HISTORY_FOLDERS = "history_folders"
# Ingestion automatically compacts a table once it has more folders than this.
MAX_FOLDERS = 16
GROWTH_FACTOR = 4


def compact(
    lake: Lake, *, growth: float = GROWTH_FACTOR, max_folders: float = 1
) -> int:
    """Run size-tiered compaction on each table with more than ``max_folders`` folders.

    A folder is rewritten only into one at least ``growth`` times its size, so write amplification
    and folder count grow logarithmically with table size. A ``growth`` of 1 merges all eligible
    folders. Returns the number of folders replaced.
    """
    tables_to_compact = [
        table for table in LOADED_TABLES if len(lake.parts(table)) > max_folders
    ]
    replaced_count = 0
    while merges := {
        table: parts
        for table in tables_to_compact
        if (parts := _plan_next_merge(lake, table, growth))
    }:
        jobs = (partial(_build_merge_write, lake, *merge) for merge in merges.items())
        lake.publish(*run_concurrently(lake.spark, *jobs))
        replaced_count += sum(map(len, merges.values()))
    return replaced_count


def find_merge_start(sizes: Sequence[int], growth: float) -> int:
    """Return the index of the oldest folder to merge with all newer ones, or ``len(sizes)`` if none.

    A folder qualifies if the merged size is at least ``growth`` times its own.
    """
    remaining_size = sum(sizes)
    for index, size in enumerate(sizes[:-1]):
        if size * growth <= remaining_size:
            return index
        remaining_size -= size
    return len(sizes)


def _plan_next_merge(lake: Lake, table: Table, growth: float) -> list[TableSegment]:
    for segments in _get_mergeable_groups(lake, table):
        sizes = [
            files.total_bytes(lake.spark, lake.folder(table, segment))
            for segment in segments
        ]
        if segments_to_merge := segments[find_merge_start(sizes, growth) :]:
            return segments_to_merge
    return []


def _get_mergeable_groups(lake: Lake, table: Table) -> list[list[TableSegment]]:
    """Return the groups of adjacent segments that may be merged. A merge never spans groups."""
    segments = lake.parts(table)
    if table is not BRONZE_PRICES:
        return [segments]
    history_end = lake.note(HISTORY_FOLDERS, 0)
    silver_offset = (lake.note(SILVER_INPUTS) or {}).get("bronze_folders", 0)
    end_offsets = accumulate(seg.appends for seg in segments)
    loads = [
        (end > silver_offset, seg)
        for seg, end in zip(segments, end_offsets)
        if seg.batch and end > history_end
    ]
    return [
        [seg for is_new, seg in loads if is_new == is_new_group]
        for is_new_group in (False, True)
    ]


def _build_merge_write(
    lake: Lake, table: Table, parts: Sequence[TableSegment]
) -> TableWrite:
    df = lake.read_parts(table, parts)
    row_count = df.count()
    if table is BRONZE_PRICES:
        write = append_bars(lake, df, row_count, max_files=len(df.inputFiles()) - 1)
    else:
        write = append(table, df.hint("rebalance"))
    return dataclasses.replace(write, parts=parts, expected_rows=row_count)
