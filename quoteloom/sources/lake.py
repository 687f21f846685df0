"""File-based table storage with atomic multi-table commits.

Plain Parquet writes are not atomic: a job that fails midway leaves only some partitions written.
Every write therefore goes to a new folder and becomes visible only once a manifest references it::

    <root>/prices_clean/batch=000002-1f3a9c0e/year=2025/month=11/part-....parquet
    <root>/_manifests/000002.json

This module never modifies or deletes files. ``Lake.unused_folders`` lists the folders that a
retention policy can delete.
"""

from __future__ import annotations

import dataclasses
import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.errors import ConcurrentWriteError, UpstreamNotReadyError, QualityError
from quoteloom.functions.times import month_number
from quoteloom.session import bulk_shuffles, max_group_rows, run_concurrently
from quoteloom.sources import files
from quoteloom.sources.file_ranges import (
    PAGE_SKIPPING_OPTIONS,
    in_ranges,
    record_ranges,
)
from quoteloom.sources.inputs import create_empty_df, read_parquet
from quoteloom.tables import INT, STRING, Table

CommitMetadata = Mapping[str, Any]

# Sentinel month number for rows with a null date.
UNDATED = 0
# File in a table's folder that points external readers to a batch.
POINTER_FILE = "CURRENT"
# Maximum number of tasks used for the month partitions of a small write.
_SMALL_WRITE_TASKS = 64


@dataclass(frozen=True)
class TableSegment:
    """One data folder of a table: a ``batch`` written by the lake, or an external ``path``.

    If it is partitioned by month, ``months`` lists the active partitions and ``replaced`` the
    superseded ones. A compacted segment represents multiple ``appends``.
    """

    batch: str | None = None
    path: str | None = None
    months: Sequence[int] = ()
    replaced: Sequence[int] = ()
    digests: Mapping[str, str] = field(default_factory=dict)
    appends: int = 1
    has_ranges: bool = False


@dataclass(frozen=True)
class WriteChunk:
    """A group of complete months within a write, selected by the predicates in ``turns``.

    Each predicate is written in a separate pass with its own shuffle. ``release`` is called after
    the last pass.
    """

    turns: Sequence[Column]
    release: Callable[[], None]


@dataclass(frozen=True)
class TableWrite:
    """A pending write: an append, or an overwrite of the table, some months or some segments.

    ``row_bound`` is an optional upper bound on the rows per month. It only affects the query plan.
    ``digests`` holds a content hash per month, which later writes use to detect changes.
    ``lots`` splits the rows into chunks, which are written after the commit's unchunked writes.
    ``derived`` maps derived columns to their SQL expressions. They are stored like any other
    column, but dropped before the shuffle and recomputed after it.
    ``is_gathered`` means the rows are already partitioned by month and only need sorting.
    """

    table: Table
    rows: DataFrame
    whole: bool = False
    months: Collection[int] = ()
    parts: Sequence[TableSegment] = ()
    expected_rows: int | None = None
    row_bound: int | None = None
    digests: Mapping[int, str] = field(default_factory=dict)
    lots: Sequence[WriteChunk] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    is_gathered: bool = False


def append(
    table: Table,
    df: DataFrame,
    expected_rows: int | None = None,
    *,
    row_bound: int | None = None,
) -> TableWrite:
    """Build an append. With ``expected_rows``, the written row count is checked before commit."""
    return TableWrite(table, df, expected_rows=expected_rows, row_bound=row_bound)


def replace(table: Table, df: DataFrame, *, row_bound: int | None = None) -> TableWrite:
    """Build a write that overwrites the entire table with ``df``."""
    return TableWrite(table, df, whole=True, row_bound=row_bound)


def replace_months(table: Table, df: DataFrame, months: Collection[int]) -> TableWrite:
    """Build an overwrite of the given ``yyyymm`` months, clearing any with no rows in ``df``."""
    return TableWrite(table, df, months=months)


class Lake:
    """A snapshot of the tables under ``root``, as of this object's creation or latest commit.

    The ``before_write`` hook is called with each table before it is written. If it raises, the
    entire commit is aborted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        before_write: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._before_write = before_write
        self._manifest = self._newest_manifest()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def catch_up(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        self._manifest = self._newest_manifest()

    def note(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value, such as a job's progress."""
        return self._manifest["notes"].get(name, default)

    def has(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def changed_in(self, table: Table) -> int:
        """Return the version that last wrote the table, or 0 if it was never written."""
        return self._manifest["changed"].get(table.name, 0)

    def require(self, *tables: Table) -> None:
        """Raise ``UpstreamNotReadyError`` listing any of the tables that were never committed."""
        missing = [table.name for table in tables if not self.has(table)]
        if missing:
            raise UpstreamNotReadyError(missing)

    def parts(self, table: Table) -> list[TableSegment]:
        """Return the table's active segments, oldest first."""
        return self._parts(table.name)

    def folder(self, table: Table, part: TableSegment) -> str:
        """Return the path of a table segment."""
        return part.path or f"{self.root}/{table.name}/batch={part.batch}"

    def folders(self, table: Table) -> list[str]:
        """Return the paths of the table's active segments."""
        return [self.folder(table, part) for part in self.parts(table)]

    def appends(self, table: Table) -> int:
        """Count the segments ever added to an append-only table, including compacted ones."""
        return sum(part.appends for part in self.parts(table))

    def months(self, table: Table) -> list[int]:
        """Return the active ``yyyymm`` month partitions written to the table."""
        return sorted({month for part in self.parts(table) for month in part.months})

    def month_editions(self, *tables: Table) -> dict[str, str]:
        """Return a version token per month that changes on any write to it in these tables."""
        versions: dict[str, str] = {}
        for part in (part for table in tables for part in self.parts(table)):
            for month in map(str, part.months):
                versions[month] = versions.get(month, "") + part.batch
        return versions

    def month_digests(self, table: Table) -> dict[int, str | None]:
        """Return each month's recorded digest, or None if it has none or was later appended to."""
        digests: dict[int, str | None] = {}
        for part in self.parts(table):
            for month in part.months:
                digests[month] = (
                    None if month in digests else part.digests.get(str(month))
                )
        return digests

    def read(
        self,
        table: Table,
        months: Collection[int] | None = None,
        *,
        exact: bool = False,
    ) -> DataFrame:
        """Read the table's current rows, pruning partitions to ``months`` if given.

        With ``exact``, external files must have no extra columns. Lake-written files never do.
        """
        self.require(table)
        return self.read_parts(table, self.parts(table), months, exact=exact)

    def read_or_empty(
        self, table: Table, months: Collection[int] | None = None
    ) -> DataFrame:
        return self.read_parts(table, self.parts(table), months)

    def read_appended(self, table: Table, offset: int = 0) -> DataFrame:
        """Read the rows written after the first ``offset`` appends, excluding external segments."""
        parts = self.parts(table)
        end_offsets = accumulate(part.appends for part in parts)
        new_parts = [
            part for part, end in zip(parts, end_offsets) if part.batch and end > offset
        ]
        return self.read_parts(table, new_parts)

    def read_parts(
        self,
        table: Table,
        parts: Sequence[TableSegment],
        months: Collection[int] | None = None,
        *,
        exact: bool = False,
    ) -> DataFrame:
        """Read the given segments of a table, with the same options as ``read``."""
        dfs = [
            read_parquet(self.spark, p.path, table, exact=exact)
            for p in parts
            if p.path
        ]
        if unpartitioned := [
            self.folder(table, p) for p in parts if p.batch and not p.months
        ]:
            dfs.append(
                self.spark.read.load(unpartitioned, table.file_format, table.schema)
            )
        if months is not None:
            dfs = [df.filter(month_number(table.dated_by).isin(*months)) for df in dfs]
            parts = [part for part in parts if set(part.months).intersection(months)]
        if partitioned := [part for part in parts if part.months]:
            dfs.append(self._read_months(table, partitioned, months))
        return (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(self.spark, table)
        )

    def adopt(self, table: Table, *paths: str) -> None:
        """Register external Parquet as a new append-only table. Files must not move or change."""
        if self.has(table):
            raise ConcurrentWriteError(f"{table.name} already exists in {self.root}")
        for path in paths:
            read_parquet(self.spark, path, table)
        parts = [
            TableSegment(path=files.qualify_path(self.spark, path)) for path in paths
        ]
        self._commit({table.name: parts}, {})

    def publish(self, *writes: TableWrite, notes: CommitMetadata | None = None) -> None:
        """Write the tables concurrently, then commit them atomically along with ``notes``."""
        batch = f"{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        tables = {}
        # Run chunked writes last: they delete staged rows that an index or report may still read.
        for is_chunked in (False, True):
            group = [write for write in writes if bool(write.lots) == is_chunked]
            parts = run_concurrently(
                self.spark, *(partial(self._write, w, batch) for w in group)
            )
            for write, new_parts in zip(group, parts):
                tables[write.table.name] = self._parts_after(write, new_parts)
        self._commit(tables, notes or {})

    def unused_folders(self, *, is_idle: bool = False) -> list[str]:
        """List the folders of old table versions, overwritten months and failed writes.

        An uncommitted write counts as failed only if its table has changed since it started, as it
        can then never commit. Folders that a running job could still commit are therefore excluded,
        as are those referenced by a table's pointer file. Set ``is_idle`` when no job is running to
        treat every uncommitted write as failed.
        """
        unused = []
        for name in files.list_names(self.spark, self.root):
            table_path = f"{self.root}/{name}"
            batches = files.list_names(self.spark, table_path)
            referenced = {
                f"batch={part.batch}": part.replaced for part in self._parts(name)
            }
            if POINTER_FILE in batches:
                referenced[
                    files.read_text(self.spark, f"{table_path}/{POINTER_FILE}")
                ] = ()
            for batch in batches:
                if replaced := referenced.get(batch):
                    paths = self._month_folders(f"{table_path}/{batch}")
                    unused += [
                        paths[month] for month in sorted(replaced) if month in paths
                    ]
                elif batch not in referenced and (
                    match := re.match(r"batch=(\d+)-", batch)
                ):
                    if is_idle or int(match[1]) <= self._manifest["changed"].get(
                        name, 0
                    ):
                        unused.append(f"{table_path}/{batch}")
        return unused

    def _parts(self, name: str) -> list[TableSegment]:
        return [
            TableSegment(**entry) for entry in self._manifest["tables"].get(name, ())
        ]

    def _read_months(
        self,
        table: Table,
        parts: Sequence[TableSegment],
        months: Collection[int] | None,
    ) -> DataFrame:
        year_col, month_col = table.folders
        df = self.spark.read.load(
            [self.folder(table, part) for part in parts],
            format=table.file_format,
            schema=table.schema.add("batch", STRING)
            .add(year_col, INT)
            .add(month_col, INT),
            basePath=f"{self.root}/{table.name}",
        )
        partition_month = F.expr(f"coalesce({year_col} * 100 + {month_col}, {UNDATED})")
        if replaced := [
            f"{part.batch}/{month}" for part in parts for month in part.replaced
        ]:
            df = df.filter(~F.concat_ws("/", "batch", partition_month).isin(replaced))
        if months is not None:
            df = df.filter(partition_month.isin(*months))
        return df.select(table.columns)

    def _write(self, write: TableWrite, batch: str) -> list[TableSegment]:
        """Write a batch folder and return its manifest entry, unless it is known to be empty."""
        table = write.table
        if self._before_write:
            self._before_write(table)
        folder = self.folder(table, TableSegment(batch))
        if not write.lots:
            _save(write.rows, write, folder, "error")
        for chunk in write.lots:
            for predicate in chunk.turns:
                _save(write.rows.filter(predicate), write, folder, "append")
            chunk.release()
        part = TableSegment(
            batch,
            months=sorted(self._month_folders(folder)) if table.dated_by else (),
            digests={str(month): digest for month, digest in write.digests.items()},
            appends=sum(compacted.appends for compacted in write.parts) or 1,
            has_ranges=bool(table.indexed_by),
        )
        parts = [part] if part.months or not table.dated_by else []
        if write.expected_rows is not None:
            actual_rows = self.read_parts(table, parts).count()
            if actual_rows != write.expected_rows:
                raise QualityError(
                    table.name, "row_count", abs(actual_rows - write.expected_rows)
                )
        if parts and part.has_ranges:
            record_ranges(self.spark, table, folder)
        return parts

    def _month_folders(self, folder: str) -> dict[int, str]:
        paths = {}
        for year in files.list_names(self.spark, folder):
            for month in files.list_names(self.spark, f"{folder}/{year}"):
                yyyymm = year.partition("=")[2] + month.partition("=")[2]
                paths[int(yyyymm) if yyyymm.isdigit() else UNDATED] = (
                    f"{folder}/{year}/{month}"
                )
        return paths

    def _parts_after(
        self, write: TableWrite, new_parts: list[TableSegment]
    ) -> list[TableSegment]:
        if write.whole:
            return new_parts
        parts = self.parts(write.table)
        if write.parts:
            start = parts.index(write.parts[0])
            return [
                *parts[:start],
                *new_parts,
                *(p for p in parts[start:] if p not in write.parts),
            ]
        if write.months:
            trimmed = (_without_months(part, write.months) for part in parts)
            parts = [part for part in trimmed if part.months]
        return [*parts, *new_parts]

    def _newest_manifest(self) -> dict:
        names = files.list_names(self.spark, f"{self.root}/_manifests")
        empty = {"version": 0, "tables": {}, "changed": {}, "notes": {}}
        if not names:
            return empty
        latest = max(names, key=lambda name: (len(name), name))
        return empty | json.loads(
            files.read_text(self.spark, f"{self.root}/_manifests/{latest}")
        )

    def _commit(
        self, tables: Mapping[str, list[TableSegment]], notes: CommitMetadata
    ) -> None:
        """Write the next manifest version, failing if another job changed the same tables."""
        latest = self._newest_manifest()
        read_versions = self._manifest["changed"]
        version = latest["version"] + 1
        entries = {
            name: list(map(_to_manifest_entry, parts)) for name, parts in tables.items()
        }
        manifest = {
            "version": version,
            "tables": {**latest["tables"], **entries},
            "changed": {**latest["changed"], **dict.fromkeys(tables, version)},
            "notes": {**latest["notes"], **notes},
        }
        path = f"{self.root}/_manifests/{version:06d}.json"
        has_conflict = any(
            latest["changed"].get(name) != read_versions.get(name) for name in tables
        )
        if has_conflict or not files.create_text_if_absent(
            self.spark, path, json.dumps(manifest)
        ):
            raise ConcurrentWriteError(
                f"another job changed {', '.join(tables)}; run again"
            )
        self._manifest = manifest


def read_location(
    spark: SparkSession, location: str, table: Table, *, exact: bool = False
) -> DataFrame:
    """Read ``table`` from a lake, falling back to plain Parquet if ``location`` is not a lake."""
    lake = Lake(spark, location)
    if lake.version:
        return lake.read(table, exact=exact)
    return read_parquet(spark, location, table, exact=exact)


def with_partition_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add the year and zero-padded month partition columns."""
    year_col, month_col = table.folders
    return df.withColumns(
        {
            year_col: F.year(table.dated_by),
            month_col: F.lpad(F.month(table.dated_by), 2, "0"),
        }
    )


def _save(df: DataFrame, write: TableWrite, folder: str, mode: str) -> None:
    table = write.table
    df = df.select(table.columns).to(table.schema)
    options = dict(PAGE_SKIPPING_OPTIONS) if table.indexed_by else {}
    if table.file_format == "parquet":
        options["compression"] = files.PARQUET_CODEC
    if table.dated_by and write.is_gathered:
        df = with_partition_columns(df, table).sortWithinPartitions(
            *table.folders, *table.key
        )
    elif table.dated_by:
        derived_cols = {name: F.expr(expr) for name, expr in write.derived.items()}
        df = _repartition_by_month(df.drop(*derived_cols), table, write.row_bound)
        df = df.withColumns(derived_cols).select(*table.columns, *table.folders)
    partition_cols = table.folders if table.dated_by else None
    with bulk_shuffles(df.sparkSession):
        df.write.save(folder, table.file_format, mode, partition_cols, **options)


def _repartition_by_month(
    df: DataFrame, table: Table, row_bound: int | None
) -> DataFrame:
    """Repartition so that a small month yields one file and a large one is split across tasks.

    If ``row_bound`` guarantees that all months are small, hash-partition by month. Otherwise,
    range-partition an indexed table by month and key, so each value spans few files per month.
    """
    spark = df.sparkSession
    df = with_partition_columns(df, table)
    if row_bound is not None and row_bound <= max_group_rows(spark):
        num_partitions = min(spark.sparkContext.defaultParallelism, _SMALL_WRITE_TASKS)
        df = df.repartition(num_partitions, *table.folders)
    elif table.indexed_by:
        return in_ranges(df, [*table.folders, *table.key])
    else:
        df = df.hint("rebalance", *table.folders)
    return df.sortWithinPartitions(*table.folders, *table.key)


def _without_months(part: TableSegment, months: Collection[int]) -> TableSegment:
    return dataclasses.replace(
        part,
        months=[month for month in part.months if month not in months],
        replaced=[*part.replaced, *(month for month in part.months if month in months)],
        digests={
            key: digest
            for key, digest in part.digests.items()
            if int(key) not in months
        },
    )


def _to_manifest_entry(part: TableSegment) -> dict[str, Any]:
    return {
        name: value
        for name, value in vars(part).items()
        if value != getattr(TableSegment(), name)
    }
