"""Stage lake writes in chunks of months, freeing scratch space as each chunk is written.

A single-pass write keeps three copies of a table on disk: staging, shuffle and output files. Here
the months are split into a few chunks written sequentially, so only one is duplicated at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.times import month_number
from quoteloom.session import bulk_shuffles, max_group_rows
from quoteloom.sources.files import PARQUET_CODEC
from quoteloom.sources.lake import UNDATED, WriteChunk, TableWrite
from quoteloom.sources.scratch import ScratchFolder
from quoteloom.tables import Table

NUM_CHUNKS = 4
# Tables with more columns than this dominate disk usage. They use twice as many chunks, each
# written in two passes, because their rows take more space in shuffle files than anywhere else.
_WIDE_TABLE_COLUMNS = 20
_CHUNK_COLUMN = "month_lot"


class StagedMonthChunks:
    """Staged ``rows`` for ``tables`` that share a date column.

    Publishing all of the tables consumes the staged data.
    ``derived`` maps derived columns to their SQL expressions. These columns are not staged.
    If ``rows`` is a sequence of DataFrames, they are computed sequentially.
    """

    def __init__(
        self,
        rows: DataFrame | Sequence[DataFrame],
        *tables: Table,
        derived: Mapping[str, str] | None = None,
    ):
        dfs = [rows] if isinstance(rows, DataFrame) else rows
        spark = dfs[0].sparkSession
        self.derived = derived or {}
        derived_cols = {name: F.expr(expr) for name, expr in self.derived.items()}
        is_wide = len(tables[0].columns) > _WIDE_TABLE_COLUMNS
        self._count, self._turns = (2 * NUM_CHUNKS, 2) if is_wide else (NUM_CHUNKS, 1)
        self.month = F.coalesce(month_number(tables[0].dated_by), F.lit(UNDATED))
        self._folder = ScratchFolder(spark)
        self._unwritten = [set(tables) for _ in range(self._count)]
        chunk_id = F.pmod(self.month, F.lit(self._count))
        for df in dfs:
            chunked_df = df.drop(*derived_cols).withColumn(_CHUNK_COLUMN, chunk_id)
            with bulk_shuffles(spark):
                chunked_df.write.parquet(
                    self._folder.path, "append", _CHUNK_COLUMN, PARQUET_CODEC
                )
        staged_df = spark.read.schema(chunked_df.schema).parquet(self._folder.path)
        self.rows = staged_df.withColumns(derived_cols)

    def portions(self) -> list[DataFrame]:
        """Split the rows into two DataFrames of complete months, or one if the data is small."""
        if self._are_few(self.rows.count()):
            return [self.rows]
        return [
            self.rows.filter(F.col(_CHUNK_COLUMN) % 2 == parity) for parity in (0, 1)
        ]

    def lots(self, table: Table, month_counts: Mapping[int, int]) -> list[WriteChunk]:
        """Plan write chunks from per-month row counts. Return no chunks for a small write.

        Disk usage peaks at the end, so the smallest chunk is written last.
        """
        if self._are_few(sum(month_counts.values())):
            return []
        chunks: dict[int, list[int]] = {}
        for month in sorted(month_counts, key=month_counts.get, reverse=True):
            chunks.setdefault(month % self._count, []).append(month)
        ids = sorted(
            chunks, key=lambda i: sum(map(month_counts.get, chunks[i])), reverse=True
        )
        return [self._lot(table, chunk_id, chunks[chunk_id]) for chunk_id in ids]

    def replace(self, table: Table) -> TableWrite:
        """Build a write that overwrites the entire table with the staged rows."""
        counts = dict(self.rows.groupBy(self.month).count().collect())
        max_rows = max(counts.values(), default=0)
        return TableWrite(
            table,
            self.rows,
            whole=True,
            row_bound=max_rows,
            lots=self.lots(table, counts),
        )

    def _are_few(self, rows: int) -> bool:
        return rows <= NUM_CHUNKS * max_group_rows(self.rows.sparkSession)

    def _lot(self, table: Table, chunk_id: int, months: Sequence[int]) -> WriteChunk:
        groups = (months[offset :: self._turns] for offset in range(self._turns))
        predicates = [
            (F.col(_CHUNK_COLUMN) == chunk_id) & self.month.isin(*g)
            for g in groups
            if g
        ]
        return WriteChunk(predicates, partial(self._release, table, chunk_id))

    def _release(self, table: Table, chunk_id: int) -> None:
        self._unwritten[chunk_id].discard(table)
        if not self._unwritten[chunk_id]:
            self._folder.remove(f"{_CHUNK_COLUMN}={chunk_id}")
