"""Checkpoint and stage intermediate results on storage shared by all executors.

Everything is written under ``spark.checkpoint.dir``, so an executor failure never loses data that
cannot be recomputed.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quoteloom.errors import MissingInputError
from quoteloom.session import bulk_shuffles
from quoteloom.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise MissingInputError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = files.create_temp_folder(spark, tempfile.gettempdir(), "quoteloom")
    if not checkpoint_dir or not checkpoint_dir.startswith(
        files.qualify_path(spark, folder)
    ):
        sc.setCheckpointDir(folder)
    return folder


def create_workspace(spark: SparkSession, label: str) -> str:
    """Create a shared folder for one job's files, deleted when the application exits."""
    return files.create_temp_folder(spark, get_scratch_root(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to reliable storage and truncate the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller than a checkpoint and can prune columns.

    Use this instead of ``materialize`` in loops. A checkpoint inherits its plan's size estimate,
    which each join multiplies, so after several iterations the optimizer would be computing with
    numbers millions of digits long.
    """
    spark = rows.sparkSession
    path = f"{create_workspace(spark, 'stage')}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchFolder(files.TempFolder):
    """A shared temporary folder, deleted when its ``scratch_scope`` or the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_scratch_root(spark), "packed")
        if scope := _scope.get():
            scope.callback(self.remove)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete every ``ScratchFolder`` created within the block on exit, even after an exception."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` with stronger compression than ``stage``, leaving no shuffle files.

    Intended for data as large as the price bars, which a checkpoint would store uncompressed. The
    result must not be read after the enclosing ``scratch_scope`` exits.
    """
    return _stage_parquet_in(ScratchFolder(rows.sparkSession), rows)


@contextmanager
def packed(rows: DataFrame, *more: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` like ``stage_as_parquet`` and delete the files when the block exits.

    Other data staged within the block is unaffected. The DataFrames in ``more`` are appended
    sequentially, so their shuffle files are never on disk at the same time.
    """
    scratch_folder = ScratchFolder(rows.sparkSession)
    try:
        yield _stage_parquet_in(scratch_folder, rows, *more)
    finally:
        scratch_folder.remove()


def stage_as_bucketed_table(
    rows: DataFrame, buckets: int, key: str, *sort_cols: str
) -> DataFrame:
    """Stage ``rows`` like ``stage_as_parquet``, but bucketed by ``key``.

    Windows and aggregations by ``key`` then need no shuffle, as each task reads one bucket.
    ``rows`` should be partitioned the same way, or each task writes a file for every bucket.
    """
    spark = rows.sparkSession
    table_name = f"quoteloom_packed_{uuid.uuid4().hex}"
    path = files.qualify_path(spark, f"{ScratchFolder(spark).path}/rows")
    writer = rows.write.bucketBy(buckets, key).sortBy(key, *sort_cols)
    # Bucketing requires a catalog table. The table is external, so dropping it keeps the files.
    try:
        with bulk_shuffles(spark):
            writer.saveAsTable(
                table_name, "parquet", path=path, compression=files.PARQUET_CODEC
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _stage_parquet_in(
    folder: ScratchFolder, rows: DataFrame, *more: DataFrame
) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder.path}/rows"
    with bulk_shuffles(spark):
        for df in (rows, *more):
            df.write.parquet(path, "append", compression=files.PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)
