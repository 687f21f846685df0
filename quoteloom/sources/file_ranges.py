"""Range partitioning and min/max statistics that let point lookups skip most files.

Rows are range-partitioned, and each file's min and max values are stored in a hidden index inside
the data directory, so the index is published and removed together with the data files.
The index is JSON so that readers loading every Parquet file in the directory get only data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import month_number
from quoteloom.tables import Table

# Parquet also stores min/max statistics per page, so small pages allow skipping within a file.
PAGE_SKIPPING_OPTIONS = {"parquet.page.row.count.limit": "1000"}

_RANGES_PATH = "_index/ranges"
_SCHEMA = "batch string, file string, months array<int>, least string, greatest string, rows long"


def in_ranges(
    df: DataFrame, sort_columns: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows. Spark picks the partition count if ``num_files`` is None."""
    # Salt with the source partition ID so that a heavily duplicated key can span several files.
    partition_args = (
        [*sort_columns, "_origin"]
        if num_files is None
        else [num_files, *sort_columns, "_origin"]
    )
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *partition_args
    )
    return partitioned.drop("_origin").sortWithinPartitions(*sort_columns)


def record_ranges(spark: SparkSession, table: Table, batch_dir: str) -> None:
    """Write per-file statistics for a new batch, reading only the indexed and date columns."""
    df = (
        spark.read.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(batch_dir)
    )
    month = month_number(table.dated_by) if table.dated_by else F.lit(None).cast("int")
    # Pre-aggregate with a count, because collect_set and string min/max are slow.
    counts = df.groupBy(
        "_metadata.file_path", table.indexed_by, month.alias("month")
    ).count()
    file_stats = counts.groupBy("file_path").agg(
        F.collect_set("month").alias("months"),
        F.min(table.indexed_by).alias("least"),
        F.max(table.indexed_by).alias("greatest"),
        F.sum("count").alias("rows"),
    )
    id_columns = {
        "batch": F.lit(batch_dir.rpartition("batch=")[2]),
        "file": F.substring_index("file_path", "/", -3 if table.dated_by else -1),
    }
    file_stats.withColumns(id_columns).drop("file_path").write.json(
        f"{batch_dir}/{_RANGES_PATH}"
    )


def read_ranges(spark: SparkSession, batch_dirs: Sequence[str]) -> DataFrame:
    """Read per-file statistics, keyed by ``batch`` and the file's path relative to that batch."""
    paths = [f"{batch_dir}/{_RANGES_PATH}" for batch_dir in batch_dirs]
    return spark.read.json(paths, _SCHEMA, mode="FAILFAST")
