"""Read legacy Bronze stores from single-node collectors: many small files with mixed schemas.

These files store ``date`` in nanoseconds, and ``volume`` as an integer or, if any value was
missing, as a double. Spark's Parquet reader requires one physical type per column, so each task
reads its files with Arrow and casts each from its own schema. Every file must be under 2 GB.

Shuffling individual bars takes twice the disk space of the new store, so they are shuffled as
*bundles*: compressed Arrow record batches of one file's bars for one month and adjacent assets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quoteloom.errors import MissingInputError
from quoteloom.sources import files
from quoteloom.sources.file_ranges import in_ranges
from quoteloom.tables import BRONZE_PRICES

# Larger bundles compress better, but increase the asset range overlap between adjacent files.
ROWS_PER_BUNDLE = 500

_BUNDLE_SCHEMA = "month long, asset string, size long, bars binary"


def read_legacy_bronze(
    spark: SparkSession, path: str, num_ranges: int | None = None
) -> DataFrame:
    """Read all Parquet files under ``path`` and cast them to the Bronze schema.

    The result is range-partitioned by month and asset into ``num_ranges`` partitions, or a number
    chosen by Spark. Bundles are never split; each goes to the partition of its first asset.
    """
    arrow_schema = to_arrow_schema(BRONZE_PRICES.schema)
    sort_keys = [(name, "ascending") for name in ("month", *BRONZE_PRICES.key)]

    def cast_column(values: pa.Array, field: pa.Field) -> pa.Array:
        if pa.types.is_timestamp(field.type):
            times = (
                values.cast(pa.timestamp("ns"))
                if pa.types.is_integer(values.type)
                else values
            )
            return times.cast(field.type, safe=False)
        if pa.types.is_integer(field.type) and pa.types.is_floating(values.type):
            values = pc.if_else(pc.is_finite(values), pc.round(values), None)
        return values.cast(field.type)

    def encode_bundles(batch: pa.RecordBatch) -> pa.RecordBatch:
        months = pc.add(
            pc.multiply(pc.year(batch["date"]), 100), pc.month(batch["date"])
        )
        batch = batch.append_column("month", months.fill_null(0)).sort_by(sort_keys)
        spans = pairwise([0, *pc.run_end_encode(batch["month"]).run_ends.to_pylist()])
        offsets = [
            offset
            for start, end in spans
            for offset in range(start, end, ROWS_PER_BUNDLE)
        ]
        bars = batch.select(arrow_schema.names)
        serialized = [
            bars[start:end].serialize()
            for start, end in pairwise([*offsets, len(batch)])
        ]
        compressed = [
            pa.compress(buffer, "zstd", asbytes=True) for buffer in serialized
        ]
        return (
            batch.select(["month", "asset"])
            .take(pa.array(offsets, pa.int64()))
            .append_column("size", pa.array(map(len, serialized), pa.int64()))
            .append_column("bars", pa.array(compressed, pa.binary()))
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for rows in pq.ParquetFile(
                    pa.BufferReader(content.as_buffer())
                ).iter_batches():
                    columns = [
                        cast_column(rows[field.name], field) for field in arrow_schema
                    ]
                    yield encode_bundles(
                        pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
                    )

    def decode_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, compressed in zip(batch["size"].to_pylist(), batch["bars"]):
                serialized = pa.decompress(compressed.as_buffer(), size, "zstd")
                yield pa.ipc.read_record_batch(serialized, arrow_schema)

    raw_df = (
        _create_reader(spark, path).load(path, format="binaryFile").select("content")
    )
    bundles = in_ranges(
        raw_df.mapInArrow(read_files, _BUNDLE_SCHEMA), ["month", "asset"], num_ranges
    )
    return bundles.mapInArrow(decode_bundles, BRONZE_PRICES.schema)


def count_legacy_rows(spark: SparkSession, path: str) -> int:
    """Count rows from the Parquet footers without decoding any columns."""
    return _create_reader(spark, path).schema("ticker string").parquet(path).count()


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    if not files.exists(spark, path):
        raise MissingInputError(f"no store at {path}")
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
