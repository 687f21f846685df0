"""On-disk storage for token ids, compressed with a single Huffman code fitted to the whole corpus.

A store is a directory containing:

``parts/``
    Files sorted by ascending ``doc_id``, one record per document. ``bits`` holds its token ids as
    a stream of canonical Huffman codes. ``checkpoints`` holds the bit offset of each token block,
    so blocks can be decoded independently. Records are stored as Parquet, so Spark's commit
    protocol handles task failures.
``manifest.json``
    The code length of each token id, the block size, and the token offset of each partition. It is
    written last as a commit marker: a store without it is incomplete and cannot be read.
"""

from __future__ import annotations

import json
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.errors import MissingInputError
from quoteloom.llm.batches import (
    Batches,
    binary_column,
    sizes_to_bounds,
    flat_bytes,
    list_column,
    concat_ranges,
    row_sizes,
    slice_batches,
)
from quoteloom.llm.frames import long_array, partition_offsets, sort_into_partitions
from quoteloom.llm.huffman import MAX_CODE_BITS, HuffmanCode, code_lengths
from quoteloom.sources import files
from quoteloom.sources.scratch import stage

_ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, crc32 long, checkpoints array<long>, bits binary"
)
_RECORD_SCHEMA = f"{_ENCODED_SCHEMA}, offset long, part int"


def write_token_store(
    docs: DataFrame,
    path: str,
    *,
    id_bytes: int = 4,
    max_code_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Write ``doc_id`` and ``token_ids`` (little-endian, ``id_bytes`` each) to a new directory.

    Every row is written, including duplicates. Rows are sorted by ``doc_id`` (nulls first), then
    by checksum. Null ``token_ids`` are treated as empty, and other columns are ignored. Empty
    input produces an empty store. Token ids must be below ``2 ** 24``.
    """
    ids = F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    tokens = stage(docs.select(F.col("doc_id").cast("long"), ids), compression="zstd")
    lengths = code_lengths(count_ids(tokens, id_bytes), max_code_bits)
    encoded = tokens.mapInArrow(
        partial(_encode, HuffmanCode(lengths), block_tokens, id_bytes), _ENCODED_SCHEMA
    )
    # The last sort key is only a salt, to spread heavily duplicated rows across partitions.
    salted = encoded.withColumn("origin", F.spark_partition_id())
    records = sort_into_partitions(
        salted, ["doc_id", "crc32", "origin"], "n_tokens"
    ).drop("origin")
    records.write.parquet(f"{path}/parts")
    manifest = {
        "block_tokens": block_tokens,
        "part_starts": partition_offsets(
            _read_records(docs.sparkSession, path), "n_tokens"
        ),
        "code_lengths": lengths.tolist(),
    }
    files.create_text_if_absent(
        docs.sparkSession, f"{path}/manifest.json", json.dumps(manifest)
    )


def read_token_store(
    spark: SparkSession, path: str, span: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``token_ids``.

    Token ids are little-endian unsigned 32-bit integers. If ``span`` is given, only tokens in that
    range of global offsets are returned, and only the blocks containing them are decoded.
    Documents read in full are verified against their checksums.
    """
    if not files.exists(spark, f"{path}/manifest.json"):
        raise MissingInputError(f"no complete token store at {path}")
    manifest = json.loads(files.read_text(spark, f"{path}/manifest.json"))
    offsets = manifest["part_starts"]
    doc_start = long_array(offsets)[F.col("part")] + F.col("offset")
    start = doc_start
    stop = doc_start + F.col("n_tokens")
    records = _read_records(spark, path)
    if span is not None:
        partition_range = (
            np.searchsorted(offsets, [span.start, span.stop - 1], side="right") - 1
        )
        start = F.greatest(start, F.lit(span.start))
        stop = F.least(stop, F.lit(span.stop))
        records = records.filter(
            F.col("part").between(*partition_range.tolist()) & (start < stop)
        )
    selected = records.select(
        "doc_id",
        start.alias("start"),
        (stop - start).alias("n_tokens"),
        F.when(stop - start == F.col("n_tokens"), F.col("crc32")).alias("crc32"),
        (start - doc_start).alias("skipped"),
        "checkpoints",
        "bits",
    )
    decoded = selected.mapInArrow(
        partial(
            _decode, HuffmanCode(manifest["code_lengths"]), manifest["block_tokens"]
        ),
        "doc_id long, start long, n_tokens long, crc32 long, token_ids binary",
    )
    crc_error = F.raise_error(
        F.format_string("the ids of document %d are damaged", "doc_id")
    )
    verified = F.when(F.crc32("token_ids") != F.col("crc32"), crc_error).otherwise(
        F.col("token_ids")
    )
    return decoded.select("doc_id", "start", "n_tokens", verified.alias("token_ids"))


def count_ids(tokens: DataFrame, id_bytes: int) -> np.ndarray:
    """Return the frequency of each id across all ``token_ids`` as a vocabulary-sized array."""
    partial_counts = tokens.select("token_ids").mapInArrow(
        partial(_count, id_bytes), "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["count"].to_numpy()
    return counts


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_RECORD_SCHEMA).parquet(f"{path}/parts")


def _ids(batch: pa.RecordBatch, id_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flat_bytes(batch["token_ids"])
    if (bounds % id_bytes).any():
        raise ValueError(f"token_ids must hold {id_bytes} bytes for each id")
    return data.view(f"<u{id_bytes}").astype("<u4"), bounds // id_bytes


def _count(id_bytes: int, batches: Batches) -> Batches:
    counts = np.zeros(0, np.int64)
    for batch in slice_batches(batches, "token_ids"):
        ids, _ = _ids(batch, id_bytes)
        if ids.max(initial=0) >> MAX_CODE_BITS:
            raise ValueError(f"token id {ids.max()} is not below 2 ** {MAX_CODE_BITS}")
        updated_counts = np.bincount(ids, minlength=len(counts))
        updated_counts[: len(counts)] += counts
        counts = updated_counts
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})


def _encode(code: HuffmanCode, block: int, id_bytes: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "token_ids"):
        ids, bounds = _ids(batch, id_bytes)
        data, bit_offsets = code.encode(ids, np.unique(bounds))
        num_blocks = -(-np.diff(bounds) // block)
        doc_start = np.repeat(bounds[:-1], num_blocks)
        block_start = doc_start + block * concat_ranges(
            np.zeros_like(num_blocks), num_blocks
        )
        checkpoints = bit_offsets[block_start] - bit_offsets[doc_start]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "crc32": list(map(zlib.crc32, np.split(ids, bounds[1:-1]))),
                "checkpoints": list_column(checkpoints, sizes_to_bounds(num_blocks)),
                "bits": binary_column(data, bit_offsets[bounds] >> 3),
            }
        )


def _decode(code: HuffmanCode, block: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "bits"):
        data, bounds = flat_bytes(batch["bits"])
        num_requested = batch["n_tokens"].to_numpy()
        first_block, offset_in_block = np.divmod(batch["skipped"].to_numpy(), block)
        num_decoded = offset_in_block + num_requested
        num_blocks = -(-num_decoded // block)
        block_idx = concat_ranges(
            sizes_to_bounds(row_sizes(batch["checkpoints"]))[:-1] + first_block,
            num_blocks,
        )
        bit_offsets = batch["checkpoints"].flatten().to_numpy()[block_idx]
        remaining = np.repeat(num_decoded, num_blocks) - block * concat_ranges(
            np.zeros_like(num_blocks), num_blocks
        )
        ids = code.decode(
            data,
            bit_offsets + 8 * np.repeat(bounds[:-1], num_blocks),
            remaining.clip(max=block),
        )
        if offset_in_block.any():
            ids = ids[
                concat_ranges(
                    sizes_to_bounds(num_decoded)[:-1] + offset_in_block, num_requested
                )
            ]
        metadata = batch.select(["doc_id", "start", "n_tokens", "crc32"])
        yield metadata.append_column(
            "token_ids", binary_column(ids, sizes_to_bounds(num_requested))
        )
