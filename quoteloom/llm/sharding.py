"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Slot counts differ by at most one between shards, and adding or removing a shard moves little more
than that shard's share of the documents. All row processing uses built-in Spark functions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import long_array, unwrap_row, wrap_row

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard table, giving each shard its next preferred free slot round-robin.

    ``size`` must be prime so that every shard's preference list covers all slots. It is capped at
    ``MAX_TABLE_SIZE``, which bounds the broadcast size regardless of the corpus size.
    """
    shards = sorted(set(shards))
    if not 0 < len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"need 1 <= shards <= table size <= {MAX_TABLE_SIZE}")
    if size < 2 or any(size % factor == 0 for factor in range(2, math.isqrt(size) + 1)):
        raise ValueError(f"the table size must be a prime, not {size}")
    preferences = {shard: _slot_preferences(shard, size) for shard in shards}
    shard_by_slot: dict[int, int] = {}
    for shard in islice(cycle(shards), size):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int],
    *,
    key: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard``, based only on the ``key`` columns and without a shuffle.

    Null keys are hashed like any other value, so they share a shard, as do duplicate rows. Text is
    not read unless it is part of the key. Empty input gives empty output, and existing output
    columns are overwritten.
    """
    slot_mapping = F.posexplode(
        long_array(build_lookup_table(shards, table_size))
    ).alias("slot", "shard")
    lookup_df = docs.sparkSession.range(1, numPartitions=1).select(slot_mapping)
    hashed_df = wrap_row(
        docs, slot=F.pmod(F.xxhash64(*key), F.lit(table_size)).cast("int")
    )
    sharded_df = hashed_df.join(F.broadcast(lookup_df), "slot")
    return unwrap_row(sharded_df, slot=F.col("slot"), shard=F.col("shard").cast("int"))


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_file: int = 250_000
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new path, partitioned by shard, and read it back.

    Rebalancing writes a small shard as one file and splits a large or skewed one across tasks.
    """
    writer = sharded_df.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_preferences(shard: int, size: int) -> Iterator[int]:
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    quotient, offset = divmod(digest, size)
    return (slot % size for slot in count(offset, quotient % (size - 1) + 1))
