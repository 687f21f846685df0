"""Skew-tolerant joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.bars import any_null
from quoteloom.session import max_broadcast_rows, max_group_rows
from quoteloom.sources.scratch import materialize


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join with a lookup table that has one or a few rows per key.

    The lookup is broadcast if it is small enough. ``lookup_rows`` is an upper bound on its size;
    without one it is counted. A larger lookup is shuffled, with the hot keys of ``rows`` salted.
    """
    lookup, can_broadcast = _prepare_lookup(lookup, lookup_rows)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), list(on), how)
    return join_salted(rows, lookup, on, how, key_counts=key_counts)


def join_unskewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join like ``join_lookup`` but skip skew detection, for rows known to have no hot keys."""
    lookup, can_broadcast = _prepare_lookup(lookup, lookup_rows)
    return rows.join(
        lookup.hint("broadcast" if can_broadcast else "merge"), list(on), how
    )


def join_days(
    rows: DataFrame,
    days: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int,
) -> DataFrame:
    """Run an inner, semi or anti ``join_unskewed`` on asset and date, shuffling only in-range rows."""
    in_range, out_of_range = split_by_date_range(rows, days, on, lookup_rows)
    joined = join_unskewed(in_range, days, on, how, lookup_rows=lookup_rows)
    return joined.unionByName(out_of_range) if how == "left_anti" else joined


def split_by_date_range(
    rows: DataFrame, days: DataFrame, on: Sequence[str], day_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match ``days`` and those that cannot. ``on`` is asset and date.

    When ``days`` is too large to broadcast, it still tends to cover a short date range per asset.
    These ranges are broadcast instead. Assets are hashed into buckets to bound the number of ranges.
    """
    broadcast_limit = max_broadcast_rows(rows.sparkSession)
    if not 0 < broadcast_limit < day_count:
        return rows, rows.limit(0)
    asset_column, date_column = on
    bucket = F.pmod(F.xxhash64(asset_column), F.lit(broadcast_limit)).alias("_group")
    date_ranges = days.groupBy(bucket).agg(
        F.min(date_column).alias("_first"), F.max(date_column).alias("_last")
    )
    joined = rows.select("*", bucket).join(
        F.broadcast(materialize(date_ranges)), "_group", "left"
    )
    is_in_range = (
        F.col(date_column).between(F.col("_first"), F.col("_last")).eqNullSafe(True)
    )
    return joined.filter(is_in_range).select(rows.columns), joined.filter(
        ~is_in_range
    ).select(rows.columns)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join with a lookup of any size, salting every key that has too many rows for one task.

    ``key_counts`` optionally supplies the keys of ``rows`` with their precomputed ``count``.
    """
    on = list(on)
    spark = rows.sparkSession
    max_task_rows = max(max_group_rows(spark), 1)
    counts = rows.groupBy(on).count() if key_counts is None else key_counts
    hot_keys = counts.filter(F.col("count") > max_task_rows).select(
        *on, F.ceil(F.col("count") / max_task_rows).alias("_pieces")
    )
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return rows.join(lookup.hint("merge"), on, how)

    # Salt by input partition ID. Unlike a row hash it spreads exact duplicates, and
    # unlike a random number it is stable across task retries.
    partition_id = F.spark_partition_id()
    if hot_key_count <= max_broadcast_rows(spark):
        hot_keys = F.broadcast(materialize(hot_keys))
        num_salts = F.coalesce("_pieces", F.lit(1))
        # A null join key never matches, so its rows can take any salt.
        salt = (
            F.when(F.expr(any_null(*on)), partition_id)
            .otherwise(partition_id % num_salts)
            .alias("_salt")
        )
        rows = rows.join(hot_keys, on, "left").select(*rows.columns, salt)
        lookup = lookup.join(hot_keys, on, "left").select(
            *lookup.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        )
    else:
        # Too many hot keys to broadcast: replicate each lookup row per partition containing its key.
        rows = materialize(rows.withColumn("_salt", partition_id))
        lookup = rows.select(*on, "_salt").distinct().join(lookup.hint("merge"), on)
    return rows.join(lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _prepare_lookup(lookup: DataFrame, max_rows: int | None) -> tuple[DataFrame, bool]:
    """Return the lookup, materialized if it had to be counted, and whether it can be broadcast."""
    if max_rows is None:
        lookup = materialize(lookup)
        max_rows = lookup.count()
    return lookup, max_rows <= max_broadcast_rows(lookup.sparkSession)
