"""Detect ticker renames by grouping asset codes that refer to the same instrument.

Around a rename, the provider returns the same bars under both codes. Two assets are linked if they
share enough identical bars with positive volume, and each connected component is one instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.graph import connected_components
from quoteloom.operators.joins import join_unskewed, join_lookup
from quoteloom.operators.ordering import top_n_per_group
from quoteloom.sources.scratch import materialize, stage

_BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume"]
_BLOCK_MEMBER_COLUMNS = ["asset", "block", "depth", "used"]
# Blocks with more assets than this are split on another bar to avoid a full pairwise comparison.
_CROWD = 64


def instrument_groups(prices: DataFrame, min_shared_bars: int = 5) -> DataFrame:
    """Return each linked asset with its group, the current code, and asset and group day counts."""
    prices = materialize(prices.select("asset", *_BAR_COLUMNS))
    groups = _find_linked_groups(
        _find_shared_bars(prices, min_shared_bars), min_shared_bars
    )
    asset_dates = materialize(
        join_unskewed(prices.select("asset", "date"), groups, ["asset"])
    )
    members = asset_dates.groupBy("group_asset", "asset").agg(
        F.count("*").alias("own_days"), (-F.unix_date(F.max("date"))).alias("staleness")
    )
    group_stats = members.groupBy("group_asset").agg(
        F.count("*").alias("group_size"),
        F.min_by("asset", F.struct("staleness", "asset")).alias("current_asset"),
    )
    day_counts = asset_dates.groupBy("group_asset").agg(
        F.count_distinct("date").alias("combined_days")
    )
    return join_lookup(
        members, group_stats.join(day_counts, "group_asset"), ["group_asset"]
    ).select(
        "asset",
        "group_asset",
        "group_size",
        "current_asset",
        "own_days",
        "combined_days",
    )


def _find_shared_bars(prices: DataFrame, minimum: int) -> DataFrame:
    """Collect shared bar IDs, rarest first, for each asset with at least ``minimum`` of them."""
    traded_bars = prices.filter("volume > 0")
    shared_bars = materialize(
        traded_bars.groupBy(_BAR_COLUMNS)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
        .withColumn("bar", F.monotonically_increasing_id())
    )
    return materialize(
        join_lookup(
            traded_bars, shared_bars, _BAR_COLUMNS, lookup_rows=shared_bars.count()
        )
        .groupBy("asset")
        .agg(F.expr("sort_array(collect_list(struct(holders, bar))).bar AS bars"))
        .filter(F.size("bars") >= minimum)
    )


def _find_linked_groups(holdings: DataFrame, minimum: int) -> DataFrame:
    """Map each linked ``asset`` to its ``group_asset``, using blocking to avoid an all-pairs join.

    Prefix filtering skips each asset's ``minimum - 1`` most frequent bars, since assets with
    ``minimum`` bars in common must share one of the rest. Each remaining bar is a blocking key.
    A block's members (``holders``) are compared with a few hub members, which are then removed.
    A block is resolved once its remaining members are in one group, which takes a single pass for
    duplicates. Other oversized blocks are split on a second shared bar, then a third, until
    ``minimum`` bars link their members.
    """
    held_bars = holdings.agg(F.sum(F.size("bars"))).first()[0] or 0
    root_block = holdings.selectExpr("*", "0L AS block", "0 AS depth", "0 AS used")
    holders = _split_by_next_bar(root_block, minimum)
    groups = holdings.selectExpr("asset", "asset AS group_asset").limit(0)
    hubs_per_block = 1
    while not (holders := _filter_unresolved_blocks(holders, groups)).isEmpty():
        if hubs_per_block > 1:
            holders = _filter_unresolved_blocks(
                _split_oversized_blocks(holders, holdings, minimum), groups
            )
        hubs = (
            top_n_per_group(holders, "hub_no", ["block"], ["asset"], hubs_per_block)
            .filter(f"hub_no = 1 OR holders <= {_CROWD}")
            .groupBy("block")
            .agg(
                F.expr(
                    "collect_list(struct(asset AS hub, group_asset AS hub_group)) AS hubs"
                )
            )
        )
        holders = join_lookup(holders, hubs, ["block"])
        edges = _links_with_hubs(holders, holdings, held_bars, minimum)
        if not edges.isEmpty():
            groups = connected_components(edges.union(groups)).toDF(
                "asset", "group_asset"
            )
        holders = holders.filter("NOT array_contains(hubs.hub, asset)")
        hubs_per_block = min(8 * hubs_per_block, _CROWD)
    return groups


def _links_with_hubs(
    holders: DataFrame, holdings: DataFrame, held_bars: int, minimum: int
) -> DataFrame:
    candidates = (
        holders.select("asset", "group_asset", F.inline("hubs"))
        .filter("group_asset <> hub_group AND hub < asset")
        .select("asset", "hub")
        .distinct()
        .join(holdings, "asset")
    )
    return materialize(
        join_lookup(
            candidates, holdings.toDF("hub", "hub_bars"), ["hub"], lookup_rows=held_bars
        )
        .filter(F.size(F.array_intersect("bars", "hub_bars")) >= minimum)
        .select("asset", "hub")
    )


def _split_oversized_blocks(
    holders: DataFrame, holdings: DataFrame, minimum: int
) -> DataFrame:
    should_split = F.expr(f"holders > {_CROWD} AND depth < {minimum}")
    sub_blocks = _split_by_next_bar(
        holders.filter(should_split).join(holdings, "asset"), minimum
    )
    return sub_blocks.union(holders.filter(~should_split).select(_BLOCK_MEMBER_COLUMNS))


def _split_by_next_bar(holders: DataFrame, minimum: int) -> DataFrame:
    """Extend a blocking key of ``depth`` bars with each candidate bar after position ``used``."""
    next_bars = f"slice(bars, used + 1, size(bars) - used - ({minimum - 1} - depth))"
    return holders.selectExpr(
        *_BLOCK_MEMBER_COLUMNS, f"posexplode({next_bars}) AS (skipped, bar)"
    ).selectExpr(
        "asset",
        "xxhash64(block, bar) AS block",
        "depth + 1 AS depth",
        "used + skipped + 1 AS used",
    )


def _filter_unresolved_blocks(holders: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach each member's current group and keep the blocks that still span multiple groups."""
    members = (
        holders.select(_BLOCK_MEMBER_COLUMNS)
        .join(groups, "asset", "left")
        .withColumn("group_asset", F.coalesce("group_asset", "asset"))
    )
    block_stats = members.groupBy("block").agg(
        F.count("*").alias("holders"),
        F.expr("min(group_asset) < max(group_asset) AS is_mixed"),
    )
    return stage(join_lookup(members, block_stats.filter("is_mixed"), ["block"]))
