"""Clustering of similar rows by LSH bucket: the Spark plan shared by both near-duplicate operators.

Buckets are never capped or exploded into one row per pair:

1. Exact duplicates collapse into one item. Only ids and keys are shuffled to find shared buckets.
2. Each item is compared with the most central item of its buckets, and joins that hub's *star*
   cluster if it is similar enough. This handles a dense cluster of any size in linear time.
3. Buckets that still hold several stars are split into tiles of bounded size, skipping pairs within
   their largest star. Tiles are filtered on sketches before the payloads are joined.
4. Each tile returns a spanning forest of its links, and connected components merge the forests.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.frames import with_group_totals
from quoteloom.llm.tiles import (
    TILE_KEYS,
    Matcher,
    confirm_tiles,
    join_hubs,
    screen_tiles,
)
from quoteloom.operators.graph import connected_components
from quoteloom.operators.joins import join_lookup, join_salted
from quoteloom.sources.scratch import materialize, stage

BLOCK_ITEMS = 1024
BLOCK_BYTES = 8 << 20
_BUCKET_KEYS = ["table", "bucket"]


def link_similar(
    rows: DataFrame, matcher: Matcher, *, count_links: bool = False
) -> DataFrame:
    """Cluster rows of ``id``, ``payload`` and ``sketch``. Rows with a null sketch are never linked.

    Returns every row, with payload and sketch replaced by ``leader``, the minimum ``row_key`` in
    its cluster. With ``count_links``, ``n_links`` counts the other rows directly linked to it.
    """
    rows = rows.withColumn("address", row_key(F.col("id"), F.col("payload")))
    sketched = stage(
        rows.withColumn("bytes", F.octet_length("payload")).drop("payload")
    )
    sketched = sketched.withColumn("digest", F.col("address.digest"))
    items = stage(
        sketched.groupBy("digest", "bytes", "sketch")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    digest_counts = items.selectExpr("digest", "copies AS count")

    members = _shared_buckets(items, matcher)
    candidates = stage(
        items.drop("id").join(_select_hubs(members).hint("merge"), "node")
    )
    payloads = rows.select("address.digest", "payload")
    candidates = stage(
        join_lookup(
            payloads,
            candidates.select("digest", "node"),
            ["digest"],
            lookup_rows=candidates.count(),
            key_counts=digest_counts,
        )
        .select("node", "payload")
        .dropDuplicates(["node"])
        .join(candidates.drop("digest").hint("merge"), "node")
    )
    stars = _build_stars(candidates, matcher)
    links = _links_between_stars(
        members, stars, candidates.select("node", "payload"), matcher
    )

    results = _select_leaders(items, stars, links)
    if count_links:
        results = results.join(_link_counts(items, stars, links).hint("merge"), "node")
    with_singleton_keys = sketched.withColumn(
        "address", F.when(F.isnull("sketch"), F.col("address"))
    )
    return (
        join_salted(
            with_singleton_keys,
            results.drop("node"),
            ["digest"],
            key_counts=digest_counts,
        )
        .withColumn("leader", F.coalesce("address", "leader"))
        .drop("digest", "address", "bytes", "sketch")
    )


def row_key(key: Column, payload: Column) -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes duplicate ids by payload hash."""
    return _build_row_key(key, F.substring(F.unhex(F.sha2(payload, 256)), 1, 16))


def _build_row_key(key: Column, digest: Column) -> Column:
    return F.struct(
        key.isNull().alias("lacks_id"), key.alias("id"), digest.alias("digest")
    )


def _shared_buckets(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Return members of buckets with multiple items. ``centrality`` sums an item's bucket sizes."""
    key_bytes = matcher.key_bytes
    starts = range(1, matcher.tables * key_bytes + 1, key_bytes)
    buckets = (F.xxhash64(F.substring("sketch", start, key_bytes)) for start in starts)
    keys = items.filter("sketch IS NOT NULL").select(
        "node", F.posexplode(F.array(*buckets)).alias(*_BUCKET_KEYS)
    )
    bucket_counts = materialize(keys.groupBy(_BUCKET_KEYS).count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = join_salted(keys, bucket_counts, _BUCKET_KEYS, key_counts=bucket_counts)
    return stage(members.select(*_BUCKET_KEYS, "node", centrality))


def _select_hubs(members: DataFrame) -> DataFrame:
    hub_candidates = with_group_totals(
        members, _BUCKET_KEYS, offer=F.max(F.struct("centrality", "node"))
    )
    return hub_candidates.groupBy("node").agg(F.max("offer")["node"].alias("hub"))


def _build_stars(candidates: DataFrame, matcher: Matcher) -> DataFrame:
    hubs = candidates.selectExpr(
        "node AS hub", "sketch AS hub_sketch", "payload AS hub_payload"
    )
    schema = "node long, copies long, bytes int, sketch binary, star long"
    pairs = join_salted(candidates, hubs, ["hub"])
    return stage(pairs.mapInArrow(partial(join_hubs, matcher), schema))


def _links_between_stars(
    members: DataFrame, stars: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    def partition_by_tile(rows: DataFrame) -> DataFrame:
        return rows.repartition(*TILE_KEYS).sortWithinPartitions(
            *TILE_KEYS, "block", "node"
        )

    # Pair each block with every other block, unless both belong to the largest star.
    other_blocks = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks_met") - 1), F.col("block")
    )
    tiles = (
        _split_into_blocks(members, stars)
        .join(stars.drop("bytes").hint("merge"), "node")
        .withColumn("other", F.explode(other_blocks))
        .withColumn("left_block", F.least("block", "other"))
        .withColumn("right_block", F.greatest("block", "other"))
        .drop("blocks_met", "other")
    )
    schema = f"{tiles.drop('sketch').schema.toDDL()}, partners array<short>"
    candidates = stage(
        partition_by_tile(tiles).mapInArrow(partial(screen_tiles, matcher), schema)
    )
    with_payloads = partition_by_tile(join_salted(candidates, payloads, ["node"]))
    schema = "node long, star long, reaches long, linked long"
    return stage(with_payloads.mapInArrow(partial(confirm_tiles, matcher), schema))


def _split_into_blocks(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Split each bucket with several stars into blocks, numbering the largest star's blocks last."""
    block_fraction = F.greatest(F.col("bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_ITEMS))
    loads = stars.select(
        "node", "star", F.least(block_fraction, F.lit(1.0)).alias("load")
    )
    members = stage(members.drop("centrality").join(loads.hint("merge"), "node"))
    buckets = materialize(
        members.groupBy(*_BUCKET_KEYS, "star")
        .agg(F.sum("load").alias("load"), F.count("*").alias("count"))
        .groupBy(_BUCKET_KEYS)
        .agg(
            F.max(F.struct("load", "star", "count")).alias("main"),
            F.sum("load").alias("total"),
            F.sum("count").alias("count"),
        )
    )
    num_other_blocks = F.ceil(F.col("total") - F.col("main.load"))
    num_main_blocks = F.ceil("main.load")
    is_main = F.col("star") == F.col("main.star")
    node_hash = F.xxhash64("node")
    block = F.when(
        is_main, num_other_blocks + F.pmod(node_hash, num_main_blocks)
    ).otherwise(F.pmod(node_hash, num_other_blocks))
    multi_star_buckets = buckets.filter("count > main.count")
    return join_salted(
        members, multi_star_buckets, _BUCKET_KEYS, key_counts=buckets
    ).select(
        *_BUCKET_KEYS,
        "node",
        block.alias("block"),
        F.when(is_main, num_other_blocks)
        .otherwise(num_other_blocks + num_main_blocks)
        .alias("blocks_met"),
    )


def _select_leaders(items: DataFrame, stars: DataFrame, links: DataFrame) -> DataFrame:
    star_roots = connected_components(links.select("star", "reaches")).toDF(
        "star", "root"
    )
    node_roots = join_salted(stars.select("node", "star"), star_roots, ["star"], "left")
    components = stage(
        items.join(node_roots.hint("merge"), "node", "left").select(
            "node", "digest", "id", F.coalesce("root", "star", "node").alias("root")
        )
    )
    leader = F.min(_build_row_key(F.col("id"), F.col("digest")))
    return with_group_totals(components, ["root"], leader=leader).select(
        "node", "digest", "leader"
    )


def _link_counts(items: DataFrame, stars: DataFrame, links: DataFrame) -> DataFrame:
    """Count each item's links: the other rows in its star, plus the matches found in tiles."""
    star_sizes = with_group_totals(stars, ["star"], together=F.sum("copies")).select(
        "node", "together"
    )
    cross_star_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    count = F.coalesce("together", "copies") - 1 + F.coalesce("linked", F.lit(0))
    return (
        items.join(star_sizes.hint("merge"), "node", "left")
        .join(cross_star_counts.hint("merge"), "node", "left")
        .select(
            "node",
            F.when(F.col("sketch").isNull(), 0).otherwise(count).alias("n_links"),
        )
    )
