"""Approximate nearest neighbours: collision counting in an index that is divided by position.

A tree of median cuts along the first directions divides space into cells, and each cell is stored
as one or more segments; see ``collisions.py``. A query first searches one segment of its own cell.
The neighbours found there bound its radius, and it goes on only to the cells within that reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import batch_udf, sizes_to_bounds, list_column
from quoteloom.llm.collisions import (
    SEGMENT_SCHEMA,
    Segment,
    collision_threshold,
    projected_offsets,
    build_segment,
)
from quoteloom.llm.frames import sample_by_hash, long_array
from quoteloom.llm.vectors import (
    as_matrix,
    random_rotations,
    count_and_dimension,
    valid_vector_or_null,
)
from quoteloom.operators.ordering import top_n_per_group
from quoteloom.sources.scratch import stage

_SAMPLES_PER_CELL = 8
_QUERIES_PER_BATCH = 256
_TASK_KEYS = ("cell", "piece", "block")


@dataclass(frozen=True)
class CellTree:
    """A tree with a level for each direction. Node ``i`` leads to ``2 * i`` and ``2 * i + 1``."""

    directions: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, directions: np.ndarray) -> CellTree:
        """Cut each node at the median of the sampled vectors that reach it."""
        cuts = np.zeros(2 ** directions.shape[1])
        node = np.ones(len(sample), np.int64)
        for places in (sample @ directions).T:
            medians = pd.Series(places).groupby(node).median()
            cuts[medians.index] = medians
            node = 2 * node + (places > cuts[node])
        return cls(directions, cuts)

    def of(self, vectors: pa.Array) -> pa.Array:
        """The cell of each vector."""
        node = np.ones(len(vectors), np.int64)
        for places in (as_matrix(vectors, len(self.directions)) @ self.directions).T:
            node = 2 * node + (places > self.cuts[node])
        return pa.array(node - len(self.cuts))

    def near(self, queries: pa.StructArray) -> pa.Array:
        """For each ``embedding``, the cells that its projection is within ``reach`` of."""
        places = (
            as_matrix(queries.field("embedding"), len(self.directions))
            @ self.directions
        )
        found = []
        for place, reach in zip(places, queries.field("reach").to_numpy()):
            # Rounding may put copies of a vector that lies on a cut on either side of it.
            reach += 1e-12 * np.abs(place).max(initial=0)
            node, gap = np.ones(1, np.int64), np.zeros(1)
            for along in place:
                beyond = np.outer([1, -1], along - self.cuts[node]).clip(min=0)
                node = np.stack([2 * node, 2 * node + 1])
                gap = np.hypot(gap, beyond)
                node, gap = node[gap <= reach], gap[gap <= reach]
            found.append(node - len(self.cuts))
        return list_column(
            np.concatenate(found), sizes_to_bounds(np.array(list(map(len, found))))
        )


@dataclass(frozen=True)
class Index:
    """The ``directions`` as columns, and a stored table of segments: ``pieces`` for each cell."""

    directions: np.ndarray
    cells: CellTree
    pieces: np.ndarray
    segments: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    projections: int = 192,
    segment_rows: int = 2048,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> Index:
    """Index every usable vector. The cuts are fitted on at most ``sample_rows`` of them.

    A cell with well over ``segment_rows``, such as one full of copies, is split by id.

    Rows take no part if they lack an id, or if their vector is null, empty or zero, or has a null
    or non-finite component. Rows that repeat an id count once, with the least of their vectors.
    Shorter vectors are padded with zeros. Other columns are ignored.
    """
    rows = _deduplicate_by_id(vectors)
    count, dimension = count_and_dimension(rows)
    rotations = random_rotations(dimension, projections, seed)
    directions = np.hstack(rotations)[:, :projections] * math.sqrt(dimension)

    wanted = min(count / segment_rows, sample_rows / _SAMPLES_PER_CELL)
    depth = math.ceil(math.log2(max(wanted, 1)))
    keyed = rows.select(F.xxhash64("vec_id").alias("key"), "embedding")
    drawn = sample_by_hash(
        keyed, min(sample_rows, 128 * (2**depth - 1)), count
    ).toArrow()
    cells = CellTree.fit(
        as_matrix(drawn["embedding"], dimension), directions[:, :depth]
    )
    placed = rows.withColumn("cell", batch_udf(cells.of, "long")("embedding"))
    pieces = _splits_per_cell(placed, cells, 1.5 * segment_rows)

    def sort_members(key: tuple, members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        matrix = as_matrix(members["embedding"], dimension)
        segment = build_segment(members["vec_id"].to_numpy(), matrix, directions)
        return pa.Table.from_pylist(
            [{"cell": key[0].as_py(), "piece": key[1].as_py(), **segment}]
        )

    grouped = placed.withColumn("piece", _assign_split(pieces, "piece")).groupBy(
        "cell", "piece"
    )
    segments = grouped.applyInArrow(
        sort_members, f"cell long, piece long, {SEGMENT_SCHEMA}"
    )
    return Index(directions, cells, pieces, stage(segments))


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    *,
    miss_probability: float = 0.05,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance of the originals in double precision, and ties go to the
    smaller id. Each true neighbour is missed with at most about ``miss_probability``. A query never
    finds its own id, and gets all other vectors if there are at most ``k``. Queries follow the
    rules of ``build_index``, and may not be longer than the indexed vectors. If either table is
    empty, so is the result. A task holds one segment and about ``block_rows`` queries.
    """
    asked = _deduplicate_by_id(queries)
    directions = index.directions
    cells = index.cells
    if not index.pieces.any():
        asked = asked.limit(0)
    elif (dimension := count_and_dimension(asked)[1]) > len(directions):
        raise ValueError(f"the index has {len(directions)} dimensions, not {dimension}")
    # Leaving out cells and counting collisions each get half of the allowed misses.
    needed = collision_threshold(directions, miss_probability / 2)
    lengths = np.linalg.norm(projected_offsets(cells.directions), axis=1)
    stretch = float(np.quantile(lengths, 1 - miss_probability / 2))

    def search_block(segments: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(directions, needed, k, segments, block)

    def nearest(found: DataFrame) -> DataFrame:
        ranked = top_n_per_group(found, "rank", ["query_id"], ["score", "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    at_home = asked.withColumn(
        "cell", batch_udf(cells.of, "long")("embedding")
    ).withColumns(
        {"piece": _assign_split(index.pieces, "piece"), "limit": F.lit(math.inf)}
    )
    first = _probe_segments(index, at_home, block_rows, search_block)
    if index.pieces.tolist() in ([0], [1]):
        return nearest(first)
    first = stage(first)
    onward = plan_additional_probes(index, at_home, first, k, stretch)
    return nearest(
        first.union(_probe_segments(index, onward, block_rows, search_block))
    )


def plan_additional_probes(
    index: Index, at_home: DataFrame, found: DataFrame, k: int, stretch: float
) -> DataFrame:
    """One row for each query and each further segment that may hold one of its neighbours."""
    kth = F.when(F.count("*") >= k, F.max("score")).alias("limit")
    limits = found.groupBy(F.col("query_id").alias("vec_id")).agg(kth)
    around = F.struct("embedding", (F.col("limit") * stretch).alias("reach"))
    routes = (
        at_home.select("vec_id", "embedding", F.struct("cell", "piece").alias("home"))
        .join(limits.hint("merge"), "vec_id", "left")
        .withColumn("limit", F.coalesce("limit", F.lit(math.inf)))
        .withColumn("cell", batch_udf(index.cells.near, "array<long>")(around))
    )
    return (
        stage(routes)
        .withColumn("cell", F.explode("cell"))
        .withColumn("piece", _explode_splits(index.pieces))
        .filter(F.struct("cell", "piece") != F.col("home"))
        .drop("home")
    )


def _probe_segments(
    index: Index, visits: DataFrame, block_rows: int, search_block: Callable
) -> DataFrame:
    """Bring each segment together with its visitors, in blocks of a bounded size."""
    blocks = _splits_per_cell(
        visits, index.cells, block_rows * index.pieces.clip(min=1)
    )
    segments = index.segments.filter(long_array(blocks.tolist())[F.col("cell")] > 0)
    return (
        segments.withColumn("block", _explode_splits(blocks))
        .groupBy(*_TASK_KEYS)
        .cogroup(
            visits.withColumn("block", _assign_split(blocks, "block")).groupBy(
                *_TASK_KEYS
            )
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        valid_vector_or_null(F.col("embedding")).alias("vector"),
    )
    return stage(
        rows.dropna().groupBy("vec_id").agg(F.min("vector").alias("embedding"))
    )


def _splits_per_cell(
    rows: DataFrame, cells: CellTree, lot_rows: np.ndarray | float
) -> np.ndarray:
    cell, count = (
        column.to_numpy() for column in rows.groupBy("cell").count().toArrow().columns
    )
    return np.ceil(np.bincount(cell, count, len(cells.cuts)) / lot_rows).astype(
        np.int64
    )


def _split_count(lots: np.ndarray) -> Column:
    return long_array(lots.clip(min=1).tolist())[F.col("cell")]


def _assign_split(lots: np.ndarray, salt: str) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), _split_count(lots))


def _explode_splits(lots: np.ndarray) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), _split_count(lots) - 1))


def _search_block(
    directions: np.ndarray, needed: int, k: int, segments: pa.Table, block: pa.Table
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    found = []
    for stored in segments.drop_columns(list(_TASK_KEYS)).to_pylist():
        segment = Segment(**stored)
        for batch in block.to_batches(_QUERIES_PER_BATCH):
            ids = batch["vec_id"].to_numpy()
            limits = batch["limit"].to_numpy()
            queries = as_matrix(batch["embedding"], len(directions))
            centres = queries @ directions
            distances = segment.verified_distances(
                ids, queries, centres, needed, k, limits
            )
            nearest = distances.argsort(axis=1, kind="stable")[:, :k]
            scores = np.take_along_axis(distances, nearest, axis=1)
            query, place = np.nonzero(scores <= limits[:, None])
            columns = [
                ids[query],
                segment.ids[nearest[query, place]],
                scores[query, place],
            ]
            found.append(pa.record_batch(columns, schema))
    return pa.Table.from_batches(found, schema)
