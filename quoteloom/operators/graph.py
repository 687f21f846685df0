"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.sources.scratch import materialize, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's minimum node as ``root``.

    Uses the alternating star contraction of Kiveris et al. (2014). A long chain needs only a
    logarithmic number of iterations, and no node's adjacency list is ever collected in one place.
    """
    directed_edges = stage(
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = _small_star(_large_star(directed_edges))
    return directed_edges.union(directed_edges.select("root", "root").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every component is a star: any node with a smaller neighbour has degree 1."""
    is_inner = F.expr("count(*) > 1 AND min(neighbour) < node")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("least(node, min(neighbour))"))
    )
    joined = join_lookup(edges, min_neighbours.toDF("root", "least"), ["root"])
    return materialize(joined.selectExpr("node", "least AS root").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    rewired_edges = (
        join_lookup(edges, min_neighbours, ["node"])
        .filter("root <> least")
        .select("root", "least")
    )
    return stage(min_neighbours.union(rewired_edges).toDF("node", "root").distinct())
