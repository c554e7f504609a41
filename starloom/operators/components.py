"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.operators.joins import skew_safe_join
from starloom.sources.scratch import ScratchDir, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with the smallest node of its ``component``.

    Self-loops and edges with a null endpoint are ignored.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", until every component is a star. Neither step increases the edge count,
    and a chain of n nodes takes about log n iterations. Neighbours are only aggregated with ``min``,
    so high-degree nodes do not become a bottleneck.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        oriented_edges = edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        oriented_edges = scratch.hold(oriented_edges.distinct())
        while not _is_star_forest(oriented_edges):
            oriented_edges = scratch.hold(_small_star(_large_star(oriented_edges)))
        leaves = oriented_edges.selectExpr("high AS node", "low AS component")
        roots = oriented_edges.select("low").distinct().select("low", "low")
        return materialize(leaves.union(roots))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_safe_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(1) > 1 AS is_tangled")
    )
    return not node_flags.filter("is_tangled").count()
