"""Reachability and connected components, each in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.operators.relational import skew_join
from tetralake.sources.scratch import Workspace, materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return `(src, dst, depth)` for every reachable node pair, given `(src, dst)` edges.

    Each iteration doubles the maximum depth by extending only the longest known paths, so a chain
    of 1,000 edges takes ten iterations. Cycles are allowed; pairs with `src == dst` are excluded.
    """
    workspace = Workspace()
    not_self_loop = F.col("src") != F.col("dst")
    paths = (
        edges.select("src", "dst", F.lit(1).alias("depth"))
        .filter(not_self_loop)
        .distinct()
    )
    paths, max_depth = workspace.keep(paths), 1
    while not (frontier := paths.filter(F.col("depth") == max_depth)).isEmpty():
        prefixes = frontier.select("src", F.col("dst").alias("via"))
        suffixes = paths.withColumnRenamed("src", "via")
        extended = skew_join(prefixes, suffixes, ["via"]).select(
            "src", "dst", F.col("depth") + max_depth
        )
        grouped = paths.union(extended).filter(not_self_loop).groupBy("src", "dst")
        paths = workspace.advance(paths, grouped.agg(F.min("depth").alias("depth")))
        max_depth = 2 * max_depth
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every endpoint of the undirected `(src, dst)` edges.

    The component id is its smallest node. The algorithm alternates large-star and small-star steps
    (Kiveris et al., 2014) until every component is a star. The edge count never grows, and
    adjacency lists are never collected: each step is a partial min aggregation and a many-to-one
    join.
    """
    with Workspace() as workspace:
        oriented_edges = edges.selectExpr(
            "greatest(src, dst) AS node", "least(src, dst) AS lower"
        )
        oriented_edges = workspace.keep(oriented_edges)
        while not _is_star_forest(oriented_edges):
            oriented_edges = workspace.advance(
                oriented_edges, _small_star(_large_star(oriented_edges))
            )
        endpoints = oriented_edges.select(
            F.explode(F.array("node", "lower")).alias("node"), "lower"
        )
        return materialize(
            endpoints.groupBy("node").agg(F.min("lower").alias("component"))
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = skew_join(edges, min_neighbours, ["lower"], "left")
    return joined.select("node", F.coalesce("least", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node to its minimum neighbour and reconnect its other smaller neighbours there."""
    joined = skew_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(lower = least, node, lower) AS node", "least AS lower"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    both_directions = "inline(array(struct(node, lower AS other), struct(lower AS node, node AS other)))"
    neighbours = (
        edges.filter("node != lower").selectExpr(both_directions).groupBy("node")
    )
    bounds = neighbours.agg(
        F.min("other").alias("least"), F.max("other").alias("greatest")
    )
    return bounds.filter("least < node AND least < greatest").count() == 0
