"""Neighbour counts and density clustering. Coincident points are aggregated into a weighted location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.operators.graphs import connected_components
from tetralake.operators.relational import skew_join
from tetralake.operators.spatial.proximity import (
    CellSizes,
    round_up_cell_side,
    assign_cells,
    sum_weights_within_radius,
)
from tetralake.sources.scratch import materialize


def count_neighbours(
    points: DataFrame, radius: float, cell_sizes: CellSizes = CellSizes()
) -> DataFrame:
    """Count the other points within `radius` of each point, as `(point_id, neighbours, same_place)`."""
    points = materialize(points)
    locations = materialize(_aggregate_by_location(points))
    labelled = locations.selectExpr(
        "x", "y", "weight", "place_id AS source", "0L AS target"
    )
    nearby_weights = sum_weights_within_radius(labelled, radius, cell_sizes).selectExpr(
        "source AS place_id", "weight AS near"
    )
    return skew_join(
        points, locations.join(nearby_weights, "place_id"), ["x", "y"]
    ).selectExpr("point_id", "near - 1 AS neighbours", "weight - 1 AS same_place")


def find_density_clusters(
    points: DataFrame,
    radius: float,
    min_points: int,
    cell_sizes: CellSizes = CellSizes(),
) -> DataFrame:
    """Return `(point_id, role, cluster_id)` using exact DBSCAN (Ester et al., 1996).

    A point is 'core' if at least `min_points` points, including itself, lie within `radius`.
    Connected core points form a cluster, identified by its smallest core id. A non-core point
    within `radius` of a core point is 'border' and takes the smallest such cluster id. All other
    points are 'noise'.
    """
    points = materialize(points)
    locations = materialize(
        _with_representatives(_aggregate_by_location(points), radius, min_points)
    )
    labelled = locations.selectExpr(
        "x", "y", "weight", "unit AS source", "unit AS target"
    )
    dense_self_links = (
        locations.filter("packed").select("unit", "unit", F.lit(min_points)).distinct()
    )
    links = sum_weights_within_radius(
        labelled, radius, cell_sizes, any_witness=True
    ).union(dense_self_links)
    links = materialize(links)

    nearby_weights = links.groupBy("source").agg(F.sum("weight").alias("near"))
    cores = materialize(
        nearby_weights.filter(F.col("near") >= min_points).select("source")
    )
    core_links = links.filter("source < target").join(cores, "source", "left_semi")
    core_links = core_links.join(cores.toDF("target"), "target", "left_semi").select(
        "source", "target"
    )
    edges = core_links.union(cores.select("source", "source")).toDF("src", "dst")
    clusters = connected_components(edges)

    borders = (
        links.join(cores, "source", "left_anti")
        .join(clusters.withColumnRenamed("node", "target"), "target")
        .groupBy("source")
        .agg(F.lit("border"), F.min("component"))
    )
    core_roles = clusters.selectExpr(
        "node AS unit", "'core' AS role", "component AS cluster_id"
    )
    clustered = skew_join(
        locations.select("x", "y", "unit"), core_roles.union(borders), ["unit"]
    )
    return skew_join(points, clustered, ["x", "y"], "left").selectExpr(
        "point_id", "coalesce(role, 'noise') AS role", "cluster_id"
    )


def _aggregate_by_location(points: DataFrame) -> DataFrame:
    aggregations = F.min("point_id").alias("place_id"), F.count("*").alias("weight")
    return points.groupBy("x", "y").agg(*aggregations)


def _with_representatives(
    locations: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Assign each location a representative `unit`, identified by the unit's smallest point id.

    If a cell's diagonal is within the radius and it has at least `min_points` points, they are all
    core points of the same cluster (Gan and Tao, 2015). Such a dense cell is flagged `packed` and
    collapsed into one unit; every other location is its own unit. This bounds the number of
    neighbouring units regardless of data density.
    """
    cell_locations = assign_cells(locations, round_up_cell_side(radius / 1.5) / 2)
    cells = cell_locations.groupBy("cell_x", "cell_y").agg(
        F.min("place_id").alias("first_id"), F.sum("weight").alias("points")
    )
    dense_cells = cells.filter(F.col("points") >= min_points)
    return skew_join(
        cell_locations, dense_cells, ["cell_x", "cell_y"], "left"
    ).selectExpr(
        "x",
        "y",
        "weight",
        "coalesce(first_id, place_id) AS unit",
        "first_id IS NOT NULL AS packed",
    )
