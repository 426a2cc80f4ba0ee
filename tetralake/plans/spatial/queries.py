"""Spatial queries over the tables `geo_features` and `geo_zones`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.operators.relational import spread
from tetralake.operators.spatial import density, joins, shapes
from tetralake.operators.spatial.nearest_lines import find_nearest_lines
from tetralake.operators.spatial.nearest_points import find_nearest_points
from tetralake.plans.inputs import build_zone_index
from tetralake.plans.spatial import jobs
from tetralake.sources.tables import load

STUDY_AREA = "POLYGON((0 0, 0 5, 5 5, 5 0, 0 0))"
ORIGIN = "POINT(0 0)"
NEIGHBOUR_RADIUS = 0.015625


def _load_layer(spark: SparkSession, sf_dir: str, layer: str) -> DataFrame:
    features = load(spark, sf_dir, "geo_features")
    return spread(features.filter(F.col("layer") == layer).select("id", "wkt"))


def _load_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return shapes.get_valid_points(load(spark, sf_dir, "geo_features"))


def _load_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return shapes.get_valid_lines(load(spark, sf_dir, "geo_features"))


def point_area_report(
    spark: SparkSession, sf_dir: str, polygon: str = STUDY_AREA, origin: str = ORIGIN
) -> DataFrame:
    """Flag whether each point is inside `polygon` and compute its distance from `origin`."""
    return jobs.report_points(_load_layer(spark, sf_dir, "points"), polygon, origin)


def line_area_report(
    spark: SparkSession, sf_dir: str, polygon: str = STUDY_AREA
) -> DataFrame:
    """Parse each line and flag whether it crosses, touches or lies within `polygon`."""
    return jobs.report_lines(_load_layer(spark, sf_dir, "lines"), polygon)


def closest_points_topk(
    spark: SparkSession,
    sf_dir: str,
    polygon: str = STUDY_AREA,
    origin: str = ORIGIN,
    count: int = 100,
) -> DataFrame:
    """Return the `count` points inside `polygon` nearest to `origin`, ranked by distance."""
    return jobs.find_nearest_points_within(
        _load_layer(spark, sf_dir, "points"), polygon, origin, count
    )


def geo_from_wkt(spark: SparkSession, sf_dir: str, strict: bool = False) -> DataFrame:
    """Validate each feature and zone, and return its geometry type, size and bounding box.

    With `strict`, invalid non-null WKT fails the query instead of being flagged.
    """
    features = load(spark, sf_dir, "geo_features").selectExpr(
        "'feature' AS origin", "id", "wkt"
    )
    zones = load(spark, sf_dir, "geo_zones").selectExpr(
        "'zone' AS origin", "zone_id AS id", "wkt"
    )
    feature_summaries = shapes.describe_geometries(spread(features), strict).distinct()
    return feature_summaries.unionByName(
        shapes.describe_geometries(spread(zones), strict)
    )


def geo_distance(
    spark: SparkSession, sf_dir: str, target: str = STUDY_AREA
) -> DataFrame:
    """Compute each valid feature's distance to the `target` geometry; 0 if they intersect."""
    features = spread(load(spark, sf_dir, "geo_features").select("id", "wkt"))
    return shapes.compute_distances_to(features, target).distinct()


def join_spatial_within(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each point to the zones that strictly contain it."""
    return (
        build_zone_index(spark, sf_dir)
        .within(_load_points(spark, sf_dir))
        .select("point_id", "zone_id")
    )


def join_spatial_intersects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each line to the zones it intersects."""
    return joins.find_line_zone_intersections(
        _load_lines(spark, sf_dir), build_zone_index(spark, sf_dir)
    )


def zone_feature_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count interior points, boundary points and intersecting lines per zone."""
    return joins.count_features_per_zone(
        _load_points(spark, sf_dir),
        _load_lines(spark, sf_dir),
        build_zone_index(spark, sf_dir),
    )


def points_outside_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find points not contained in any zone, to identify coverage gaps."""
    return joins.find_uncovered_points(
        _load_points(spark, sf_dir), build_zone_index(spark, sf_dir)
    )


def zone_overlap_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the pairs of zones that overlap, touch or contain each other."""
    return joins.find_overlapping_zones(build_zone_index(spark, sf_dir))


def point_neighbour_counts(
    spark: SparkSession, sf_dir: str, radius: float = NEIGHBOUR_RADIUS
) -> DataFrame:
    """Count each point's neighbours within `radius`, and those with identical coordinates."""
    return density.count_neighbours(_load_points(spark, sf_dir), radius)


def point_density_clusters(
    spark: SparkSession,
    sf_dir: str,
    radius: float = NEIGHBOUR_RADIUS,
    min_points: int = 4,
) -> DataFrame:
    """Cluster points by density (DBSCAN), labelling each as core, border or noise."""
    return density.find_density_clusters(
        _load_points(spark, sf_dir), radius, min_points
    )


def point_nearest_neighbours(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Find the `k` nearest neighbours of each point, with no distance limit."""
    return find_nearest_points(_load_points(spark, sf_dir), k)


def point_nearest_line(
    spark: SparkSession, sf_dir: str, max_distance: float = 0.25
) -> DataFrame:
    """Match each point to the nearest line within `max_distance`."""
    return find_nearest_lines(
        _load_points(spark, sf_dir), _load_lines(spark, sf_dir), max_distance
    )
