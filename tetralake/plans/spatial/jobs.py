"""Area reports over a temporary view, parameterized by a polygon that is prepared once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.functions.geometry import register_spatial_functions
from tetralake.functions.prepared import PreparedGeometry
from tetralake.functions.wkt import parse_wkt
from tetralake.operators.relational import with_computed
from tetralake.operators.spatial.shapes import with_coordinates
from tetralake.sources.stored import checked_name


def report_points(
    points: DataFrame, polygon: str, origin: str, view_name: str = "points"
) -> DataFrame:
    """Flag whether each point is strictly inside `polygon` and compute its distance from `origin`.

    Registers the `(id, wkt)` rows as the temporary view `view_name`. Both computed columns are
    null unless `wkt` is a valid POINT.
    """
    polygon_geom, origin_geom = (
        PreparedGeometry(points.sparkSession, wkt) for wkt in (polygon, origin)
    )
    return with_coordinates(_register_spatial_view(points, view_name)).selectExpr(
        "id",
        "wkt",
        f"{polygon_geom.contains('x', 'y')} AS within_polygon",
        f"{origin_geom.point_distance('x', 'y')} AS distance_from_origin",
    )


def report_lines(lines: DataFrame, polygon: str, view_name: str = "lines") -> DataFrame:
    """Extract each line's vertices and flag whether it intersects `polygon`.

    Registers the `(id, wkt)` rows as the temporary view `view_name`. Both computed columns are
    null unless `wkt` is a valid LINESTRING.
    """
    intersects_expr = PreparedGeometry(lines.sparkSession, polygon).intersects("shape")
    return with_computed(
        _register_spatial_view(lines, view_name), "shape", parse_wkt("wkt")
    ).selectExpr(
        "id",
        "wkt",
        "IF(shape.kind = 'LINESTRING', shape.parts[0], NULL) AS line",
        f"IF(shape.kind = 'LINESTRING', {intersects_expr}, NULL) AS intersects_polygon",
    )


def find_nearest_points_within(
    points: DataFrame, polygon: str, origin: str, k: int
) -> DataFrame:
    """Return `(rank, point_id, distance)` for the `k` points in `polygon` nearest to `origin`."""
    points_within = report_points(points, polygon, origin).filter("within_polygon")
    distances = points_within.selectExpr(
        "id AS point_id", "distance_from_origin AS distance"
    ).distinct()
    # Each task keeps a local top k, and at most `k` rows reach the aggregation.
    top_k = distances.orderBy("distance", "point_id").limit(k)
    ranked = top_k.agg(
        F.expr("sort_array(collect_list((distance, point_id))) AS ranked")
    )
    return ranked.selectExpr("posexplode(ranked) AS (nth, found)").selectExpr(
        "nth + 1 AS rank", "found.point_id", "found.distance"
    )


def _register_spatial_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register the spatial functions and a temporary view of `df`; return its `id` and `wkt`."""
    register_spatial_functions(df.sparkSession)
    df.createOrReplaceTempView(checked_name(view_name))
    return df.sparkSession.sql(
        "SELECT id, wkt FROM IDENTIFIER(:view)", args={"view": view_name}
    )
