"""Spatial functions for SQL and DataFrames that expand to built-in expressions.

After `register_spatial_functions(spark)`, call `st_geomfromwkt`, `try_st_geomfromwkt`,
`st_within`, `st_intersects` and `st_distance` from SQL, or from DataFrames via `F.call_function`.
Coordinates are planar, and a null geometry yields null. When one geometry is constant,
`prepared.PreparedGeometry` returns the same results faster.
"""

from pyspark.sql import SparkSession

from tetralake.functions import planar
from tetralake.functions.binding import let_sql
from tetralake.functions.wkt import GEOMETRY_TYPE, parse_sql, try_parse_sql

_WITHIN_SQL = f"""CASE
    WHEN a IS NULL OR b IS NULL THEN NULL
    WHEN a.kind != 'POINT' OR b.kind != 'POLYGON' THEN raise_error(
        concat('st_within takes a POINT and a POLYGON, not a ', a.kind, ' and a ', b.kind))
    WHEN NOT {planar.boxes_intersect("a", "b")} THEN false
    ELSE {planar.locate("a.xmin", "a.ymin", planar.segments("b.parts"))} = {planar.INSIDE} END"""


def _with_segments(body: str) -> str:
    inner = let_sql("b_segments", planar.segments("b.parts"), body)
    return let_sql("a_segments", planar.segments("a.parts"), inner)


def _encloses_part(outer: str, inner: str) -> str:
    location = planar.locate("enclosed[0].x", "enclosed[0].y", f"{outer}_segments")
    return f"""({outer}.kind = 'POLYGON'
        AND exists({inner}.parts, enclosed -> {location} = {planar.INSIDE}))"""


def _vertex_gap(source: str, target: str) -> str:
    distance = planar.segment_distance("vertex.x", "vertex.y", "s")
    return f"""array_min(transform(flatten({source}.parts),
        vertex -> array_min(transform({target}_segments, s -> {distance}))))"""


# If no segments intersect, geometries intersect only when one encloses a whole part of the other.
_SHARES_POINT_SQL = f"""({_encloses_part("b", "a")} OR {_encloses_part("a", "b")}
    OR exists(a_segments, s -> exists(b_segments, t -> {planar.segments_intersect("s", "t")})))"""

_INTERSECTS_SQL = f"""CASE
    WHEN a IS NULL OR b IS NULL THEN NULL
    WHEN NOT {planar.boxes_intersect("a", "b")} THEN false
    ELSE {_with_segments(_SHARES_POINT_SQL)} END"""

_MIN_DISTANCE_SQL = f"""IF({planar.boxes_intersect("a", "b")} AND {_SHARES_POINT_SQL}, 0D,
    least({_vertex_gap("a", "b")}, {_vertex_gap("b", "a")}))"""

_DISTANCE_SQL = f"""CASE
    WHEN a IS NULL OR b IS NULL THEN NULL
    WHEN a.kind = 'POINT' AND b.kind = 'POINT' THEN hypot(a.xmin - b.xmin, a.ymin - b.ymin)
    ELSE {_with_segments(_MIN_DISTANCE_SQL)} END"""

_GEOMETRY_PAIR_PARAMS = f"a {GEOMETRY_TYPE}, b {GEOMETRY_TYPE}"

_FUNCTION_DEFINITIONS = {
    "try_st_geomfromwkt": ("wkt string", GEOMETRY_TYPE, try_parse_sql("wkt")),
    "st_geomfromwkt": ("wkt string", GEOMETRY_TYPE, parse_sql("wkt")),
    "st_within": (_GEOMETRY_PAIR_PARAMS, "boolean", _WITHIN_SQL),
    "st_intersects": (_GEOMETRY_PAIR_PARAMS, "boolean", _INTERSECTS_SQL),
    "st_distance": (_GEOMETRY_PAIR_PARAMS, "double", _DISTANCE_SQL),
}


def register_spatial_functions(spark: SparkSession) -> None:
    """Register the spatial SQL functions in this session. Repeated calls are cheap.

    - `st_geomfromwkt(text)` fails on invalid WKT; `try_st_geomfromwkt(text)` returns null.
    - `st_within(point, polygon)` is true strictly inside; the boundary and holes are outside.
    - `st_intersects(a, b)` is true when any two geometries share a point; touching counts.
    - `st_distance(a, b)` is the shortest Euclidean distance between any two geometries.
    """
    if all(map(spark.catalog.functionExists, _FUNCTION_DEFINITIONS)):
        return
    for name, (parameters, return_type, body) in _FUNCTION_DEFINITIONS.items():
        signature = f"{name}({parameters}) RETURNS {return_type}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
