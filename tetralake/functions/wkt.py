"""Well-known text (WKT) parsing for 2D POINT, LINESTRING and POLYGON geometries.

A geometry is a struct holding its `kind`, `parts` and bounding box. A point has one part with one
vertex, a linestring has one part, and a polygon has its shell followed by its holes. EMPTY and
MULTI geometries, 3D coordinates, non-finite numbers and unclosed rings are treated as invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tetralake.functions.binding import let_sql

VERTICES_TYPE = "array<struct<x: double, y: double>>"
GEOMETRY_TYPE = f"""struct<kind: string, parts: array<{VERTICES_TYPE}>,
    xmin: double, ymin: double, xmax: double, ymax: double>"""

# Possessive quantifiers keep matching linear and avoid stack overflows for any number of vertices.
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+"
_VERTEX = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_RING = rf"\s*+\({_VERTEX}(?:,{_VERTEX}){{3,}}+\)\s*+"
_POINT = rf"point\s*+\({_VERTEX}\)"
_LINE = rf"linestring\s*+\({_VERTEX}(?:,{_VERTEX})++\)"
_POLYGON = rf"polygon\s*+\({_RING}(?:,{_RING})*+\)"
_COORDINATES = r"([^\s,]++)\s++([^\s,]++)"


def _matches(wkt: str, *patterns: str) -> str:
    return rf"{wkt} RLIKE r'(?i)\A\s*+(?:{'|'.join(patterns)})\s*+\z'"


def _extract_coordinates(point_wkt: str) -> str:
    return rf"CAST(regexp_extract_all({point_wkt}, r'[-+.0-9][-+.0-9eE]*+', 0) AS array<double>)"


def try_parse_sql(wkt: str) -> str:
    """Build SQL that parses the expression `wkt` into a geometry, or null if it is invalid."""
    xs, ys = (
        f"regexp_extract_all(part_text, r'{_COORDINATES}', {axis})" for axis in (1, 2)
    )
    parts = rf"""transform(regexp_extract_all({wkt}, r'\(([^()]++)\)', 1),
        part_text -> CAST(arrays_zip({xs}, {ys}) AS {VERTICES_TYPE}))"""
    geometry = f"""named_struct(
        'kind', upper(regexp_extract({wkt}, '[A-Za-z]+', 0)), 'parts', read_parts,
        'xmin', array_min(vertices.x), 'ymin', array_min(vertices.y),
        'xmax', array_max(vertices.x), 'ymax', array_max(vertices.y))"""
    geometry = let_sql(
        "read_parts", parts, let_sql("vertices", "flatten(read_parts)", geometry)
    )
    point = """named_struct('kind', 'POINT', 'parts', array(array(struct(xy[0] AS x, xy[1] AS y))),
        'xmin', xy[0], 'ymin', xy[1], 'xmax', xy[0], 'ymax', xy[1])"""
    point = let_sql("xy", _extract_coordinates(wkt), point)
    is_valid = """greatest(-parsed.xmin, -parsed.ymin, parsed.xmax, parsed.ymax) < double('inf')
        AND (parsed.kind != 'POLYGON'
             OR forall(parsed.parts, ring -> ring[0] = element_at(ring, -1)))"""
    parsed = f"""CASE WHEN {_matches(wkt, _POINT)} THEN {point}
        WHEN {_matches(wkt, _LINE, _POLYGON)} THEN {geometry} END"""
    return let_sql("parsed", parsed, f"IF({is_valid}, parsed, NULL)")


def parse_sql(wkt: str) -> str:
    """Like `try_parse_sql`, but invalid WKT fails the query. Null input returns null."""
    error_expr = f"raise_error(concat('Invalid WKT: ', {wkt}))"
    return f"IF({wkt} IS NULL, NULL, coalesce({try_parse_sql(wkt)}, {error_expr}))"


def parse_wkt(column: str, strict: bool = False) -> Column:
    """Parse the named WKT column. Invalid input returns null, or raises an error if `strict`."""
    return F.expr(parse_sql(column) if strict else try_parse_sql(column))


def point_coordinates(column: str) -> Column:
    """Return `[x, y]` for a POINT, otherwise null. A lambda-free fast path for the common case.

    Numbers that overflow a double become infinite; callers must reject them.
    """
    return F.expr(
        f"IF({_matches(column, _POINT)}, {_extract_coordinates(column)}, NULL)"
    )
