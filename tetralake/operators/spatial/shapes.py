"""Parse WKT rows into the typed points, lines, zones and segments used by the spatial operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.functions import planar
from tetralake.functions.prepared import PreparedGeometry
from tetralake.functions.wkt import parse_wkt, point_coordinates
from tetralake.operators.relational import spread, with_computed

# Segments that hit this limit get longer pieces, which the grid join assigns to a coarser grid.
_MAX_PIECES = 1024


def describe_geometries(df: DataFrame, strict: bool = False) -> DataFrame:
    """Replace `wkt` with its validity, kind, size and bounding box. `strict` fails on invalid WKT."""
    passthrough_columns = [name for name in df.columns if name != "wkt"]
    return with_computed(df, "shape", parse_wkt("wkt", strict)).selectExpr(
        *passthrough_columns,
        "shape IS NOT NULL AS valid",
        "shape.kind",
        "array_size(shape.parts) AS num_parts",
        "array_size(flatten(shape.parts)) AS num_vertices",
        *(f"shape.{bound}" for bound in ("xmin", "ymin", "xmax", "ymax")),
    )


def compute_distances_to(df: DataFrame, target_wkt: str) -> DataFrame:
    """Replace each valid `wkt` with its `kind` and its shortest `distance` to `target_wkt`."""
    target = PreparedGeometry(df.sparkSession, target_wkt)
    parsed = with_computed(df, "shape", parse_wkt("wkt")).filter("shape IS NOT NULL")
    distance = F.expr(target.distance("shape")).alias("distance")
    return parsed.select("*", "shape.kind", distance).drop("wkt", "shape")


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add `x` and `y` from `wkt`; both are null unless it is a valid POINT."""
    is_finite = "greatest(abs(xy[0]), abs(xy[1])) < double('inf')"
    coordinates = {
        "x": F.expr(f"IF({is_finite}, xy[0], NULL)"),
        "y": F.expr(f"IF({is_finite}, xy[1], NULL)"),
    }
    return (
        with_computed(df, "xy", point_coordinates("wkt"))
        .withColumns(coordinates)
        .drop("xy")
    )


def get_valid_points(features: DataFrame) -> DataFrame:
    """Return distinct `(point_id, x, y)` rows for the valid POINTs in the 'points' layer."""
    raw_points = features.filter("layer = 'points'").selectExpr("id AS point_id", "wkt")
    valid_points = with_coordinates(spread(raw_points)).filter("x IS NOT NULL")
    return valid_points.select("point_id", "x", "y").distinct()


def get_valid_lines(features: DataFrame) -> DataFrame:
    """Return `line_id`, `parts` and bounding box per distinct valid LINESTRING in the 'lines' layer."""
    raw_lines = features.filter("layer = 'lines'").selectExpr("id AS line_id", "wkt")
    return _parse_geometries_of_kind(spread(raw_lines.distinct()), "LINESTRING")


def get_valid_zones(zones: DataFrame) -> DataFrame:
    """Return the rows with a valid POLYGON, replacing `wkt` with `parts` and a bounding box."""
    return _parse_geometries_of_kind(spread(zones), "POLYGON")


def _parse_geometries_of_kind(df: DataFrame, kind: str) -> DataFrame:
    parsed = with_computed(df, "shape", parse_wkt("wkt")).filter(
        F.col("shape.kind") == kind
    )
    return parsed.select("*", "shape.*").drop("wkt", "shape", "kind")


def explode_segments(geometries: DataFrame, key: str) -> DataFrame:
    """Return one `(key, segment)` row per line segment or zone edge."""
    return geometries.select(
        key, F.explode(F.expr(planar.segments("parts"))).alias("segment")
    )


def get_start_vertices(geometries: DataFrame, key: str) -> DataFrame:
    """Return one `(key, x, y)` row for the first vertex of each line or ring."""
    return geometries.selectExpr(key, "inline(transform(parts, part -> part[0]))")


def segment_extent() -> Column:
    """Return the longer side of the `segment` column's bounding box."""
    return F.expr("greatest(abs(segment.x2 - segment.x1), segment.y2 - segment.y1)")


def cover_with_boxes(
    segments: DataFrame, piece_length: float, margin: float = 0.0
) -> DataFrame:
    """Explode each `segment` into one row per piece of about `piece_length`, with the piece's `box`.

    A single bounding box fits a long diagonal segment loosely; a sequence of small boxes fits it
    tightly. Boxes are padded by `margin`. The `segment` column is unchanged, so splitting does not
    affect exact predicates.
    """
    num_pieces = F.least(
        F.greatest(F.ceil(segment_extent() / piece_length), F.lit(1)),
        F.lit(_MAX_PIECES),
    )

    def build_bounds(axis: str) -> tuple[str, str]:
        start = f"segment.{axis}1"
        end = f"segment.{axis}2"
        fractions = ("(piece - 1) / pieces", "piece / pieces")
        endpoints = ", ".join(
            f"{start} * (1 - {fraction}) + {end} * ({fraction})"
            for fraction in fractions
        )
        tolerance = f"1e-14D * greatest(abs({start}), abs({end}))"
        padding = f"({margin}D + IF(pieces = 1, 0D, {tolerance}))"
        return f"least({endpoints}) - {padding}", f"greatest({endpoints}) + {padding}"

    (xmin, xmax), (ymin, ymax) = build_bounds("x"), build_bounds("y")
    box = f"struct({xmin} AS xmin, {ymin} AS ymin, {xmax} AS xmax, {ymax} AS ymax)"
    return (
        segments.withColumn("pieces", num_pieces)
        .withColumn("piece", F.expr("explode(sequence(1, pieces))"))
        .withColumn("box", F.expr(box))
        .drop("piece", "pieces")
    )
