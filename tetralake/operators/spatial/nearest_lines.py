"""Exact nearest-line search that handles dense clusters of points and lines.

Points are grouped into cells, and the segments within search range of a cell are its candidates.
Dense cells are split recursively, and each child keeps only the candidates that could be nearest
to one of its points. Once no dense cells remain, distances are computed from each point to the
candidates of its cell.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.functions import planar
from tetralake.operators.relational import tiled_join, skew_join
from tetralake.operators.spatial.grid import BoxIndex
from tetralake.operators.spatial.shapes import cover_with_boxes, explode_segments
from tetralake.sources.scratch import materialize

DENSE_CELL_THRESHOLD = 1024
_MAX_SPLITS_PER_AXIS = 8
# At this depth, the remaining cells are processed without further splitting.
_MAX_DEPTH = 16
_DECIMALS = 6


def find_nearest_lines(
    points: DataFrame,
    lines: DataFrame,
    max_distance: float,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return `(point_id, line_id, distance)` for the nearest line, with nulls if none is in range.

    Distances are rounded to six decimals before they are compared with `max_distance`.
    """
    if not max_distance > 0:
        raise ValueError("max_distance must be positive")
    side = 2.0 * max_distance
    search_radius = max_distance + 10.0**-_DECIMALS
    cell_indices = [F.rint(F.col(axis) / side) for axis in "xy"]
    # Cell keys are hashes. A collision only merges two cells and their candidates.
    cell_points = materialize(points.withColumn("cell", F.xxhash64(*cell_indices)))
    segment_boxes = cover_with_boxes(
        materialize(explode_segments(lines, "line_id")), side, search_radius + side / 2
    )
    centres = _summarise_cells(cell_points, *cell_indices).select("cell", "x", "y")
    candidates = BoxIndex(segment_boxes).holding(centres).drop("x", "y")

    leaf_points, candidates_by_depth = [], []
    for depth in range(_MAX_DEPTH):
        dense_cells = _summarise_cells(cell_points).filter(
            F.col("points") > dense_threshold
        )
        # Coincident points cannot be separated, but one split prunes their candidates to one.
        dense_cells = materialize(
            dense_cells.filter("radius > 0") if depth else dense_cells
        )
        if dense_cells.isEmpty():
            break
        leaf_points.append(skew_join(cell_points, dense_cells, ["cell"], "left_anti"))
        candidates_by_depth.append(materialize(candidates))
        cell_points = materialize(
            _split_dense_cells(cell_points, dense_cells, dense_threshold)
        )
        candidates = _propagate_candidates(
            candidates_by_depth[-1], _summarise_cells(cell_points, "parent")
        )
        cell_points = cell_points.drop("parent")

    cell_points = reduce(DataFrame.unionByName, leaf_points, cell_points)
    candidates = reduce(DataFrame.unionByName, candidates_by_depth, candidates)
    return _compute_distances(cell_points, candidates, search_radius).selectExpr(
        "point_id",
        *(
            f"IF(distance <= {max_distance}D, {name}, NULL) AS {name}"
            for name in ("line_id", "distance")
        ),
    )


def _summarise_cells(cell_points: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each cell's point count and the centre `(x, y)` and `radius` of a bounding circle."""
    return cell_points.groupBy("cell", *keys).agg(
        F.count("*").alias("points"),
        F.expr("min(x) / 2 + max(x) / 2").alias("x"),
        F.expr("min(y) / 2 + max(y) / 2").alias("y"),
        F.expr("hypot(max(x) - min(x), max(y) - min(y)) / 2").alias("radius"),
    )


def _split_dense_cells(
    cell_points: DataFrame, dense_cells: DataFrame, dense_threshold: int
) -> DataFrame:
    """Reassign points in dense cells to child cells, recording the original cell as `parent`."""
    num_splits = f"least(4 * sqrt(points / {dense_threshold}), {_MAX_SPLITS_PER_AXIS})"
    parents = dense_cells.selectExpr(
        "cell", "x AS x0", "y AS y0", f"sqrt(2) * radius / {num_splits} AS step"
    )
    column, row = (
        f"coalesce(floor(try_divide({axis} - {axis}0, step)), 0)" for axis in "xy"
    )
    return skew_join(cell_points, parents, ["cell"]).selectExpr(
        "point_id",
        "x",
        "y",
        "cell AS parent",
        f"xxhash64(cell, {column}, {row}) AS cell",
    )


def _propagate_candidates(candidates: DataFrame, children: DataFrame) -> DataFrame:
    """Return, per child cell, the parent's candidates that could be nearest to one of its points.

    A segment is pruned if it is at least one diameter further from the cell centre than the
    nearest segment. If a cell lies entirely beyond an endpoint, the segment is replaced by that
    endpoint, so lines meeting at a junction are deduplicated into one candidate.
    """
    dx = "(segment.x2 - segment.x1)"
    dy = "(segment.y2 - segment.y1)"

    def project_from(endpoint: int) -> str:
        return f"(x - segment.x{endpoint}) * {dx} + (y - segment.y{endpoint}) * {dy}"

    def collapse_to(endpoint: int) -> str:
        fields = (
            f"segment.{axis}{endpoint} AS {axis}{index}"
            for index in (1, 2)
            for axis in "xy"
        )
        return f"struct({', '.join(fields)})"

    effective_segment = F.expr(
        f"""CASE WHEN {project_from(1)} <= -radius * hypot({dx}, {dy}) THEN {collapse_to(1)}
        WHEN {project_from(2)} >= radius * hypot({dx}, {dy}) THEN {collapse_to(2)} ELSE segment END"""
    )
    inherited = skew_join(
        candidates.withColumnRenamed("cell", "parent"), children, ["parent"]
    )
    inherited = inherited.withColumn(
        "gap", F.expr(planar.segment_distance("x", "y", "segment"))
    )
    nearest = inherited.groupBy("cell", "parent").agg(
        F.min("gap").alias("best_gap"), F.min_by("line_id", "gap").alias("best_line")
    )
    return (
        skew_join(inherited, nearest, ["cell", "parent"])
        .filter(
            "gap < best_gap + 2 * radius OR (gap = best_gap AND line_id = best_line)"
        )
        .groupBy("cell", effective_segment.alias("segment"))
        .agg(F.min("line_id").alias("line_id"))
    )


def _compute_distances(
    cell_points: DataFrame, candidates: DataFrame, search_radius: float
) -> DataFrame:
    in_search_box = f"""y >= segment.y1 - {search_radius}D AND y <= segment.y2 + {search_radius}D
        AND x >= least(segment.x1, segment.x2) - {search_radius}D
        AND x <= greatest(segment.x1, segment.x2) + {search_radius}D"""
    # Use a tiled join, since a cell with few points may still have any number of candidates.
    return (
        tiled_join(cell_points, materialize(candidates), "cell")
        .filter(in_search_box)
        .selectExpr(
            "point_id",
            "line_id",
            f"{planar.segment_distance('x', 'y', 'segment')} AS gap",
        )
        .unionByName(cell_points.select("point_id"), allowMissingColumns=True)
        .groupBy("point_id")
        .agg(
            F.min_by("line_id", "gap").alias("line_id"),
            F.round(F.min("gap"), _DECIMALS).alias("distance"),
        )
    )
