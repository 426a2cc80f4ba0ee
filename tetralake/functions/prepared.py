"""A constant geometry, indexed for evaluation against every row of a table.

Its segments are indexed once in a bounding-box tree that is embedded in the plan as a literal.
Each row prunes irrelevant subtrees, so a thousand vertices cost little more than four.
Results match `st_within`, `st_intersects` and `st_distance`. Methods take and return SQL strings.
"""

import json
from collections.abc import Callable
from itertools import batched, pairwise

from pyspark.sql import SparkSession

from tetralake.functions import planar
from tetralake.functions.binding import let_sql
from tetralake.functions.wkt import VERTICES_TYPE, try_parse_sql

_BRANCHING_FACTOR = 4
_BOUND_AGGREGATORS = {"xmin": min, "ymin": min, "xmax": max, "ymax": max}


class PreparedGeometry:
    """An indexed constant geometry. Invalid WKT raises ValueError on construction."""

    def __init__(self, spark: SparkSession, wkt: str):
        statement = f"SELECT {try_parse_sql('wkt')} FROM (SELECT :wkt AS wkt)"
        if (geom := spark.sql(statement, args={"wkt": wkt}).first()[0]) is None:
            raise ValueError(f"invalid WKT: {wkt!r}")
        self.kind: str = geom.kind
        self._parts = geom.parts
        self._box = f"struct({', '.join(f'{geom[name]!r}D AS {name}' for name in _BOUND_AGGREGATORS)})"
        nodes = [
            _make_segment(*endpoints)
            for part in geom.parts
            for endpoints in pairwise(part)
        ]
        nodes = nodes or [_make_segment(geom.parts[0][0], geom.parts[0][0])]
        node_type = "struct<x1 double, y1 double, x2 double, y2 double>"
        self._depth = 0
        while len(nodes) > 2 * _BRANCHING_FACTOR:
            nodes, self._depth = [
                _make_tree_node(children)
                for children in batched(nodes, _BRANCHING_FACTOR)
            ], self._depth + 1
            node_type = f"struct<{' double, '.join(_BOUND_AGGREGATORS)} double, below array<{node_type}>>"
        self._tree = _to_sql_literal(nodes, f"array<{node_type}>")

    def contains(self, x: str, y: str) -> str:
        """Test whether the point lies strictly inside this polygon; null for a null point."""
        if self.kind != "POLYGON":
            raise ValueError(f"only a POLYGON contains points, not a {self.kind}")

        def ray_intersects_box(box: str, _: str) -> str:
            return f"{y} >= {box}.ymin AND {y} <= {box}.ymax AND {x} <= {box}.xmax"

        location = self._fold(
            planar.OUTSIDE,
            ray_intersects_box,
            lambda edges, acc: planar.locate(x, y, edges, acc),
        )
        in_box = f"{ray_intersects_box(self._box, '')} AND {x} >= {self._box}.xmin"
        return f"IF({x} IS NULL, NULL, {in_box} AND {location} = {planar.INSIDE})"

    def intersects(self, geom: str) -> str:
        """Test whether `geom` intersects this geometry; null if `geom` is null."""
        segment_intersects = self._fold(
            "false",
            lambda box, found: f"NOT {found} AND {planar.boxes_intersect(box, _segment_bbox('s'))}",
            lambda edges, _: f"exists({edges}, t -> {planar.segments_intersect('s', 't')})",
        )
        first_vertices = _to_sql_literal(
            [part[0].asDict() for part in self._parts], VERTICES_TYPE
        )
        is_enclosed = f"{planar.locate('v.x', 'v.y', 'outline')} = {planar.INSIDE}"
        crosses_or_encloses = f"""exists(outline, s -> {segment_intersects})
            OR ({geom}.kind = 'POLYGON' AND exists({first_vertices}, v -> {is_enclosed}))"""
        predicate = let_sql(
            "outline", planar.segments(f"{geom}.parts"), crosses_or_encloses
        )
        if self.kind == "POLYGON":
            predicate = f"exists({geom}.parts, p -> {self.contains('p[0].x', 'p[0].y')}) OR {predicate}"
        return f"IF({geom} IS NULL, NULL, {planar.boxes_intersect(geom, self._box)} AND ({predicate}))"

    def point_distance(self, x: str, y: str) -> str:
        """Return the shortest distance from the point to this geometry; null for a null point."""
        if self.kind == "POINT":
            return f"hypot({x} - {self._box}.xmin, {y} - {self._box}.ymin)"
        is_inside = self.contains(x, y) if self.kind == "POLYGON" else "false"
        edge_distance = self._vertex_gap(x, y, self._upper_bound(x, y))
        return f"CASE WHEN {x} IS NULL THEN NULL WHEN {is_inside} THEN 0D ELSE {edge_distance} END"

    def distance(self, geom: str) -> str:
        """Return the shortest distance from `geom` to this geometry; null if `geom` is null."""
        endpoint_distances = (
            planar.segment_distance(f"t.x{end}", f"t.y{end}", "s") for end in (1, 2)
        )
        running_min = f"least(gap, {', '.join(endpoint_distances)})"
        min_segment_distance = self._fold(
            "best",
            lambda box, best: _boxes_within_distance(box, _segment_bbox("s"), best),
            lambda edges, best: f"aggregate({edges}, {best}, (gap, t) -> {running_min})",
        )
        upper_bound = self._upper_bound(
            f"{geom}.parts[0][0].x", f"{geom}.parts[0][0].y"
        )
        min_vertex_distance = f"""aggregate(flatten({geom}.parts), {upper_bound},
            (best, v) -> {self._vertex_gap("v.x", "v.y", "best")})"""
        return f"""CASE WHEN {geom} IS NULL THEN NULL
            WHEN {geom}.kind = 'POINT' THEN {self.point_distance(f"{geom}.xmin", f"{geom}.ymin")}
            WHEN {self.intersects(geom)} THEN 0D
            ELSE aggregate({planar.segments(f"{geom}.parts")}, {min_vertex_distance},
                           (best, s) -> {min_segment_distance}) END"""

    def _upper_bound(self, x: str, y: str) -> str:
        """Bound the distance using a sample of vertices, so that most boxes are pruned early."""
        if not self._depth:
            return "double('inf')"
        vertices = [vertex for part in self._parts for vertex in part]
        sample = vertices[:: max(1, len(vertices) // 16)]
        return f"least({', '.join(f'hypot({x} - {v.x!r}D, {y} - {v.y!r}D)' for v in sample)})"

    def _vertex_gap(self, x: str, y: str, upper_bound: str) -> str:
        point_box = f"struct({x} AS xmin, {y} AS ymin, {x} AS xmax, {y} AS ymax)"
        running_min = f"least(gap, {planar.segment_distance(x, y, 't')})"
        return self._fold(
            upper_bound,
            lambda box, best: _boxes_within_distance(box, point_box, best),
            lambda edges, best: f"aggregate({edges}, {best}, (gap, t) -> {running_min})",
        )

    def _fold(self, initial: str | int, should_visit: Callable, visit: Callable) -> str:
        """Fold `visit(segments, acc)` over the subtrees where `should_visit(box, acc)` is true."""

        def fold_level(nodes: str, value: str | int, depth: int) -> str:
            if not depth:
                return visit(nodes, value)
            node, acc = f"node{depth}", f"value{depth}"
            subtree_result = fold_level(f"{node}.below", acc, depth - 1)
            return f"""aggregate({nodes}, {value},
                ({acc}, {node}) -> IF({should_visit(node, acc)}, {subtree_result}, {acc}))"""

        return fold_level(self._tree, initial, self._depth)


def _make_segment(start: tuple[float, float], end: tuple[float, float]) -> dict:
    (x1, y1), (x2, y2) = sorted((start, end), key=lambda vertex: (vertex[1], vertex[0]))
    return {"x1": x1, "y1": y1, "x2": x2, "y2": y2}


def _make_tree_node(children: tuple[dict, ...]) -> dict:
    def get_coords(axis: str) -> list[float]:
        return [
            value
            for node in children
            for name, value in node.items()
            if name[0] == axis
        ]

    return {
        name: agg_fn(get_coords(name[0])) for name, agg_fn in _BOUND_AGGREGATORS.items()
    } | {"below": children}


def _to_sql_literal(value: list, schema: str) -> str:
    return f"from_json('{json.dumps(value)}', '{schema}')"


def _segment_bbox(s: str) -> str:
    return f"""struct(least({s}.x1, {s}.x2) AS xmin, {s}.y1 AS ymin,
                      greatest({s}.x1, {s}.x2) AS xmax, {s}.y2 AS ymax)"""


def _boxes_within_distance(a: str, b: str, max_distance: str) -> str:
    """Test whether two boxes are within `max_distance`, with a tolerance for rounding error."""
    dx, dy = (
        f"greatest({a}.{c}min - {b}.{c}max, {b}.{c}min - {a}.{c}max, 0D)" for c in "xy"
    )
    return f"hypot({dx}, {dy}) <= {max_distance} * (1 + 1e-9D)"
