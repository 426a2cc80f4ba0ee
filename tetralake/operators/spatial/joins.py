"""Spatial joins of points, lines and zones against zones.

A zone covers its rings and their interior, as defined by the even-odd rule. Work is partitioned by
segment and by band rather than by geometry, so a zone with thousands of vertices is distributed
across the cluster like any other data.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.functions import planar
from tetralake.operators.relational import skew_join, with_computed
from tetralake.operators.spatial.grid import BoxIndex, join_overlapping_boxes
from tetralake.operators.spatial.shapes import (
    cover_with_boxes,
    get_start_vertices,
    segment_extent,
    explode_segments,
)
from tetralake.sources.scratch import materialize

_EDGES_PER_BAND = 8


def _band_index(y: str) -> str:
    return f"coalesce(floor(try_divide({y} - band_base, band_height)), 0)"


class ZoneIndex:
    """A spatial index of zones, built once and reused across joins, such as one per micro-batch.

    Each zone is split into horizontal bands that list the edges overlapping them. A
    point-in-polygon test only needs the few edges in the point's band.
    """

    def __init__(self, zones: DataFrame):
        """Index `zones` with `zone_id`, `parts` and a bounding box, as from `get_valid_zones`."""
        # An edge is replicated to every band it overlaps, so zones with tall edges get fewer bands.
        edges_per_scanline = (
            "try_divide(aggregate(edges, 0D, (h, e) -> h + e.y2 - e.y1), ymax - ymin)"
        )
        num_bands = (
            f"ceil(size(edges) / greatest({_EDGES_PER_BAND}, {edges_per_scanline}))"
        )
        with_edges = with_computed(zones, "edges", F.expr(planar.segments("parts")))
        band_height = F.expr(f"(ymax - ymin) / (greatest({num_bands}, 1) - 0.01)")
        self.zones = materialize(
            with_edges.withColumn("band_height", band_height).drop("edges")
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Join points `(x, y)` to the zones that cover them, adding `zone_id` and `on_boundary`."""
        candidates = self._boxes.holding(points).withColumn(
            "band", F.expr(_band_index("y"))
        )
        with_edges = skew_join(candidates, self._bands, ["zone_id", "band"])
        located = with_computed(
            with_edges, "location", F.expr(planar.locate("x", "y", "edges"))
        )
        return located.filter(F.col("location") != planar.OUTSIDE).select(
            *points.columns,
            "zone_id",
            (F.col("location") == planar.BOUNDARY).alias("on_boundary"),
        )

    def within(self, points: DataFrame) -> DataFrame:
        """Join points to the zones that strictly contain them, adding `zone_id`."""
        return self.locate(points).filter("NOT on_boundary").drop("on_boundary")

    def reached_by(self, geometries: DataFrame, key: str) -> DataFrame:
        """Return `(key, zone_id)` for each line or ring intersecting a zone, with duplicates.

        A line or ring either intersects an edge of the zone or lies entirely inside or outside it,
        in which case testing its first vertex is enough.
        """
        segments = cover_with_boxes(
            explode_segments(geometries, key), self._piece_length
        )
        edges = cover_with_boxes(
            explode_segments(self.zones, "zone_id"), self._piece_length
        )
        candidates = join_overlapping_boxes(
            segments, edges.withColumnRenamed("segment", "edge")
        )
        intersecting = candidates.filter(
            planar.segments_intersect("segment", "edge")
        ).select(key, "zone_id")
        return intersecting.union(
            self.locate(get_start_vertices(geometries, key)).select(key, "zone_id")
        )

    @cached_property
    def _boxes(self) -> BoxIndex:
        box = "struct(xmin, ymin, xmax, ymax) AS box"
        return BoxIndex(
            self.zones.selectExpr("zone_id", "ymin AS band_base", "band_height", box)
        )

    @cached_property
    def _bands(self) -> DataFrame:
        edges = self.zones.selectExpr(
            "zone_id",
            "ymin AS band_base",
            "band_height",
            f"explode({planar.segments('parts')}) AS edge",
        )
        overlapped_bands = F.expr(
            f"explode(sequence({_band_index('edge.y1')}, {_band_index('edge.y2')}))"
        )
        bands = edges.withColumn("band", overlapped_bands).groupBy("zone_id", "band")
        return materialize(bands.agg(F.collect_list("edge").alias("edges")))

    @cached_property
    def _piece_length(self) -> float:
        """The length threshold for splitting edges, chosen so only unusually long ones are split."""
        edges = explode_segments(self.zones, "zone_id").filter(segment_extent() > 0)
        return 4 * (
            edges.agg(F.percentile_approx(segment_extent(), 0.75, 100)).first()[0]
            or 1.0
        )


def find_line_zone_intersections(lines: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return the distinct `(line_id, zone_id)` pairs of intersecting lines and zones."""
    return index.reached_by(
        materialize(lines.select("line_id", "parts")), "line_id"
    ).distinct()


def find_overlapping_zones(index: ZoneIndex) -> DataFrame:
    """Return the distinct `(zone_a, zone_b)` pairs of intersecting zones, smaller id first."""
    pairs = index.reached_by(
        index.zones.selectExpr("zone_id AS other", "parts"), "other"
    )
    return (
        pairs.filter("other != zone_id")
        .selectExpr(
            "least(other, zone_id) AS zone_a", "greatest(other, zone_id) AS zone_b"
        )
        .distinct()
    )


def count_features_per_zone(
    points: DataFrame, lines: DataFrame, index: ZoneIndex
) -> DataFrame:
    """Count the interior points, boundary points and intersecting lines of every zone."""
    point_counts = (
        index.locate(points)
        .groupBy("zone_id")
        .agg(
            F.count_if(~F.col("on_boundary")).alias("points_within"),
            F.count_if("on_boundary").alias("points_on_boundary"),
        )
    )
    intersections = find_line_zone_intersections(lines, index)
    line_counts = intersections.groupBy("zone_id").agg(
        F.count("*").alias("lines_meeting")
    )
    return (
        index.zones.select("zone_id", "zone_name")
        .join(point_counts, "zone_id", "left")
        .join(line_counts, "zone_id", "left")
        .fillna(0, ["points_within", "points_on_boundary", "lines_meeting"])
    )


def find_uncovered_points(points: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return points not strictly inside any zone; `on_boundary` flags those that touch one."""
    all_points = points.withColumn("on_boundary", F.lit(None).cast("boolean"))
    with_matches = all_points.unionByName(index.locate(points).drop("zone_id"))
    # Null if no zone covers the point, false if any zone strictly contains it.
    boundary_only = F.bool_and("on_boundary").alias("on_boundary")
    coverage = with_matches.groupBy(*points.columns).agg(boundary_only)
    return coverage.filter("on_boundary IS NOT FALSE").fillna(False, ["on_boundary"])
