"""DuckDB SQL equivalents of the spatial queries, using brute force instead of a grid index."""

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(E[+-]?[0-9]+)?"
_VERTEX = f"{_NUMBER} {_NUMBER}"
_RING = rf"\({_VERTEX}(,{_VERTEX}){{3,}}\)"
_WKT_PATTERN = rf"POINT\({_VERTEX}\)|LINESTRING\({_VERTEX}(,{_VERTEX})+\)|POLYGON\({_RING}(,{_RING})*\)"

SHAPES = rf"""
texts AS (
    SELECT *, regexp_replace(trim(regexp_replace(upper(wkt), '[ \t\n\v\f\r]+', ' ', 'g'), ' '),
                             ' ?([(),]) ?', '\1', 'g') AS tidy
    FROM (SELECT DISTINCT 'feature' AS origin, id, layer, wkt FROM geo_features
          UNION ALL SELECT 'zone', zone_id, 'zones', wkt FROM geo_zones)),
parsed AS (
    SELECT origin, id, layer, split_part(tidy, '(', 1) AS kind,
           [[{{x: TRY_CAST(split_part(v, ' ', 1) AS DOUBLE),
               y: TRY_CAST(split_part(v, ' ', 2) AS DOUBLE)}} FOR v IN string_split(part, ',')]
            FOR part IN regexp_extract_all(tidy, '\(([^()]+)\)', 1)] AS parts
    FROM texts WHERE regexp_full_match(tidy, '{_WKT_PATTERN}')),
shapes AS MATERIALIZED (
    SELECT * FROM parsed
    WHERE list_bool_and([coalesce(isfinite(v.x) AND isfinite(v.y), false) FOR v IN flatten(parts)])
      AND (kind != 'POLYGON' OR list_bool_and([ring[1] = ring[-1] FOR ring IN parts]))),
points AS (
    SELECT id, parts[1][1].x AS x, parts[1][1].y AS y FROM shapes
    WHERE origin = 'feature' AND layer = 'points' AND kind = 'POINT'),
segments AS (
    SELECT origin, layer, kind, id, s.a.x AS x1, s.a.y AS y1, s.b.x AS x2, s.b.y AS y2
    FROM (SELECT *, unnest([{{a: part[i], b: part[i + 1]}} FOR i IN range(1, len(part))]) AS s
          FROM (SELECT origin, layer, kind, id, unnest(parts) AS part FROM shapes))),
strokes AS (SELECT * FROM segments WHERE layer = 'lines' AND kind = 'LINESTRING'),
edges AS (SELECT * FROM segments WHERE origin = 'zone' AND kind = 'POLYGON')"""


def _orientation_sql(segment: str, x: str, y: str) -> str:
    return f"sign(({segment}.x2 - {segment}.x1) * ({y} - {segment}.y1) - ({segment}.y2 - {segment}.y1) * ({x} - {segment}.x1))"


def _covered_points_sql(points: str, edges: str = "edges") -> str:
    """Build SQL that returns `(id, zone_id, on_boundary)` for each point and covering zone."""
    orientation = _orientation_sql("e", "p.x", "p.y")
    return f"""(
        SELECT p.id, e.id AS zone_id,
               bool_or({orientation} = 0 AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2))
                   AS on_boundary
        FROM {points} p JOIN {edges} e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
        GROUP BY p.id, p.x, p.y, e.id
        HAVING on_boundary OR count(*) FILTER (
            (e.y1 > p.y) != (e.y2 > p.y) AND {orientation} = sign(e.y2 - e.y1)) % 2 = 1)"""


def _intersections_sql(segments: str, edges: str = "edges") -> str:
    """Build SQL that returns `(id, zone_id)` where a geometry's segments intersect a zone."""
    vertices = f"(SELECT DISTINCT id, x1 AS x, y1 AS y FROM {segments})"
    return f"""(
        SELECT s.id, e.id AS zone_id FROM {segments} s JOIN {edges} e
          ON least(s.x1, s.x2) <= greatest(e.x1, e.x2) AND least(e.x1, e.x2) <= greatest(s.x1, s.x2)
         AND least(s.y1, s.y2) <= greatest(e.y1, e.y2) AND least(e.y1, e.y2) <= greatest(s.y1, s.y2)
        WHERE {_orientation_sql("e", "s.x1", "s.y1")} * {_orientation_sql("e", "s.x2", "s.y2")} <= 0
          AND {_orientation_sql("s", "e.x1", "e.y1")} * {_orientation_sql("s", "e.x2", "e.y2")} <= 0
        UNION SELECT id, zone_id FROM {_covered_points_sql(vertices, edges)})"""


_IN_SQUARE = "CASE WHEN x IS NOT NULL THEN x > 0 AND x < 5 AND y > 0 AND y < 5 END"
_SQUARE_EDGES = """(SELECT * FROM (VALUES (0, 0, 0, 0, 5), (0, 0, 5, 5, 5), (0, 5, 5, 5, 0),
    (0, 5, 0, 0, 0)) AS square(id, x1, y1, x2, y2))"""
_NEIGHBOUR_PAIRS = """near AS MATERIALIZED (
    SELECT a.id, b.id AS other, a.x = b.x AND a.y = b.y AS same
    FROM points a JOIN points b ON b.x BETWEEN a.x - 0.02 AND a.x + 0.02
    WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 0.015625)"""

GEOMETRY_SUMMARIES = f"""WITH {SHAPES}
SELECT origin, id, kind IS NOT NULL AS valid, kind, len(parts)::INT AS num_parts,
       len(flatten(parts))::INT AS num_vertices,
       list_min([v.x FOR v IN flatten(parts)]) AS xmin,
       list_min([v.y FOR v IN flatten(parts)]) AS ymin,
       list_max([v.x FOR v IN flatten(parts)]) AS xmax,
       list_max([v.y FOR v IN flatten(parts)]) AS ymax
FROM texts LEFT JOIN shapes USING (origin, id)"""

POINTS_AGAINST_SQUARE = f"""WITH {SHAPES}
SELECT id, wkt, {_IN_SQUARE} AS within_polygon, sqrt(x * x + y * y) AS distance_from_origin
FROM geo_features LEFT JOIN points USING (id) WHERE layer = 'points'"""

LINES_AGAINST_SQUARE = f"""WITH {SHAPES}
SELECT id, wkt, parts[1] AS line,
       CASE WHEN parts IS NOT NULL THEN zone_id IS NOT NULL END AS intersects_polygon
FROM geo_features
LEFT JOIN (SELECT id, parts FROM shapes WHERE layer = 'lines' AND kind = 'LINESTRING') USING (id)
LEFT JOIN {_intersections_sql("strokes", _SQUARE_EDGES)} USING (id)
WHERE layer = 'lines'"""

CLOSEST_POINTS = f"""WITH {SHAPES}
SELECT (row_number() OVER (ORDER BY sqrt(x * x + y * y), id))::INT AS rank, id AS point_id,
       sqrt(x * x + y * y) AS distance
FROM points WHERE {_IN_SQUARE} QUALIFY rank <= 100"""

POINTS_IN_ZONES = f"""WITH {SHAPES}
SELECT id AS point_id, zone_id FROM {_covered_points_sql("points")} WHERE NOT on_boundary"""

LINES_INTERSECTING_ZONES = f"""WITH {SHAPES}
SELECT id AS line_id, zone_id FROM {_intersections_sql("strokes")}"""

FEATURES_PER_ZONE = f"""WITH {SHAPES}
SELECT zone_id, zone_name, coalesce(inside, 0) AS points_within,
       coalesce(rim, 0) AS points_on_boundary, coalesce(met, 0) AS lines_meeting
FROM geo_zones
LEFT JOIN (SELECT zone_id, count(*) FILTER (NOT on_boundary) AS inside,
                  count(*) FILTER (on_boundary) AS rim
           FROM {_covered_points_sql("points")} GROUP BY zone_id) USING (zone_id)
LEFT JOIN (SELECT zone_id, count(*) AS met FROM {_intersections_sql("strokes")} GROUP BY 1) USING (zone_id)
WHERE zone_id IN (SELECT id FROM edges)"""

UNCOVERED_POINTS = f"""WITH {SHAPES}, covered AS {_covered_points_sql("points")}
SELECT id AS point_id, x, y, id IN (SELECT id FROM covered) AS on_boundary
FROM points WHERE id NOT IN (SELECT id FROM covered WHERE NOT on_boundary)"""

OVERLAPPING_ZONES = f"""WITH {SHAPES}
SELECT DISTINCT least(id, zone_id) AS zone_a, greatest(id, zone_id) AS zone_b
FROM {_intersections_sql("edges")} WHERE id != zone_id"""

NEIGHBOUR_COUNTS = f"""WITH {SHAPES}, {_NEIGHBOUR_PAIRS}
SELECT id AS point_id, count(*) - 1 AS neighbours, count(*) FILTER (same) - 1 AS same_place
FROM near GROUP BY id"""

DENSITY_CLUSTERS = f"""WITH RECURSIVE {SHAPES}, {_NEIGHBOUR_PAIRS},
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 4),
links AS MATERIALIZED (
    SELECT id, other FROM near WHERE id IN (FROM cores) AND other IN (FROM cores)),
reached(id, seed) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION SELECT other, seed FROM reached JOIN links USING (id)),
clusters AS (SELECT id AS other, min(seed) AS cluster_id FROM reached GROUP BY id)
SELECT id AS point_id,
       CASE WHEN id IN (FROM cores) THEN 'core'
            WHEN count(cluster_id) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(cluster_id) AS cluster_id
FROM near LEFT JOIN clusters USING (other) GROUP BY id"""

_PROJECTION_FRACTION = """coalesce(greatest(0, least(1, ((cx - x1) * (x2 - x1) + (cy - y1) * (y2 - y1))
    / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0))), 0)"""
_FEATURE_SEGMENTS = """(
    SELECT kind, id, x1, y1, x2, y2 FROM segments WHERE origin = 'feature'
    UNION ALL SELECT kind, id, parts[1][1].x, parts[1][1].y, parts[1][1].x, parts[1][1].y
    FROM shapes WHERE origin = 'feature' AND kind = 'POINT')"""
_FEATURE_RINGS = "(FROM segments WHERE origin = 'feature' AND kind = 'POLYGON')"

DISTANCES_TO_SQUARE = f"""WITH {SHAPES},
touching AS (
    SELECT id FROM {_intersections_sql(_FEATURE_SEGMENTS, _SQUARE_EDGES)}
    UNION SELECT zone_id FROM {_intersections_sql(_SQUARE_EDGES, _FEATURE_RINGS)})
SELECT id, kind, if(id IN (FROM touching), 0, sqrt(min(least(
           greatest(-x1, x1 - 5, 0) ** 2 + greatest(-y1, y1 - 5, 0) ** 2,
           greatest(-x2, x2 - 5, 0) ** 2 + greatest(-y2, y2 - 5, 0) ** 2,
           (x1 + {_PROJECTION_FRACTION} * (x2 - x1) - cx) ** 2 + (y1 + {_PROJECTION_FRACTION} * (y2 - y1) - cy) ** 2
       )))) AS distance
FROM (SELECT *, unnest([0, 0, 5, 5]) AS cx, unnest([0, 5, 0, 5]) AS cy FROM {_FEATURE_SEGMENTS})
GROUP BY id, kind"""
