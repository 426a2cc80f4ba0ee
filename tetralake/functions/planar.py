"""SQL expression builders for planar point and segment operations.

The SQL geometry functions and the distributed joins share these expressions, which keeps their
results consistent. Arguments are SQL expressions. A segment is a struct `(x1, y1, x2, y2)` with
its lower endpoint first, so results do not depend on the segment's original direction.

Orientation tests use double-precision cross products. These are exact for axis-parallel edges and
for coordinates on a binary grid; otherwise a point within rounding error of an edge may fall on
either side. Products overflow beyond about 1e150.
"""

OUTSIDE, INSIDE, BOUNDARY = 0, 1, 2


def segments(parts: str) -> str:
    """Convert an array of vertex lists to segments. A single vertex gives a zero-length segment."""
    first = "part[i]"
    second = "part[least(i + 1, size(part) - 1)]"

    def make_segment(a: str, b: str) -> str:
        return f"named_struct('x1', {a}.x, 'y1', {a}.y, 'x2', {b}.x, 'y2', {b}.y)"

    return f"""flatten(transform({parts}, part ->
        transform(sequence(0, greatest(size(part) - 2, 0)), i ->
            IF({first}.y < {second}.y OR ({first}.y = {second}.y AND {first}.x <= {second}.x),
               {make_segment(first, second)}, {make_segment(second, first)}))))"""


def side(s: str, x: str, y: str) -> str:
    """Return 1 if the point lies left of the line through segment `s`, -1 if right, 0 if on it."""
    return f"signum(({s}.x2 - {s}.x1) * ({y} - {s}.y1) - ({s}.y2 - {s}.y1) * ({x} - {s}.x1))"


def locate(x: str, y: str, edges: str, initial: str | int = OUTSIDE) -> str:
    """Classify a point as OUTSIDE, INSIDE or BOUNDARY relative to a polygon.

    Uses the even-odd rule (Hormann and Agathos, 2001). `edges` must include every polygon edge
    whose y range covers the point, except those already accumulated in `initial`. Each edge
    includes its lower endpoint and excludes its upper one, so a vertex is counted once.
    """
    return f"""aggregate({edges}, {initial}, (so_far, edge) -> CASE
        WHEN {y} < edge.y1 OR {y} > edge.y2 OR so_far = {BOUNDARY} THEN so_far
        WHEN {x} > greatest(edge.x1, edge.x2) THEN so_far
        WHEN {x} < least(edge.x1, edge.x2) OR {side("edge", x, y)} > 0
            THEN IF({y} < edge.y2, {INSIDE} - so_far, so_far)
        WHEN {side("edge", x, y)} = 0 THEN {BOUNDARY}
        ELSE so_far END)"""


def segments_intersect(a: str, b: str) -> str:
    """Test whether two segments cross, touch or overlap."""

    def starts_before_end(s: str, t: str) -> str:
        return f"""least({s}.x1, {s}.x2) <= greatest({t}.x1, {t}.x2) AND {s}.y1 <= {t}.y2"""

    def straddles(s: str, t: str) -> str:
        return f"{side(t, f'{s}.x1', f'{s}.y1')} * {side(t, f'{s}.x2', f'{s}.y2')} <= 0"

    return f"({starts_before_end(a, b)} AND {starts_before_end(b, a)} AND {straddles(a, b)} AND {straddles(b, a)})"


def segment_distance(x: str, y: str, s: str) -> str:
    """Return the shortest distance from a point to segment `s`, including its endpoints."""
    dx = f"({s}.x2 - {s}.x1)"
    dy = f"({s}.y2 - {s}.y1)"
    px, py = f"({x} - {s}.x1)", f"({y} - {s}.y1)"
    dot_product = f"{px} * {dx} + {py} * {dy}"
    return f"""CASE
        WHEN {dot_product} <= 0 THEN hypot({px}, {py})
        WHEN {dot_product} >= {dx} * {dx} + {dy} * {dy} THEN hypot({x} - {s}.x2, {y} - {s}.y2)
        ELSE abs({dx} * {py} - {dy} * {px}) / hypot({dx}, {dy}) END"""


def boxes_intersect(a: str, b: str) -> str:
    """Test whether two closed boxes with the fields xmin, ymin, xmax and ymax intersect."""
    return f"""({a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax
        AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax)"""
