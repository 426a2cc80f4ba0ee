"""Bounding box joins implemented as equi-joins on grid cells.

No single cell size suits both small and large boxes: a fine grid replicates a large box into
millions of cells, and a coarse one makes all small boxes join candidates for each other. Each box
is therefore assigned to a grid level that matches its size, and smaller geometries also probe the
coarser levels (Koudas and Sevcik, 1997). The grids are chosen from a histogram of box sizes and
affect only performance, never the result. Entries are counted per cell, and skewed cells are split
across tasks with a tiled join.

A box is a struct column `box` with the fields xmin, ymin, xmax and ymax; bounds are inclusive.
Rows should be narrow, since they are replicated once per cell, and cheap to compute, since they
are read more than once.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.functions import planar
from tetralake.operators.relational import tiled_join

# Maximum number of cell entries to broadcast. At about 120 bytes each, they stay under 50 MB.
BROADCAST_CELLS = 400_000
_MAX_CELLS_ACROSS = 64
# Size class of zero-extent boxes, and the cell side used when there are many of them.
_POINT_SIZE_CLASS = -1000
_POINT_SIDE = 2.0**-20
# Unbounded boxes are clamped to this limit so that their cell count stays finite.
_COORDINATE_LIMIT = "1e300D"


@dataclass
class _Grid:
    """One grid level, with square cells of length `side` and the size classes assigned to it."""

    level: int
    side: float
    classes: list[int] = field(default_factory=list)

    def cells_per_box(self, size_class: int) -> float:
        """Return the mean number of cells overlapped by the largest box in a size class."""
        return (2.0**size_class / self.side + 1) ** 2

    def most_entries(self, histogram: Counter) -> float:
        """Return an upper bound on this grid's cell entries, regardless of box positions."""
        return sum(
            histogram[size] * max(self.cells_per_box(size), 4) for size in self.classes
        )


class BoxIndex:
    """A spatial index over rows with a `box`, profiled once and reusable across point joins.

    The grids with the fewest entries are broadcast, up to the broadcast limit. These tend to be
    the coarse ones, whose few cells would otherwise skew all points into a few tasks. The other
    grids are shuffled.
    """

    def __init__(self, boxes: DataFrame, broadcast_cells: int = BROADCAST_CELLS):
        (histogram,) = _size_histograms(boxes)
        self._boxes = boxes
        self._grids = _choose_grids(histogram)
        self._levels_by_strategy = defaultdict(list)
        total_entries = 0.0
        for grid in sorted(self._grids, key=lambda grid: grid.most_entries(histogram)):
            total_entries += grid.most_entries(histogram)
            strategy = "broadcast" if total_entries <= broadcast_cells else "tiles"
            self._levels_by_strategy[strategy].append(grid.level)

    def holding(self, points: DataFrame) -> DataFrame:
        """Join each point `(x, y)` to every row whose box contains it."""
        grids = self._grids

        def join_levels(strategy: str, levels: list[int]) -> DataFrame:
            probes = points.withColumn("level", F.explode(F.lit(levels)))
            join_key = _cell_key(_cell_index("x", grids), _cell_index("y", grids))
            levels_by_grid = [
                [grid.level] if grid.level in levels else [] for grid in grids
            ]
            probes = probes.withColumn("grid_cell", join_key).drop("level")
            entries = _explode_to_cells(self._boxes, grids, levels_by_grid)
            if strategy == "broadcast":
                return probes.join(F.broadcast(entries), "grid_cell")
            return tiled_join(probes, entries, "grid_cell")

        pairs = reduce(
            DataFrame.union,
            (join_levels(*item) for item in self._levels_by_strategy.items()),
        )
        contains_point = (
            "x >= box.xmin AND x <= box.xmax AND y >= box.ymin AND y <= box.ymax"
        )
        return pairs.filter(contains_point).drop("grid_cell", "firsts", "box")


def join_overlapping_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join rows whose boxes intersect, returning each pair once. Other column names must differ.

    A pair is emitted only on the grid of its larger box, in the cell containing the lower left
    corner of the overlap (Dittrich and Seeger, 2000), which avoids a deduplication shuffle.
    """
    left_histogram, right_histogram = _size_histograms(left, right)
    grids = _choose_grids(left_histogram + right_histogram)
    left_base_levels, right_base_levels = (
        [grid.level for grid in grids if grid.most_entries(histogram)]
        for histogram in (left_histogram, right_histogram)
    )
    # Small boxes from both sides must not share a coarse cell, where they would be cross joined.
    # Each grid therefore has a copy, `offset` levels higher, for probes from the right side.
    offset = len(grids)
    left_levels = []
    right_levels = []
    for base in range(len(grids)):
        offset_levels = (
            [base + offset] if any(level < base for level in right_base_levels) else []
        )
        left_levels.append(
            [
                base,
                *offset_levels,
                *(level for level in right_base_levels if level > base),
            ]
        )
        right_levels.append(
            [base, *(level + offset for level in left_base_levels if level > base)]
        )

    right_entries = _explode_to_cells(right, grids, right_levels)
    right_entries = right_entries.withColumnsRenamed(
        {"box": "box2", "firsts": "firsts2"}
    )
    return (
        tiled_join(
            _explode_to_cells(left, grids, left_levels), right_entries, "grid_cell"
        )
        .filter(f"firsts | firsts2 = 3 AND {planar.boxes_intersect('box', 'box2')}")
        .drop("grid_cell", "box", "box2", "firsts", "firsts2")
    )


def box_around(radius: str) -> Column:
    """Return a box covering everything within the SQL expression `radius` of `(x, y)`."""
    half_side = f"({radius}) * (1 + 1e-9D)"
    return F.expr(f"""struct(x - {half_side} AS xmin, y - {half_side} AS ymin,
                             x + {half_side} AS xmax, y + {half_side} AS ymax)""")


def _size_class() -> str:
    """Return SQL for the size class of `box`: log2 of its longer side, rounded up."""
    extent = f"least(greatest(box.xmax - box.xmin, box.ymax - box.ymin), 2 * {_COORDINATE_LIMIT})"
    return f"greatest(ceil(log2({extent})), {_POINT_SIZE_CLASS})"


def _size_histograms(*inputs: DataFrame) -> list[Counter]:
    """Count boxes per size class for each input. Doubles allow at most about 2,000 classes."""
    size_classes = (
        df.selectExpr(str(index), _size_class()) for index, df in enumerate(inputs)
    )
    counts = (
        reduce(DataFrame.union, size_classes)
        .toDF("nth", "size")
        .groupBy("nth", "size")
        .count()
    )
    histograms = [Counter() for _ in inputs]
    for index, size, count in counts.collect():
        histograms[index][size] = count
    return histograms


def _choose_grids(histogram: Counter) -> list[_Grid]:
    """Assign size classes in ascending order, adding a coarser grid when replication is too high."""
    size_classes = sorted(size for size in histogram if size != _POINT_SIZE_CLASS)
    finest_side = 2.0 ** (size_classes[0] + 1) if size_classes else _POINT_SIDE
    if histogram[_POINT_SIZE_CLASS] > histogram.total() / 64:
        finest_side = min(finest_side, _POINT_SIDE)
    grids = [_Grid(0, finest_side, [_POINT_SIZE_CLASS])]
    for size in size_classes:
        grid = grids[-1]
        too_wide = 2.0**size > _MAX_CELLS_ACROSS * grid.side
        if (
            too_wide
            or histogram[size] * (grid.cells_per_box(size) - 4) > histogram.total()
        ):
            grids.append(_Grid(len(grids), 2.0 ** (size + 1)))
        grids[-1].classes.append(size)
    return grids


def _cell_index(coordinate: str, grids: list[_Grid]) -> str:
    """Return SQL for a coordinate's cell index on the grid, or its offset copy, at `level`."""
    sides = ", ".join(f"{grid.side}D" for grid in grids)
    side = f"array({sides})[level % {len(grids)}]"
    return f"floor(least(greatest({coordinate}, -{_COORDINATE_LIMIT}), {_COORDINATE_LIMIT}) / {side})"


def _cell_key(column: str, row: str) -> Column:
    """Pack level, column and row into one long, which sorts and hashes much faster than three keys.

    Keys collide for cells 2 ** 26 apart. No box is that wide, so the box predicate filters out
    the false matches.
    """
    bits = 26
    column, row = (f"({index} & {2**bits - 1})" for index in (column, row))
    return F.expr(
        f"shiftleft(bigint(level), {2 * bits}) | shiftleft({column}, {bits}) | {row}"
    )


def _explode_to_cells(
    boxes: DataFrame, grids: list[_Grid], levels_by_grid: list[list[int]]
) -> DataFrame:
    """Return one row per box and overlapped `grid_cell`, on the levels listed for its base grid.

    `firsts` is a bitmask that flags the box's first grid column and first grid row.
    """
    base_level = (
        " + ".join(f"int({_size_class()} > {grid.classes[-1]})" for grid in grids[:-1])
        or "0"
    )
    target_levels = f"from_json('{levels_by_grid}', 'array<array<int>>')[{base_level}]"
    columns, rows = (
        f"sequence({_cell_index(f'box.{axis}min', grids)}, {_cell_index(f'box.{axis}max', grids)})"
        for axis in "xy"
    )
    return (
        boxes.selectExpr("*", f"explode({target_levels}) AS level")
        .selectExpr("*", f"posexplode({columns}) AS (nth_x, cell_x)")
        .selectExpr("*", f"posexplode({rows}) AS (nth_y, cell_y)")
        .select(
            *boxes.columns,
            _cell_key("cell_x", "cell_y").alias("grid_cell"),
            F.expr("2 * int(nth_x = 0) + int(nth_y = 0) AS firsts"),
        )
    )
