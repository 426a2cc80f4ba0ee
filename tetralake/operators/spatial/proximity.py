"""Sum the weights within a radius of each location without enumerating pairs in dense regions.

Locations are compared cell by cell, as in a dual-tree search (Gray and Moore, 2000). Cell pairs
further apart than the radius are pruned. Every other pair is classified by `relation`:

- 'sparse': one cell has few locations, so a regular join compares them;
- 'near': all location pairs are within the radius, so cell totals are enough;
- 'blocks': both cells fit in one row and are compared by a vectorised UDF;
- 'split': both cells are split into quadrants, which are paired again.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.operators.relational import skew_join
from tetralake.sources.scratch import materialize

# After this many splits, the remaining cells are treated as sparse.
_MAX_LEVEL = 32
_LEAF_SIZE = 64
_CELL = ["level", "cell_x", "cell_y"]
_PARTNER = ["level", "partner_x", "partner_y"]
_AS_PARTNER = {"cell_x": "partner_x", "cell_y": "partner_y"}


@dataclass(frozen=True)
class CellSizes:
    """Maximum location counts for a sparse cell and for a cell collected into a single row."""

    sparse: int = 48
    block: int = 8192


def round_up_cell_side(min_side: float) -> float:
    """Round up to a power of two. Dividing by it is exact, so cell assignment has no rounding error."""
    if not min_side > 0:
        raise ValueError("the radius must be positive")
    return 2.0 ** math.ceil(math.log2(min_side))


def assign_cells(locations: DataFrame, side: float, level: int = 0) -> DataFrame:
    """Add the `level` and the lower left corner `(cell_x, cell_y)` of each location's cell."""
    return locations.withColumns(
        {
            "level": F.lit(level),
            "cell_x": _corner("x", side),
            "cell_y": _corner("y", side),
        }
    )


def sum_weights_within_radius(
    locations: DataFrame,
    radius: float,
    cell_sizes: CellSizes = CellSizes(),
    any_witness: bool = False,
) -> DataFrame:
    """Sum each target's weight within `radius` of each source, as `(source, target, weight)`.

    `locations` has distinct `(x, y)`, a `weight` and the bigint labels `source` and `target`. With
    `any_witness`, the search between two labels stops early if they are equal or known to be
    within the radius, so weights are exact only for sources with a single location.
    """
    cell_locations, pairs, relations = _pair_cells(
        locations, radius, cell_sizes, any_witness
    )
    sources = cell_locations.select(*_CELL, "x", "y", "source")
    partners = cell_locations.withColumnsRenamed(_AS_PARTNER).selectExpr(
        *_PARTNER, "x AS other_x", "y AS other_y", "target", "weight"
    )
    strategies = {
        "sparse": _join_locations,
        "near": _join_cell_totals,
        "blocks": _sum_block_weights,
    }
    results = (
        strategy(pairs.filter(F.col("relation") == relation), sources, partners, radius)
        for relation, strategy in strategies.items()
        if relation in {"sparse", *relations}
    )
    weights = reduce(
        DataFrame.union, (df.select("source", "target", "weight") for df in results)
    )
    return weights.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _join_locations(
    pairs: DataFrame, sources: DataFrame, partners: DataFrame, radius: float
) -> DataFrame:
    probes = skew_join(sources, pairs, _CELL)
    return skew_join(probes, partners, _PARTNER).filter(
        _within_radius(radius, "({0} - other_{0})")
    )


def _join_cell_totals(
    pairs: DataFrame, sources: DataFrame, partners: DataFrame, _radius: float
) -> DataFrame:
    total_weight = F.sum("weight").alias("weight")
    partner_totals = pairs.join(
        partners.groupBy(*_PARTNER, "target").agg(total_weight), _PARTNER
    )
    cell_totals = partner_totals.groupBy(*_CELL, "target").agg(total_weight)
    return (
        skew_join(sources, cell_totals, _CELL)
        .select(*_CELL, "source", "target", "weight")
        .distinct()
    )


def _sum_block_weights(
    pairs: DataFrame, sources: DataFrame, partners: DataFrame, radius: float
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def sum_nearby_weights(
        source_blocks: pa.Array, partner_blocks: pa.Array
    ) -> pa.Array:
        totals = []
        for source_block, partner_block in zip(source_blocks, partner_blocks):
            x, y, _ = (column.to_numpy() for column in source_block.values.flatten())
            *partner_xy, weights = (
                column.to_numpy() for column in partner_block.values.flatten()
            )
            totals.append(
                _sum_neighbour_weights(
                    np.array([x, y]), np.array(partner_xy), weights, radius
                )
            )
        return pa.array(totals, pa.list_(pa.int64()))

    block_sources = skew_join(
        sources, pairs.select(*_CELL), _CELL, "left_semi"
    ).groupBy(*_CELL)
    block_partners = skew_join(partners, pairs.select(*_PARTNER), _PARTNER, "left_semi")
    block_partners = block_partners.groupBy(*_PARTNER, "target")
    # The rows are few but expensive to process, so data size is a poor guide to partition count.
    num_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism, pairs.count() // 256
    )
    return (
        pairs.join(
            block_sources.agg(F.expr("collect_list((x, y, source)) AS own")), _CELL
        )
        .join(
            block_partners.agg(
                F.expr("collect_list((other_x, other_y, weight)) AS others")
            ),
            _PARTNER,
        )
        .repartition(num_partitions, *_CELL, "partner_x", "partner_y")
        .withColumn("weight", sum_nearby_weights("own", "others"))
        .select(
            "target",
            F.inline(F.arrays_zip(F.col("own.source").alias("source"), "weight")),
        )
        .filter("weight > 0")
    )


def _sum_neighbour_weights(
    source_xy: np.ndarray, partner_xy: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """Sum the partner weights within `radius` of each column `(x, y)` of `source_xy`."""

    def is_within_radius(deltas: np.ndarray) -> np.ndarray:
        return deltas[0] * deltas[0] + deltas[1] * deltas[1] <= radius * radius

    low = source_xy.min(axis=1, keepdims=True)
    high = source_xy.max(axis=1, keepdims=True)
    near_all = is_within_radius(np.maximum(partner_xy - low, high - partner_xy))
    unresolved = ~near_all & is_within_radius(
        np.maximum(low - partner_xy, partner_xy - high).clip(min=0)
    )
    totals = np.full(source_xy.shape[1], weights[near_all].sum())
    partner_xy = partner_xy[:, unresolved]
    weights = weights[unresolved]
    if source_xy.shape[1] <= _LEAF_SIZE or len(weights) <= _LEAF_SIZE:
        return (
            totals
            + is_within_radius(source_xy[:, :, None] - partner_xy[:, None, :]) @ weights
        )
    for half in np.array_split(np.argsort(source_xy[np.argmax(high - low)]), 2):
        totals[half] += _sum_neighbour_weights(
            source_xy[:, half], partner_xy, weights, radius
        )
    return totals


def _pair_cells(
    locations: DataFrame, radius: float, cell_sizes: CellSizes, any_witness: bool
) -> tuple[DataFrame, DataFrame, set[str]]:
    """Return locations by level and cell, cell pairs covering each near pair once, and their relations."""
    side = round_up_cell_side(radius)
    cell_locations = [assign_cells(locations, side)]
    pairs = []
    relations = set()
    candidates = _pair_adjacent_cells(_summarise_cells(cell_locations[0]), side)
    for level in range(_MAX_LEVEL + 1):
        pairs.append(
            materialize(
                _classify_cell_pairs(
                    candidates, radius, cell_sizes, level == _MAX_LEVEL
                )
            )
        )
        level_relations = {
            relation
            for (relation,) in pairs[-1].select("relation").distinct().collect()
        }
        relations |= level_relations
        if "split" not in level_relations:
            break
        unresolved = pairs[-1].filter("relation = 'split'")
        if any_witness:
            unresolved = _prune_resolved_pairs(
                unresolved, reduce(DataFrame.union, pairs)
            )
        dense_locations = skew_join(
            cell_locations[-1], unresolved.select(*_CELL), _CELL, "left_semi"
        )
        cell_locations.append(
            materialize(assign_cells(dense_locations, side / 2, level + 1))
        )
        candidates = _pair_quadrants(
            unresolved, _summarise_cells(cell_locations[-1]), side
        )
        side /= 2
    return (
        reduce(DataFrame.unionByName, cell_locations),
        reduce(DataFrame.union, pairs),
        relations,
    )


def _corner(coordinate: str, side: float) -> Column:
    scaled = f"{coordinate} / {side}D"
    return F.expr(
        f"IF(abs({scaled}) < {2**52}, floor({scaled}) * {side}D, {coordinate})"
    )


def _summarise_cells(cell_locations: DataFrame) -> DataFrame:
    """Summarise each cell in a `cell` struct, whose `label` is its locations' shared target, if any."""
    cell = F.expr("""struct(level, cell_x, cell_y, count(*) AS places,
        min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
        IF(min(target) = max(target), min(target), NULL) AS label)""")
    return cell_locations.groupBy(*_CELL).agg(cell.alias("cell")).drop("level")


def _pair_adjacent_cells(cells: DataFrame, side: float) -> DataFrame:
    """Return ordered pairs `(a, b)` of equal or adjacent cells, joining half and mirroring the rest."""
    offsets = "inline(array((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))) AS (dx, dy)"
    probes = (
        cells.selectExpr("cell AS a", offsets).withColumns(
            {
                f"cell_{axis}": F.expr(f"a.cell_{axis} + d{axis} * {side}D")
                for axis in "xy"
            }
        )
        # Very far from the origin, an offset can be lost to floating-point rounding.
        .filter("(dx = 0 OR cell_x != a.cell_x) AND (dy = 0 OR cell_y != a.cell_y)")
    )
    joined = skew_join(
        probes, cells.withColumnRenamed("cell", "b"), ["cell_x", "cell_y"]
    )
    symmetric_pairs = "array(struct(a, b), struct(b AS a, a AS b))"
    return joined.selectExpr(
        f"inline(IF(dx = 0 AND dy = 0, array(struct(a, b)), {symmetric_pairs}))"
    )


def _pair_quadrants(
    parent_pairs: DataFrame, quadrants: DataFrame, side: float
) -> DataFrame:
    """Pair each cell's non-empty quadrants with its partner's. `side` is the parent cell size."""
    children = quadrants.select(
        _corner("cell_x", side).alias("cell_x"),
        _corner("cell_y", side).alias("cell_y"),
        "cell",
    )
    source_quadrants = parent_pairs.join(
        children.withColumnRenamed("cell", "a"), ["cell_x", "cell_y"]
    )
    partner_quadrants = children.withColumnsRenamed(_AS_PARTNER | {"cell": "b"})
    return source_quadrants.join(partner_quadrants, ["partner_x", "partner_y"]).select(
        "a", "b"
    )


def _within_radius(radius: float, delta_template: str) -> Column:
    """Check that a distance is at most `radius`, given a SQL template for its delta on axis {0}."""
    dx, dy = (delta_template.format(axis) for axis in "xy")
    return F.expr(f"{dx} * {dx} + {dy} * {dy}") <= radius * radius


def _classify_cell_pairs(
    candidates: DataFrame, radius: float, cell_sizes: CellSizes, is_last_level: bool
) -> DataFrame:
    boxes_in_range = _within_radius(
        radius, "greatest(a.{0}min - b.{0}max, b.{0}min - a.{0}max, 0D)"
    )
    both_labelled = F.expr("a.label IS NOT NULL AND b.label IS NOT NULL")
    relation = (
        F.when(
            (F.least("a.places", "b.places") <= cell_sizes.sparse)
            | F.lit(is_last_level),
            "sparse",
        )
        .when(
            _within_radius(
                radius, "greatest(a.{0}max - b.{0}min, b.{0}max - a.{0}min)"
            ),
            "near",
        )
        .when(
            (F.greatest("a.places", "b.places") <= cell_sizes.block) & both_labelled,
            "blocks",
        )
        .otherwise("split")
    )
    return (
        candidates.filter(boxes_in_range)
        .withColumn("relation", relation)
        .selectExpr(
            *(f"a.{key}" for key in _CELL),
            "b.cell_x AS partner_x",
            "b.cell_y AS partner_y",
            "a.label",
            "b.label AS partner_label",
            "relation",
        )
    )


def _prune_resolved_pairs(unresolved: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop cell pairs whose labels are equal or already known to be within the radius."""
    resolved_labels = (
        pairs.filter("relation = 'near'").select("label", "partner_label").distinct()
    )
    candidates = unresolved.filter("(label = partner_label) IS NOT TRUE")
    return candidates.join(resolved_labels, ["label", "partner_label"], "left_anti")
