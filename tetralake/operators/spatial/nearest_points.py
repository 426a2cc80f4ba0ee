"""Exact k-nearest-neighbour search whose cost adapts to the local density.

Sorting along a Z-order curve puts each location next to points that are usually nearby, and their
distances give an upper bound on the true distance. A box join with that radius then finds every
point that could be closer (Connor and Kumar, 2010). The radius is small in dense regions and large
for outliers, so neither needs special handling. Coincident points share a single search.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralake.operators.relational import skew_join
from tetralake.operators.spatial.grid import BoxIndex, box_around
from tetralake.sources.scratch import materialize

# Extra points to scan in each direction along the curve, to tighten the distance bounds.
_EXTRA_CURVE_NEIGHBOURS = 3


def find_nearest_points(points: DataFrame, k: int) -> DataFrame:
    """Return `(point_id, rank, neighbour_id, distance)` for each point's `k` nearest other points.

    There is no distance limit. Coincident points are neighbours at distance 0.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = materialize(points)
    # Keeping k + 1 points per location is enough to supply k neighbours for any point.
    rank_in_location = F.row_number().over(
        Window.partitionBy("x", "y").orderBy("point_id")
    )
    representatives = points.withColumn("nth", rank_in_location).filter(
        F.col("nth") <= k + 1
    )
    representatives = materialize(_with_search_radius(representatives, k))

    search_boxes = representatives.filter("nth = 1").select(
        F.col("x").alias("from_x"),
        F.col("y").alias("from_y"),
        "radius",
        box_around("radius").alias("box"),
    )
    distance_window = Window.partitionBy("from_x", "from_y").orderBy(
        "distance", "neighbour_id"
    )
    nearest = (
        BoxIndex(search_boxes)
        .holding(representatives.selectExpr("point_id AS neighbour_id", "x", "y"))
        .withColumn("distance", F.expr("hypot(from_x - x, from_y - y)"))
        .filter("distance <= radius")
        .withColumn("nth", F.row_number().over(distance_window))
        .filter(F.col("nth") <= k + 1)
        .groupBy(F.col("from_x").alias("x"), F.col("from_y").alias("y"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance, neighbour_id))) AS closest"
            )
        )
    )
    neighbours = (
        f"slice(filter(closest, found -> found.neighbour_id != point_id), 1, {k})"
    )
    return (
        skew_join(points, nearest, ["x", "y"])
        .selectExpr("point_id", f"posexplode({neighbours}) AS (nth, found)")
        .selectExpr(
            "point_id", "nth + 1 AS rank", "found.neighbour_id", "found.distance"
        )
    )


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a search `radius` that contains at least `k` other points, or is infinite.

    Points are range-partitioned along the Z-order curve into partitions of similar size. The curve
    resolves coordinates from 1e-9 to 1e9; outside that range the radius is a looser bound, but the
    search stays exact.
    """
    integer_part = "floor(least(greatest({0}, -1e9D), 1e9D)) + 1073741824"
    fractional_part = "floor(pmod({0}, 1D) * 2147483648)"
    sort_keys = ("coarse", "fine", "x", "y")
    half_width = k + _EXTRA_CURVE_NEIGHBOURS
    curve_window = (
        Window.partitionBy("stretch")
        .orderBy(*sort_keys)
        .rowsBetween(-half_width, half_width)
    )
    distances = "sort_array(transform(along, other -> hypot(x - other.x, y - other.y)))"
    return (
        points.withColumns(
            {"coarse": _interleave(integer_part), "fine": _interleave(fractional_part)}
        )
        .repartitionByRange(*sort_keys)
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("along", F.collect_list(F.struct("x", "y")).over(curve_window))
        .selectExpr(
            *points.columns, f"coalesce(get({distances}, {k}), double('inf')) AS radius"
        )
    )


def _interleave(bits_template: str) -> Column:
    """Interleave 31 bits each of x and y. Parsing binary digits in base 4 spaces the bits apart."""
    x, y = (f"bigint(conv(bin({bits_template.format(axis)}), 4, 10))" for axis in "xy")
    return F.expr(f"2 * {x} + {y}")
