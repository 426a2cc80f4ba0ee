"""Test grid joins, neighbour search and clustering against brute force, with skew and outliers."""

import math
import time
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tetralake.operators.spatial import density, shapes
from tetralake.operators.spatial.grid import (
    BoxIndex,
    box_around,
    join_overlapping_boxes,
)
from tetralake.operators.spatial.nearest_lines import find_nearest_lines
from tetralake.operators.spatial.nearest_points import find_nearest_points
from tetralake.operators.spatial.proximity import CellSizes
from tetralake.plans.spatial import queries
from tetralake.sources.tables import load, create_local_dataframe

BOX_SCHEMA = "box struct<xmin: double, ymin: double, xmax: double, ymax: double>"
CELL_SIZES = [
    CellSizes(),
    CellSizes(sparse=4, block=100),
    CellSizes(sparse=30, block=0),
]


@pytest.fixture(scope="module")
def places():
    """Return uniform points, a wide and a tight cluster, duplicates, a chain and outliers."""
    rng = Random(3)
    coords = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(500)]
    coords += [(rng.gauss(1, 0.1), rng.gauss(-1, 0.1)) for _ in range(900)]
    coords += [(rng.gauss(0, 1e-7), rng.gauss(2, 1e-7)) for _ in range(300)]
    coords += [(0.0, -0.0)] * 300 + [(5 + n / 8, 5.0) for n in range(60)]
    return np.array([*coords, (-7000, 9000), (1e20, 1e20), (1e20, 0), (1e20, 0.25)])


def make_points_df(spark, coords):
    rows = [(point_id, x, y) for point_id, (x, y) in enumerate(coords)]
    return create_local_dataframe(spark, rows, "point_id bigint, x double, y double")


def pairwise_distances(coords):
    return np.hypot(*(coords[:, None] - coords[None]).transpose(2, 0, 1))


def random_boxes(seed):
    rng = Random(seed)
    boxes = [(-math.inf, -math.inf, math.inf, math.inf), (2.0**26, 0, 2.0**26 + 1, 1)]
    for _ in range(200):
        x = rng.randint(-20, 20)
        y = rng.randint(-20, 20)
        size = rng.choice([0, 1e-3, 1, 7, 1e4])
        boxes.append((x, y, x + size, y + size * rng.choice([0, 0.5, 1])))
    return list(enumerate(boxes))


@pytest.mark.parametrize("broadcast_cells", [0, 300, 10**6])
def test_box_index_matches_each_containing_box_once(spark, broadcast_cells):
    boxes = random_boxes(1)
    coords = [box[:2] for _, box in random_boxes(2)[1:]]
    index = BoxIndex(
        create_local_dataframe(spark, boxes, f"box_id int, {BOX_SCHEMA}"),
        broadcast_cells,
    )
    assert collect_sorted_rows(
        index.holding(make_points_df(spark, coords)), "point_id", "box_id"
    ) == [
        (point_id, box_id)
        for point_id, (x, y) in enumerate(coords)
        for box_id, box in boxes
        if box[0] <= x <= box[2] and box[1] <= y <= box[3]
    ]


def test_overlapping_boxes_are_paired_once(spark):
    left, right = random_boxes(1), random_boxes(2)
    input_dfs = create_local_dataframe(
        spark, left, f"a int, {BOX_SCHEMA}"
    ), create_local_dataframe(spark, right, f"b int, {BOX_SCHEMA}")
    assert collect_sorted_rows(join_overlapping_boxes(*input_dfs)) == [
        (a, b)
        for a, p in left
        for b, q in right
        if p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3]
    ]


@pytest.mark.parametrize("small", [0, 0.25])
def test_box_join_is_not_quadratic_when_one_box_covers_many(spark, small):
    count = 200_000
    corners_df = spark.range(count + 1).selectExpr(
        "id", "id % 500 * 1D AS x", "id DIV 500 * 1D AS y"
    )
    boxes_df = corners_df.select(
        "id", box_around(f"IF(id = {count}, 1e6D, {small}D)").alias("box")
    )
    start_time = time.monotonic()
    assert (
        join_overlapping_boxes(boxes_df, boxes_df.toDF("other", "box")).count()
        == 3 * count + 1
    )
    # A cross join of all 40 billion pairs would take many minutes.
    assert time.monotonic() - start_time < 120


@pytest.mark.parametrize(("sizes", "radius"), list(zip(CELL_SIZES, (0.25, 0.25, 0.3))))
def test_neighbour_counts(spark, places, sizes, radius):
    distances = pairwise_distances(places)
    expected = [
        (n, sum(row <= radius) - 1, sum(row == 0) - 1)
        for n, row in enumerate(distances)
    ]
    assert (
        collect_sorted_rows(
            density.count_neighbours(make_points_df(spark, places), radius, sizes)
        )
        == expected
    )


@pytest.mark.parametrize(("sizes", "radius"), list(zip(CELL_SIZES, (0.25, 0.05, 0.2))))
def test_density_clusters(spark, places, sizes, radius):
    in_radius = pairwise_distances(places) <= radius
    is_core = in_radius.sum(axis=1) >= 5
    labels = np.where(is_core, np.arange(len(places)), np.inf)
    while (
        (min_labels := np.where(in_radius & is_core, labels, np.inf).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    expected = [
        (
            (n, "noise", None)
            if label == np.inf
            else (n, "core" if is_core[n] else "border", label)
        )
        for n, label in enumerate(labels)
    ]
    assert (
        collect_sorted_rows(
            density.find_density_clusters(
                make_points_df(spark, places), radius, 5, sizes
            )
        )
        == expected
    )


def check_neighbours(points_df, result_df, k):
    ids, *axes = zip(*collect_sorted_rows(points_df))
    distances = pairwise_distances(np.array(axes).T)
    index_by_id = {point_id: i for i, point_id in enumerate(ids)}
    np.fill_diagonal(distances, np.inf)
    sorted_distances = np.sort(distances)
    actual = collect_sorted_rows(result_df)
    assert (
        len({(row[0], row[2]) for row in actual})
        == len(actual)
        == len(ids) * min(k, len(ids) - 1)
    )
    for point_id, rank, neighbour_id, distance in actual:
        assert math.isclose(distance, sorted_distances[index_by_id[point_id], rank - 1])
        assert math.isclose(
            distance, distances[index_by_id[point_id], index_by_id[neighbour_id]]
        )


@pytest.mark.parametrize("count", [1, 3, None])
def test_nearest_points(spark, places, count):
    points_df = make_points_df(spark, places[:count])
    check_neighbours(points_df, find_nearest_points(points_df, 3), 3)


def test_nearest_neighbours_query(spark, tables):
    points_df = shapes.get_valid_points(load(spark, tables, "geo_features"))
    check_neighbours(points_df, queries.point_nearest_neighbours(spark, tables), 3)


def check_lines(points_df, lines_df, result_df, max_distance):
    coords = np.array([row[1:] for row in collect_sorted_rows(points_df)])
    distances = {}
    for line in lines_df.collect():
        start = np.array(line.parts[0][:-1])
        end = np.array(line.parts[0][1:])
        delta = end - start
        offset = coords[:, None] - start
        fraction = (
            (offset * delta).sum(axis=2) / np.maximum((delta**2).sum(axis=1), 1e-200)
        ).clip(0, 1)
        distances[line.line_id] = np.linalg.norm(
            offset - fraction[..., None] * delta, axis=2
        ).min(axis=1)
    min_distances = np.min(list(distances.values()), axis=0).round(6)
    actual = collect_sorted_rows(result_df)
    assert len(actual) == len(coords)
    for i, (_, line, distance) in enumerate(actual):
        if min_distances[i] > max_distance:
            assert (line, distance) == (None, None)
        else:
            assert [distance, distances[line][i]] == pytest.approx(
                [min_distances[i]] * 2, abs=1.1e-6
            )


@pytest.mark.parametrize("crowded_points", [20, 10_000])
def test_nearest_lines(spark, places, crowded_points):
    rng = Random(5)
    endpoints = [
        [rng.gauss(centre, 0.4) for centre in (1, -1, 1, -1)] for _ in range(60)
    ]
    endpoints += [[0.1, 2, rng.uniform(1, 3), rng.uniform(1, 3)] for _ in range(30)]
    endpoints += [[-1, 0.25, 1, 0.25]] * 5 + [
        [-2, -2, -2, -2],
        [-7000, 8000, -7000, 99_000],
    ]
    rows = [
        (n, "lines", "LINESTRING({} {}, {} {})".format(*line))
        for n, line in enumerate(endpoints)
    ]
    lines_df = shapes.get_valid_lines(
        create_local_dataframe(spark, rows, "id bigint, layer string, wkt string")
    )
    points_df = make_points_df(spark, places)
    check_lines(
        points_df,
        lines_df,
        find_nearest_lines(points_df, lines_df, 0.25, crowded_points),
        0.25,
    )


def test_nearest_line_query(spark, tables):
    features_df = load(spark, tables, "geo_features")
    result_df = queries.point_nearest_line(spark, tables)
    check_lines(
        shapes.get_valid_points(features_df),
        shapes.get_valid_lines(features_df),
        result_df,
        0.25,
    )


def test_skewed_cell_pairs_are_spread_across_partitions(spark):
    def make_dense_boxes(count, id_col):
        box = "struct(0.1D + id / 1e9D AS xmin, 0.1D AS ymin, 0.2D AS xmax, 0.2D AS ymax) AS box"
        return spark.range(count).selectExpr(f"id AS {id_col}", box)

    pairs_df = join_overlapping_boxes(
        make_dense_boxes(6000, "line"), make_dense_boxes(2000, "zone")
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 * 2000 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )
