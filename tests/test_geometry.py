"""Tests for the spatial SQL functions, using geometries that are easy to verify by inspection."""

import math
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.support import get_executed_plan, collect_sorted_rows
from tetralake.functions.geometry import register_spatial_functions
from tetralake.functions.prepared import PreparedGeometry
from tetralake.functions.wkt import parse_wkt
from tetralake.operators.spatial.shapes import describe_geometries
from tetralake.plans.spatial import jobs
from tetralake.sources.scratch import materialize
from tetralake.sources.tables import create_local_dataframe

SQUARE_WKT = "POLYGON((0 0, 0 5, 5 5, 5 0, 0 0))"
REVERSED_SQUARE_WKT = "polygon ((5 5,0 5,0 0,5e0 0,5 5))"
SQUARE_WITH_HOLE_WKT = "POLYGON((0 0, 9 0, 9 9, 0 9, 0 0), (3 3, 3 6, 6 6, 6 3, 3 3))"
CONCAVE_WKT = "POLYGON((0 0, 6 0, 6 6, 3 2, 0 6, 0 0))"
SELF_INTERSECTING_WKT = "POLYGON((0 0, 4 4, 4 0, 0 4, 0 0))"


def make_wkt_df(spark, wkts):
    return create_local_dataframe(spark, list(enumerate(wkts)), "id bigint, wkt string")


def evaluate(spark, function_name, cases):
    register_spatial_functions(spark)
    pairs = create_local_dataframe(
        spark, [case[:2] for case in cases], "a string, b string"
    )
    results = pairs.selectExpr(f"{function_name}(st_geomfromwkt(a), st_geomfromwkt(b))")
    return [row[0] for row in results.collect()]


@pytest.mark.parametrize("square", [SQUARE_WKT, REVERSED_SQUARE_WKT])
def test_point_report_computes_containment_and_distance(spark, square):
    points = make_wkt_df(spark, [f"POINT({n} {n})" for n in range(10)])
    report = jobs.report_points(points, square, "POINT(0 0)").collect()
    assert [row.id for row in report if row.within_polygon] == [1, 2, 3, 4]
    distances = [row.distance_from_origin for row in report]
    assert distances == pytest.approx([n * math.sqrt(2) for n in range(10)])
    assert spark.table("points").count() == 10


@pytest.mark.parametrize("square", [SQUARE_WKT, REVERSED_SQUARE_WKT])
def test_line_report_flags_polygon_intersections(spark, square):
    expected = {
        "1 1, 4 4": True,
        "6 6, 8 8": False,
        "2 0, 2 6": True,
        "0 0, 5 0": True,
        "4 6, 6 4": True,
        "5 5, 5 5": True,
        "6 0, 9 0": False,
        "4 7, 7 4": False,
    }
    lines = make_wkt_df(spark, [f"LINESTRING({vertices})" for vertices in expected])
    actual = [
        row.intersects_polygon for row in jobs.report_lines(lines, square).collect()
    ]
    assert actual == list(expected.values())


def test_within_follows_even_odd_rule(spark):
    cases = [
        ("POINT(1 3)", SQUARE_WITH_HOLE_WKT, True),
        ("POINT(4 4)", SQUARE_WITH_HOLE_WKT, False),
        ("POINT(3 4)", SQUARE_WITH_HOLE_WKT, False),
        ("POINT(1 2)", CONCAVE_WKT, True),
        ("POINT(3 2)", CONCAVE_WKT, False),
        ("POINT(3 4)", CONCAVE_WKT, False),
        ("POINT(1 2)", SELF_INTERSECTING_WKT, True),
        ("POINT(2 1)", SELF_INTERSECTING_WKT, False),
        (None, SQUARE_WKT, None),
    ]
    assert evaluate(spark, "st_within", cases) == [case[2] for case in cases]


def test_distance_is_zero_iff_geometries_intersect(spark):
    cases = [
        ("POINT(1 1)", "POINT(4 5)", 5),
        ("POINT(1 1)", "POINT(1 1)", 0),
        ("POINT(2 3)", "LINESTRING(0 0, 4 0)", 3),
        ("LINESTRING(0 0, 4 4)", "LINESTRING(0 4, 4 0)", 0),
        ("LINESTRING(0 0, 1 0)", "LINESTRING(3 0, 4 0)", 2),
        ("POINT(4 4.5)", SQUARE_WITH_HOLE_WKT, 1),
        (SQUARE_WITH_HOLE_WKT, "POINT(1 1)", 0),
        ("POLYGON((4 4, 5 4, 5 5, 4 4))", SQUARE_WITH_HOLE_WKT, 1),
        (SQUARE_WITH_HOLE_WKT, "POLYGON((1 1, 2 1, 2 2, 1 1))", 0),
    ]
    assert evaluate(spark, "st_distance", cases) == [case[2] for case in cases]
    assert evaluate(spark, "st_intersects", cases) == [case[2] == 0 for case in cases]


def test_invalid_input_raises(spark):
    with pytest.raises(PySparkException, match="POINT and a POLYGON"):
        evaluate(spark, "st_within", [(SQUARE_WKT, SQUARE_WKT)])
    with pytest.raises(PySparkException, match="Invalid WKT"):
        describe_geometries(make_wkt_df(spark, ["POINT(1)"]), strict=True).collect()
    with pytest.raises(ValueError, match="invalid WKT"):
        jobs.report_lines(make_wkt_df(spark, []), "POLYGON((0 0, 1 1))")
    assert collect_sorted_rows(
        describe_geometries(make_wkt_df(spark, [None]), strict=True), "valid"
    ) == [(False,)]


def test_parses_very_long_linestring(spark):
    line = f"LINESTRING({', '.join(f'{n} {n % 7}' for n in range(100_000))})"
    assert collect_sorted_rows(
        describe_geometries(make_wkt_df(spark, [line])), "num_vertices"
    ) == [(100_000,)]


def test_report_parses_each_row_once_in_single_stage(spark):
    points = spark.range(9).selectExpr("id", "'POINT(' || id || ' 1)' AS wkt")
    plan = get_executed_plan(jobs.report_points(points, SQUARE_WKT, "POINT(0 0)"))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan


def star(num_vertices, radius):
    polar_coords = (
        (2 * math.pi * n / num_vertices, radius + n % 2)
        for n in [*range(num_vertices), 0]
    )
    return ", ".join(
        f"{4 + r * math.cos(angle)} {4 + r * math.sin(angle)}"
        for angle, r in polar_coords
    )


@pytest.mark.parametrize(
    "constant",
    [
        SQUARE_WITH_HOLE_WKT,
        f"POLYGON(({star(200, 4)}), ({star(10, 1)}))",
        f"LINESTRING({star(40, 3)})",
        "POINT(3 3)",
    ],
    ids=["frame", "star", "line", "point"],
)
def test_prepared_geometry_matches_sql_functions(spark, constant):
    rng = Random(0)

    def sample_vertices(count):
        x = rng.randint(-4, 12)
        y = rng.randint(-4, 12)
        max_offset = rng.choice([0, 1, 1, 30])
        offsets = range(-max_offset, max_offset + 1)
        return [
            f"{x + rng.choice(offsets)} {y + rng.choice(offsets)}" for _ in range(count)
        ]

    wkts = [None, *(f"POINT({sample_vertices(1)[0]})" for _ in range(150))]
    wkts += [f"LINESTRING({', '.join(sample_vertices(3))})" for _ in range(100)]
    wkts += [
        f"POLYGON(({', '.join((sample_vertices(3) * 2)[:4])}))" for _ in range(100)
    ]
    pairs = create_local_dataframe(
        spark, [(wkt, constant) for wkt in wkts], "a string, b string"
    )
    geometries = materialize(
        pairs.select(parse_wkt("a").alias("a"), parse_wkt("b").alias("b"))
    )
    register_spatial_functions(spark)
    prepared = PreparedGeometry(spark, constant)
    sql_to_prepared = {
        "st_intersects(a, b)": prepared.intersects("a"),
        "st_distance(a, b)": prepared.distance("a"),
    }
    if prepared.kind == "POLYGON":
        within_exprs = "st_within(a, b)", prepared.contains("a.xmin", "a.ymin")
        sql_to_prepared |= [
            [f"IF(a.kind = 'POINT', {expr}, NULL)" for expr in within_exprs]
        ]
    for row in geometries.selectExpr(
        *sql_to_prepared, *sql_to_prepared.values()
    ).collect():
        assert row[len(sql_to_prepared) :] == row[: len(sql_to_prepared)]
