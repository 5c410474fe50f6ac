"""Test column expressions against hand-written cases."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.functions import albers, outlines, points, shapes, text, wkt
from landloom.functions.sqltext import with_computed_columns, literal
from landloom.operators import features
from tests.support import matching

SQUARE = "POLYGON ((0 0,6 0,6 6,0 6,0 0))"
NOTCHED_SQUARE = "POLYGON ((0 0,6 0,6 6,5 6,5 1,2 1,2 6,0 6,0 0))"
SQUARE_WITH_HOLE = "POLYGON ((0 0,6 0,6 6,0 6,0 0),(2 1,5 1,5 5,2 5,2 1))"


def make_shapes_df(spark, wkts):
    return features.with_shape(
        spark.createDataFrame([(value,) for value in wkts], "geometry string")
    )


def values(df, *exprs):
    return [
        tuple(row) if len(row) > 1 else row[0]
        for row in df.selectExpr(*exprs).collect()
    ]


def test_wkt_round_trips_to_canonical_form(spark):
    cases = {
        "point(+1 -.5)": "POINT (1.0 -0.5)",
        "\n MultiPoint ( 1 2 , 3. 4E0 )\t": "MULTIPOINT ((1.0 2.0), (3.0 4.0))",
        "MULTIPOINT ((1 2))": "MULTIPOINT ((1.0 2.0))",
        "LINESTRING(1.36721527E+6 1e-2,3 4)": "LINESTRING (1367215.27 0.01, 3.0 4.0)",
        "MULTILINESTRING ((0 0, 1 1) , (2 2, 3 3))": "MULTILINESTRING ((0.0 0.0, 1.0 1.0), (2.0 2.0, 3.0 3.0))",
        "POLYGON ((0 0, 1 0, 0 1, -0.0 0e0))": "POLYGON ((0.0 0.0, 1.0 0.0, 0.0 1.0, -0.0 0.0))",
        "MULTIPOLYGON(((0 0,1 0,0 1,0 0)))": "MULTIPOLYGON (((0.0 0.0, 1.0 0.0, 0.0 1.0, 0.0 0.0)))",
        " multipolygon  empty ": "MULTIPOLYGON EMPTY",
    }
    assert values(
        make_shapes_df(spark, cases), wkt.write("shape.kind", "shape.members")
    ) == list(cases.values())


def test_malformed_or_unsupported_wkt_is_unreadable(spark):
    # Synthetic WKT, deliberately malformed or unsupported.
    wkts = [
        "",
        "POINT",
        "POINTEMPTY",
        "POINT ()",
        "POINT (1)",
        "POINT (1 2 3)",
        "POINT Z (1 2 3)",
        "POINT (1 2, 3 4)",
        "POINT (1 2) POINT (3 4)",
        "POINT (NaN 2)",
        "POINT (1e999 2)",
        "POINT (1.2.3 4)",
        "SRID=3005;POINT (1 2)",
        "LINESTRING (1 2)",
        "LINESTRING (1 2, 3 4,)",
        "POLYGON ((0 0, 1 0, 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)",
        "POLYGON (0 0, 1 0, 1 1, 0 0)",
        "GEOMETRYCOLLECTION EMPTY",
    ]
    assert values(
        make_shapes_df(spark, [None, *wkts]), wkt.status("geometry", "shape")
    ) == ["missing"] + ["unreadable"] * len(wkts)


def test_polygon_with_many_vertices(spark):
    angles = [math.tau * (step % 20_000) / 20_000 for step in range(20_001)]
    circle = (
        "POLYGON (("
        + ", ".join(
            f"{1e6 + 5000 * math.cos(angle)} {5e5 + 5000 * math.sin(angle)}"
            for angle in angles
        )
        + "))"
    )
    validated_df = features.with_invalid_reason(
        features.with_representative_point(make_shapes_df(spark, [circle]))
    )
    assert values(
        validated_df, shapes.point_count("shape"), "point.x", "point.y", "broken_rule"
    ) == [(20_001, pytest.approx(1e6), pytest.approx(5e5), None)]


def test_centroid_point_on_surface_and_representative_point_method(spark):
    cases = {
        SQUARE: (3, 3, 3, 3, "centroid"),
        NOTCHED_SQUARE: (37 / 14, 37 / 14, 1, 3.5, "surface"),
        SQUARE_WITH_HOLE: (2.75, 3, 1, 3, "surface"),
        "MULTIPOLYGON (((0 0,2 0,2 2,0 2,0 0)),((8 0,11 0,11 2,8 2,8 0)))": (
            6.1,
            1,
            9.5,
            1,
            "surface",
        ),
        "POLYGON ((0 0,1 0,4 0,0 0))": (2, 0, 0, 0, "surface"),
        "LINESTRING (0 0,4 0,4 3)": (20 / 7, 9 / 14, 4, 0, "surface"),
        "LINESTRING (0 0,4 0)": (2, 0, 0, 0, "centroid"),
        "LINESTRING (1 1,1 1)": (1, 1, 1, 1, "centroid"),
        "MULTILINESTRING ((0 0,2 0),(5 3,9 3))": (5, 2, 5, 3, "surface"),
        "POINT (1 2)": (1, 2, 1, 2, "centroid"),
        "MULTIPOINT ((0 0),(1 0),(5 0))": (2, 0, 1, 0, "surface"),
    }
    df = with_computed_columns(
        features.with_representative_point(make_shapes_df(spark, cases)),
        centre=points.centroid("shape"),
        surface=points.point_on_surface("shape", "centre"),
    )
    assert values(df, "centre.*", "surface.*", "point.method") == [
        pytest.approx(case) for case in cases.values()
    ]


def test_contains_checks_more_than_vertices(spark):
    cases = {
        (SQUARE, "POINT (3 3)"): True,
        (SQUARE, "POINT (6 3)"): False,
        (SQUARE, "MULTIPOINT (6 3, 3 3)"): True,
        (SQUARE, SQUARE): True,
        (SQUARE, "LINESTRING (0 0,6 0)"): False,
        (SQUARE, "LINESTRING (0 0,3 3)"): True,
        (SQUARE, "POLYGON ((4 1,7 1,7 2,4 2,4 1))"): False,
        (NOTCHED_SQUARE, "LINESTRING (1 4,5.5 4)"): False,
        (SQUARE_WITH_HOLE, "POLYGON ((1 0.5,5.5 0.5,5.5 5.5,1 5.5,1 0.5))"): False,
        (SQUARE_WITH_HOLE, "POLYGON ((2 1,5 1,5 5,2 5,2 1))"): False,
        (
            SQUARE_WITH_HOLE,
            "MULTIPOLYGON (((0 0,1 0,1 1,0 0)),((2 1,5 1,5 5,2 5,2 1)))",
        ): False,
    }
    df = features.with_shape(
        spark.createDataFrame(list(cases), "outer string, geometry string")
    )
    df = with_computed_columns(
        df,
        polygon=wkt.parse("outer"),
        border=outlines.build_outline(shapes.orient_rings("polygon.members")),
    )
    assert values(df, outlines.contains("border", "shape")) == list(cases.values())


def test_invalid_reason_names_the_violated_rule(spark):
    shell = "(0 0,6 0,6 6,0 6,0 0)"
    cases = {
        "POLYGON ((0 0,0 0,6 0,6 6,6 6,0 0,0 0))": None,
        f"POLYGON ({shell},(0 3,2 2,2 4,0 3))": None,
        f"MULTIPOLYGON (({shell},(1 1,5 1,5 5,1 5,1 1)),((1 1,4 2,5 5,1 1)))": None,
        "POLYGON ((0 0,6 6,6 0,0 6,0 0))": "a ring crosses or touches itself",
        "POLYGON ((0.1 0.1,0.2 0.3,0.4 0.7,0.1 0.1))": "a ring encloses no area",
        f"POLYGON ({shell},(0 1,2 2,0 3,0 1))": "two rings cross or share a stretch",
        f"POLYGON ({shell},(0 3,3 3,2 4,0 3),(3 3,6 3,4 4,3 3))": "touching rings cut the interior in two",
        f"POLYGON ({shell},(6 6,8 7,7 8,6 6))": "a hole lies outside its shell",
        f"POLYGON ({shell},(1 1,5 1,5 5,1 5,1 1),(2 2,3 2,3 3,2 2))": "a hole lies in another hole",
        f"MULTIPOLYGON (({shell}),((0 0,6 3,3 6,0 0)))": "two members overlap",
    }
    assert values(
        features.with_invalid_reason(make_shapes_df(spark, cases)), "broken_rule"
    ) == list(cases.values())


def test_albers_projection_round_trip(spark):
    cases = {
        (1000000.0, 0.0): (45.0, -126.0),
        (1200000.0, 400000.0): (48.5815794, -123.2937901),
        (1500000.0, 1000000.0): (53.7622424, -118.3833944),
        (600000.0, 1500000.0): (58.3117189, -132.8362545),
    }
    df = features.with_lat_lon(
        spark.createDataFrame(
            [(point,) for point in cases], "point struct<x: double, y: double>"
        )
    )
    assert values(df, "latitude", "longitude") == [
        pytest.approx(lat_lon, abs=1e-7) for lat_lon in cases.values()
    ]
    assert values(
        with_computed_columns(df, back=albers.project("latitude", "longitude")),
        "back.*",
    ) == [pytest.approx(point, abs=1e-6) for point in cases]


@pytest.mark.parametrize(
    "first, second, distance",
    [
        ("", "", 0),
        ("a", "", 1),
        ("vancouver", "vancuover", 1 / 27),
        ("martha", "marhta", 1 / 18),
        ("abcdefghij", "bcadefghij", 0.05),
        ("françois lake", "francois lake", 2 / 39),
    ],
)
def test_known_jaro_distances(first, second, distance):
    assert text.jaro(first, second) == distance


@settings(max_examples=500, database=None, deadline=None)
@given(st.text("abcé🌲", max_size=20), st.text("abcé🌲", max_size=20))
def test_jaro_matches_reference_implementation(first, second):
    assert text.jaro(first, second) == float(matching.jaro(first, second))


def test_literal_escapes_quotes_and_backslashes(spark):
    raw_value = "it's a \\'test\\ \"${x}\""
    assert values(spark.range(1), literal(raw_value)) == [raw_value]
