"""Example-based tests for the scalar and aggregate expressions."""

import numpy as np
import pytest

from cornerlot.functions import values
from cornerlot.functions.geodesy import LambertConic, haversine
from cornerlot.operators.catchments import project_points, summarise_areas
from cornerlot.operators.cleaning import coerce_round
from cornerlot.operators.shapes import with_centroids
from cornerlot.operators.spaces import Plane
from cornerlot.sources.census import MEASURES
from tests.comparing import assert_same_rows
from tests.made_up import NAN, frame, multi_polygon, polygon, rectangle


def evaluate(spark, expression, data_type, inputs):
    """Evaluate a SQL expression for each input, exposed as column ``v``."""
    return [
        row[0]
        for row in frame(spark, f"v {data_type}", zip(inputs))
        .selectExpr(expression)
        .collect()
    ]


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {" 1.5 ": 1.5, "-.5": -0.5, "+7.": 7.0, "2E-3": 0.002, "007": 7.0}
    invalid = [
        "",
        " ",
        "1d",
        "1f",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "1,5",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "1_0",
        ".",
        None,
    ]
    parsed = evaluate(spark, values.parse_double("v"), "STRING", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer_rejects_decimals_exponents_and_overflow(spark):
    parsed = evaluate(
        spark,
        values.parse_integer("v"),
        "STRING",
        [" +1 ", "-20", "1.0", "1e2", "9" * 20],
    )
    assert parsed == [1, -20, None, None, None]


def test_round_half_even_matches_numpy(spark):
    numbers = np.arange(-2000, 20_000) / 1000
    assert (
        evaluate(spark, values.round_half_even("v"), "DOUBLE", numbers.tolist())
        == numbers.round(2).tolist()
    )


def test_coerce_round_skips_missing_columns_and_nulls_invalid_values(spark):
    df = frame(
        spark, "a STRING, b DOUBLE", [("0.125", 0.125), ("x", 1.0), ("NaN", 2.0)]
    )
    assert_same_rows(
        coerce_round(df, ["a", "absent"]), [(0.12, 0.125), (None, 1.0), (None, 2.0)]
    )


def test_success_label_is_zero_for_unrated_stores(spark):
    assert evaluate(
        spark, values.success_label("v"), "DOUBLE", [4.0, 3.9, None, NAN]
    ) == [1, 0, 0, 0]


def test_percentage_is_unclamped_and_null_for_invalid_denominators(spark):
    assert evaluate(
        spark, values.percentage("3", "v"), "DOUBLE", [2.0, 0.0, None, NAN]
    ) == [150.0, None, None, None]


def test_literals_and_identifiers_escape_special_characters(spark):
    special_text = "it's \\ a `name`\n"
    row = (
        spark.range(1)
        .selectExpr(
            f"{values.text(special_text)} AS {values.quote_identifier(special_text)}"
        )
        .first()
    )
    assert row.asDict() == {special_text: special_text}


def test_parse_strict_json_rejects_malformed_documents(spark):
    # These documents are intentionally malformed.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        values.parse_strict_json("v", "a: DOUBLE"),
        "STRING",
        [' {"b": [], "a": 1}\n', "{}", *invalid],
    )
    assert parsed == [(1.0,), (None,), *[None] * len(invalid)]


def test_haversine_handles_antimeridian_pole_and_antipodes(spark):
    pairs = [
        [0, 179.999, 0, -179.999],
        [89.999, 0, 89.999, 180],
        [10, 20, -10, -160],
        [5, 5, 5, 5],
        [None, 0, 0, 0],
    ]
    distances_m = evaluate(
        spark, haversine("v[0]", "v[1]", "v[2]", "v[3]"), "ARRAY<DOUBLE>", pairs
    )
    assert distances_m[:-1] == pytest.approx(
        [222.39, 222.39, np.pi * 6_371_000, 0], rel=1e-5
    )
    assert distances_m[-1] is None


def test_projects_points_to_census_crs(spark):
    points_df = frame(
        spark,
        "latitude DOUBLE, longitude DOUBLE",
        [(49.25, -123.1), (63.390675, -91 - 52 / 60), (NAN, 1), (None, 1)],
    )
    expected = [
        (4018447.83, 2003423.83),
        (6_200_000, 3_000_000),
        (None, None),
        (None, None),
    ]
    assert_same_rows(
        project_points(points_df).select("x", "y"), expected, tolerance=0.005
    )


def test_projection_matches_published_example(spark):
    # The worked example for the ellipsoidal Lambert conformal conic in Snyder's manual, on Clarke 1866.
    conic = LambertConic(
        (33, 45), 23, -96, semi_major_axis=6_378_206.4, inverse_flattening=294.9786982
    )
    projected_df = project_points(
        frame(spark, "latitude DOUBLE, longitude DOUBLE", [(35, -75)]), Plane(conic)
    )
    assert_same_rows(
        projected_df.select("x", "y"), [(1_894_410.9, 1_564_649.5)], tolerance=0.1
    )


class PlanarProjection(Plane):
    def point(self, latitude, longitude):
        return f"struct({longitude} AS x, {latitude} AS y)"


def test_centroids_handle_holes_multipolygons_and_winding_order(spark):
    cases = {
        polygon([[0, 0], [6, 0], [0, 3], [0, 0]]): (2, 1, 9),
        polygon(rectangle(0, 0, 4, 4), rectangle(1, 1, 2, 2)): (61 / 30, 61 / 30, 15),
        polygon(rectangle(0, 0, 4, 4)[::-1], rectangle(1, 1, 2, 2)): (
            61 / 30,
            61 / 30,
            15,
        ),
        multi_polygon(
            [rectangle(0, 0, 2, 2)], [], [[]], [rectangle(4, 0, 5, 1)[::-1]]
        ): (1.7, 0.9, 5),
        polygon(rectangle(0, 0, 4, 4), rectangle(0, 0, 4, 4)): None,
        polygon([[0, 0], [1], [1, 1], [0, 0]]): None,
    }
    centroids_df = with_centroids(
        frame(spark, "area_id INT, geojson STRING", enumerate(cases)),
        PlanarProjection(None),
    )
    expected = [
        (area_id, *(centroid_and_area or [None] * 3))
        for area_id, centroid_and_area in enumerate(cases.values())
    ]
    assert_same_rows(
        centroids_df.selectExpr("area_id", "x", "y", "area_sqkm * 1e6"), expected
    )


def test_demographic_aggregates_preserve_null_and_zero_handling(spark):
    areas = {
        "a": (1000, 2000, 40_000, 50, 50, 50, 50),
        "b": (3000, 1000, 60_000, 200, 200, 100, 100),
        "c": (500, 0, None, 10, None, 10, 10),
        "d": (0, 100, None, 0, 0, 0, 0),
        "e": (None, 500, 50_000, 300, 300, 300, 300),
    }
    expected = [
        ("ab", 2, 4000, 50_000, 1142.86, 20),
        ("abc", 3, 4500, 50_000, 1142.86, 17.78),
        ("ae", 2, 1000, 45_000, 2000, 140),
        ("c", 1, 500, None, None, None),
        ("d", 1, 0, None, None, None),
        ("e", 1, None, 50_000, None, None),
    ]
    schema = "members STRING, " + ", ".join(f"{name} DOUBLE" for name in MEASURES)
    df = frame(
        spark,
        schema,
        [(members, *areas[name]) for members, *_ in expected for name in members],
    )
    assert_same_rows(summarise_areas(df, ["members"]), expected, tolerance=0.005)


def test_parse_strict_json_rejects_trailing_content(spark):
    # Synthetic suffixes that would continue an enclosing object or array.
    suffixes = [
        " \n",
        ',"x":1',
        ',"is_complete":true}',
        ',"document":{"a":2}',
        ",{}",
        "]",
        "}",
        " x",
    ]
    suffixes_df = frame(spark, "ending STRING", zip(suffixes))
    parsed_df = suffixes_df.selectExpr(
        "ending",
        values.parse_strict_json("""concat('{"a":1}', ending)""", "a: INT") + ".a",
    )
    assert_same_rows(
        parsed_df, [(suffix, 1 if suffix.isspace() else None) for suffix in suffixes]
    )
