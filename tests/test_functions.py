from datetime import date
from math import inf, nan

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from furrow.functions import calendar, geometry, names, numbers, sql
from furrow.sources.schemas import SHAPE
from furrow.sources.tables import create_small_dataframe


def evaluate(spark, expr, values, data_type="STRING"):
    """Evaluate an expression over column ``v`` and return one result per input value."""
    df = create_small_dataframe(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expr).collect()]


def ring(*vertices):
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def test_parse_day_accepts_only_valid_slash_separated_dates(spark):
    valid = {"2019/9/5": date(2019, 9, 5), "2020/02/29": date(2020, 2, 29)}
    invalid = [
        "2021/02/29",
        "2020-02-03",
        "2020/2/3 ",
        "2020/2/3\n",
        "20/2/3",
        "2020/2",
        "",
        None,
    ]
    parsed = evaluate(spark, calendar.parse_day("v"), [*valid, *invalid])
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_december_belongs_to_next_crop_year(spark):
    season_fields = struct(
        calendar.crop_year("v"), calendar.month_label("v"), calendar.in_season("v")
    )
    days = [date(2019, 12, 1), date(2020, 1, 1), date(2020, 8, 31), date(2020, 9, 1)]
    assert [tuple(row) for row in evaluate(spark, season_fields, days, "DATE")] == [
        (2020, "12_prev", True),
        (2020, "1", True),
        (2020, "8", True),
        (2020, "9", False),
    ]


def test_parse_decimal_accepts_only_plain_decimals(spark):
    valid = {"12.5": 12.5, "  -7 ": -7.0, "007": 7.0}
    invalid = ["M", "NaN", "12,5", "1e3", "+1", ".5", "5.", "\t1", "9" * 400, "", None]
    parsed = evaluate(spark, numbers.parse_decimal("v"), [*valid, *invalid])
    assert parsed == [*valid.values()] + [None] * len(invalid)


@pytest.mark.parametrize(
    "check", [numbers.is_finite, lambda v: numbers.all_finite([v])]
)
def test_finite_checks_reject_null_nan_and_infinity(spark, check):
    values = [0.0, -99.0, None, nan, inf, -inf]
    assert evaluate(spark, check("v"), values, "DOUBLE") == [True, True] + [False] * 4


def test_name_normalization_strips_suffix_lowercases_and_removes_apostrophes(spark):
    stripped_name = names.strip_county_suffix("v")
    assert evaluate(spark, stripped_name, ["O'Brien County", "County Line"]) == [
        "O'Brien",
        "County Line",
    ]
    assert evaluate(
        spark, names.name_key(stripped_name), ["O'Brien County", "É. A"]
    ) == ["obrien", "é. a"]


def test_parse_geocoded_county_requires_valid_json_with_address(spark):
    # All responses, including the malformed ones, are synthetic.
    expected = {
        '{"address": {"county": " St\\u00f6ry County "}}': "Störy",
        '{"address": {}}': "",
        '{"address": {"county": null}}': "",
        '{"address": 3}': None,
        '{"address": {"county": "Story County"}': None,
        '{"address": {"county": "Story County"}} x': None,
        "{}": None,
        None: None,
    }
    assert evaluate(spark, names.parse_geocoded_county("v"), expected) == list(
        expected.values()
    )


def test_converts_mercator_metres_to_degrees(spark):
    shape = [[ring((-10_400_000, 5_160_000))]]
    (converted,) = evaluate(spark, geometry.mercator_to_degrees("v"), [shape], SHAPE)
    assert tuple(converted[0][0][0]) == pytest.approx((-93.424790, 41.993461))


def test_centroid_is_area_weighted_and_ignores_winding_order(spark):
    l_shape = ring((0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2))
    square = ring((0, 0), (4, 0), (4, 4), (0, 4))
    hole = ring((1, 1), (2, 1), (2, 2), (1, 2))
    disjoint_square = ring((10, 0), (12, 0), (12, 2), (10, 2))
    shapes = [
        [[l_shape]],
        [[l_shape[::-1]]],
        [[square, hole]],
        [[square], [disjoint_square[::-1]]],
    ]
    expected_centroids = [
        (5 / 6, 5 / 6),
        (5 / 6, 5 / 6),
        (30.5 / 15, 30.5 / 15),
        (3.8, 1.8),
    ]
    for actual, expected in zip(
        evaluate(spark, geometry.centroid("v"), shapes, SHAPE), expected_centroids
    ):
        assert tuple(actual) == pytest.approx(expected)


def test_centroid_is_null_for_empty_or_zero_area_shapes(spark):
    shapes = [None, [], [[]], [[[]]], [[ring((0, 0), (1, 1), (2, 2))]]]
    assert evaluate(spark, geometry.centroid("v"), shapes, SHAPE) == [None] * 5


def test_great_circle_distance(spark):
    pairs = [
        (0.0, 0.0, 0.0, 1.0),
        (42.0, -93.0, 42.0, -93.0),
        (10.0, 0.0, -10.0, 180.0),
    ]
    df = create_small_dataframe(spark, pairs, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    miles = [
        row[0] for row in df.select(geometry.great_circle_miles(*"abcd")).collect()
    ]
    assert miles == pytest.approx([69.093422, 0.0, 180 * 69.093422])


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.text(), st.floats(allow_nan=False, allow_infinity=False))
@example("it's ${x} \\n", -1e-300)
def test_sql_literals_round_trip(spark, text, number):
    assert spark.sql(f"SELECT {sql.text(text)}, {sql.number(number)}").first() == (
        text,
        number,
    )


def test_long_sum_stays_within_parser_depth_limit(spark):
    assert spark.sql(f"SELECT {sql.total(['1'] * 3000)} AS n").first().n == 3000


@pytest.mark.parametrize("width", [0, 40, 900])
def test_all_finite_detects_missing_value_in_wide_row_without_array(spark, width):
    values = [0.0, -1.7e308, 5e-324, None, nan, inf, -inf]
    df = create_small_dataframe(
        spark, [(value, 1.7e308) for value in values], "v DOUBLE, large DOUBLE"
    )
    df = df.coalesce(1).selectExpr("v", *(f"large AS c{i}" for i in range(width)))
    flags_df = df.select(numbers.all_finite(df.columns).alias("whole"))
    assert [row.whole for row in flags_df.collect()] == [True] * 3 + [False] * 4
    assert "array" not in flags_df._jdf.queryExecution().analyzed().toString()
