"""Tests for column functions on hand-picked values. The malformed strings are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lotwise.functions import geodesy, regions, text, times
from lotwise.functions.projection import unproject
from lotwise.operators.features import utilisation
from lotwise.operators.rankings import utilisation_percent
from lotwise.sources.small import create_local_df
from tests.geometry import geodesic_m, great_circle_m, project_to_svy21


def evaluate_column(spark, column, schema: str, inputs) -> list:
    names = [field.split()[0] for field in schema.split(",")]
    rows = [dict(zip(names, row if len(names) > 1 else [row])) for row in inputs]
    return [
        row[0] for row in create_local_df(spark, rows, schema).select(column).collect()
    ]


def assert_column_results(spark, column, cases: dict, schema: str = "v STRING") -> None:
    assert dict(zip(cases, evaluate_column(spark, column, schema, cases))) == cases


def test_number(spark):
    valid = {"007": 7.0, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "1,200",
        "1 2",
        "12\n",
        "0x10",
        "٣",
    ]
    assert_column_results(spark, text.number("v"), valid | dict.fromkeys(invalid))


def test_parse_integer_truncates_toward_zero(spark):
    cases = {"12.7": 12, "-3.9": -3, " 8 ": 8, "9007199254740993": 9007199254740993}
    assert_column_results(
        spark, text.parse_integer("v"), cases | {"n/a": None, "1e30": None}
    )
    assert_column_results(
        spark, text.parse_integer("v", otherwise=0), cases | {"n/a": 0, None: 0}
    )


def test_parse_price(spark):
    valid = {"$1.20": 1.2, " $ 0.5 ": 0.5, "2": 2.0, "$": 0.0, "": 0.0, " ": 0.0}
    assert_column_results(
        spark,
        text.parse_price("v"),
        valid | dict.fromkeys(["free", "NaN", "$1,200.00", None]),
    )


def test_parse_clock_seconds(spark):
    valid = {"12.00 AM": 0, "12:30 PM": 45_000, "7.00 pm": 68_400, "07:5   aM": 25_500}
    invalid = [
        "13:00 PM",
        "00.30 AM",
        "7.60 AM",
        "7.00AM",
        " 7.00 AM",
        "7.00 AM\n",
        "0700",
        "",
        None,
    ]
    assert_column_results(
        spark, text.parse_clock_seconds("v"), valid | dict.fromkeys(invalid)
    )


def test_parse_billing_minutes(spark):
    cases = {"30 mins": 30, "\t60  mins": 60, "7.5": 7.5, "0 mins": 0}
    invalid = ["30mins", "per entry", "NaN mins", "", None]
    assert_column_results(
        spark, text.parse_billing_minutes("v"), cases | dict.fromkeys(invalid)
    )


def test_hourly_rate(spark):
    cases = {(0.6, 30.0): 1.2, (0.0, 30.0): 0.0, (0.6, 0.0): None, (None, 30.0): None}
    assert_column_results(
        spark, text.hourly_rate("rate", "minutes"), cases, "rate DOUBLE, minutes DOUBLE"
    )


def test_parse_message_time_and_description(spark):
    parts = F.struct(
        text.parse_message_time("v", "2025"), text.parse_message_description("v")
    )
    cases = {
        "(3/4)08:15 Lane closed": (datetime(2025, 4, 3, 8, 15), "Lane closed"),
        "(009/03)02:30  two\nlines": (datetime(2025, 3, 9, 2, 30), " two"),
        "(31/2)08:15 x": (None, "x"),
        "(1/1)24:00 x": (None, "x"),
        "(99999999999/1)08:15 x": (None, "x"),
        "(3/4)08:15 ": (None, "(3/4)08:15 "),
        " (3/4)08:15 x": (None, " (3/4)08:15 x"),
        None: (None, None),
    }
    assert_column_results(spark, parts, cases)


def test_parse_date(spark):
    invalid = [
        "2025-02-30",
        "2025-1-1",
        "2025-01-01T00:00",
        "0000-01-01",
        "01/02/2025",
        None,
    ]
    cases = {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert_column_results(spark, text.parse_date("v"), cases)


def test_parse_local_time_ignores_session_time_zone(spark):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    equivalent = [
        "2025-03-09T02:30:00+08:00",
        "2025-03-08T18:30Z",
        "2025-03-09T02:30:00",
    ]
    equivalent += ["2025-03-08T13:00:00.000-0530"]
    invalid = [
        "pending",
        "2025-02-30T00:00:00Z",
        "2025-03-09T02:30:00+99:00",
        "2025",
        None,
    ]
    cases = dict.fromkeys(equivalent, new_york_dst_gap) | dict.fromkeys(invalid)
    assert_column_results(spark, times.parse_local_time("v"), cases)


def test_parse_local_time_supports_iso_8601_formats(spark):
    noon = datetime(2025, 5, 20, 12)
    cases = {
        "20250520T120000+0800": noon,
        "2025-05-20T12+08:00": noon,
        "2025-05-20T12:00:00,5+08:00": noon.replace(microsecond=500_000),
        "2025-05-20T04:00:00.1234569Z": noon.replace(microsecond=123_456),
        "2025-05-20T11.5+07:30": noon,
        "2025-140T12:00": noon,
        "2025-W21-2T12:00": noon,
        "2025-05-19T24:00-04": noon,
        "2025-05-20T24:01": None,
        "2025-366": None,
        "2025-W53-1": None,
        "20250230T12": None,
    }
    df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("text"))
    assert dict(df.select("text", times.parse_local_time("text")).collect()) == cases


def test_timestamp_functions_ignore_session_time_zone(spark):
    functions = (
        times.whole_second,
        times.hour_start,
        times.week_start,
        times.clock_text,
    )
    parts = F.struct(
        *(function("v") for function in functions), times.second_of_day("v")
    )
    expected = (
        datetime(2025, 3, 9, 2, 30, 7),
        datetime(2025, 3, 9, 2),
        date(2025, 3, 3),
        "02:30:07",
        9007,
    )
    assert_column_results(
        spark,
        parts,
        {datetime(2025, 3, 9, 2, 30, 7, 999_999): expected},
        "v TIMESTAMP_NTZ",
    )


def test_second_of_week_starts_on_monday_in_any_year(spark):
    cases = {
        datetime(2025, 3, 3): 0,
        datetime(2025, 3, 7, 23, 59, 59, 999_999): times.WEEKEND_START_SECOND - 1,
        datetime(2025, 3, 8): times.WEEKEND_START_SECOND,
        datetime(2025, 3, 9, 2, 30, 7): 6 * 86_400 + 9007,
        datetime(1969, 12, 28, 23, 59, 59, 500_000): 7 * 86_400 - 1,
        datetime.max: times.WEEKEND_START_SECOND - 1,
        None: None,
    }
    assert_column_results(spark, times.second_of_week("v"), cases, "v TIMESTAMP_NTZ")


def test_regions(spark):
    schema = "latitude DOUBLE, longitude DOUBLE"
    cases = {
        (1.40, 103.95): "North",
        (1.40, 103.80): "West",
        (1.26, 103.83): "South",
        (1.356, 103.95): "East",
        (None, 103.95): "East",
        (1.33, 103.85): "West",
        (None, None): "West",
    }
    corners = [(1.28, 103.83), (1.32, 103.86)]
    assert_column_results(
        spark, regions.stored_region(), cases | dict.fromkeys(corners, "West"), schema
    )
    assert_column_results(
        spark,
        regions.report_region(),
        cases | dict.fromkeys(corners, "Central"),
        schema,
    )


def test_utilisation_is_clipped(spark):
    cases = {
        (25, 100): 0.75,
        (120, 100): 0.0,
        (-5, 100): 1.0,
        (5, 0): None,
        (None, 9): None,
    }
    assert_column_results(
        spark, utilisation(), cases, "lots_available BIGINT, total_lots BIGINT"
    )


def test_utilisation_percent_rounds_half_away_from_zero(spark):
    cases = {(120, 100): -20.0, (31, 32): 3.13, (33, 32): -3.13, (19_799, 20_000): 1.01}
    cases |= {(None, 5): None, (2**61, 2**62): 50.0}
    assert_column_results(
        spark, utilisation_percent(), cases, "available_lots BIGINT, capacity BIGINT"
    )


def collect_unprojected(spark, projected_points) -> list:
    rows = [
        {"easting": easting, "northing": northing}
        for easting, northing in projected_points
    ]
    return unproject(
        create_local_df(spark, rows, "easting DOUBLE, northing DOUBLE")
    ).collect()


def test_unproject_matches_reference_points(spark):
    # EPSG:3414 points with known latitude and longitude; the first is the projection origin.
    reference_points = {
        (28001.642, 38744.572): (1 + 22 / 60, 103 + 50 / 60),
        (38758.9630, 32135.3705): (1.30689352070, 103.92999292150),
        (32413.8058, 42305.5178): (1.39887024823, 103.87298020877),
    }
    for position, expected in zip(
        collect_unprojected(spark, reference_points), reference_points.values()
    ):
        assert tuple(position) == pytest.approx(expected, abs=1e-9)


def test_unproject_is_accurate_far_from_origin(spark):
    positions = [
        (lat, lon) for lat in (-8.0, 0.0, 1.3, 9.5) for lon in (97.0, 103.8, 111.0)
    ]
    actual = collect_unprojected(
        spark, [project_to_svy21(*position) for position in positions]
    )
    for position, expected in zip(actual, positions):
        assert tuple(position) == pytest.approx(expected, abs=1e-9)


def test_unproject_returns_null_for_both_coordinates_on_invalid_input(spark):
    assert (
        collect_unprojected(spark, [(None, 1.0), (1.0, None), (1e300, 1.0)])
        == [(None, None)] * 3
    )


@pytest.mark.parametrize(
    ("earth", "distance"),
    [(geodesy.WGS84, geodesic_m), (geodesy.SPHERE, great_circle_m)],
)
def test_distances_are_accurate_to_a_tenth_of_a_millimetre(spark, earth, distance):
    starts = [(1.3, 103.8), (-45.0, 179.995), (78.0, -20.0)]
    ends = [
        (lat + 0.018 * math.cos(lat), lon + 0.018 * math.sin(lat) + 0.02)
        for lat, lon in starts
    ]

    def make_points_df(positions, alias):
        rows = [
            dict(id=i, latitude=lat, longitude=lon)
            for i, (lat, lon) in enumerate(positions)
        ]
        df = create_local_df(spark, rows, "id INT, latitude DOUBLE, longitude DOUBLE")
        return geodesy.with_cartesian(df, earth).alias(alias)

    pairs_df = (
        make_points_df(starts, "a").join(make_points_df(ends, "b"), "id").orderBy("id")
    )
    distance_columns = (
        geodesy.squared_chord_to_distance_m(geodesy.squared_chord("a", "b")),
        geodesy.haversine_m("a", "b"),
    )
    actual = pairs_df.select(*distance_columns).collect()
    for (chord_based_m, haversine_m), start, end in zip(actual, starts, ends):
        assert chord_based_m == pytest.approx(distance(start, end), abs=1e-4)
        assert haversine_m == pytest.approx(great_circle_m(start, end), abs=1e-4)
