"""Edge-case tests for the feature rules, with hand-computed expected values."""

import logging
from datetime import timedelta

import pytest

from lotwise.errors import MissingTableError
from lotwise.operators.cleaning import FEATURE_INPUTS
from lotwise.operators.features import (
    ContextRules,
    feature_matrix,
    point_in_time_features,
    with_context,
)
from lotwise.operators.tariffs import with_parking_rate
from tests.builders import NOON, make_df

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def make_input_tables(spark, **rows):
    return {name: make_df(spark, name, rows.get(name, [])) for name in FEATURE_INPUTS}


def column(rows, name: str) -> list:
    return [row[name] for row in sorted(rows.collect(), key=lambda row: row.row_ord)]


def context(spark, feature: str, rules=ContextRules(), **rows) -> list:
    tables = make_input_tables(spark, **rows)
    return column(
        with_context(tables["availability"], tables, [feature], rules), feature
    )


def test_incident_window_and_radius_bounds_are_inclusive(spark):
    cases = [
        ({"observed_at": NOON - TICK}, False),
        ({"observed_at": NOON}, True),
        ({"observed_at": NOON + 3 * HOUR}, True),
        ({"observed_at": NOON + 3 * HOUR + TICK}, False),
        ({"observed_at": None}, False),
        # Ellipsoidal distances of 1,990 m (2,002 m on a sphere) and 2,001 m, respectively.
        ({"latitude": 1.318}, True),
        ({"latitude": 1.3181}, False),
        ({"longitude": None}, False),
        # Out-of-range latitude that would wrap over the pole to the incident's exact position.
        ({"latitude": 178.7, "longitude": -76.2}, False),
    ]
    observations, expected = zip(*cases)
    flags = context(spark, "is_traffic", availability=observations, incidents=[{}, {}])
    assert flags == list(expected)


def test_flags_are_computed_for_union_of_history_and_appended_rows(spark):
    dfs = [
        make_df(spark, "availability", [{"row_ord": n, "latitude": 1.3 + n}])
        for n in (0, 1)
    ]
    union_df = dfs[0].coalesce(1).unionByName(dfs[1].coalesce(1))
    flagged_df = with_context(
        union_df, {"incidents": make_df(spark, "incidents", [{}])}, ["is_traffic"]
    )
    assert sorted(flagged_df.select("row_ord", "is_traffic").collect()) == [
        (0, True),
        (1, False),
    ]


def test_proximity_check_handles_pole_and_antimeridian(spark):
    def make_rows(*positions):
        return [{"latitude": lat, "longitude": lon} for lat, lon in positions]

    flags = context(
        spark,
        "has_nearby_event",
        availability=make_rows((89.995, 0.0), (10.0, 179.995), (10.0, 179.9)),
        attractions=make_rows((89.995, 180.0), (10.0, -179.995)),
    )
    assert flags == [True, True, False]


def test_rainfall_averages_readings_from_stations_ever_within_radius(spark):
    distant_location = {"latitude": 1.4}
    readings = [
        {"station_id": "A", "rainfall_amount": 1.0},
        {
            "station_id": "A",
            "rainfall_amount": 3.0,
            "read_at": NOON + HOUR,
            "latitude": 1.301,
        },
        {"station_id": "A", "rainfall_amount": None},
        {"station_id": "A", "rainfall_amount": 99.0, "read_at": NOON - HOUR - TICK},
        {"station_id": "moved", "rainfall_amount": 8.0, **distant_location},
        {"station_id": "moved", "rainfall_amount": None, "read_at": NOON - 90 * DAY},
        {"station_id": "far", "rainfall_amount": 99.0, **distant_location},
        {"station_id": None, "rainfall_amount": 99.0},
    ]
    rows = {"availability": [{}, {"observed_at": NOON + DAY}], "rainfall": readings}
    assert context(spark, "rainfall", **rows) == [4.0, 0.0]
    assert context(
        spark, "rainfall", ContextRules(rain_lookahead=0 * HOUR), **rows
    ) == [4.5, 0.0]


def test_parking_rate_uses_first_matching_band_with_a_price(spark):
    bands = [
        {"weekday_min": "0 mins", "satday_rate": 7.0},
        {"weekday_rate": 5.0, "ingested_at": NOON + DAY},
        {"weekday_rate": 0.0},
        {"start_time": "10.00 PM", "end_time": "7:00 am", "weekday_rate": 2.0},
        {"start_time": "05.00 PM", "end_time": "05.00 PM"},
    ]
    midnight = NOON - 12 * HOUR
    cases = {
        midnight + 7 * HOUR - TICK: 4.0,
        midnight + 7 * HOUR: 0.0,
        midnight + 17 * HOUR: None,
        midnight + 22 * HOUR: 4.0,
        NOON + 4 * DAY: 7.0,
        None: None,
    }
    observations_df = make_df(
        spark, "availability", [{"observed_at": time} for time in cases]
    )
    priced_df = with_parking_rate(observations_df, make_df(spark, "tariffs", bands))
    assert column(priced_df, "parking_rate") == list(cases.values())


def test_sites_without_capacity_only_contribute_to_imputed_rate(spark, caplog):
    tables = make_input_tables(
        spark,
        availability=[{}, {"observed_at": NOON + 8 * HOUR}, {"carpark_no": "B"}],
        tariffs=[
            {"weekday_rate": 0.5},
            {"carpark_no": "B", "weekday_rate": 1.5, "park_capacity": 0},
            {"carpark_no": "B", "park_capacity": 50},
        ],
    )
    with caplog.at_level(logging.INFO, "lotwise"):
        assert column(feature_matrix(tables), "parking_rate") == [1.0, 2.0]
    assert "1 of 3 observations have no price" in caplog.text


def test_feature_matrix_is_empty_without_prices(spark):
    tables = make_input_tables(
        spark, availability=[{}], tariffs=[{"weekday_min": "per entry"}]
    )
    assert feature_matrix(tables).isEmpty()


def test_missing_table_error_includes_table_name(spark):
    tables = make_input_tables(spark)
    del tables["attractions"]
    with pytest.raises(MissingTableError, match="attractions"):
        feature_matrix(tables)


def test_point_in_time_features_exclude_data_ingested_later(spark):
    late_ingestion = {"ingested_at": NOON + HOUR}
    tables = make_input_tables(
        spark,
        availability=[{"observed_at": NOON + hours * HOUR} for hours in (-1, 0, 1, 2)],
        incidents=[late_ingestion],
        rainfall=[{}, {"rainfall_amount": 3.0, "station_id": None, **late_ingestion}],
        tariffs=[
            {},
            {"weekday_rate": 1.0, **late_ingestion},
            {"end_time": "", "ingested_at": NOON + 2 * HOUR},
        ],
    )
    features_df = point_in_time_features(tables).selectExpr(
        "row_ord", "struct(is_traffic, rainfall, parking_rate) AS known"
    )
    expected = [
        (False, 0.0, None),
        (False, 1.0, 1.2),
        (True, 2.0, 2.0),
        (True, 0.0, None),
    ]
    assert column(features_df, "known") == expected
