"""Tests for column expressions against hand-computed values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trackspark.functions import geo, text, times, weather
from trackspark.sources.tables import create_small_table


def evaluate(spark, function, schema, inputs):
    df = create_small_table(
        spark,
        [values if isinstance(values, tuple) else (values,) for values in inputs],
        schema,
    )
    return [
        value for (value,) in df.select(function(*map(F.col, df.columns))).collect()
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_to_number_parses_only_finite_ascii_decimals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "12": 12.0,
        "12.": 12.0,
        ".5": 0.5,
        "-1E-3": -0.001,
        " +1e3\t\n": 1000.0,
        "1e-999": 0.0,
        "007": 7.0,
    }
    invalid = [
        None,
        "",
        ".",
        "e3",
        "1e",
        "inf",
        "NaN",
        "12d",
        "1_000",
        "0x1p3",
        "1e999",
        "1 2",
        "\xa012",
        "\x0112",
    ]
    assert evaluate(spark, text.to_number, "a string", valid) == list(valid.values())
    assert evaluate(spark, text.to_number, "a string", invalid) == [None] * len(invalid)


def test_to_timestamp_requires_valid_date_and_exact_format(spark):
    cases = {
        ("2024-03-10", "2:30:00"): datetime(2024, 3, 10, 2, 30),
        ("02/29/2024", "23:59:59.000001"): datetime(2024, 2, 29, 23, 59, 59, 1),
        ("0001-01-01", "00:00:00.5"): datetime(1, 1, 1, 0, 0, 0, 500_000),
        ("2023-02-29", "12:00:00"): None,
        ("0000-01-01", "12:00:00"): None,
        ("2024-3-5", "12:00:00"): None,
        ("2024-03-05\n", "12:00:00"): None,
        ("2024-03-05", "12:00:00\n"): None,
        ("2024-03-05", "12:00:00Z"): None,
        ("2024-03-05", "24:00:00"): None,
        ("2024-03-05", "12:00"): None,
        (None, "12:00:00"): None,
    }
    assert evaluate(spark, times.to_timestamp, "a string, b string", cases) == list(
        cases.values()
    )


def test_seconds_between_ignores_session_timezone_dst(spark):
    interval = (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30, 0, 250_000))
    assert evaluate(
        spark, times.seconds_between, "a timestamp_ntz, b timestamp_ntz", [interval]
    ) == [7200.25]


def test_time_buckets_round_down_before_and_after_epoch(spark):
    def floor_to_quarter_hour(ts):
        return times.period_start(times.time_bucket_index(ts, 900), 900)

    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 12, 31, 23, 44, 59, 999_999),
    ]
    expected = [datetime(1969, 12, 31, 23, 45), datetime(9999, 12, 31, 23, 30)]
    assert (
        evaluate(spark, floor_to_quarter_hour, "a timestamp_ntz", timestamps)
        == expected
    )


def test_normalise_tail_only_uppercases_and_trims(spark):
    cases = {
        "\xa0 n1 a\t\n": "N1 A",
        "straße": "STRASSE",
        "i": "I",
        "\u3000": "",
        "\u200bx": "\u200bX",
        None: None,
    }
    assert evaluate(spark, text.normalise_tail, "a string", cases) == list(
        cases.values()
    )


def test_ecef_matches_known_coordinates(spark):
    def to_ecef_array(lat, lon):
        return F.array(*geo.ecef(lat, lon).values())

    inputs = [(0.0, 0.0), (0.0, 90.0), (90.0, 0.0), (0.0, None), (None, 0.0)]
    origin, east, pole, null_lon, null_lat = evaluate(
        spark, to_ecef_array, "a double, b double", inputs
    )
    assert origin == [6378137 + 9144, 0, 0]
    assert east == pytest.approx([0, 6378137 + 9144, 0], abs=1e-6)
    assert pole == pytest.approx([0, 0, 6356752.314 + 9144], abs=1e-3)
    assert (null_lon, null_lat) == ([None, None, 0], [None, None, None])


def test_surface_position_inverts_ecef(spark):
    def round_trip(lat, lon):
        return F.array(*geo.surface_position(**geo.ecef(lat, lon, 0.0)).values())

    assert evaluate(spark, round_trip, "a double, b double", [(-46.5, 179.9)])[
        0
    ] == pytest.approx([-46.5, 179.9])


def test_angle_functions_handle_wraparound(spark):
    pairs = [(350.0, 10.0), (10.0, 190.0), (10.0, 350.0), (0.0, 360.0), (-725.0, 5.0)]
    assert evaluate(spark, geo.angle_between, "a double, b double", pairs) == [
        20,
        180,
        20,
        0,
        10,
    ]
    assert evaluate(spark, geo.wrap_angle, "a double", [180.0, -180.0, 181.0]) == [
        -180,
        -180,
        -179,
    ]


def test_wind_is_parsed_from_first_valid_metar_wind_group(spark):
    def parse_wind(metar):
        group = weather.extract_wind_group(metar)
        return F.array(weather.wind_direction(group), weather.wind_speed(group))

    cases = {
        "A 24008G17KT 10010KT": [240, 8],
        "/////KT\nVRB104KT": [None, 104],
        "24008KTS x24008KT 24008kt": [None, None],
        None: [None, None],
    }
    assert evaluate(spark, parse_wind, "a string", cases) == list(cases.values())
