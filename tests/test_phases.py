"""Tests for climb, level and descent detection on synthetic flights with hand-computed results."""

from __future__ import annotations

from datetime import timedelta

from tests.made_up import NOON, make_report, make_reports_df
from trackspark.operators.phases import find_phases


def make_altitude_report(aircraft_id, second, altitude, **fields):
    return make_report(aircraft_id, second, altitude=altitude, lat=0, lon=0, **fields)


def timestamp_at(second):
    return NOON + timedelta(seconds=second)


def collect_phases(spark, rows, **thresholds):
    return sorted(find_phases(make_reports_df(spark, rows), **thresholds).collect())


def test_rate_and_span_thresholds_are_inclusive(spark, either_layout):
    cases = {
        (30, 150): "level",
        (30, 151): "climb",
        (30, -150): "level",
        (30, -151): "descent",
        (2.2, 11): "level",
        (0.000001, 1): "climb",
        (30.000001, 5000): "unknown",
    }
    rows = [
        make_altitude_report(str(i), *point)
        for i, case in enumerate(cases)
        for point in ((0, 0), case)
    ]
    assert [(row.phase, row.n_fixes) for row in collect_phases(spark, rows)] == [
        (phase, 2) for phase in cases.values()
    ]


def test_phases_are_numbered_per_leg(spark, either_layout):
    rows = [
        make_altitude_report("a", -2000, None),
        make_altitude_report("a", 0, 0, speed=100),
        make_altitude_report("a", 0, 9999, speed=999),
        make_altitude_report("a", 30, 1000),
        make_altitude_report("a", 45, "junk", speed=999),
        make_altitude_report("a", 60, 1000, speed=120),
        make_altitude_report("a", 90, 1000, speed=130),
        make_altitude_report("a", 120, -500, speed=140),
        make_altitude_report("a", 700, None),
        make_altitude_report("a", 1300, 7),
        make_altitude_report("a", 1901, 8),
    ]
    assert collect_phases(spark, rows) == [
        ("a", 1, 0, "climb", timestamp_at(0), timestamp_at(30), 2, 0, 1000, 100),
        ("a", 1, 1, "level", timestamp_at(60), timestamp_at(60), 1, 1000, 1000, 120),
        ("a", 1, 2, "descent", timestamp_at(90), timestamp_at(120), 2, 1000, -500, 135),
        ("a", 1, 3, "unknown", timestamp_at(1300), timestamp_at(1300), 1, 7, 7, None),
        ("a", 2, 0, "unknown", timestamp_at(1901), timestamp_at(1901), 1, 8, 8, None),
    ]


def test_span_and_rate_thresholds_are_configurable(spark):
    rows = [make_altitude_report("a", 0, 0), make_altitude_report("a", 60, 200)]
    assert [
        row.phase for row in collect_phases(spark, rows, reach_s=60, max_level_rate=199)
    ] == ["climb"]


def test_returns_no_phases_when_all_altitudes_are_null(spark, either_layout):
    assert (
        collect_phases(
            spark, [make_altitude_report("a", second, None) for second in range(5)]
        )
        == []
    )


def test_non_skewed_tracks_are_shuffled_once(spark):
    phases_df = find_phases(
        make_reports_df(
            spark, [make_altitude_report("a", 0, 0), make_altitude_report("b", 0, 0)]
        )
    )
    assert (
        phases_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
