"""Position fixes: reports with an aircraft ID, a valid time and valid coordinates, one per aircraft and timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.geo import AXES, ecef, height_from_altitude, norm
from trackspark.functions.times import time_bucket_index, period_start, seconds_between
from trackspark.operators.cleaning import raw_tracks
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.reports import conform, numbers, parse_report_fields
from trackspark.operators.rows import keep_first, with_columns_once
from trackspark.operators.scans import previous
from trackspark.schema import FIX_KEY, POSITION_FIELDS, REPORT_FIELDS

GRID_SECONDS = 10
MAX_RESAMPLED_GAP_S = 60
MAX_PLAUSIBLE_SPEED_M_S = 1000.0


def get_rejection_reason() -> Column:
    """Return the reason for the first validation check a parsed report fails, or null if it is a valid fix."""
    has_valid_position = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return (
        F.when(F.isnull("aircraft_id"), "no_id")
        .when(F.isnull("ts"), "bad_time")
        .when(~F.coalesce(has_valid_position, F.lit(False)), "bad_position")
    )


def usable_reports(reports: DataFrame) -> DataFrame:
    """Return the reports for which :func:`get_rejection_reason` is null, with all available report fields typed."""
    fields = [name for name in REPORT_FIELDS if name in reports.columns]
    valid_reports = with_columns_once(
        reports, parse_report_fields(POSITION_FIELDS)
    ).where(get_rejection_reason().isNull())
    typed = valid_reports.withColumns(
        numbers([name for name in fields if name not in POSITION_FIELDS])
    )
    return typed.select("aircraft_id", "ts", "seq", *fields)


def to_fixes(reports: DataFrame) -> DataFrame:
    """Deduplicate valid reports by aircraft and timestamp, keeping the first to arrive."""
    return keep_first(usable_reports(reports), FIX_KEY, "seq")


def judge_reports(reports: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each raw report, which is null if the report is accepted as a fix."""
    keyed = conform(
        reports,
        POSITION_FIELDS,
        keep=["struct(*) AS raw", "coalesce(string(aircraft_id), '') AS track"],
    )
    validated = (
        SkewAwareGroups.of(keyed, "track")
        .with_columns(parse_report_fields(POSITION_FIELDS))
        .with_columns({"fault": get_rejection_reason()})
    )
    with_last_fix = validated.ordered_by("ts", "seq").scan(
        last_fix_ts=previous("if(fault IS NULL, ts, NULL)")
    )
    return with_last_fix.rows().selectExpr(
        "raw.*", "coalesce(fault, if(ts = last_fix_ts, 'repeat', NULL)) AS reason"
    )


def build_fix_tracks(reports: DataFrame, fields: Sequence[str] = ()) -> SkewAwareGroups:
    """Return each aircraft's fixes with their position and ``fields``, ready for scans in time order."""
    valid_reports = raw_tracks(reports, (*POSITION_FIELDS, *fields)).map(usable_reports)
    return valid_reports.ordered_by("ts").keep_first(FIX_KEY, "seq").drop("seq")


def with_previous_point(tracks: SkewAwareGroups) -> SkewAwareGroups:
    """Select the timestamp and coordinates of ordered points, and add their lagged values as ``previous_*``."""
    lag_cols = ("ts", *AXES)
    return tracks.select("aircraft_id", *lag_cols).scan(
        **{f"previous_{name}": previous(name) for name in lag_cols}
    )


def find_jumps(
    reports: DataFrame, max_speed: float = MAX_PLAUSIBLE_SPEED_M_S
) -> DataFrame:
    """Return the fixes whose implied speed from the previous fix exceeds ``max_speed`` metres per second."""
    points = with_previous_point(
        build_fix_tracks(reports).with_columns(ecef(F.col("lat"), F.col("lon")))
    )
    steps = points.rows().select(
        "aircraft_id",
        "ts",
        "previous_ts",
        seconds_between(F.col("previous_ts"), F.col("ts")).alias("elapsed"),
        norm(F.col(axis) - F.col(f"previous_{axis}") for axis in AXES).alias("step_m"),
    )
    return steps.selectExpr("*", "step_m / elapsed AS implied_speed").where(
        F.col("implied_speed") > max_speed
    )


def resample(
    reports: DataFrame,
    interval_s: int = GRID_SECONDS,
    max_gap_s: int = MAX_RESAMPLED_GAP_S,
) -> DataFrame:
    """Resample each aircraft's ``x``, ``y`` and ``z`` at multiples of ``interval_s``, using fixes with an altitude.

    Each fix emits interpolated rows for the grid times since the previous fix, if the gap is at most ``max_gap_s``,
    and a row for its own timestamp if that falls on the grid.
    """
    position = ecef(F.col("lat"), F.col("lon"), height_from_altitude(F.col("altitude")))
    points = (
        build_fix_tracks(reports, ("altitude",))
        .where("altitude IS NOT NULL")
        .with_columns(position)
    )
    ts = F.col("ts")
    previous_ts = F.col("previous_ts")
    grid_time = F.col("grid_time")
    first_index = F.col("first_instant")
    last_index = F.col("last_instant")
    interpolation_start = F.when(
        F.col("gap") <= max_gap_s, time_bucket_index(previous_ts, interval_s) + 1
    )
    grid_points = (
        with_previous_point(points)
        .rows()
        .withColumns(
            {
                "gap": seconds_between(previous_ts, ts),
                "last_instant": time_bucket_index(ts, interval_s),
            }
        )
        .withColumn(
            "first_instant",
            interpolation_start.when(
                period_start(last_index, interval_s) == ts, last_index
            ),
        )
        .withColumn(
            "instant",
            F.explode(
                F.when(first_index <= last_index, F.sequence(first_index, last_index))
            ),
        )
        .withColumn("grid_time", period_start(F.col("instant"), interval_s))
        .withColumn(
            "share",
            F.when(
                grid_time < ts, seconds_between(previous_ts, grid_time) / F.col("gap")
            ),
        )
    )
    interpolated = (
        f"coalesce(previous_{axis} + ({axis} - previous_{axis}) * share, {axis}) AS {axis}"
        for axis in AXES
    )
    return grid_points.selectExpr("aircraft_id", "grid_time", *interpolated)
