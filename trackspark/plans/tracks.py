"""Report-level tables: typed, deduplicated, cleaned or validated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.geo import AXES, ecef, height_from_altitude
from trackspark.operators.cleaning import (
    clean_points,
    find_rejected_tracks,
    order_by_best_clock,
    raw_tracks,
)
from trackspark.operators.fill import interpolate_by_time, fill_gaps
from trackspark.operators.fixes import judge_reports, usable_reports
from trackspark.operators.reports import (
    conform,
    deduplicate_reports,
    numbers,
    parse_report_fields,
    timed,
)
from trackspark.options import CARRY_FILL, STANDARD, FeatureOptions
from trackspark.schema import FIX_KEY, NUMERIC_FIELDS, REPORT_FIELDS
from trackspark.scratch import new_scratch_path, stage_table
from trackspark.sources.sinks import write_and_reload, write_table
from trackspark.sources.tables import read_reports

MAX_FILLED_GAP_S = 600

# Angular fields that wrap around, mapped to the lower bound of their range.
_ANGLE_LOWER_BOUNDS = {"heading": 0.0, "lon": -180.0}


def typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's numeric fields and timestamp. Unparseable values become null."""
    reports = conform(read_reports(spark, data_dir))
    return reports.withColumns(parse_report_fields()).select(
        "seq", "aircraft_id", "ts", *REPORT_FIELDS
    )


def dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by aircraft and time of day, keeping the first to arrive unmodified."""
    return deduplicate_reports(conform(read_reports(spark, data_dir)))


def clean_tracks(
    spark: SparkSession, data_dir: str, options: FeatureOptions = STANDARD
) -> DataFrame:
    """Return the gap-filled points of every sufficiently long track, indexed in time order, with ECEF coordinates."""
    points = clean_points(read_reports(spark, data_dir), options).rows()
    return points.select(
        "aircraft_id", "point_index", "seq", "ts", *REPORT_FIELDS, *AXES
    )


def carry_filled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned points with gaps forward-filled, including tracks that have no dates."""
    return clean_tracks(spark, data_dir, CARRY_FILL)


def rejected_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft excluded from the feature job, with the rejection reason."""
    return find_rejected_tracks(read_reports(spark, data_dir))


def track_order_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each track by the best time information available for it."""
    return order_by_best_clock(read_reports(spark, data_dir))


def ecef_at_reported_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's Earth-centred (ECEF) coordinates at its reported altitude."""
    reports = read_reports(spark, data_dir).withColumns(
        numbers(("altitude", "lat", "lon"))
    )
    return (
        reports.withColumn("height_m", height_from_altitude(F.col("altitude")))
        .withColumns(ecef(F.col("lat"), F.col("lon"), F.col("height_m")))
        .select("seq", "aircraft_id", "height_m", *AXES)
    )


def time_weighted_fill(
    spark: SparkSession, data_dir: str, max_gap_s: float = MAX_FILLED_GAP_S
) -> DataFrame:
    """Fill short gaps in timestamped reports by time-weighted interpolation, using the shorter arc for angles."""
    tracks = (
        raw_tracks(read_reports(spark, data_dir), NUMERIC_FIELDS)
        .map(timed)
        .with_columns(numbers())
        .select("aircraft_id", "ts", "seq", *NUMERIC_FIELDS)
        .ordered_by("ts")
        .keep_first(FIX_KEY, "seq")
    )
    return fill_gaps(
        tracks,
        (
            interpolate_by_time(name, max_gap_s, _ANGLE_LOWER_BOUNDS.get(name))
            for name in NUMERIC_FIELDS
        ),
    ).rows()


def validate_reports(
    reports: DataFrame, fixes_path: str, quarantine_path: str
) -> DataFrame:
    """Write the valid fixes, quarantine all other reports with a rejection reason, and return the written fixes."""
    flagged_df = stage_table(judge_reports(reports))
    write_table(flagged_df.where("reason IS NOT NULL"), quarantine_path)
    return write_and_reload(
        usable_reports(conform(flagged_df.where("reason IS NULL"))), fixes_path
    )


def valid_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the reports that are valid position fixes, and write the rest to a quarantine table."""
    base_dir = output_dir or new_scratch_path(spark, "fixes")
    return validate_reports(
        read_reports(spark, data_dir), f"{base_dir}/fixes", f"{base_dir}/quarantine"
    )
