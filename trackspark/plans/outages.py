"""Outage detection: gaps in each receiver's reports, and how many reports other receivers recorded during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackspark.functions.times import (
    LENIENT_DATE_FORMATS,
    LENIENT_TIME_FORMATS,
    time_bucket_index,
    seconds_between,
    to_timestamp,
)
from trackspark.operators.groups import SkewAwareGroups, scan_table
from trackspark.operators.joins import join_skewed
from trackspark.operators.rows import with_columns_once
from trackspark.operators.scans import previous, running_sum
from trackspark.schema import require_columns
from trackspark.scratch import stage_table
from trackspark.sources.tables import read_reports

MAX_GAP_S = 3600

_SECONDS_PER_MINUTE = 60


def find_outages(
    reports: DataFrame, max_gap_s: int = MAX_GAP_S, path_column: str = "source_file"
) -> DataFrame:
    """Return one row per gap longer than ``max_gap_s`` between a receiver's consecutive timestamps.

    The receiver is the path up to its first slash. ``n_heard_elsewhere`` counts the reports strictly inside the gap:
    a high count suggests a receiver fault, a low count suggests little traffic. Unpadded dates and 12-hour times are
    accepted in addition to the standard formats. Reports without a valid timestamp are ignored; duplicates and
    reports without an aircraft ID are included.
    """
    require_columns(
        reports.columns, (path_column, "report_date", "report_time"), "position reports"
    )
    ts = to_timestamp(
        F.col("report_date"),
        F.col("report_time"),
        LENIENT_DATE_FORMATS,
        LENIENT_TIME_FORMATS,
    )
    timestamped_df = with_columns_once(reports, {"ts": ts}).where("ts IS NOT NULL")
    events = stage_table(
        timestamped_df.select(
            F.substring_index(path_column, "/", 1).alias("receiver"), "ts"
        )
    )
    gaps = stage_table(_find_gaps(events, max_gap_s))

    running_counts = stage_table(
        _cumulative_report_counts(
            events,
            gaps.select(F.explode(F.array("silent_from", "silent_until")).alias("ts")),
        )
    )
    for boundary_col, count_col in (
        ("silent_from", "n_through"),
        ("silent_until", "n_before"),
    ):
        gaps = join_skewed(
            gaps,
            running_counts.select(F.col("ts").alias(boundary_col), count_col),
            [boundary_col],
        )
    n_in_gap = (F.col("n_before") - F.col("n_through")).alias("n_heard_elsewhere")
    return gaps.select("receiver", "silent_from", "silent_until", "duration", n_in_gap)


def _find_gaps(events: DataFrame, max_gap_s: int) -> DataFrame:
    """Find gaps longer than ``max_gap_s`` for each receiver.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last timestamps are sorted.
    """
    period = time_bucket_index(F.col("ts"), max_gap_s).alias("period")
    by_period = events.where("receiver IS NOT NULL").groupBy("receiver", period)
    bounds = stage_table(
        by_period.agg(F.min("ts").alias("silent_until"), F.max("ts").alias("last_ts"))
    )
    lagged_df = (
        SkewAwareGroups.of(bounds, "receiver")
        .ordered_by("period")
        .scan(silent_from=previous("last_ts"))
        .rows()
    )
    duration = seconds_between(F.col("silent_from"), F.col("silent_until"))
    return lagged_df.withColumn("duration", duration).where(
        F.col("duration") > max_gap_s
    )


def _cumulative_report_counts(events: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count the reports strictly before, and up to and including, each of the given report timestamps.

    A range join would pair each report with every gap that contains it. To avoid that, counts are accumulated per
    minute, and per timestamp only within the minutes that contain a requested timestamp.
    """
    minute = time_bucket_index(F.col("ts"), _SECONDS_PER_MINUTE).alias("minute")
    events = events.select("ts", minute)
    minute_counts = scan_table(
        events.groupBy("minute").count(), "minute", total=running_sum("count")
    )
    matched_events = join_skewed(
        events, timestamps.select(minute).distinct(), ["minute"], "left_semi"
    )
    running_count = F.sum("count").over(Window.partitionBy("minute").orderBy("ts"))
    ts_counts = (
        matched_events.groupBy("minute", "ts")
        .count()
        .withColumn("in_minute", running_count)
    )
    return (
        ts_counts.join(timestamps.distinct(), "ts", "left_semi")
        .join(
            minute_counts.selectExpr("minute", "total - count AS before_minute"),
            "minute",
        )
        .selectExpr(
            "ts",
            "before_minute + in_minute - count AS n_before",
            "before_minute + in_minute AS n_through",
        )
    )


def receiver_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap of more than an hour in a receiver's reports."""
    return find_outages(read_reports(spark, data_dir))
