"""Data quality reports for the raw input: missing and invalid values, deduplication loss, late arrivals and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.times import (
    TIME_FORMATS,
    is_valid_time,
    is_valid_date,
    seconds_between,
)
from trackspark.operators.cleaning import build_deduplicated_tracks, raw_tracks
from trackspark.operators.date_formats import CANDIDATE_DATE_FORMATS, parse_report_dates
from trackspark.operators.medians import compute_exact_medians
from trackspark.operators.reports import numbers, dedup_key, timed
from trackspark.operators.scans import preceding_max
from trackspark.options import STANDARD
from trackspark.scratch import checkpoint, new_scratch_path
from trackspark.sources.sinks import write_and_reload
from trackspark.sources.tables import read_reports

# 2**14 registers give a standard error of 0.8% in at most 16 KB per day.
_SKETCH_BITS = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUANTILE_ACCURACY = 2_000


def field_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and valid values per source file and field, to identify faulty receivers."""
    validity_checks = {
        "report_date": is_valid_date(F.col("report_date")),
        "report_time": is_valid_time(F.col("report_time")),
        **{name: number.isNotNull() for name, number in numbers().items()},
    }
    flagged_df = read_reports(spark, data_dir).withColumns(
        {f"{name}_ok": check for name, check in validity_checks.items()}
    )
    field_counts = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.expr(f"count(*) - count({name}) AS n_missing"),
            F.expr(f"count({name}) - count_if({name}_ok) AS n_unreadable"),
            F.expr(f"count_if({name}_ok) AS n_readable"),
        )
        for name in validity_checks
    )
    file_stats = flagged_df.groupBy("source_file").agg(
        F.array(*field_counts).alias("fields")
    )
    return file_stats.select("source_file", F.inline("fields"))


def audit_dates(
    reports: DataFrame,
    date_formats: Sequence[str] = CANDIDATE_DATE_FORMATS,
    time_formats: Sequence[str] = TIME_FORMATS,
) -> DataFrame:
    """Return each report's date format, whether the format was inferred from its receiver, and its timestamp."""
    return parse_report_dates(reports, date_formats, time_formats).select(
        "seq", "receiver", "date_format", "ambiguous", "ts"
    )


def report_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the date formats in a data directory, warning about each receiver whose timestamps cannot be parsed."""
    return audit_dates(read_reports(spark, data_dir))


def cross_day_dedup_loss(
    spark: SparkSession, data_dir: str, min_rows: int = STANDARD.min_rows
) -> DataFrame:
    """Find aircraft that lose distinct reports because the deduplication key has the time of day but not the date."""
    track_counts = (
        raw_tracks(read_reports(spark, data_dir), ()).map(_count_report_times).rows()
    )
    n_times = F.col("n_times")
    n_dated_times = F.col("n_dated_times")
    loss_cols = {
        "n_lost": n_dated_times - n_times,
        "falls_short": (n_times < min_rows) & (n_dated_times >= min_rows),
    }
    return track_counts.withColumns(loss_cols).where("n_lost > 0")


def _count_report_times(reports: DataFrame) -> DataFrame:
    by_datetime = reports.groupBy(*dedup_key(by_date=True)).agg(
        F.count("*").alias("n_reports")
    )
    by_time = by_datetime.groupBy(*dedup_key()).agg(
        F.sum("n_reports").alias("n_reports"), F.count("*").alias("n_dates")
    )
    return by_time.groupBy("aircraft_id").agg(
        F.sum("n_reports").alias("n_reports"),
        F.count("*").alias("n_times"),
        F.sum("n_dates").alias("n_dated_times"),
    )


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order reports per aircraft and compute their median and maximum lateness in seconds."""
    lateness = F.when(
        F.col("ts") < F.col("newest"), seconds_between(F.col("ts"), F.col("newest"))
    )
    lateness_counts = checkpoint(
        build_deduplicated_tracks(read_reports(spark, data_dir))
        .map(timed)
        .select("aircraft_id", "seq", "ts")
        .scan(newest=preceding_max("ts"))
        .with_columns({"lateness": lateness})
        .aggregate(("aircraft_id", "lateness"), n_reports=F.count("*"))
    )
    track_stats = lateness_counts.groupBy("aircraft_id").agg(
        F.sum("n_reports").alias("n_timed"),
        F.sum(F.expr("if(lateness IS NULL, 0, n_reports)")).alias("n_late"),
        F.max("lateness").alias("max_lateness"),
    )
    medians = compute_exact_medians(
        lateness_counts,
        ["aircraft_id"],
        "lateness",
        "median_lateness",
        weight="n_reports",
    )
    joined_df = track_stats.join(medians, "aircraft_id", "left")
    return joined_df.select(
        "aircraft_id", "n_timed", "n_late", "median_lateness", "max_lateness"
    )


def daily_sketches(reports: DataFrame) -> DataFrame:
    """Compute each day's report count and a mergeable HyperLogLog sketch of its aircraft IDs."""
    day = F.to_date("ts").alias("report_day")
    sketch = F.hll_sketch_agg(F.xxhash64("aircraft_id"), _SKETCH_BITS).alias("aircraft")
    return (
        timed(reports.where("aircraft_id IS NOT NULL"))
        .groupBy(day)
        .agg(F.count("*").alias("n_reports"), sketch)
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`daily_sketches` to report counts and aircraft estimates by day, week (from Monday) and overall."""
    periods_expr = "stack(3, 'day', day, 'week', date_sub(day, weekday(day)), 'all', NULL) AS (grain, period)"
    stacked_df = sketches.withColumnRenamed("report_day", "day").selectExpr(
        "*", periods_expr
    )
    totals = stacked_df.groupBy("grain", "period").agg(
        F.coalesce("period", F.min("day")).alias("period_start"),
        F.sum("n_reports").alias("n_reports"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("approx_aircraft"),
    )
    return totals.drop("period")


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct aircraft per day, per week and overall."""
    sketches = daily_sketches(read_reports(spark, data_dir))
    return roll_up_sketches(
        write_and_reload(
            sketches, sketch_path or new_scratch_path(spark, "daily-sketches")
        )
    )


def approx_field_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of reported altitude and speed, for drift detection."""
    fields = ["altitude", "speed"]
    reports = timed(read_reports(spark, data_dir)).withColumns(
        {"report_day": F.to_date("ts"), **numbers(fields)}
    )
    long_df = reports.unpivot("report_day", fields, "field_name", "value")
    estimates = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    daily_stats = long_df.groupBy("report_day", "field_name").agg(
        F.count("value").alias("n_values"), estimates.alias("q")
    )
    quantiles = {name: F.col("q")[index] for index, name in enumerate(_QUANTILES)}
    return daily_stats.where("n_values > 0").withColumns(quantiles).drop("q")
