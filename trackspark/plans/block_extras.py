"""Additional block metrics that join to the feature job's blocks on ``aircraft_id`` and ``sample_index``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.times import seconds_between
from trackspark.functions.weather import wind_direction, extract_wind_group, wind_speed
from trackspark.operators.blocks import (
    PLANAR_AXES,
    preceding_rows_window,
    assign_blocks,
    distance_from_last_position,
    summarise_blocks,
)
from trackspark.operators.cleaning import build_filled_tracks
from trackspark.options import STANDARD, FeatureOptions
from trackspark.schema import MOTION_FIELDS, POSITION_FIELDS
from trackspark.sources.tables import read_reports


def valid_point_distance(
    spark: SparkSession, data_dir: str, options: FeatureOptions = STANDARD
) -> DataFrame:
    """Compute each block's path length from reported positions only, skipping imputed ones."""
    is_reported = F.col("lat_reported") & F.col("lon_reported")
    tracks = build_filled_tracks(
        read_reports(spark, data_dir), options, POSITION_FIELDS, flagged=POSITION_FIELDS
    )
    points = (
        assign_blocks(tracks, options.sample_size)
        .with_columns({axis: F.when(is_reported, F.col(axis)) for axis in PLANAR_AXES})
        .with_columns({"step": distance_from_last_position(preceding_rows_window())})
    )
    return summarise_blocks(
        points, n_valid=F.count("x"), distance=F.zeroifnull(F.sum("step"))
    )


def block_reliability(
    spark: SparkSession, data_dir: str, options: FeatureOptions = STANDARD
) -> DataFrame:
    """Compute each block's imputed value counts, missing timestamp count and longest reception gap."""

    def is_imputed(name: str) -> Column:
        return F.isnotnull(name) & ~F.col(f"{name}_reported")

    gap = seconds_between(F.last("ts").over(preceding_rows_window()), F.col("ts"))
    tracks = build_filled_tracks(
        read_reports(spark, data_dir), options, MOTION_FIELDS, flagged=MOTION_FIELDS
    )
    return summarise_blocks(
        assign_blocks(tracks, options.sample_size).with_columns({"gap": gap}),
        n_speed_filled=F.count_if(is_imputed("speed")),
        n_heading_filled=F.count_if(is_imputed("heading")),
        n_position_filled=F.count_if(is_imputed("lat") | is_imputed("lon")),
        n_untimed=F.count_if(F.isnull("ts")),
        max_gap=F.max("gap"),
    )


def block_wind(
    spark: SparkSession, data_dir: str, options: FeatureOptions = STANDARD
) -> DataFrame:
    """Compute each block's mean wind speed and headwind from the receivers' METAR text."""
    # Extract the wind group first to avoid shuffling the full METAR text; gap filling treats both the same way.
    metar = F.col("metar")
    reports = read_reports(spark, data_dir).withColumn(
        "metar", extract_wind_group(metar)
    )
    tracks = build_filled_tracks(reports, options, ("heading", "metar"))
    points = assign_blocks(tracks, options.sample_size).with_columns(
        {"wind_speed": wind_speed(metar)}
    )
    headwind = F.col("wind_speed") * F.cos(
        F.radians(wind_direction(metar) - F.col("heading"))
    )
    blocks = summarise_blocks(
        points,
        n_wind=F.count("wind_speed"),
        mean_wind_speed=F.avg("wind_speed"),
        mean_headwind=F.avg(headwind),
    )
    return blocks.drop("n_points")
