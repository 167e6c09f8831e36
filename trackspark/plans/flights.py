"""Per-flight tables built from validated position fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.operators.fixes import find_jumps, resample
from trackspark.operators.legs import (
    merge_spells_into_legs,
    build_leg_fixes,
    measure_leg_blocks,
    measure_turning,
    build_spell_fixes,
    summarise_spells,
)
from trackspark.operators.phases import find_phases
from trackspark.operators.simplify import simplify_legs
from trackspark.operators.smoothing import smooth_legs
from trackspark.scratch import checkpoint
from trackspark.sources.tables import read_reports


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise tracks into flights at gaps longer than ten minutes, and return one summary row per flight."""
    return merge_spells_into_legs(
        checkpoint(summarise_spells(build_spell_fixes(read_reports(spark, data_dir))))
    )


def leg_block_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block features within flight boundaries, including 3D path length and climb."""
    return measure_leg_blocks(read_reports(spark, data_dir))


def leg_turning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's turn metrics, which distinguish circuits and holding patterns from transit flights."""
    return measure_turning(read_reports(spark, data_dir))


def flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment flights into climb, level and descent phases by vertical rate over a one-minute window around each fix."""
    return find_phases(read_reports(spark, data_dir))


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to a common ten-second grid so they can be compared at the same timestamps."""
    return resample(read_reports(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible jumps between fixes, which inflate the distance feature."""
    return find_jumps(read_reports(spark, data_dir))


def simplified_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each flight's trajectory to a subset of its fixes, with a 50-metre tolerance."""
    return simplify_legs(build_leg_fixes(read_reports(spark, data_dir)))


def smoothed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each flight's trajectory, flagging outlier fixes and replacing their positions with estimates."""
    return smooth_legs(read_reports(spark, data_dir))
