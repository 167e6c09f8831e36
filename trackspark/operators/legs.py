"""Sessionise aircraft tracks into legs: individual flights separated by long reporting gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.functions.geo import AXES, ecef, height_from_altitude, wrap_angle
from trackspark.functions.times import (
    time_bucket_index,
    seconds_interval,
    seconds_between,
)
from trackspark.operators.blocks import (
    block_number,
    preceding_rows_window,
    distance_from_last_position,
    summarise_blocks,
    turn_from_last_heading,
)
from trackspark.operators.fixes import build_fix_tracks, to_fixes
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.reports import conform
from trackspark.operators.scans import position, previous, running_sum
from trackspark.options import STANDARD
from trackspark.schema import LEG_KEY, POSITION_FIELDS

MAX_LEG_GAP_S = 600
SPELL_KEY = ("aircraft_id", "spell")
SPELL_FIELDS = ("altitude", "speed", *POSITION_FIELDS)


def assign_legs(
    tracks: SkewAwareGroups,
    max_gap_s: int = MAX_LEG_GAP_S,
    start_col: str = "ts",
    end_col: str = "ts",
) -> SkewAwareGroups:
    """Add a 0-based ``leg_index`` to time-ordered rows, each spanning ``start_col`` to ``end_col``."""
    exceeds_max_gap = F.col(start_col) - F.col("last_heard") > seconds_interval(
        max_gap_s
    )
    return (
        tracks.sharing_slices()
        .scan(last_heard=previous(end_col))
        .with_columns({"opens_leg": F.when(exceeds_max_gap, 1).otherwise(0)})
        .scan(leg_index=running_sum("opens_leg"))
        .drop("last_heard", "opens_leg")
    )


def build_leg_fixes(
    reports: DataFrame, fields: Sequence[str] = (), max_gap_s: int = MAX_LEG_GAP_S
) -> SkewAwareGroups:
    """Return fixes with their ``leg_index``, grouped so that later scans run per leg."""
    return assign_legs(build_fix_tracks(reports, fields), max_gap_s).within("leg_index")


def build_spell_fixes(reports: DataFrame, max_gap_s: int = MAX_LEG_GAP_S) -> DataFrame:
    """Return fixes with their ``spell``, a fixed time bucket that is too short to span the gap between two legs."""
    fixes = to_fixes(conform(reports, SPELL_FIELDS)).drop(*POSITION_FIELDS)
    return fixes.withColumn("spell", time_bucket_index(F.col("ts"), max_gap_s))


def summarise_spells(fixes: DataFrame) -> DataFrame:
    """Pre-aggregate fixes per aircraft and spell into the mergeable statistics needed to build legs."""
    return fixes.groupBy(*SPELL_KEY).agg(
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.count("*").alias("n_fixes"),
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("n_speeds"),
        F.max("altitude").alias("max_altitude"),
    )


def merge_spells_into_legs(
    spells: DataFrame, max_gap_s: int = MAX_LEG_GAP_S
) -> DataFrame:
    """Aggregate a table or checkpoint of :func:`summarise_spells` output to one row per leg."""
    ordered_spells = SkewAwareGroups.of(spells, "aircraft_id").ordered_by("spell")
    return assign_legs(ordered_spells, max_gap_s, "start_time", "end_time").aggregate(
        LEG_KEY,
        start_time=F.min("start_time"),
        end_time=F.max("end_time"),
        n_fixes=F.sum("n_fixes"),
        duration=seconds_between(F.min("start_time"), F.max("end_time")),
        mean_speed=F.try_divide(F.sum("speed_sum"), F.sum("n_speeds")),
        max_altitude=F.max("max_altitude"),
    )


def measure_leg_blocks(
    reports: DataFrame, sample_size: int = STANDARD.sample_size
) -> DataFrame:
    """Compute block features from fixes with a non-null altitude, restarting block numbering in each leg."""
    keys = (*LEG_KEY, "sample_index")
    preceding_window = preceding_rows_window(keys, "ts")
    coordinates = ecef(
        F.col("lat"), F.col("lon"), height_from_altitude(F.col("altitude"))
    )
    points = (
        build_leg_fixes(reports, ("altitude", "speed", "heading"))
        .where("altitude IS NOT NULL")
        .scan(fix_index=position())
        .with_columns(
            {"sample_index": block_number("fix_index", sample_size), **coordinates}
        )
        .with_columns(
            {
                "turn": turn_from_last_heading(preceding_window),
                "step": distance_from_last_position(preceding_window, AXES),
            }
        )
    )
    duration = seconds_between(F.min("ts"), F.max("ts"))
    blocks = summarise_blocks(
        points,
        keys,
        entry_time=F.min("ts"),
        exit_time=F.max("ts"),
        duration=duration,
        mean_speed=F.zeroifnull(F.avg("speed")),
        mean_changeofheading=F.zeroifnull(F.avg("turn")),
        distance_3d=F.sum("step"),
        climb_rate=F.try_divide(
            F.max_by("altitude", "ts") - F.min_by("altitude", "ts"), duration / 60
        ),
    )
    return blocks.drop("n_points")


def measure_turning(reports: DataFrame) -> DataFrame:
    """Compute each leg's net turn, total turn and swept angle (the range of its cumulative heading change)."""
    turns = (
        build_leg_fixes(reports, ("heading",))
        .scan(last_heading=previous("heading"))
        .with_columns(
            {"turn": F.zeroifnull(wrap_angle(F.col("heading") - F.col("last_heading")))}
        )
        .scan(turned=running_sum("turn"))
    )
    legs = turns.aggregate(
        LEG_KEY,
        net_turn=F.sum("turn"),
        total_turn=F.sum(F.abs("turn")),
        swept_angle=F.expr("greatest(max(turned), 0) - least(min(turned), 0)"),
    )
    # Round first, since floating-point error could make a full circle sum to just under 360.
    return legs.withColumn("full_circles", F.floor(F.round("swept_angle", 9) / 360))
