"""Proximity detection between aircraft at the same timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.geo import AXES, METRES_PER_NAUTICAL_MILE, norm
from trackspark.functions.times import time_bucket_index
from trackspark.operators.fixes import GRID_SECONDS
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.scans import position
from trackspark.scratch import checkpoint, stage_table

DENSE_CUBE_THRESHOLD = 256

_PAIR_KEY = ("aircraft_a", "aircraft_b")
_CUBE_KEY = ["grid_time", *(f"cube_{axis}" for axis in AXES)]
_MAX_COORDINATE_M = 1e12


def find_close_pairs(
    positions: DataFrame, radius_m: float, skew_threshold: int = DENSE_CUBE_THRESHOLD
) -> DataFrame:
    """Return each unique pair of aircraft less than ``radius_m`` apart at a ``grid_time``, with its ``distance``.

    Space is divided into cubes slightly wider than twice the radius. The sphere around a position then intersects at
    most eight cubes, and an equi-join on timestamp and cube finds all candidates. The join key is salted for cubes
    with more than ``skew_threshold`` aircraft, so that a busy airfield is spread across several tasks.
    """
    cube_width = 2.002 * radius_m
    indexed = positions.select(
        "grid_time",
        F.col("aircraft_id").alias("aircraft_b"),
        *(F.col(axis).alias(f"other_{axis}") for axis in AXES),
        *(
            F.floor(_to_grid_units(axis, cube_width)).alias(f"cube_{axis}")
            for axis in AXES
        ),
    )
    probes = positions.withColumnRenamed("aircraft_id", "aircraft_a")
    for axis in AXES:
        lower = F.floor(_to_grid_units(axis, cube_width) - 0.5)
        probes = probes.withColumn(f"cube_{axis}", F.explode(F.array(lower, lower + 1)))

    join_keys = _CUBE_KEY
    salt_counts = indexed.groupBy(*_CUBE_KEY).agg(
        F.ceil(F.count("*") / skew_threshold).alias("n_lanes")
    )
    dense_cubes = stage_table(salt_counts.where("n_lanes > 1"))
    if not dense_cubes.isEmpty():
        join_keys = [*_CUBE_KEY, "lane"]
        n_salts = F.coalesce("n_lanes", F.lit(1))
        indexed = indexed.join(dense_cubes, _CUBE_KEY, "left").withColumn(
            "lane", F.pmod(F.xxhash64("aircraft_b"), n_salts)
        )
        probes = probes.join(dense_cubes, _CUBE_KEY, "left").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )

    distance = norm(F.col(axis) - F.col(f"other_{axis}") for axis in AXES)
    candidates = probes.join(indexed.hint("merge"), join_keys).where(
        "aircraft_a < aircraft_b"
    )
    return candidates.select(*_PAIR_KEY, "grid_time", distance.alias("distance")).where(
        F.col("distance") < radius_m
    )


def find_encounters(
    positions: DataFrame,
    radius_m: float = METRES_PER_NAUTICAL_MILE,
    step_s: int = GRID_SECONDS,
) -> DataFrame:
    """Return one row per run of consecutive grid timestamps at which a pair of resampled tracks is close."""
    pairs = SkewAwareGroups.of(
        checkpoint(find_close_pairs(checkpoint(positions), radius_m)), *_PAIR_KEY
    )
    # Gaps and islands: the time bucket and row number increase together in a run, so their difference identifies it.
    run_id = time_bucket_index(F.col("grid_time"), step_s) - F.col("position")
    runs = (
        pairs.ordered_by("grid_time")
        .scan(position=position())
        .with_columns({"run": run_id})
    )
    encounters = runs.aggregate(
        (*_PAIR_KEY, "run"),
        start_time=F.min("grid_time"),
        end_time=F.max("grid_time"),
        n_instants=F.count("*"),
        min_distance=F.min("distance"),
    )
    return encounters.drop("run")


def _to_grid_units(axis: str, cube_width: float) -> Column:
    """Scale to cube units, clamping extreme altitudes to keep cube indexes exact. Clamping never increases a distance."""
    return (
        F.least(F.greatest(axis, F.lit(-_MAX_COORDINATE_M)), F.lit(_MAX_COORDINATE_M))
        / cube_width
    )
