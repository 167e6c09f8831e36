"""Trajectory smoothing to estimate a flight's true path.

Reported speeds and headings are integrated into a dead-reckoned path, which has the right local shape but drifts. The
*offset* of the reported positions from that path then consists of slow drift, noise and outliers. Outliers are fixes
whose offset is inconsistent with their neighbours'. A local linear regression on the remaining offsets removes the
noise without flattening turns, and adding the dead-reckoned path back gives the estimate.

Fixes from a stuck receiver are mutually consistent, so such runs are detected first: a leg is split at every large
position jump, and segments outside its maximum-weight feasible chain are reconstructed by dead reckoning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.functions.geo import AXES, ecef, ground_velocity, norm, surface_position
from trackspark.functions.times import epoch_seconds, seconds_between
from trackspark.operators.blocks import block_number, distance_from_last_position
from trackspark.operators.chains import find_off_path_segments
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.legs import build_leg_fixes
from trackspark.operators.scans import (
    following,
    nearest_non_nulls,
    position,
    previous,
    running_sum,
)
from trackspark.schema import LEG_KEY
from trackspark.scratch import stage_table

TILE_POINTS = 10_000

# Number of neighbours on each side of a fix used for outlier detection and for the linear fit.
_SUPPORT_NEIGHBOURS = 3
_FIT_NEIGHBOURS = 3
_MIN_RELATIVE_SUPPORT = 0.25

# A new segment starts when consecutive fixes are farther apart than this.
_SEGMENT_SPLIT_DISTANCE_M = 800.0
_SEGMENT_KEY = [*LEG_KEY, "segment"]

_MAX_STEP_S = 30
_MAX_SPEED_KT = 1000

# Position error tolerance, and the dead-reckoning error per second with and without a recent velocity.
_POSITION_ERROR_M = 150.0
_RECENT_VELOCITY_S = 3
_RECKONING_ERROR_M_S = 40.0
_NO_VELOCITY_ERROR_M_S = 400.0


def smooth_legs(reports: DataFrame, tile_points: int = TILE_POINTS) -> DataFrame:
    """Return one row per fix with its estimated ``lat`` and ``lon``.

    ``is_stray`` flags a rejected position, ``correction_m`` is the distance from the reported position to the estimate,
    and ``step_m`` is the estimated ground distance from the leg's previous fix.

    Each estimate depends on a fixed number of neighbours. Legs are split into tiles that overlap by that number, so a
    leg of any length can be distributed across tasks without changing the result.
    """
    overlap = 4 * _SUPPORT_NEIGHBOURS + _FIT_NEIGHBOURS + 1
    first_tile, last_tile = (
        F.expr(f"greatest(fix_index + {shift}, 0) div {tile_points}")
        for shift in (-overlap, overlap)
    )
    dead_reckoned = _interpolate_misplaced_offsets(
        _dead_reckon(_flag_misplaced_fixes(reports))
    )
    tiled = dead_reckoned.with_columns(
        {"tile": F.explode(F.sequence(first_tile, last_tile))}
    )
    estimated = tiled.map(_flag_outliers).map(_fit_offsets).rows()
    return (
        estimated.where(F.col("tile") == block_number("fix_index", tile_points))
        .withColumns(
            {
                **surface_position(*map(F.col, AXES)),
                "is_stray": F.col("is_stray") | F.col("is_misplaced"),
            }
        )
        .select(
            *LEG_KEY,
            "ts",
            "lat",
            "lon",
            "altitude",
            "is_stray",
            "correction_m",
            "step_m",
        )
    )


def _flag_misplaced_fixes(reports: DataFrame) -> SkewAwareGroups:
    """Build each leg's fixes and flag those in off-path segments as ``is_misplaced``."""
    coordinates = ecef(F.col("lat"), F.col("lon"), 0.0)
    segmented = (
        build_leg_fixes(reports, ("altitude", "speed", "heading"))
        .with_columns(coordinates)
        .with_columns({"point": F.struct("ts", *AXES)})
        .scan(last_point=previous("point"))
        .with_columns({"moved_m": _distance("last_point", "point")})
        .scan(segment=running_sum(f"if(moved_m > {_SEGMENT_SPLIT_DISTANCE_M}, 1, 0)"))
        .with_columns({"has_moved": F.expr("NOT moved_m <=> 0")})
    )
    # Coordinates compress poorly, and recomputing them is faster than writing and reading them back.
    fixes = stage_table(
        segmented.drop("point", "last_point", "moved_m", *AXES).rows()
    ).withColumns(coordinates)
    flagged = fixes.join(_find_misplaced_segments(fixes), _SEGMENT_KEY, "left").fillna(
        False, ["is_misplaced"]
    )
    return SkewAwareGroups.of(
        flagged.drop("segment", "has_moved", *AXES), *LEG_KEY, counted=fixes
    ).ordered_by("ts")


def _distance(start: str, end: str) -> Column:
    return norm(F.col(f"{end}.{axis}") - F.col(f"{start}.{axis}") for axis in AXES)


def _find_misplaced_segments(fixes: DataFrame) -> DataFrame:
    """Return the off-path segments. A position repeated by a stuck receiver counts once towards a segment's weight.

    A jump must be large enough that the return jump also starts a new segment.
    """
    # Aggregating arrays would force a sort of all fixes, so each endpoint is built from scalar aggregates.
    start = F.array(
        epoch_seconds(F.min("ts")), *(F.min_by(axis, "ts") for axis in AXES)
    ).alias("start")
    end = F.array(
        epoch_seconds(F.max("ts")), *(F.max_by(axis, "ts") for axis in AXES)
    ).alias("end")
    segments = fixes.groupBy(*_SEGMENT_KEY).agg(
        F.count_if("has_moved").alias("weight"), start, end
    )
    return find_off_path_segments(
        stage_table(segments), 2 * _SEGMENT_SPLIT_DISTANCE_M
    ).withColumn("is_misplaced", F.lit(True))


def _dead_reckon(fixes: SkewAwareGroups) -> SkewAwareGroups:
    """Add each fix's dead-reckoned position, its offset from that position, and the cumulative error bound ``doubt``.

    Every scan shuffles and stores all columns of a long leg, so each column is dropped as soon as it has been used.
    """
    speed = F.when(F.col("speed").between(0, _MAX_SPEED_KT), F.col("speed"))
    # Converting a heading to a vector requires the true position, so approximate it with the nearest valid fix.
    valid_position = "if(is_misplaced, NULL, struct(lat, lon))"
    reference_position = F.coalesce(F.expr(valid_position), "last_place", "next_place")
    velocity = ground_velocity(
        reference_position["lat"], reference_position["lon"], speed, F.col("heading")
    )
    elapsed = F.col("elapsed")
    is_gap = elapsed > _MAX_STEP_S
    velocity_age_s = seconds_between(F.col("last_velocity_ts"), F.col("ts"))
    error_rate = F.when(
        velocity_age_s <= _RECENT_VELOCITY_S, _RECKONING_ERROR_M_S
    ).otherwise(_NO_VELOCITY_ERROR_M_S)
    # Trapezoidal rule: average the velocities at both ends of a step. Missing velocities are forward-filled.
    displacements = {
        f"move_{axis}": F.expr(
            f"elapsed * coalesce((v_{axis} + last_v_{axis}) / 2, last_v_{axis}, 0)"
        )
        for axis in AXES
    }
    velocity_columns = ("velocity_ts", "v_x", "v_y", "v_z")
    previous_scans = {
        f"last_{name}": previous(name) for name in ("ts", *velocity_columns)
    }
    return (
        fixes.scan(
            last_place=previous(valid_position), next_place=following(valid_position)
        )
        .with_columns({f"v_{axis}": component for axis, component in velocity.items()})
        .with_columns({"velocity_ts": F.when(F.isnotnull("v_x"), F.col("ts"))})
        .drop("last_place", "next_place", "speed", "heading")
        .scan(**previous_scans)
        .with_columns(
            {"elapsed": F.zeroifnull(seconds_between(F.col("last_ts"), F.col("ts")))}
        )
        .with_columns(
            {
                **displacements,
                "error": elapsed * error_rate,
                "opens_run": is_gap.cast("int"),
            }
        )
        .drop(*velocity_columns, *previous_scans)
        .scan(
            fix_index=position(),
            clock=running_sum("elapsed"),
            run=running_sum("opens_run"),
            doubt=running_sum("error"),
            **{f"reckoned_{axis}": running_sum(f"move_{axis}") for axis in AXES},
        )
        .drop(*displacements, "elapsed", "error", "opens_run")
        .with_columns(ecef(F.col("lat"), F.col("lon"), 0.0))
        .with_columns(
            {f"offset_{axis}": F.col(axis) - F.col(f"reckoned_{axis}") for axis in AXES}
        )
        .drop("lat", "lon")
    )


def _interpolate_misplaced_offsets(fixes: SkewAwareGroups) -> SkewAwareGroups:
    """Replace the offsets of misplaced fixes by interpolating in time between the surrounding valid fixes."""
    offsets = [f"offset_{axis}" for axis in AXES]
    fraction = F.try_divide(
        F.col("clock") - F.col("earlier.clock"),
        F.col("later.clock") - F.col("earlier.clock"),
    )

    def interpolate(name: str) -> Column:
        earlier = F.col(f"earlier.{name}")
        later = F.col(f"later.{name}")
        valid_offset = F.when(~F.col("is_misplaced"), F.col(name))
        return F.coalesce(
            valid_offset, earlier + (later - earlier) * fraction, earlier, later
        )

    earlier, later = nearest_non_nulls(
        f"if(is_misplaced, NULL, struct(clock, {', '.join(offsets)}))"
    )
    return fixes.scan(earlier=earlier, later=later).with_columns(
        {name: interpolate(name) for name in offsets}
    )


def _flag_outliers(fixes: DataFrame) -> DataFrame:
    """Set ``is_stray`` on fixes with much less neighbour support than a nearby fix. If none agree, none is flagged.

    A neighbour supports a fix if their offsets differ by no more than the dead-reckoning error bound between them.
    Votes are weighted by the inverse of that bound, so they count less across a reception gap, for example.
    """
    tile_window = Window.partitionBy(*LEG_KEY, "tile").orderBy("run", "ts")
    neighbour_lags = dict(
        enumerate(
            lag for lag in range(-_SUPPORT_NEIGHBOURS, _SUPPORT_NEIGHBOURS + 1) if lag
        )
    )
    neighbours = {
        f"{name}_{index}": F.lag(name, lag).over(tile_window)
        for index, lag in neighbour_lags.items()
        for name in ("doubt", "offset_x", "offset_y", "offset_z")
    }
    weights, votes = [], []
    for index in neighbour_lags:
        tolerance = f"({_POSITION_ERROR_M}D + abs(doubt - doubt_{index}))"
        squared_distance = " + ".join(
            f"pow(offset_{axis} - offset_{axis}_{index}, 2)" for axis in AXES
        )
        weights.append(f"coalesce(1 / {tolerance}, 0)")
        votes.append(f"if(sqrt({squared_distance}) <= {tolerance}, 1 / {tolerance}, 0)")
    support = F.expr(
        f"coalesce(try_divide({' + '.join(votes)}, {' + '.join(weights)}), 1)"
    )
    max_support = F.max("support").over(
        tile_window.rowsBetween(-_SUPPORT_NEIGHBOURS, _SUPPORT_NEIGHBOURS)
    )
    scored = (
        fixes.withColumns(neighbours).withColumn("support", support).drop(*neighbours)
    )
    return scored.withColumn(
        "is_stray", F.col("support") < _MIN_RELATIVE_SUPPORT * max_support
    )


def _fit_offsets(fixes: DataFrame) -> DataFrame:
    """Replace ``x``, ``y`` and ``z`` with the position estimated from a local linear fit of the offsets.

    Each fit stays within a run with no reception gap, and measures time from its start to keep squared terms small.
    """
    tile_window = Window.partitionBy(*LEG_KEY, "tile").orderBy("run", "ts")
    run_window = Window.partitionBy(*LEG_KEY, "tile", "run").orderBy("ts")
    fit_window = run_window.rowsBetween(-_FIT_NEIGHBOURS, _FIT_NEIGHBOURS)
    is_inlier = ~F.col("is_stray")
    terms = {"t": "clock", "tt": "clock * clock"}
    for axis in AXES:
        terms |= {axis: f"offset_{axis}", f"t{axis}": f"clock * offset_{axis}"}
    means = {
        f"mean_{name}": F.avg(F.when(is_inlier, F.expr(term))).over(fit_window)
        for name, term in terms.items()
    }

    def estimate_coordinate(axis: str) -> Column:
        variance = F.expr("mean_tt - mean_t * mean_t")
        slope = F.when(
            variance > 1e-3, F.expr(f"mean_t{axis} - mean_t * mean_{axis}") / variance
        ).otherwise(0.0)
        return (
            F.col(f"reckoned_{axis}")
            + F.col(f"mean_{axis}")
            + slope * F.expr("clock - mean_t")
        )

    # An outlier with no inlier nearby has no estimate, so the next step is measured from the last fix that has one.
    preceding_window = tile_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        fixes.withColumn("clock", F.col("clock") - F.first("clock").over(run_window))
        .withColumns(means)
        .withColumns({f"fitted_{axis}": estimate_coordinate(axis) for axis in AXES})
        .withColumn(
            "correction_m", norm(F.col(f"fitted_{axis}") - F.col(axis) for axis in AXES)
        )
        .withColumns({axis: F.col(f"fitted_{axis}") for axis in AXES})
        .withColumn(
            "step_m", F.zeroifnull(distance_from_last_position(preceding_window, AXES))
        )
    )
