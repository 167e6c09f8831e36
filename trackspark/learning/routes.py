"""Detect recurring routes by clustering flights.

A flight's *outline* is a few evenly spaced waypoints along its smoothed path. Two flights of the same kind are similar
when their corresponding waypoints are close, relative to the size of the larger flight. A route is a connected
component of the similarity graph; :mod:`trackspark.operators.outlines` computes these components exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.geo import AXES, ecef, norm
from trackspark.operators.groups import SkewAwareGroups, scan_table
from trackspark.operators.joins import join_skewed
from trackspark.operators.outlines import cluster_outlines, mean_distance
from trackspark.operators.scans import position, previous, running_sum, total
from trackspark.operators.smoothing import smooth_legs
from trackspark.schema import LEG_KEY
from trackspark.scratch import checkpoint, stage_table
from trackspark.sources.tables import read_reports

N_WAYPOINTS = 6
MIN_ROUTE_FLIGHTS = 3
MIN_FLIGHT_LENGTH_M = 3_000.0

_RELATIVE_TOLERANCE = 0.12
_MIN_TOLERANCE_M = 1_500.0
_CIRCUIT_STRAIGHTNESS = 0.4
_LEVEL_GRADIENT_FT_PER_M = 0.02


def build_flight_outlines(
    smoothed: DataFrame, min_length_m: float = MIN_FLIGHT_LENGTH_M
) -> DataFrame:
    """Aggregate the output of :func:`smooth_legs` to one row per flight, with its outline and ``kind``.

    Waypoints are interpolated, including across reception gaps. A flight shorter than ``min_length_m`` is classified
    as a ``fragment`` with a null outline: it lies within the minimum tolerance of its midpoint, so has no useful shape.
    """
    points = stage_table(
        smoothed.where("lat IS NOT NULL").select(
            *LEG_KEY, "ts", "lat", "lon", "altitude", "step_m"
        )
    )
    segments_flown = F.try_divide("flown_m", "length_m") * N_WAYPOINTS

    def interpolate_waypoint(index: int) -> Column:
        overshoot_m = F.col("flown_m") - F.col("length_m") * (index + 0.5) / N_WAYPOINTS
        weight = F.zeroifnull(F.try_divide(overshoot_m, "step_m"))
        coords = (
            (F.col(axis) + (F.nvl(f"last_{axis}", axis) - F.col(axis)) * weight).alias(
                axis
            )
            for axis in AXES
        )
        return F.min_by(F.struct(*coords), F.when(overshoot_m >= 0, F.col("ts")))

    def mean_altitude(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("altitude")))

    flights = (
        SkewAwareGroups.of(points, *LEG_KEY)
        .ordered_by("ts")
        .with_columns(ecef(F.col("lat"), F.col("lon"), 0.0))
        .scan(
            flown_m=running_sum("step_m"),
            length_m=total("step_m"),
            **{f"last_{a}": previous(a) for a in AXES},
        )
        .aggregate(
            LEG_KEY,
            start_time=F.min("ts"),
            length_m=F.max("length_m"),
            outline=F.array(*map(interpolate_waypoint, range(N_WAYPOINTS))),
            climb_ft=mean_altitude(segments_flown >= N_WAYPOINTS - 1)
            - mean_altitude(segments_flown < 1),
        )
        .withColumn(
            "span_m",
            norm(
                F.array_max(f"outline.{axis}") - F.array_min(f"outline.{axis}")
                for axis in AXES
            ),
        )
    )
    gradient = F.try_divide("climb_ft", "length_m")
    meets_min_length = F.col("length_m") >= min_length_m
    kind = (
        F.when(~meets_min_length, "fragment")
        .when(F.col("span_m") < _CIRCUIT_STRAIGHTNESS * F.col("length_m"), "circuit")
        .when(gradient > _LEVEL_GRADIENT_FT_PER_M, "departure")
        .when(gradient < -_LEVEL_GRADIENT_FT_PER_M, "arrival")
        .otherwise("transit")
    )
    tolerance = F.greatest(
        _RELATIVE_TOLERANCE * F.col("span_m"), F.lit(_MIN_TOLERANCE_M)
    )
    derived_columns = {
        "kind": kind,
        "tolerance_m": tolerance,
        "outline": F.when(meets_min_length, F.col("outline")),
    }
    return flights.withColumns(derived_columns).drop("climb_ft", "span_m")


def find_routes(outlines: DataFrame, min_flights: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """Assign each flight to a route, adding the route's size and the flight's mean distance from its mean outline.

    The route columns are null for flights in a cluster smaller than ``min_flights``.
    """
    flights = checkpoint(scan_table(outlines, *LEG_KEY, node=position()))
    labelled = flights.join(
        cluster_outlines(flights.where("outline IS NOT NULL")), "node", "left"
    )
    members = checkpoint(labelled.withColumn("cluster", F.nvl("cluster", "node")))
    mean_outline = F.array(
        *(
            F.struct(*(F.avg(F.col("outline")[i][axis]).alias(axis) for axis in AXES))
            for i in range(N_WAYPOINTS)
        )
    )
    routes = members.groupBy("cluster").agg(
        F.min("node").alias("route_id"),
        F.count("*").alias("route_flights"),
        F.count_distinct("aircraft_id").alias("route_aircraft"),
        mean_outline.alias("route_outline"),
    )
    return join_skewed(
        members, routes.where(F.col("route_flights") >= min_flights), ["cluster"]
    ).select(
        *LEG_KEY,
        "start_time",
        "length_m",
        "kind",
        "route_id",
        "route_flights",
        "route_aircraft",
        mean_distance("outline", "route_outline").alias("deviation_m"),
    )


def route_patterns(
    spark: SparkSession, data_dir: str, min_length_m: float = MIN_FLIGHT_LENGTH_M
) -> DataFrame:
    """Classify each flight as an arrival, departure, circuit or transit, and assign its recurring route, if any."""
    return find_routes(
        build_flight_outlines(smooth_legs(read_reports(spark, data_dir)), min_length_m)
    )
