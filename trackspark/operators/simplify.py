"""Douglas-Peucker simplification of legs, in Earth-centred coordinates."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.geo import AXES, dot, ecef, norm
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.joins import join_skewed
from trackspark.schema import LEG_KEY
from trackspark.scratch import stage_table

TOLERANCE_M = 50.0
MAX_TASK_POINTS = 250_000

_OUTPUT_COLUMNS = [*LEG_KEY, "ts", "lat", "lon"]
_SEGMENT_KEY = [*LEG_KEY, "stretch"]


def simplify_legs(
    legs: SkewAwareGroups,
    tolerance_m: float = TOLERANCE_M,
    max_task_points: int = MAX_TASK_POINTS,
) -> DataFrame:
    """Return the subset of fixes that approximates each leg to within ``tolerance_m``.

    The divide-and-conquer algorithm also distributes the work: segments with more than ``max_task_points`` points are
    split at their farthest fix in a distributed pass, and each remaining segment is simplified in a single task.
    """
    points = legs.select(*_OUTPUT_COLUMNS).with_columns(
        {**ecef(F.col("lat"), F.col("lon")), "stretch": F.lit("")}
    )
    pending = stage_table(points.rows())
    short_segments = []
    is_long = F.col("n_points") > max(max_task_points, 2)
    while not (
        endpoints := stage_table(_segment_endpoints(pending).where(is_long))
    ).isEmpty():
        short_segments.append(
            join_skewed(pending, endpoints, _SEGMENT_KEY, "left_anti")
        )
        pending = stage_table(_split_at_farthest(pending, endpoints, tolerance_m))
    segments = reduce(DataFrame.unionByName, short_segments, pending).groupBy(
        *_SEGMENT_KEY
    )
    simplified = segments.applyInArrow(
        lambda fixes: _thin(fixes, tolerance_m), pending.select(*_OUTPUT_COLUMNS).schema
    )
    return simplified.distinct() if short_segments else simplified


def _segment_endpoints(points: DataFrame) -> DataFrame:
    endpoint_aggs = (
        agg_func(name, "ts").alias(f"{prefix}_{name}")
        for prefix, agg_func in (("first", F.min_by), ("last", F.max_by))
        for name in ("ts", *AXES)
    )
    return points.groupBy(*_SEGMENT_KEY).agg(
        F.count("*").alias("n_points"), *endpoint_aggs
    )


def _distance_from_chord() -> Column:
    chord = [F.col(f"last_{axis}") - F.col(f"first_{axis}") for axis in AXES]
    offset = [F.col(axis) - F.col(f"first_{axis}") for axis in AXES]
    fraction = F.least(
        F.greatest(F.try_divide(dot(offset, chord), dot(chord, chord)), F.lit(0.0)),
        F.lit(1.0),
    )
    return norm(
        component - fraction * direction for component, direction in zip(offset, chord)
    )


def _split_at_farthest(
    points: DataFrame, endpoints: DataFrame, tolerance_m: float
) -> DataFrame:
    """Split each segment in ``endpoints`` into two sharing its farthest fix, or keep only its ends if within tolerance."""
    ts, pivot = F.col("ts"), F.col("pivot")
    is_interior = (ts > F.col("first_ts")) & (ts < F.col("last_ts"))
    candidates = join_skewed(points, endpoints, _SEGMENT_KEY, "inner").where(
        is_interior
    )
    over_tolerance = candidates.withColumn("distance", _distance_from_chord()).where(
        F.col("distance") > tolerance_m
    )
    pivots = over_tolerance.groupBy(*_SEGMENT_KEY).agg(
        F.min(F.struct(-F.col("distance"), "ts"))["ts"].alias("pivot")
    )
    segment_ids = F.array(
        F.when((ts <= pivot) | (pivot.isNull() & ~is_interior), F.col("stretch")),
        F.when(ts >= pivot, pivot.cast("string")),
    )
    with_pivot = join_skewed(
        points,
        stage_table(endpoints.join(pivots, _SEGMENT_KEY, "left")),
        _SEGMENT_KEY,
        "inner",
    )
    return with_pivot.select(
        *_OUTPUT_COLUMNS,
        *AXES,
        F.explode(F.array_compact(segment_ids)).alias("stretch"),
    )


def _thin(fixes: pa.Table, tolerance_m: float) -> pa.Table:
    """Simplify one segment, processing one level of the recursion per iteration."""
    fixes = fixes.sort_by("ts")
    points = np.array([fixes[axis].to_numpy() for axis in AXES])
    starts = np.array([0])
    ends = np.array([len(fixes) - 1])
    keep_indexes = [starts, ends]
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        farthest, distance = _farthest_from_chords(points, starts, ends)
        split_mask = distance > tolerance_m
        keep_indexes.append(farthest[split_mask])
        starts = np.concatenate([starts[split_mask], keep_indexes[-1]])
        ends = np.concatenate([keep_indexes[-1], ends[split_mask]])
    return fixes.take(np.unique(np.concatenate(keep_indexes))).select(_OUTPUT_COLUMNS)


def _farthest_from_chords(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the interior point farthest from each chord. Ties go to the earliest point."""
    sizes = ends - starts - 1
    group_starts = np.cumsum(sizes) - sizes
    interior_indexes = np.arange(sizes.sum()) + (starts + 1 - group_starts).repeat(
        sizes
    )
    origins = points.take(starts, axis=1)
    chord = (points.take(ends, axis=1) - origins).repeat(sizes, axis=1)
    offset = points.take(interior_indexes, axis=1) - origins.repeat(sizes, axis=1)
    squared_length = np.einsum("ij,ij->j", chord, chord)
    offset -= chord * (
        np.einsum("ij,ij->j", offset, chord)
        / np.where(squared_length, squared_length, 1)
    ).clip(0, 1)
    squared_distances = np.einsum("ij,ij->j", offset, offset)
    max_squared_distances = np.maximum.reduceat(squared_distances, group_starts)
    candidates = np.where(
        squared_distances == max_squared_distances.repeat(sizes),
        interior_indexes,
        points.shape[1],
    )
    return np.minimum.reduceat(candidates, group_starts), np.sqrt(max_squared_distances)
