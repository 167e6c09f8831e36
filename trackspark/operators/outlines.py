"""Exact clustering of outlines into connected components by similarity, without an all-pairs comparison.

Two outlines of the same kind match if the mean distance between their waypoints, a metric, is within the tolerance of
either one.

1. Assign each outline to a nearby pivot, forming one *bundle* per pivot. New pivots are drawn from the unassigned
   outlines until none remain, so a dense area has few bundles regardless of its outline count.
2. Generate candidate bundle pairs by joining on grid cells wide enough that no possible match is missed.
3. Merge bundles whose pivots match. Members are compared only for candidate pairs still in different clusters, and
   only if they are close enough to the other bundle to match.
4. Compare the nearest member of one side first, since one edge is enough to merge. If it has no match, fall back to
   a tiled join of both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.functions.geo import AXES
from trackspark.operators.components import connected_components
from trackspark.operators.joins import join_skewed
from trackspark.operators.rows import keep_first
from trackspark.scratch import stage_table
from trackspark.session import default_task_count

PIVOT_CANDIDATES = 512
TILE_SIZE = 1024

_BUNDLE_RADIUS_FACTOR = 0.5
_EPSILON_M = 1e-6
_BUNDLE_PAIR_KEY = ["bundle_a", "bundle_b"]


def mean_distance(left: str, right: str) -> Column:
    """Return the mean distance between the corresponding waypoints of two outlines."""
    squared_distance = " + ".join(f"pow(p.{axis} - q.{axis}, 2)" for axis in AXES)
    return _array_mean(
        F.expr(f"zip_with({left}, {right}, (p, q) -> sqrt({squared_distance}))")
    )


def cluster_outlines(
    outlines: DataFrame, pivot_candidates: int = PIVOT_CANDIDATES, tile: int = TILE_SIZE
) -> DataFrame:
    """Assign a ``cluster`` to each ``node`` of a materialized table with ``kind``, ``outline`` and ``tolerance_m``.

    ``pivot_candidates`` caps the outlines per cell that a task processes in one pass. ``tile`` is the approximate
    number of members from each bundle that a task compares. Neither affects the resulting clusters.
    """
    members = _assign_pivots(
        outlines.select("node", "kind", "outline", "tolerance_m"), pivot_candidates
    )
    bundles = members.groupBy("pivot", "kind").agg(
        F.max("from_pivot_m").alias("radius_m"), F.max("tolerance_m").alias("widest_m")
    )
    bundle_pairs = _candidate_bundle_pairs(
        stage_table(bundles.select("pivot.*", "kind", "radius_m", "widest_m"))
    )
    members = members.select(
        "node", "outline", "tolerance_m", F.col("pivot.node").alias("bundle")
    )
    labels = members.where("node = bundle").selectExpr("bundle", "bundle AS cluster")
    labels = _merge_clusters(
        labels,
        bundle_pairs.where(_within_tolerance("a", "b")).select("a.node", "b.node"),
    )

    unmerged = stage_table(
        _filter_unmerged_pairs(
            bundle_pairs.selectExpr("*", "a.node AS bundle_a", "b.node AS bundle_b"),
            labels,
        )
    )
    if not unmerged.isEmpty():
        left = _candidate_members(unmerged, members, "a", "b", "one")
        right = _candidate_members(unmerged, members, "b", "a", "other")
        nearest = left.groupBy(*_BUNDLE_PAIR_KEY).agg(
            F.min_by("one", "one.from_b_m").alias("one")
        )
        nearest_pairs = join_skewed(right, nearest, _BUNDLE_PAIR_KEY, "inner")
        labels = _merge_clusters(labels, _find_cluster_edges(nearest_pairs, labels))
        tiled_pairs = _tiled_join(
            *(
                stage_table(_filter_unmerged_pairs(side, labels))
                for side in (left, right)
            ),
            tile,
        )
        labels = _merge_clusters(labels, _find_cluster_edges(tiled_pairs, labels))
    return members.join(labels, "bundle").select("node", "cluster")


def _with_clusters(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = join_skewed(
            pairs,
            labels.toDF(f"bundle_{side}", f"cluster_{side}"),
            [f"bundle_{side}"],
            "inner",
        )
    return pairs


def _filter_unmerged_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        _with_clusters(pairs, labels)
        .where("cluster_a != cluster_b")
        .select(*pairs.columns)
    )


def _candidate_members(
    pairs: DataFrame, members: DataFrame, this_side: str, other_side: str, alias: str
) -> DataFrame:
    """Return each pair's ``this_side`` members that could match an ``other_side`` member, as the struct ``alias``."""
    joined = members.withColumnRenamed("bundle", f"bundle_{this_side}").join(
        pairs, f"bundle_{this_side}"
    )
    with_distances = joined.withColumns(
        {f"from_{side}_m": mean_distance("outline", f"{side}.outline") for side in "ab"}
    )
    candidates = with_distances.where(
        f"from_{other_side}_m <= {other_side}.radius_m + greatest(tolerance_m, {other_side}.widest_m) + {_EPSILON_M}"
    )
    return stage_table(
        candidates.select(
            *_BUNDLE_PAIR_KEY,
            F.struct("outline", "tolerance_m", "from_a_m", "from_b_m").alias(alias),
        )
    )


def _tiled_join(left: DataFrame, right: DataFrame, tile: int) -> DataFrame:
    """Cross join the members of each bundle pair in tiles, so that large bundles are spread across tasks."""
    sides = {"one": left, "other": right}
    tile_counts = [
        df.groupBy(*_BUNDLE_PAIR_KEY).agg(
            F.ceil(F.count("*") / tile).alias(f"n_{side}")
        )
        for side, df in sides.items()
    ]
    grid_sizes = stage_table(tile_counts[0].join(tile_counts[1], _BUNDLE_PAIR_KEY))
    join_keys = [*_BUNDLE_PAIR_KEY, "tile_one", "tile_other"]

    def partition_by_tile(this_side: str, other_side: str) -> DataFrame:
        this_tile = f"pmod(xxhash64({this_side}), n_{this_side})"
        other_tiles = f"explode(sequence(0, n_{other_side} - 1))"
        rows = join_skewed(sides[this_side], grid_sizes, _BUNDLE_PAIR_KEY, "inner")
        rows = rows.selectExpr(
            *_BUNDLE_PAIR_KEY,
            this_side,
            f"{this_tile} AS tile_{this_side}",
            f"{other_tiles} AS tile_{other_side}",
        )
        # An explicit partition count stops Spark from coalescing tiles, which are small but expensive to process.
        return rows.repartition(default_task_count(rows.sparkSession), *join_keys)

    return partition_by_tile("one", "other").join(
        partition_by_tile("other", "one"), join_keys
    )


def _find_cluster_edges(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return edges between clusters with matching members. Distances to the two pivots prune most pairs cheaply."""
    limit_m = f"greatest(one.tolerance_m, other.tolerance_m) + {_EPSILON_M}"
    is_candidate = F.expr(
        " AND ".join(
            f"abs(one.from_{side}_m - other.from_{side}_m) <= {limit_m}"
            for side in "ab"
        )
    )
    matched = (
        pairs.where(is_candidate & _within_tolerance("one", "other"))
        .select(*_BUNDLE_PAIR_KEY)
        .distinct()
    )
    return _with_clusters(stage_table(matched), labels).select("cluster_a", "cluster_b")


def _assign_pivots(outlines: DataFrame, pivot_candidates: int) -> DataFrame:
    """Add each outline's ``pivot`` and the distance to that pivot."""
    level = F.ceil(F.log2("tolerance_m"))
    pending = outlines.withColumn("cell", _grid_cell(level))
    assigned = []
    hash_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("node"))
    )
    while not assigned or not pending.isEmpty():
        candidates = pending.withColumn("lot", hash_rank).where(
            F.col("lot") <= pivot_candidates
        )
        pivots = candidates.groupBy("cell").applyInArrow(
            _select_pivots, candidates.schema
        )
        pivots = stage_table(
            pivots.select(
                "cell", F.struct("node", "outline", "tolerance_m").alias("pivot")
            )
        )
        distances = pending.join(pivots, "cell").withColumn(
            "from_pivot_m", mean_distance("outline", "pivot.outline")
        )
        nearest = stage_table(keep_first(distances, ["node"], "from_pivot_m"))
        is_close = F.col("from_pivot_m") <= _BUNDLE_RADIUS_FACTOR * F.col("tolerance_m")
        assigned.append(nearest.where(is_close))
        pending = nearest.where(~is_close).select(*pending.columns)
    return reduce(DataFrame.union, assigned)


def _select_pivots(candidates: pa.Table) -> pa.Table:
    """Select pivots greedily: take the first remaining candidate, drop those close to it, and repeat."""
    candidates = candidates.sort_by("lot")
    waypoints = candidates["outline"].combine_chunks().flatten()
    points = np.stack([waypoints.field(axis) for axis in AXES], axis=1).reshape(
        len(candidates), -1, len(AXES)
    )
    limits = _BUNDLE_RADIUS_FACTOR * candidates["tolerance_m"].to_numpy()
    remaining, pivots = np.arange(len(candidates)), []
    while len(remaining):
        pivots.append(remaining[0])
        remaining = remaining[
            np.linalg.norm(points[remaining] - points[remaining[0]], axis=2).mean(
                axis=1
            )
            > limits[remaining]
        ]
    return candidates.take(pivots)


def _candidate_bundle_pairs(bundles: DataFrame) -> DataFrame:
    """Return the bundle pairs ``a`` and ``b`` that could have matching members under the triangle inequality.

    A bundle's search radius is ``radius_m + widest_m``. A candidate pair's pivots, and so their centroids, are at most
    twice the larger search radius apart, which is half a cell at that radius's grid level. Each bundle is indexed in
    one cell at its own level, and probes the eight nearest cells at that level and every higher one.
    """
    with_level = bundles.withColumns(
        {"own": F.struct("*"), "level": F.expr("ceil(log2(radius_m + widest_m))")}
    )
    max_level = with_level.agg(F.max("level")).first()[0] or 0
    cells = F.array(
        *(
            _grid_cell(F.col("visited"), shifts)
            for shifts in product((-0.5, 0.5), repeat=len(AXES))
        )
    )
    probes = with_level.withColumn(
        "visited", F.explode(F.sequence("level", F.lit(max_level)))
    ).select(
        F.explode(cells).alias("cell"),
        F.col("own").alias("a"),
        F.expr("level < visited AS is_lower"),
    )
    indexed = with_level.select(
        _grid_cell(F.col("level")).alias("cell"), F.col("own").alias("b")
    )
    max_distance_m = (
        F.col("a.radius_m")
        + F.col("b.radius_m")
        + F.greatest("a.widest_m", "b.widest_m")
    )
    pairs = probes.join(indexed, "cell").where("is_lower OR a.node < b.node")
    return stage_table(
        pairs.where(mean_distance("a.outline", "b.outline") <= max_distance_m).select(
            "a", "b"
        )
    )


def _grid_cell(level: Column, shifts: Sequence[float] = (0.0, 0.0, 0.0)) -> Column:
    """Return the cell ID of an outline's centroid, offset by ``shifts`` cells, in a per-kind ``4 * 2**level`` m grid."""
    grid_coords = (
        _array_mean(F.col(f"outline.{axis}")) / F.pow(2.0, level + 2) + shift
        for axis, shift in zip(AXES, shifts)
    )
    return F.xxhash64("kind", level, *map(F.floor, grid_coords))


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.size(
        values
    )


def _within_tolerance(left: str, right: str) -> Column:
    tolerance_m = F.greatest(f"{left}.tolerance_m", f"{right}.tolerance_m")
    return mean_distance(f"{left}.outline", f"{right}.outline") <= tolerance_m


def _merge_clusters(labels: DataFrame, edges: DataFrame) -> DataFrame:
    merged = labels.join(
        connected_components(edges).toDF("cluster", "united"), "cluster", "left"
    )
    return stage_table(
        merged.select("bundle", F.coalesce("united", "cluster").alias("cluster"))
    )
