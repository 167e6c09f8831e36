"""Separate a flight's true path from runs of outlier fixes of any length.

A leg is given as numbered segments. Its path is the chain with the most positions in which each segment is reachable
from the previous one. A task finds that chain exactly for a tile of consecutive segments. A leg with several tiles
is processed again, with each tile's chain merged into one segment, until a single chain remains. Rejected segments
that fit into that chain are then restored, since they may have been dropped in a tile dominated by outliers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.geo import norm
from trackspark.operators.blocks import block_number
from trackspark.operators.fixes import MAX_PLAUSIBLE_SPEED_M_S
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.joins import join_skewed
from trackspark.operators.scans import following, previous
from trackspark.schema import LEG_KEY
from trackspark.scratch import stage_and_count, stage_table
from trackspark.session import default_task_count

TILE_SEGMENTS = 4096


def find_off_path_segments(
    segments: DataFrame, tolerance_m: float, tile_segments: int = TILE_SEGMENTS
) -> DataFrame:
    """Return the leg key and ``segment`` number of each segment outside its leg's maximum-weight chain.

    ``segments`` is a materialised table, numbered from 0 per leg, with a ``weight`` and with ``start`` and ``end``
    as ``[t, x, y, z]`` arrays in seconds and metres. A step may exceed the plausible distance by ``tolerance_m``.
    """
    keys = [*LEG_KEY, "segment"]
    pieces = segments.withColumnRenamed("segment", "piece")
    piece_size = 1
    rejected_dfs = [segments.select(*keys).limit(0)]
    while True:
        multi_piece_legs, n_legs = stage_and_count(
            pieces.where("piece = 1").select(*LEG_KEY)
        )
        if not n_legs:
            break
        pending_pieces = join_skewed(pieces, multi_piece_legs, LEG_KEY, "left_semi")
        tiled = pending_pieces.withColumn("tile", block_number("piece", tile_segments))
        flagged = stage_table(_flag_on_path_pieces(tiled, tolerance_m))
        segments_with_piece = segments.withColumn(
            "piece", block_number("segment", piece_size)
        )
        rejected_dfs.append(
            segments_with_piece.join(
                flagged.where("NOT on_path"), [*LEG_KEY, "piece"], "left_semi"
            ).select(*keys)
        )
        chains = flagged.where("on_path").groupBy(
            *LEG_KEY, F.col("tile").alias("piece")
        )
        pieces = chains.agg(
            F.sum("weight").alias("weight"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        piece_size *= tile_segments
    rejected = reduce(DataFrame.union, rejected_dfs).distinct()
    return stage_table(
        _recheck_off_path_segments(segments, rejected, tolerance_m).select(*keys)
        if piece_size > tile_segments
        else rejected
    )


def find_max_weight_chain(
    weights: np.ndarray, starts: np.ndarray, ends: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the time-ordered segments in the maximum-weight chain, breaking ties by earliest end."""

    def is_reachable(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        deltas = targets - origins
        return (
            np.linalg.norm(deltas[..., 1:], axis=-1)
            <= MAX_PLAUSIBLE_SPEED_M_S * deltas[..., 0] + tolerance_m
        )

    if is_reachable(ends[:-1], starts[1:]).all():
        return np.ones(len(weights), bool)
    chain_weights = weights.copy()
    predecessors = np.full(len(weights), -1)
    for i in range(1, len(weights)):
        if (
            candidate_weights := chain_weights[:i] * is_reachable(ends[:i], starts[i])
        ).any():
            predecessors[i] = candidate_weights.argmax()
            chain_weights[i] += candidate_weights.max()
    on_path = np.zeros(len(weights), bool)
    i = chain_weights.argmax()
    while i >= 0:
        on_path[i], i = True, predecessors[i]
    return on_path


def _flag_on_path_pieces(pieces: DataFrame, tolerance_m: float) -> DataFrame:
    """Add ``on_path``. Most tiles have few pieces, so each is packed into one row and sent to Python in batches."""
    keys = [*LEG_KEY, "tile"]
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("piece", "weight", "start", "end"))
    )
    # An explicit partition count stops Spark from coalescing partitions: tiles are small but expensive to process.
    repartitioned = pieces.repartition(default_task_count(pieces.sparkSession), *keys)
    tiles = repartitioned.groupBy(*keys).agg(sorted_pieces.alias("pieces"))
    schema = tiles.withColumn("on_path", F.lit(None).cast("array<boolean>")).schema
    flagged = tiles.mapInArrow(partial(_flag_tile_batches, tolerance_m), schema)
    return flagged.select(*keys, F.inline(F.arrays_zip("pieces", "on_path"))).select(
        *keys, "pieces.*", "on_path"
    )


def _flag_tile_batches(
    tolerance_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces, offsets = batch["pieces"].flatten(), np.append(
            0, np.cumsum(batch["pieces"].value_lengths().to_numpy())
        )
        starts, ends = (
            pieces.field(name).flatten().to_numpy().reshape(-1, 4)
            for name in ("start", "end")
        )
        weights = pieces.field("weight").to_numpy()
        on_path = np.zeros(len(pieces), bool)
        for lo, hi in pairwise(offsets):
            on_path[lo:hi] = find_max_weight_chain(
                weights[lo:hi], starts[lo:hi], ends[lo:hi], tolerance_m
            )
        yield batch.append_column(
            "on_path", pa.ListArray.from_arrays(offsets.astype(np.int32), on_path)
        )


def _recheck_off_path_segments(
    segments: DataFrame, rejected: DataFrame, tolerance_m: float
) -> DataFrame:
    """Return the rejected segments that fail the reachability check against either on-path neighbour."""

    def is_unreachable(origin: str, target: str) -> Column:
        elapsed_s, *displacement_m = (
            F.col(target)[i] - F.col(origin)[i] for i in range(4)
        )
        return norm(displacement_m) > MAX_PLAUSIBLE_SPEED_M_S * elapsed_s + tolerance_m

    flagged = segments.join(
        rejected.withColumn("is_lost", F.lit(True)), [*LEG_KEY, "segment"], "left"
    )
    scans = {
        "last_end": previous("if(is_lost, NULL, end)"),
        "next_start": following("if(is_lost, NULL, start)"),
    }
    with_neighbours = (
        SkewAwareGroups.of(stage_table(flagged), *LEG_KEY)
        .ordered_by("segment")
        .scan(**scans)
        .rows()
    )
    return with_neighbours.where(
        F.col("is_lost")
        & (is_unreachable("last_end", "start") | is_unreachable("end", "next_start"))
    )
