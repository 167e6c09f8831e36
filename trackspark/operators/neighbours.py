"""Exact k-nearest-neighbour (k-NN) search among blocks of other aircraft, in a low-dimensional space.

1. Blocks are ranked along a Z-order curve and split into equal-sized cells, so cells are compact and duplicate points
   cannot cause skew.
2. Each query block gets an initial search radius from its own cell. It traverses a tree of bounding boxes over cell
   ranges, with one equi-join per level, and is replicated to the cells that intersect that radius.
3. Each cell returns its local top k for each query block, and these candidates are merged into the global top k.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.operators.blocks import block_number
from trackspark.operators.groups import scan_table
from trackspark.operators.scans import position
from trackspark.schema import BLOCK_KEY
from trackspark.scratch import checkpoint, stage_table
from trackspark.session import default_task_count

CELL_POINTS = 256

_FAN_OUT = 16
_CELLS_PER_LANE = 64
_MAX_MATRIX_ENTRIES = 1 << 20
_OVERLAPS_WITNESS = "host < witness.host + witness.span AND witness.host < host + span"
_NEIGHBOURS_SCHEMA = "aircraft_id string, sample_index bigint, neighbour_id string, neighbour_index bigint, separation double"


def find_nearest_blocks(
    points: DataFrame, axes: Sequence[str], k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find each block's ``k`` nearest blocks of other aircraft, by Euclidean distance over standardised ``axes``."""
    axes = list(axes)
    points = points.select(*BLOCK_KEY, *axes, _z_order(axes).alias("z_order"))
    spark = points.sparkSession
    n_points = points.count()
    n_cells = n_points // cell_points + 1
    # Rows are narrow but expensive to process, so set the partition count explicitly rather than by data size.
    n_partitions = min(n_cells, default_task_count(spark))
    ranked = scan_table(points, "z_order", *BLOCK_KEY, rank=position())
    cells = checkpoint(
        ranked.select(
            *BLOCK_KEY, *axes, block_number("rank", cell_points).alias("cell")
        )
    )

    with_host = cells.withColumn("host", F.col("cell"))
    with_radius = cells.withColumn("radius", F.lit(0.0))
    by_cell = cells.repartition(n_partitions, "cell").groupBy("cell")
    queries = by_cell.applyInPandas(
        lambda cell: cell.assign(radius=_compute_local_knn_radii(cell, axes, k)),
        with_radius.schema,
    )
    probes = _replicate_to_candidate_cells(queries, cells, axes, k, n_cells).select(
        *with_host.columns
    )
    # Salt by lane to avoid skew: a heavily queried cell is replicated, and each copy serves queries from a few cells.
    probes = checkpoint(
        probes.withColumn("lane", block_number("cell", _CELLS_PER_LANE))
    )
    cell_replicas = checkpoint(
        with_host.join(probes.select("host", "lane").distinct(), "host")
    )
    probe_groups, cell_groups = (
        df.repartition(n_partitions, "host", "lane").groupBy("host", "lane")
        for df in (probes, cell_replicas)
    )
    candidates = probe_groups.cogroup(cell_groups).applyInPandas(
        lambda cell_queries, cell: _find_neighbours_in_cell(
            cell_queries, cell, axes, k
        ),
        _NEIGHBOURS_SCHEMA,
    )

    rank = F.row_number().over(
        Window.partitionBy(*BLOCK_KEY).orderBy(
            "separation", "neighbour_id", "neighbour_index"
        )
    )
    nearest = candidates.withColumn("neighbour_rank", rank).where(
        F.col("neighbour_rank") <= k
    )
    return nearest.select(
        *BLOCK_KEY, "neighbour_rank", "neighbour_id", "neighbour_index", "separation"
    )


def _z_order(axes: Sequence[str]) -> Column:
    """Interleave coordinate bits into a Z-order (Morton) code, using ``atan`` to bound the range despite outliers."""
    n_bits = min(16, 62 // len(axes))
    quantised = F.array(
        *(
            F.expr(f"bigint((atan(`{axis}`) / pi() + 0.5) * {2**n_bits - 1})")
            for axis in axes
        )
    )
    spread_bits = " | ".join(
        f"shiftleft(level & {1 << bit}, {bit * (len(axes) - 1)})"
        for bit in range(n_bits)
    )
    interleave = F.expr(f"(code, level) -> shiftleft(code, 1) | {spread_bits}")
    return F.call_function("aggregate", quantised, F.lit(0).cast("long"), interleave)


def _iter_chunks(blocks: pd.DataFrame, n_candidates: int) -> Iterator[pd.DataFrame]:
    chunk_size = max(1, _MAX_MATRIX_ENTRIES // n_candidates)
    return (
        blocks.iloc[start : start + chunk_size]
        for start in range(0, len(blocks), chunk_size)
    )


def _compute_pairwise_distances(
    blocks: pd.DataFrame, cell: pd.DataFrame, axes: list[str]
) -> np.ndarray:
    """Return the distance matrix between ``blocks`` and ``cell``, with infinity for pairs from the same aircraft."""
    squared_distances = sum(
        np.subtract.outer(blocks[axis].to_numpy(), cell[axis].to_numpy()) ** 2
        for axis in axes
    )
    return np.where(
        _same_aircraft_mask(blocks["aircraft_id"], cell["aircraft_id"]),
        np.inf,
        np.sqrt(squared_distances),
    )


def _same_aircraft_mask(left_ids: pd.Series, right_ids: pd.Series) -> np.ndarray:
    codes, _ = pd.factorize(np.concatenate([left_ids, right_ids]))
    return np.equal.outer(codes[: len(left_ids)], codes[len(left_ids) :])


def _select_k_smallest(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each row's ``k`` smallest finite values, and its k-th smallest (infinity if it has fewer)."""
    indices = np.argpartition(values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    mask = np.zeros(values.shape, dtype=bool)
    np.put_along_axis(mask, indices, True, axis=1)
    mask &= np.isfinite(values)
    return mask, np.where(
        mask.sum(axis=1) == k, values.max(axis=1, where=mask, initial=0), np.inf
    )


def _compute_local_knn_radii(cell: pd.DataFrame, axes: list[str], k: int) -> np.ndarray:
    return np.concatenate(
        [
            _select_k_smallest(_compute_pairwise_distances(chunk, cell, axes), k)[1]
            for chunk in _iter_chunks(cell, len(cell))
        ]
    )


def _replicate_to_candidate_cells(
    queries: DataFrame, cells: DataFrame, axes: list[str], k: int, n_cells: int
) -> DataFrame:
    """Replicate each query block to every ``host`` cell that may contain one of its neighbours.

    Each query tracks an upper bound in ``witness``: a cell range guaranteed to contain ``k`` neighbours within a
    radius, initially its own cell. Boxes are pruned unless they overlap that range or are closer than the radius.
    """
    spans = [1]
    while spans[0] * _FAN_OUT < n_cells:
        spans.insert(0, spans[0] * _FAN_OUT)
    boxes = _compute_bounding_boxes(cells, axes, spans)
    offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in axes
    ]
    min_distance = F.sqrt(
        sum(F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in offsets)
    )
    max_distance = F.sqrt(sum(F.least(below, above) ** 2 for below, above in offsets))
    min_candidates = F.expr(
        "if(aircraft_id = main_aircraft, n_blocks - n_main, greatest(n_blocks - n_main, n_main))"
    )
    box_bound = F.when(
        min_candidates >= k, F.struct(max_distance.alias("radius"), "span", "host")
    )

    initial_bound = F.struct(
        "radius", F.lit(1).cast("long").alias("span"), F.col("cell").alias("host")
    )
    frontier = queries.select(
        *cells.columns,
        initial_bound.alias("witness"),
        F.lit(0).cast("long").alias("host"),
    )
    for span in spans:
        frontier = (
            frontier.withColumnRenamed("host", "parent")
            .join(boxes.where(F.col("span") == span), "parent")
            .where(min_candidates > 0)
            .withColumn(
                "witness",
                F.least(
                    "witness", F.min(box_bound).over(Window.partitionBy(*BLOCK_KEY))
                ),
            )
            .where((min_distance < F.col("witness.radius")) | F.expr(_OVERLAPS_WITNESS))
            .select(*frontier.columns)
        )
    return frontier


def _compute_bounding_boxes(
    cells: DataFrame, axes: list[str], spans: list[int]
) -> DataFrame:
    """Compute the bounds, block count and most frequent aircraft for each range of ``span`` cells from ``host``."""
    exploded = cells.withColumn("span", F.explode(F.lit(spans).cast("array<bigint>")))
    bounds = [
        (f"{side}_{axis}", agg_fn, axis)
        for side, agg_fn in (("low", F.min), ("high", F.max))
        for axis in axes
    ]
    by_aircraft = exploded.groupBy(
        "span", F.expr("cell - cell % span AS host"), "aircraft_id"
    ).agg(
        F.count("*").alias("n_blocks"),
        *(agg_fn(axis).alias(name) for name, agg_fn, axis in bounds),
    )
    boxes = by_aircraft.groupBy("span", "host").agg(
        F.sum("n_blocks").alias("n_blocks"),
        F.max("n_blocks").alias("n_main"),
        F.max_by("aircraft_id", "n_blocks").alias("main_aircraft"),
        *(agg_fn(name).alias(name) for name, agg_fn, _ in bounds),
    )
    return stage_table(
        boxes.withColumn("parent", F.expr(f"host - host % (span * {_FAN_OUT})"))
    )


def _find_neighbours_in_cell(
    queries: pd.DataFrame, cell: pd.DataFrame, axes: list[str], k: int
) -> pd.DataFrame:
    results = []
    for chunk in _iter_chunks(queries, len(cell)):
        distances = _compute_pairwise_distances(chunk, cell, axes)
        query_idx, neighbour_idx = np.nonzero(_select_k_smallest(distances, k)[0])
        pairs = {name: chunk[name].to_numpy()[query_idx] for name in BLOCK_KEY}
        pairs["neighbour_id"], pairs["neighbour_index"] = (
            cell[name].to_numpy()[neighbour_idx] for name in BLOCK_KEY
        )
        results.append(
            pd.DataFrame({**pairs, "separation": distances[query_idx, neighbour_idx]})
        )
    return pd.concat(results)
