"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows Chen et al., "SPANN" (2021). Each vector is assigned to the posting list of its nearest centroid,
and boundary vectors are replicated to several lists. A query traverses the centroid graph and scans the lists whose
distance is within a ratio of the nearest centroid's. The ratio is tuned on recall against brute-force search, so it
adapts to the data.

Only the centroids are broadcast. Posting lists are stored in a table and scanned in shards of bounded size. When a
table is too large for the number of centroids, a second-level index splits each long list into balls of the target
list size, and a query prunes the balls that cannot improve its current top k. Pruning does not affect the results.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    iter_bounded_slices,
    flatten_lists,
    list_array,
    map_batches,
    map_group_pairs,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
)
from trackspark.llm.centroids import BallIndex, CentroidGraph, blocks, l2_normalise
from trackspark.llm.staging import stage
from trackspark.llm.top_scores import TopKAccumulator, top_k_indices_per_group
from trackspark.operators.rows import keep_first

log = logging.getLogger(__name__)

_SLICE_VALUES = 1 << 20
_CLOSURE_ROWS, _CLOSURE_STEPS = 1024, 12
# Below these ball and query counts, splitting a list costs more than a full scan.
_LEAST_BALLS, _LEAST_ASKERS = 4, 64
_CANDIDATES_SCHEMA = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class IndexOptions:
    """Index parameters and memory limits.

    Attributes:
        list_size: Target number of vectors per centroid, and per ball in an oversized list.
        max_lists: Maximum number of centroids in the graph. Larger tables are split further by the second-level index.
        sample_rows: Maximum number of vectors sampled to fit the centroids. Every vector is still indexed.
        replicas: Maximum number of posting lists a vector is assigned to.
        closure: Maximum squared distance to a vector's additional centroids, relative to its nearest centroid.
        spare_copies: Approximate budget of extra replicas per vector. The closure is reduced until it fits the budget.
            In unclustered data nearly every vector is on a boundary, so replication would cost more than it gains.
        shard_rows: Approximate number of list entries, and approximate maximum number of queries, per task. Longer
            lists are distributed across several shards, all of which are scanned.
        tuning_queries: Maximum number of queries run by brute force to tune the distance ratio.
    """

    list_size: int = 128
    max_lists: int = 16_384
    sample_rows: int = 131_072
    replicas: int = 4
    closure: float = 1.2
    spare_copies: float = 0.1
    shard_rows: int = 16_384
    tuning_queries: int = 256


@dataclass(frozen=True)
class Router:
    """Index metadata shared with every task to route vectors and queries to posting lists.

    Vectors are augmented with one extra component so that they all have the maximum norm. On that sphere, maximising
    the inner product with a query is equivalent to minimising the distance to it (Bachrach et al., 2014).
    """

    graph: Broadcast
    dimension: int
    longest: float
    options: IndexOptions

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        graph = CentroidGraph(*self.graph.value)
        points = _augment_vectors(vectors / self.longest)
        chunks = (points[rows] for rows in blocks(len(points), len(graph.centroids)))
        return np.concatenate(
            [
                graph.assign(chunk, self.options.replicas, self.options.closure)
                for chunk in chunks
            ]
        )


@dataclass(frozen=True)
class VectorIndex:
    """A postings table of ``vec_id``, ``vector`` and ``lists``, with the size of each posting list."""

    router: Router
    postings: DataFrame
    list_sizes: np.ndarray


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return valid rows as ``vec_id`` and ``vector``, the input schema of the other functions in this module.

    Single-precision vectors are stored and shuffled as is, and all others are cast to double. Scores are always
    computed in double precision.

    Rows are dropped if the id is null, or if the vector is null, all zero, or has a null or non-finite component.
    Rows are deduplicated by id, keeping the vector that sorts first. Other columns are ignored.
    """
    is_float32 = df.select(vector_column).dtypes[0][1] == "array<float>"
    vector = F.col(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    vectors = df.select(
        F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")
    )
    is_valid = F.forall("vector", lambda x: F.abs(x) < float("inf")) & F.exists(
        "vector", lambda x: x != 0
    )
    return stage(
        keep_first(
            vectors.where(F.col("vec_id").isNotNull() & is_valid), ["vec_id"], "vector"
        )
    )


def build_index(
    vectors: DataFrame, options: IndexOptions = IndexOptions()
) -> VectorIndex:
    """Build an index over validated vectors. Shorter vectors are treated as zero-padded."""
    norm = F.sqrt(
        F.aggregate(
            F.col("vector").cast("array<double>"),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
    )
    n_rows, dimension, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    dimension, max_norm = dimension or 1, max_norm or 1.0
    scaled = vectors.withColumn(
        "vector", F.transform("vector", lambda x: (x / max_norm).cast("float"))
    )
    sampled_vectors = _sample_vectors(scaled, options.sample_rows)["vector"]
    sample = (
        _to_matrix(sampled_vectors, dimension, np.float32)
        if n_rows
        else np.ones((1, 1))
    )
    graph = CentroidGraph.fit(
        _augment_vectors(sample),
        min(n_rows // options.list_size + 1, options.max_lists),
    )
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(
        (graph.centroids, graph.links)
    )
    closure = _tune_closure(
        graph, _augment_vectors(sample[:: len(sample) // _CLOSURE_ROWS + 1]), options
    )
    router = Router(
        broadcast_graph, dimension, max_norm, replace(options, closure=closure)
    )

    postings = stage(
        map_batches(
            vectors, partial(_assign_to_lists, router), _build_entry_schema(vectors)
        )
    )
    list_counts = (
        postings.select(F.explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .toArrow()
    )
    list_sizes = np.zeros(len(graph.centroids), np.int64)
    list_sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
    return VectorIndex(router, postings, list_sizes)


def search(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float = 0.97
) -> DataFrame:
    """Return the approximate top ``k`` for each validated query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query never matches its own id. If there are fewer than ``k`` candidates, all are returned. Scores are exact,
    ranks start at 1, and ties are broken by the smaller id. Empty queries or an empty index produce no rows.

    A ``target_recall`` of 1 makes the search exact for any number of queries: they probe every shard in blocks and
    score each vector once, in its nearest list.
    """
    if target_recall >= 1:
        ratio = np.inf
        index = replace(
            index, postings=index.postings.withColumn("lists", F.slice("lists", 1, 1))
        )
    else:
        ratio = tune_ratio(index, queries, k, target_recall)
    shard_rows = index.router.options.shard_rows
    layout = _ShardLayout(
        index.list_sizes,
        lengths_to_offsets(index.list_sizes)[:-1] // shard_rows,
        shard_rows,
    )
    route = partial(_route_queries, index.router, layout, ratio, k)
    probes = stage(
        map_batches(queries, route, f"shard long, {_build_entry_schema(queries)}")
    )
    entries = map_batches(
        index.postings,
        partial(_shard_entries, layout),
        f"shard long, {_build_entry_schema(index.postings)}",
    )

    # Salt hot shards: split their queries into blocks and replicate the shard once per block.
    block_counts = stage(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / shard_rows).alias("n_blocks"))
    )
    probes = probes.join(block_counts, "shard").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks"))
    )
    entries = entries.join(block_counts, "shard").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    grouped_dfs = (
        df.drop("n_blocks").groupBy("shard", "block") for df in (probes, entries)
    )
    scan = partial(
        _scan_shard, index.router.dimension, index.router.options.list_size, k
    )
    return _merge_candidates(map_group_pairs(*grouped_dfs, scan, _CANDIDATES_SCHEMA), k)


def exact_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Run a brute-force version of :func:`search`. ``queries`` must be small enough to send to every task."""
    dimension = index.router.dimension
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"], dimension)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        top_k = TopKAccumulator(query_ids, query_vectors, k)
        for batch in iter_bounded_slices(batches, "vector", _SLICE_VALUES):
            top_k.offer(
                np.arange(len(query_ids)),
                batch["vec_id"].to_numpy(),
                _to_matrix(batch["vector"], dimension),
            )
        yield _to_candidate_batch(top_k)

    return _merge_candidates(
        map_batches(index.postings.drop("lists"), scan, _CANDIDATES_SCHEMA), k
    )


def tune_ratio(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float
) -> float:
    """Return the smallest distance ratio that reaches ``target_recall`` on a sample of the queries."""
    router = index.router
    graph = CentroidGraph(*index.router.graph.value)
    sample = _sample_vectors(queries, router.options.tuning_queries)
    ground_truth = exact_search(index, sample, k).select("query_id", "vec_id")
    ground_truth = (
        index.postings.select("vec_id", "lists")
        .join(F.broadcast(ground_truth), "vec_id")
        .toArrow()
    )
    if not len(ground_truth):
        return 1.0
    distances = graph.distances(
        _augment_queries(_to_matrix(sample["vector"], router.dimension))
    )
    ratios = distances / distances.min(axis=1, keepdims=True)
    rows = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    list_ids, offsets = flatten_lists(ground_truth["lists"])
    required_ratios = np.minimum.reduceat(
        ratios[rows[offsets_to_row_indices(offsets)], list_ids], offsets[:-1]
    )
    ratio = float(np.quantile(required_ratios, target_recall, method="higher")) * (
        1 + 1e-4
    )
    log.info(
        "distance ratio %.3f reaches %.3f of the true neighbours",
        ratio,
        np.mean(required_ratios <= ratio),
    )
    return ratio


def select_lists(
    router: Router, list_sizes: np.ndarray, queries: np.ndarray, ratio: float, k: int
) -> np.ndarray:
    """Return a boolean query-by-list mask of the posting lists to scan.

    If the lists within the ratio are not guaranteed to contain ``k`` vectors other than the query itself, the nearest
    lists are added until they are.
    """
    graph = CentroidGraph(*router.graph.value)
    points = _augment_queries(queries)
    replicas = router.options.replicas
    selected = graph.select(points, ratio)
    sizes = selected * list_sizes
    underfilled = np.flatnonzero(
        np.maximum(sizes.max(axis=1), sizes.sum(axis=1) // replicas) <= k
    )
    nearest_lists = np.argsort(graph.distances(points[underfilled]), axis=1)
    sizes = list_sizes[nearest_lists]
    needs_more = (
        np.maximum(
            np.maximum.accumulate(sizes, axis=1), sizes.cumsum(axis=1) // replicas
        )
        <= k
    )
    selected[underfilled[:, None], nearest_lists] |= np.pad(
        needs_more[:, :-1], ((0, 0), (1, 0)), constant_values=True
    )
    return selected & (list_sizes > 0)


def _tune_closure(
    graph: CentroidGraph, points: np.ndarray, options: IndexOptions
) -> float:
    """Binary search for the largest closure, up to ``options.closure``, that keeps ``points`` in the replica budget."""
    low, high = 1.0, options.closure
    for _ in range(_CLOSURE_STEPS):
        mid = (low + high) / 2
        n_entries = np.count_nonzero(graph.assign(points, options.replicas, mid) >= 0)
        low, high = (
            (mid, high)
            if n_entries <= (1 + options.spare_copies) * len(points)
            else (low, mid)
        )
    return low


def _build_entry_schema(vectors: DataFrame) -> str:
    """Return the DDL schema for vectors and their posting list ids, preserving the input precision."""
    return f"vec_id long, vector {dict(vectors.dtypes)['vector']}, lists array<int>"


def _sample_vectors(vectors: DataFrame, n_rows: int) -> pa.Table:
    """Sample up to ``n_rows`` vectors deterministically by id hash and return them sorted by id."""
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(vectors.count(), 1)))
    sampled = vectors.select("vec_id", "vector").where(hash_bucket < 1.1 * n_rows + 64)
    return (
        sampled.orderBy(hash_bucket, "vec_id").limit(n_rows).toArrow().sort_by("vec_id")
    )


def _to_matrix(
    vectors: pa.Array, dimension: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components past ``dimension`` would only multiply zeros, so are dropped."""
    values, offsets = flatten_lists(vectors)
    if (np.diff(offsets) == dimension).all():
        return values.reshape(-1, dimension).astype(dtype, copy=False)
    matrix = np.zeros((len(vectors), dimension), dtype)
    columns = concat_ranges(0, np.diff(offsets))
    in_bounds = columns < dimension
    matrix[offsets_to_row_indices(offsets)[in_bounds], columns[in_bounds]] = values[
        in_bounds
    ]
    return matrix


def _augment_vectors(scaled: np.ndarray) -> np.ndarray:
    return l2_normalise(
        np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        )
    )


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    return l2_normalise(np.pad(vectors, ((0, 0), (0, 1))))


def _assign_to_lists(
    router: Router, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in iter_bounded_slices(batches, "vector", _SLICE_VALUES):
        list_ids = router.lists_of(_to_matrix(batch["vector"], router.dimension))
        assignments = list_array(
            list_ids[list_ids >= 0], lengths_to_offsets((list_ids >= 0).sum(axis=1))
        )
        yield {
            "vec_id": batch["vec_id"],
            "vector": batch["vector"],
            "lists": assignments,
        }


@dataclass(frozen=True)
class _ShardLayout:
    """Mapping of posting lists to shards. Adjacent lists share a shard, and a long list spans consecutive shards."""

    list_sizes: np.ndarray
    first_shard: np.ndarray
    shard_rows: int

    def n_shards(self, list_ids: np.ndarray) -> np.ndarray:
        return np.maximum(self.list_sizes[list_ids] // self.shard_rows, 1)


def _replicate_to_shards(
    batch: pa.RecordBatch, rows: np.ndarray, shards: np.ndarray, list_ids: np.ndarray
) -> dict:
    """Return one row per (vector, shard) pair, with the vector's list ids in that shard."""
    order = np.lexsort((shards, rows))
    starts = np.union1d(run_starts(rows[order]), run_starts(shards[order]))
    return {
        "shard": shards[order[starts]],
        "vec_id": batch["vec_id"].take(rows[order[starts]]),
        "vector": batch["vector"].take(rows[order[starts]]),
        "lists": list_array(list_ids[order], np.append(starts, len(order))),
    }


def _shard_entries(
    layout: _ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in iter_bounded_slices(batches, "vector", _SLICE_VALUES):
        list_ids, offsets = flatten_lists(batch["lists"])
        id_hashes = batch["vec_id"].to_numpy().view(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(32)
        shards = layout.first_shard[list_ids] + id_hashes.view(np.int64)[
            offsets_to_row_indices(offsets)
        ] % layout.n_shards(list_ids)
        yield _replicate_to_shards(
            batch, offsets_to_row_indices(offsets), shards, list_ids
        )


def _route_queries(
    router: Router,
    layout: _ShardLayout,
    ratio: float,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    max_values_per_query = (
        len(layout.list_sizes)
        + (layout.list_sizes.sum() // layout.shard_rows + 1) * router.dimension
    )
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in blocks(len(batch), int(max_values_per_query))
    ):
        queries = _to_matrix(chunk["vector"], router.dimension)
        rows, list_ids = np.nonzero(
            select_lists(router, layout.list_sizes, queries, ratio, k)
        )
        n_shards = layout.n_shards(list_ids)
        shards = concat_ranges(layout.first_shard[list_ids], n_shards)
        yield _replicate_to_shards(
            chunk, np.repeat(rows, n_shards), shards, np.repeat(list_ids, n_shards)
        )


def _group_rows_by_list(lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    list_ids, offsets = flatten_lists(lists)
    order = np.argsort(list_ids, kind="stable")
    starts = run_starts(list_ids[order])
    return dict(
        zip(
            list_ids[order[starts]].tolist(),
            np.split(offsets_to_row_indices(offsets)[order], starts[1:]),
        )
    )


def _scan_shard(
    dimension: int, list_size: int, k: int, probes: pa.Table, entries: pa.Table
) -> dict:
    queries = _to_matrix(probes["vector"], dimension)
    top_k = TopKAccumulator(probes["vec_id"].to_numpy(), queries, k)
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimension)
    query_rows = _group_rows_by_list(probes["lists"])
    entry_rows = _group_rows_by_list(entries["lists"])
    for list_id in query_rows.keys() & entry_rows.keys():
        _scan_list(
            top_k,
            queries,
            query_rows[list_id],
            ids[entry_rows[list_id]],
            vectors[entry_rows[list_id]],
            list_size,
        )
    return _to_candidate_batch(top_k)


def _scan_list(
    top_k: TopKAccumulator,
    queries: np.ndarray,
    query_rows: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    list_size: int,
) -> None:
    """Score a posting list against its queries. In a long list, scan each query's best ball first to prune others."""
    n_balls = len(ids) // list_size
    if n_balls < _LEAST_BALLS or len(query_rows) < _LEAST_ASKERS:
        top_k.offer(query_rows, ids, vectors)
        return
    balls = BallIndex.around(vectors, n_balls)
    for query_block in (query_rows[rows] for rows in blocks(len(query_rows), n_balls)):
        upper_bounds = balls.best_possible(queries[query_block])
        best_ball = (queries[query_block] @ balls.centres.T).argmax(axis=1)
        for ball in np.unique(best_ball):
            top_k.offer(
                query_block[best_ball == ball],
                ids[balls.members[ball]],
                vectors[balls.members[ball]],
            )
        is_pruned = upper_bounds < top_k.scores[query_block].min(axis=1, keepdims=True)
        is_pruned[np.arange(len(query_block)), best_ball] = True
        for ball in np.flatnonzero(~is_pruned.all(axis=0)):
            top_k.offer(
                query_block[~is_pruned[:, ball]],
                ids[balls.members[ball]],
                vectors[balls.members[ball]],
            )


def _to_candidate_batch(top_k: TopKAccumulator) -> dict:
    has_candidate = top_k.scores > -np.inf
    offsets = lengths_to_offsets(has_candidate.sum(axis=1))
    return {
        "query_id": top_k.query_ids,
        "ids": list_array(top_k.ids[has_candidate], offsets),
        "scores": list_array(top_k.scores[has_candidate], offsets),
    }


def _merge_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists in a streaming pass, buffering only the current query's top ``k``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending = {
            "query_id": np.empty(0, int),
            "rank": [],
            "vec_id": np.empty(0, int),
            "score": np.empty(0),
        }
        for batch in iter_bounded_slices(batches, "ids", _SLICE_VALUES):
            new_ids, offsets = flatten_lists(batch["ids"])
            query_ids = np.concatenate(
                [
                    pending["query_id"],
                    batch["query_id"].to_numpy()[offsets_to_row_indices(offsets)],
                ]
            )
            ids = np.concatenate([pending["vec_id"], new_ids])
            scores = np.concatenate(
                [pending["score"], flatten_lists(batch["scores"])[0]]
            )
            top_rows, ranks = top_k_indices_per_group(query_ids, ids, scores, k)
            ranked = {
                "query_id": query_ids[top_rows],
                "rank": ranks + 1,
                "vec_id": ids[top_rows],
                "score": scores[top_rows],
            }
            is_last_query = ranked["query_id"] == batch["query_id"][-1].as_py()
            pending = {name: column[is_last_query] for name, column in ranked.items()}
            yield {name: column[~is_last_query] for name, column in ranked.items()}
        yield pending

    sorted_candidates = candidates.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return map_batches(
        sorted_candidates, merge, "query_id long, rank int, vec_id long, score double"
    )
