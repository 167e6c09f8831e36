from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import collect_sorted
from trackspark.llm import vector_search
from trackspark.llm.centroids import CentroidGraph, l2_normalise
from trackspark.llm.queries import nearest_embeddings
from trackspark.llm.top_scores import TopKAccumulator
from trackspark.llm.vector_search import (
    IndexOptions,
    build_index,
    search,
    select_lists,
    tune_ratio,
    select_valid_vectors,
)
from trackspark.sources.tables import create_small_table

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(rows: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k, asserting that each query has k distinct results with correct ranks and scores."""
    hits = 0
    for query_id in query_ids:
        results = sorted(row[1:] for row in rows if row.query_id == query_id)
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        ids = sorted(
            {vec_id for _, vec_id, _ in results},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        assert len(results) == k and results == [
            (i + 1, vec_id, scores[vec_id]) for i, vec_id in enumerate(ids)
        ]
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 16))[rng.integers(40, size=n_rows)] + 0.2 * rng.normal(
        size=(n_rows, 16)
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark, scattered):
    vectors = make_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, 0.3, (3000, 1)
    )
    vectors[::3] = 2 * vectors[0]
    vectors_df = select_valid_vectors(
        create_small_table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    )
    index = build_index(
        vectors_df,
        IndexOptions(
            list_size=32, sample_rows=1500, shard_rows=100, tuning_queries=150
        ),
    )
    assert index.postings.count() == 3000
    assert (
        compute_recall(
            search(index, vectors_df.where("vec_id % 5 = 0"), 10).collect(),
            vectors,
            range(0, 3000, 5),
            10,
        )
        >= 0.9
    )


def test_probes_few_lists_for_clustered_vectors(spark):
    vectors = l2_normalise(make_clustered_vectors(4000))
    vectors_df = select_valid_vectors(
        create_small_table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    )
    index = build_index(vectors_df, IndexOptions(list_size=20))
    graph = CentroidGraph(*index.router.graph.value)
    selected = graph.select(
        np.pad(vectors[:200], ((0, 0), (0, 1))), tune_ratio(index, vectors_df, 10, 0.97)
    )
    assert selected.mean() < 0.05
    assert (
        4000 < index.list_sizes.sum()
        and index.list_sizes.max() < 6 * index.list_sizes.mean()
    )


def test_uniform_vectors_cost_less_than_full_scan_and_exact_mode_has_full_recall(spark):
    vectors = l2_normalise(np.random.default_rng(2).normal(size=(8000, 64))).astype(
        np.float64
    )
    vectors_df = select_valid_vectors(
        create_small_table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    )
    index = build_index(vectors_df, IndexOptions(shard_rows=2000))
    queries_df = vectors_df.where("vec_id % 40 = 0")
    selected = select_lists(
        index.router,
        index.list_sizes,
        vectors[::40],
        tune_ratio(index, queries_df, 20, 0.97),
        20,
    )
    assert (selected @ index.list_sizes).mean() < len(vectors)
    assert (
        compute_recall(
            search(index, queries_df, 20).collect(), vectors, range(0, 8000, 40), 20
        )
        >= 0.9
    )
    assert (
        compute_recall(
            search(index, queries_df, 20, target_recall=1).collect(),
            vectors,
            range(0, 8000, 40),
            20,
        )
        == 1
    )

    # The minimum ratio alone selects one posting list per query, which has too few candidates for k=300.
    n_entries = (
        select_lists(index.router, index.list_sizes, vectors[::40], 1.0, 300)
        @ index.list_sizes
    )
    assert (1200 < n_entries).all() and (n_entries < 1600).all()


def test_second_level_index_does_not_change_results(spark):
    vectors = make_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, 0.3, (3000, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = select_valid_vectors(
        create_small_table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    )
    index = build_index(vectors_df, IndexOptions(list_size=16, max_lists=2))
    results = search(
        index, vectors_df.where("vec_id % 10 = 0"), 10, target_recall=1
    ).collect()
    assert compute_recall(results, vectors, range(0, 3000, 10), 10) == 1


@pytest.mark.parametrize("n_rows", [4000, 32_000])
def test_long_list_scan_prunes_most_candidates(monkeypatch, n_rows):
    vectors = l2_normalise(np.random.default_rng(0).normal(size=(n_rows, 3))).astype(
        np.float64
    )
    queries = vectors[:200]
    ids = np.arange(n_rows)
    n_scored = []
    pruned_top_k, full_scan_top_k = (
        TopKAccumulator(ids[:200], queries, 10) for _ in range(2)
    )
    full_scan_top_k.offer(ids[:200], ids, vectors)
    original_offer = TopKAccumulator.offer

    def offer_spy(self, query_indices, candidate_ids, candidate_vectors):
        n_scored.append(len(query_indices) * len(candidate_ids))
        original_offer(self, query_indices, candidate_ids, candidate_vectors)

    monkeypatch.setattr(TopKAccumulator, "offer", offer_spy)
    vector_search._scan_list(
        pruned_top_k, queries, ids[:200], ids, vectors, list_size=32
    )
    assert (np.sort(pruned_top_k.ids) == np.sort(full_scan_top_k.ids)).all()
    assert sum(n_scored) / len(queries) < 10 * n_rows**0.5


def test_graph_search_approximates_full_centroid_scan():
    points = l2_normalise(np.random.default_rng(0).normal(size=(8000, 12)))
    graph = CentroidGraph.fit(points, 2000)
    distances = graph.distances(points[:100])
    expected = distances <= 2 * distances.min(axis=1, keepdims=True)
    assert (graph.select(points[:100], 2) != expected).sum() <= 0.01 * expected.sum()


@pytest.mark.parametrize(("second", "lists"), [(0.0, [0, -1]), (0.95, [0, 1])])
def test_replicates_only_boundary_vectors(second, lists):
    graph = CentroidGraph(np.eye(2, dtype=np.float32), np.array([[1], [0]]))
    assert graph.assign(
        l2_normalise(np.array([[1, second]])), replicas=2, closure=1.2
    ).tolist() == [lists]


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (1, [-3.0]),
        (None, [9.0, 9.0]),
    ]
    input_df = create_small_table(
        spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA
    ).withColumn("vector", F.lit("other"))
    vectors_df = select_valid_vectors(input_df)
    result_df = search(
        build_index(vectors_df, IndexOptions(list_size=1)),
        vectors_df.where("vec_id % 10 = 0"),
        20,
    )
    assert collect_sorted(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -3.0),
    ]


def test_keeps_float32_storage_and_scores_in_float64(spark):
    # The squares of these components overflow in single precision.
    vectors = (make_clustered_vectors(15) * 1e30).astype(np.float32).astype(np.float64)
    input_df = create_small_table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(
        select_valid_vectors(
            input_df.withColumn("embedding", F.col("embedding").cast("array<float>"))
        )
    )
    assert dict(index.postings.dtypes)["vector"] == "array<float>"
    assert (
        compute_recall(
            search(index, select_valid_vectors(input_df), 14).collect(),
            vectors,
            range(15),
            14,
        )
        == 1
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = select_valid_vectors(create_small_table(spark, rows, SCHEMA))
    assert search(build_index(vectors_df), vectors_df, 20).isEmpty()


def test_sample_table_recall(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    results = nearest_embeddings(spark, f"{data_root}/sf0.1").collect()
    assert (
        compute_recall(
            results,
            np.array([row.embedding for row in rows]),
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )
