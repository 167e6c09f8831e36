"""Track the top-k inner products for a bounded set of queries over a stream of candidates."""

from __future__ import annotations

import numpy as np

from trackspark.llm.batches import concat_ranges, run_starts
from trackspark.llm.centroids import blocks

# Well above the relative rounding error of any double-precision inner product.
_SCORE_TOLERANCE = 1e-9


def top_k_indices_per_group(
    group_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 0-based ranks of each group's top ``k`` distinct ids. Ties go to the smaller id."""
    order = np.lexsort((ids, -scores, group_ids))
    order = order[np.union1d(run_starts(group_ids[order]), run_starts(ids[order]))]
    ranks = concat_ranges(0, np.diff(run_starts(group_ids[order]), append=len(order)))
    return order[ranks < k], ranks[ranks < k]


class TopKAccumulator:
    """Running top-k candidate ``ids`` and ``scores`` for each query. Empty slots have a score of ``-inf``."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self._queries = queries
        self._k = k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score candidates against the queries at ``query_indices`` and update their top k, excluding self-matches.

        Rounding in a matrix product varies by position, so it is only used to shortlist candidates. Their scores are
        recomputed by summing in component order, so equal vectors get equal scores in every task.
        """
        max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
        for block in blocks(len(query_indices), len(ids) + self._k):
            rows = query_indices[block]
            approx_scores = self._queries[rows] @ vectors.T
            approx_scores[self.query_ids[rows, None] == ids] = -np.inf
            thresholds = self.scores[rows, -1]
            if len(ids) >= self._k:
                thresholds = np.maximum(
                    thresholds,
                    np.partition(approx_scores, -self._k, axis=1)[:, -self._k],
                )
            thresholds -= (
                _SCORE_TOLERANCE
                * max_norm
                * np.linalg.norm(self._queries[rows], axis=1)
            )
            block_rows, columns = np.nonzero(approx_scores > thresholds[:, None])
            exact_scores = np.empty(len(columns))
            for pairs in blocks(len(columns), vectors.shape[1]):
                exact_scores[pairs] = np.cumsum(
                    self._queries[rows[block_rows[pairs]]] * vectors[columns[pairs]],
                    axis=1,
                )[:, -1]
            self._merge(rows[block_rows], ids[columns], exact_scores)

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_rows = np.unique(rows)
        is_occupied = self.scores[affected_rows] > -np.inf
        rows = np.concatenate([rows, np.repeat(affected_rows, is_occupied.sum(axis=1))])
        ids = np.concatenate([ids, self.ids[affected_rows][is_occupied]])
        scores = np.concatenate([scores, self.scores[affected_rows][is_occupied]])
        top_indices, ranks = top_k_indices_per_group(rows, ids, scores, self._k)
        self.ids[rows[top_indices], ranks], self.scores[rows[top_indices], ranks] = (
            ids[top_indices],
            scores[top_indices],
        )
