"""Build a sparse suffix array in Spark, sorted to a given depth by prefix doubling.

The algorithm is doubling with discarding (Dementiev et al., "Better External Memory Suffix Array Construction", 2008).
Suffixes are first ranked by their leading bytes (the head). Each pass pairs a suffix's rank with the rank 1, 2, 4, ...
hops ahead, then sorts and reranks the pairs. A suffix drops out once it is unique or has been compared to full depth.

Only suffixes that start at minimizers are sorted. A suffix's head determines its next hop, so equal suffixes follow the
same hops. With a ``stride`` of 1, every suffix is sorted and each hop is one byte, as in the classic algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.minimizers import GRAM_BYTES, compute_minimizers
from trackspark.llm.staging import stage


@dataclass(frozen=True)
class SuffixSampling:
    """Samples at least one of every ``stride`` consecutive suffixes, for sorting by up to ``depth`` leading bytes."""

    stride: int
    depth: int

    @property
    def head_bytes(self) -> int:
        """Minimum number of bytes needed to select the minimizer among the next ``stride`` positions."""
        return self.stride + GRAM_BYTES

    @property
    def offset_bits(self) -> int:
        return self.depth.bit_length()

    def choose(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer position for the window of ``stride`` positions starting at each position."""
        return compute_minimizers(np.pad(data, (0, self.head_bytes)), self.stride)

    def plan(
        self, starts: np.ndarray, text_ends: np.ndarray, minimizers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-pass byte offsets and the end of the sorted prefix for each suffix in ``starts``.

        The offsets are bit-packed into one integer, with the first in the lowest ``offset_bits``. The last offset is
        clipped so that the comparison does not exceed the depth or the end of the text.
        """
        max_head_start = np.minimum(starts + self.depth, text_ends) - self.head_bytes
        hop_positions = [starts]
        n_hops = np.zeros(len(starts), np.int64)
        while len(hop_positions) < 2 ** (63 // self.offset_bits):
            next_positions = minimizers[hop_positions[-1] + 1]
            in_bounds = next_positions <= max_head_start
            if not in_bounds.any():
                break
            n_hops += in_bounds
            hop_positions.append(np.where(in_bounds, next_positions, hop_positions[-1]))
        distances = np.array(hop_positions) - starts
        offsets = np.zeros(len(starts), np.int64)
        for pass_index in range((len(hop_positions) - 1).bit_length()):
            hops = np.clip(n_hops + 1 - 2**pass_index, 0, 2**pass_index)
            offsets |= (
                distances[hops, np.arange(len(starts))] << pass_index * self.offset_bits
            )
        return offsets, hop_positions[-1] + self.head_bytes


def rank_suffixes(suffixes: DataFrame, sampling: SuffixSampling) -> DataFrame:
    """Rank suffixes given their ``position``, ``head`` and precomputed ``offsets``.

    Returns the ``position`` and ``rank`` of each suffix whose sorted prefix is not unique. Two suffixes share a rank
    if and only if these prefixes are equal.
    """
    suffixes = stage(suffixes)
    passes = [_rerank(suffixes, ["head"])]
    while not (unfinished := passes[-1].where("offsets != 0")).isEmpty():
        current_ranks = unfinished.select(
            "position",
            F.shiftright("offsets", sampling.offset_bits).alias("offsets"),
            "rank",
            (F.col("offsets") % 2**sampling.offset_bits).alias("offset"),
        )
        target_ranks = passes[-1].select(
            F.col("position").alias("target"), F.col("rank").alias("rank_ahead")
        )
        # A suffix whose target was discarded as unique is also unique, so the inner join drops it.
        pairs = stage(
            current_ranks.join(
                target_ranks, F.col("position") + F.col("offset") == F.col("target")
            ).drop("target")
        )
        passes.append(_rerank(pairs, ["rank", "offset", "rank_ahead"]))

    finished = (
        ranked.where("offsets = 0").select(
            "position", (F.col("rank") * len(passes) + pass_index).alias("rank")
        )
        for pass_index, ranked in enumerate(passes)
    )
    return stage(reduce(DataFrame.union, finished), spent=passes)


def _rerank(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rank rows by ``keys``, drop rows with unique keys, and stage the result in place of the staged input.

    Equal keys are aggregated before the sort, and adaptive query execution splits skewed keys in the join, so a
    passage shared by most documents does not overload a single task.
    """
    duplicate_keys = df.groupBy(*keys).count().where("count > 1")
    key_ranks = stage(
        duplicate_keys.orderBy(*keys).select(
            *keys, F.monotonically_increasing_id().alias("place")
        )
    )
    ranked = df.join(key_ranks, keys).select(
        "position", "offsets", F.col("place").alias("rank")
    )
    return stage(ranked, spent=[key_ranks, df])
