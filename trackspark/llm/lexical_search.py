"""Exact integer BM25 ranking using pipelined term partitioning (Moffat, Webber, Zobel and Baeza-Yates, 2007).

Each term is assigned to one pipeline stage (``owner``), and query items pass through the stages in batches
(``bundle``). Each stage cogroups a batch's sparse accumulators with the posting lists of its terms and adds their score
contributions. Stages cover document frequency ranges and run from the rarest terms to the most common. This keeps the
shuffled accumulators small: large ones only arise in the final stage, which selects the top k.

Accumulators are never pruned. They are partitioned by index shard, so a task holds one batch's scores for one shard,
however common a term is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    flatten_lists,
    map_group_pairs,
    offsets_to_row_indices,
    unpack_numbers,
    concat_ranges,
    run_starts,
    repartition_and_group,
)
from trackspark.llm.expressions import text_or_empty
from trackspark.llm.ranking import top_k_per_group
from trackspark.llm.staging import stage
from trackspark.llm.term_index import TermIndex, build_term_index, extract_terms
from trackspark.operators.joins import join_skewed
from trackspark.sources.tables import create_small_table

# IDF weight range covered by each stage. Terms are about seven times as common as in the previous stage.
_BAND_WEIGHT = 2000
_GROUPS_PER_TASK = 8
_ACCUMULATORS_SCHEMA = "shard long, bundle long, item long, docs binary, scores binary"


@dataclass(frozen=True)
class SearchOptions:
    """BM25 parameters and pipeline settings. The pipeline settings do not affect the results.

    Attributes:
        k1_tenths: Term frequency saturation parameter k1, in tenths.
        b_percent: Document length normalization parameter b, as a percentage.
        n_owners: Number of pipeline stages.
        bundle_items: Approximate number of items per batch.
    """

    k1_tenths: int = 20
    b_percent: int = 50
    n_owners: int = 4
    bundle_items: int = 256


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return the top ``k`` docs for each item's ``text`` as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Let N be the number of documents with terms and L their total length. A term with document frequency df has weight
    ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, and a document of n terms has length norm
    ``m = 100 - b + b n N div L``. Each distinct term of the item contributes ``w (10^9 tf div (1000 tf + k1 m))``.
    Only positive scores are returned, and ties are broken by ascending id, nulls last.

    Every row of ``docs`` is a document, even if its id is null or duplicated. Rows of ``items`` with the same id,
    including null, form one item. Null text has no terms, other columns are ignored, and empty input returns no rows.
    """
    item_keys, terms = _extract_item_terms(items)
    return _run_search(
        build_term_index(docs, wanted=terms), item_keys, terms, k, options
    )


def search_index(
    index: TermIndex, items: DataFrame, k: int, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Rank documents as in :func:`rank_documents`, using a reusable prebuilt index of all terms."""
    return _run_search(index, *_extract_item_terms(items), k, options)


def _extract_item_terms(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from ``item_id`` (of any type) to a numeric surrogate key ``item``, and each key's terms."""
    item_keys = stage(
        items.select("item_id")
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    texts = items.select(F.col("item_id").alias("given_id"), text_or_empty())
    return item_keys, stage(
        extract_terms(texts.join(item_keys, F.expr("given_id <=> item_id")), "item")
    )


def _run_search(
    index: TermIndex,
    item_keys: DataFrame,
    terms: DataFrame,
    k: int,
    options: SearchOptions,
) -> DataFrame:
    if k < 1 or options.n_owners < 1:
        raise ValueError(
            f"k and n_owners must be at least 1, not {k} and {options.n_owners}"
        )
    n_bundles = item_keys.count() // options.bundle_items + 1
    routes = stage(_build_term_routes(index, terms, n_bundles, options.n_owners))
    shards = index.shards.withColumn(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1).cast("long")))
    )
    scorer = _BM25Scorer(options, index.n_documents, index.n_uses)

    def group_by_keys(df: DataFrame) -> GroupedData:
        # Re-alias the keys so Spark can disambiguate the two sides of the cogroup, which both derive from the index.
        aliased = df.select(*(F.col(name).alias(name) for name in df.columns))
        return repartition_and_group(
            aliased, index.n_shards * n_bundles // _GROUPS_PER_TASK, "shard", "bundle"
        )

    def group_postings(owner: int) -> GroupedData:
        postings = join_skewed(
            index.postings, routes.where(F.col("owner") == owner), ["term"], "inner"
        )
        return group_by_keys(
            postings.drop("term", "n_docs", "owner").unionByName(
                shards, allowMissingColumns=True
            )
        )

    *earlier_owners, last_owner = range(options.n_owners)
    accumulators = create_small_table(terms.sparkSession, [], _ACCUMULATORS_SCHEMA)
    for owner in earlier_owners:
        accumulators = map_group_pairs(
            group_by_keys(accumulators),
            group_postings(owner),
            partial(_accumulate_scores, scorer),
            _ACCUMULATORS_SCHEMA,
        )
    schema = "item long, doc_id long, score long"
    shard_top_k = map_group_pairs(
        group_by_keys(accumulators),
        group_postings(last_owner),
        partial(_select_top_k, scorer, k),
        schema,
    )
    ranked = top_k_per_group(
        shard_top_k, "item", [F.desc("score"), F.asc_nulls_last("doc_id")], k
    )
    return ranked.join(item_keys, "item").select("item_id", "rank", "doc_id", "score")


def _build_term_routes(
    index: TermIndex, terms: DataFrame, n_bundles: int, n_owners: int
) -> DataFrame:
    """Return one row per query term and ``bundle``, with the ``items`` that use it, its ``weight`` and ``owner``."""
    doc_freqs = (
        index.postings.join(terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("df"))
    )
    weight = F.floor(
        1000 * F.log(F.lit(2.0 * index.n_documents + 2) / (2 * F.col("df") + 1))
    )
    bundle = F.pmod(F.xxhash64("item"), F.lit(n_bundles)).alias("bundle")
    query_terms = terms.groupBy("term", bundle).agg(
        F.collect_list("item").alias("items")
    )
    weighted_terms = join_skewed(
        query_terms, doc_freqs.select("term", weight.alias("weight")), ["term"], "inner"
    )
    owner = F.expr(f"greatest({n_owners - 1} - weight div {_BAND_WEIGHT}, 0)")
    return weighted_terms.where("weight > 0").withColumn("owner", owner)


@dataclass(frozen=True)
class _BM25Scorer:
    options: SearchOptions
    n_documents: int
    n_uses: int

    def accumulate(
        self, accumulators: pa.Table, shard_data: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Add this stage's contributions and yield each item with the shard's scored documents and their scores."""
        postings = shard_data.filter(shard_data["doc_ids"].is_null())
        norms = self._norms(
            unpack_numbers(_get_shard_metadata(shard_data)["counts"], np.uint32)[0]
        )
        docs, offsets = unpack_numbers(postings["docs"], np.uint32)
        term_freqs = unpack_numbers(postings["counts"], np.uint32)[0].astype(np.int64)
        sizes = np.diff(offsets)
        saturated_tf = (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.options.k1_tenths * norms[docs])
        )
        contributions = np.repeat(postings["weight"].to_numpy(), sizes) * saturated_tf

        item_postings = _group_postings_by_item(postings["items"])
        item_accumulators = _group_accumulators_by_item(accumulators)
        for item in item_postings.keys() | item_accumulators.keys():
            scores = np.zeros(len(norms), np.int64)
            if item in item_accumulators:
                np.put(scores, *item_accumulators[item])
            if item in item_postings:
                posting_indices = concat_ranges(
                    offsets[item_postings[item]], sizes[item_postings[item]]
                )
                np.add.at(scores, docs[posting_indices], contributions[posting_indices])
            scored_docs = np.flatnonzero(scores)
            yield item, scored_docs, scores[scored_docs]

    def _norms(self, lengths: np.ndarray) -> np.ndarray:
        """Compute document length norms, multiplying with Python integers to avoid overflow."""
        b = self.options.b_percent
        return (
            100
            - b
            + lengths.astype(object) * (b * self.n_documents) // max(self.n_uses, 1)
        ).astype(np.int64)


def _get_shard_metadata(shard_data: pa.Table) -> pa.Table:
    return shard_data.filter(shard_data["doc_ids"].is_valid())


def _group_postings_by_item(item_lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    items, offsets = flatten_lists(item_lists)
    order = np.argsort(items)
    starts = run_starts(items[order])
    return dict(
        zip(
            items[order[starts]].tolist(),
            np.split(offsets_to_row_indices(offsets)[order], starts[1:]),
        )
    )


def _group_accumulators_by_item(
    accumulators: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    (docs, offsets), (scores, _) = unpack_numbers(
        accumulators["docs"], np.uint32
    ), unpack_numbers(accumulators["scores"], np.int64)
    spans = (slice(start, stop) for start, stop in pairwise(offsets))
    return {
        item: (docs[span], scores[span])
        for item, span in zip(accumulators["item"].to_pylist(), spans)
    }


def _accumulate_scores(
    scorer: _BM25Scorer, accumulators: pa.Table, shard_data: pa.Table
) -> dict:
    item_scores = list(scorer.accumulate(accumulators, shard_data))
    return {
        **{
            key: pa.repeat(shard_data[key][0], len(item_scores))
            for key in ("shard", "bundle")
        },
        "item": [item for item, _, _ in item_scores],
        "docs": [docs.astype(np.uint32).tobytes() for _, docs, _ in item_scores],
        "scores": [scores.tobytes() for _, _, scores in item_scores],
    }


def _select_top_k(
    scorer: _BM25Scorer, k: int, accumulators: pa.Table, shard_data: pa.Table
) -> dict:
    """Select each item's top ``k`` documents in a shard. Document indices are already in tie-breaking order."""
    results = [np.empty((3, 0), np.int64)]
    for item, docs, scores in scorer.accumulate(accumulators, shard_data):
        top_indices = np.argsort(-scores, kind="stable")[:k]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), item),
                    docs[top_indices],
                    scores[top_indices],
                ]
            )
        )
    items, docs, scores = np.hstack(results)
    return {
        "item": items,
        "doc_id": _get_shard_metadata(shard_data)["doc_ids"][0].values.take(docs),
        "score": scores,
    }


# DuckDB reference query for the top 50 documents per benchmark item with default options. Not designed to scale.
BENCHMARK_MATCHES_SQL = r"""
WITH uses AS MATERIALIZED (
    SELECT is_item, id,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS length, sum(count(*)) OVER () AS n_uses,
           (SELECT count(DISTINCT id) FROM uses WHERE NOT is_item) AS n_documents
    FROM uses
    WHERE NOT is_item
    GROUP BY id, term
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_documents // n_uses))))::BIGINT AS score
    FROM postings JOIN (SELECT DISTINCT id AS item_id, term FROM uses WHERE is_item) USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""
