"""A similarity-weighted k-nearest-neighbours (k-NN) text classifier.

The training examples' LSA embeddings are broadcast. Each task embeds its documents, computes their cosine similarity to
all examples in blocks, and takes the weighted mean of the nearest neighbours' labels. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import flatten_lists, list_array, map_slices
from trackspark.llm.centroids import blocks
from trackspark.llm.expressions import select_texts
from trackspark.llm.latent_space import LatentSpace, TermCounts, TermWeights
from trackspark.llm.staging import stage
from trackspark.operators.joins import join_skewed
from trackspark.operators.rows import keep_first


@dataclass(frozen=True)
class VotingOptions:
    """Classifier size limits. These bound all collected and broadcast data, regardless of corpus size.

    Attributes:
        max_examples: Maximum number of distinct labelled texts to train on, sampled by text hash.
        n_terms: Vocabulary size. The terms with the highest document frequency in the full corpus are used.
        dimension: Maximum number of latent dimensions.
        neighbours: Number of nearest neighbours that vote. Examples tied with the last neighbour are also included.
    """

    max_examples: int = 10_000
    n_terms: int = 2048
    dimension: int = 64
    neighbours: int = 7

    def __post_init__(self) -> None:
        if min(self.max_examples, self.n_terms, self.dimension, self.neighbours) < 1:
            raise ValueError(f"all sizes must be at least 1: {self}")


@dataclass(frozen=True)
class VotingClassifier:
    """A k-NN model: ``examples`` are unit vectors in ``space``, and ``labels`` holds each one's positive label rate."""

    space: LatentSpace
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's nearest neighbours with positive similarity."""
        scores = np.zeros(len(vectors))
        k = min(self.neighbours, len(self.examples))
        for rows in blocks(len(vectors), len(self.examples)) if k else ():
            similarities = vectors[rows] @ self.examples.T
            thresholds = np.maximum(
                np.partition(similarities, -k, axis=1)[:, -k, None],
                np.finfo(float).tiny,
            )
            query_indices, neighbour_indices = np.nonzero(similarities >= thresholds)
            weights = similarities[query_indices, neighbour_indices]
            positive_weight = np.bincount(
                query_indices,
                weights * self.labels[neighbour_indices],
                len(similarities),
            )
            total_weight = np.bincount(query_indices, weights, len(similarities))
            scores[rows] = positive_weight / np.where(total_weight > 0, total_weight, 1)
        return scores


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    options: VotingOptions = VotingOptions(),
) -> VotingClassifier:
    """Fit a classifier that predicts a binary column of ``labels`` from the ``text`` of ``docs``, joined on ``doc_id``.

    Document frequencies come from all documents; the latent space and examples come from a bounded sample of the
    labelled ones. Labels other than 0 and 1 (including null) and labels with no matching document are ignored.
    Identical texts are deduplicated into one example, labelled with the mean over the distinct labels of their ids, so
    duplicates cannot dominate the vote.
    """
    texts = _sanitize_texts(docs)
    weights = TermWeights.of_corpus(texts, options.n_terms)
    sampled = _sample_examples(
        texts,
        labels.select("doc_id", F.col(label_column).alias("label")),
        options.max_examples,
    )
    schema = "lot long, label double, terms array<int>, counts array<int>"
    examples = (
        map_slices(sampled, partial(_count_terms, weights), schema, "text")
        .toArrow()
        .sort_by("lot")
    )
    (terms, offsets), (counts, _) = flatten_lists(examples["terms"]), flatten_lists(
        examples["counts"]
    )
    term_counts = TermCounts(terms, counts, offsets)
    space = LatentSpace.fit(weights, term_counts, options.dimension)
    return VotingClassifier(
        space,
        space.embed(term_counts),
        examples["label"].to_numpy(),
        options.neighbours,
    )


def score_documents(classifier: VotingClassifier, docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, where higher means label 1 is more likely.

    The score depends only on the full text, so identical texts get identical scores. Null and empty texts score 0, as
    do texts similar to no example, and all texts if there were no training labels. Null and duplicate ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    # Broadcast plain arrays so the classifier can be unpickled on executors without this package installed.
    shared = docs.sparkSession.sparkContext.broadcast(astuple(classifier))
    return map_slices(
        _sanitize_texts(docs),
        partial(_score_batch, shared),
        "doc_id long, score double",
        "text",
    )


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labelled texts with the smallest hashes. Only hashes are shuffled until the sample is selected."""
    valid_labels = (
        labels.withColumn("label", F.col("label").try_cast("double"))
        .where("label IN (0, 1)")
        .distinct()
    )
    hashed = texts.withColumn("lot", F.xxhash64("text"))
    labelled = join_skewed(
        hashed.drop("text").distinct(), valid_labels, ["doc_id"], "inner"
    )
    deduplicated = labelled.groupBy("lot").agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("label")
    )
    sampled = stage(deduplicated.orderBy("lot").limit(max_examples))
    return keep_first(
        hashed.join(F.broadcast(sampled), ["doc_id", "lot"]), ["lot"], "doc_id"
    )


def _count_terms(weights: TermWeights, examples: pa.RecordBatch) -> dict:
    term_counts = weights.count(examples["text"])
    list_columns = {
        "terms": list_array(term_counts.terms, term_counts.edges),
        "counts": list_array(term_counts.counts, term_counts.edges),
    }
    return {"lot": examples["lot"], "label": examples["label"], **list_columns}


def _score_batch(shared: Broadcast, texts: pa.RecordBatch) -> dict:
    (weights, axes), *classifier_args = shared.value
    space = LatentSpace(TermWeights(*weights), axes)
    vectors = space.embed(space.weights.count(texts["text"]))
    return {
        "doc_id": texts["doc_id"],
        "score": VotingClassifier(space, *classifier_args).vote(vectors),
    }
