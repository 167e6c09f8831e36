"""Tests for the k-NN quality classifier, using synthetic high- and low-quality texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import (
    make_documents_df,
    sort_rows,
    make_text,
    collect_sorted,
    make_words,
)
from trackspark.llm.neighbour_voting import (
    VotingClassifier,
    VotingOptions,
    fit_classifier,
    score_documents,
)
from trackspark.llm.queries import predicted_quality
from trackspark.sources.tables import create_small_table

OPTIONS = VotingOptions(max_examples=60, n_terms=200, dimension=12, neighbours=5)
LOW_QUALITY_GENERATORS = (
    lambda seed: "!! ".join(make_words(seed, 60)).upper(),
    lambda seed: " ".join(make_words(seed, 2) * 40),
)
TEXTS = [
    (
        LOW_QUALITY_GENERATORS[seed % 2](seed)
        if seed % 3 == 0
        else make_text(seed, 40 + seed)
    )
    for seed in range(150)
]


def make_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, good int")


@pytest.fixture(scope="module")
def classifier(spark) -> VotingClassifier:
    labels_df = make_labels_df(
        spark, [(seed, int(seed % 3 > 0)) for seed in range(100)]
    )
    return fit_classifier(
        make_documents_df(spark, enumerate(TEXTS), ["label", "lot"]),
        labels_df,
        "good",
        OPTIONS,
    )


def test_vote_includes_ties_and_ignores_negative_similarities():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [-1, 0]])
    labels = np.array([1, 0, 0.5, 1])
    scores = VotingClassifier(None, examples, labels, 2).vote(
        np.array([[1.0, 0], [-1, 0], [0, 0]])
    )
    assert scores == pytest.approx([(1 + 0.3) / (1 + 0.6 + 0.6), 1, 0])


def test_scores_match_brute_force_and_classify_unseen_texts(spark, classifier):
    assert classifier.examples.shape == (OPTIONS.max_examples, OPTIONS.dimension)
    scores = dict(
        score_documents(
            classifier, make_documents_df(spark, enumerate(TEXTS)).repartition(3)
        ).collect()
    )
    weights = classifier.space.weights
    for seed, text in enumerate(TEXTS):
        tf = weights.count(pa.array([text]))
        vector = classifier.space.axes[:, tf.terms] @ (
            np.sqrt(tf.counts) * weights.idf[tf.terms]
        )
        cosines = [
            vector @ other / np.linalg.norm(vector) / np.linalg.norm(other)
            for other in classifier.examples
        ]
        cutoff = sorted(cosines)[-OPTIONS.neighbours]
        votes = [
            (cosine, label)
            for cosine, label in zip(cosines, classifier.labels)
            if cosine >= cutoff
        ]
        assert scores[seed] == pytest.approx(
            sum(w * label for w, label in votes) / sum(w for w, _ in votes), abs=1e-5
        )
    assert [scores[seed] > 0.5 for seed in range(100, 150)] == [
        seed % 3 > 0 for seed in range(100, 150)
    ]


def test_idf_uses_all_documents_and_axes_are_singular_vectors(spark):
    texts = ["a a a b", "a B!", "c d", "a"]
    labels_df = make_labels_df(spark, [(0, 1), (1, 0), (2, 1)])
    space = fit_classifier(
        make_documents_df(spark, enumerate(texts)),
        labels_df,
        "good",
        VotingOptions(dimension=2),
    ).space
    # Document frequencies: word shape "a" (4); word "a" and the new-bigram feature (3); word "b" (2);
    # words "c" and "d", word shape "A!" and the repeated-bigram feature (1).
    assert space.weights.idf == pytest.approx(
        1 + np.log(5 / (1 + np.array([4, 3, 3, 2, 1, 1, 1, 1])))
    )
    assert sorted(space.weights.count(pa.array(texts[:1])).counts) == [1, 1, 2, 3, 4]
    (matrix,) = space.weights.matrices(space.weights.count(pa.array(texts[:3])))
    assert abs(space.axes @ np.linalg.svd(matrix)[2][:2].T) == pytest.approx(
        np.eye(2), abs=1e-5
    )


def test_edge_case_rows_are_scored_on_full_text_only(spark, classifier):
    text_with_repetitive_tail = make_text(1, 2000) + " again and" * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, TEXTS[1]),
        (4, TEXTS[1]),
        (None, TEXTS[1]),
        (5, text_with_repetitive_tail),
    ]
    scored_df = score_documents(classifier, make_documents_df(spark, rows, ["score"]))
    assert collect_sorted(scored_df) == sort_rows(
        [(1, 0.0), (2, 0.0), (3, 0.0), (4, 1.0), (4, 1.0), (None, 1.0), (5, 0.0)]
    )
    assert score_documents(classifier, make_documents_df(spark, [])).isEmpty()


def test_fit_deduplicates_examples_and_ignores_invalid_labels(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((doc_id, "same") for doc_id in range(4)),
            (0, "same"),
            (9, "other"),
            (None, "third"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [(0, 0), (0, 0), (1, 1), (2, 1), (3, 1), (9, None), (9, 7), (None, 1), (77, 1)],
    )
    assert fit_classifier(docs_df, labels_df, "good").labels.tolist() == [0.75]


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "a text")], []), ([(1, None)], [(1, 1)])]
)
def test_scores_are_zero_without_training_data(spark, rows, labels):
    docs_df = make_documents_df(spark, rows)
    scored_df = score_documents(
        fit_classifier(docs_df, make_labels_df(spark, labels), "good"), docs_df
    )
    assert collect_sorted(scored_df) == [(doc_id, 0.0) for doc_id, _ in rows]


def test_sample_table_held_out_accuracy_without_label_leakage(
    spark, data_root, tmp_path
):
    labels = pq.read_table(f"{data_root}/sf0.1/labels.parquet")
    is_held_out = pa.array(
        zlib.crc32(str(doc_id).encode()) % 5 == 0
        for doc_id in labels["doc_id"].to_pylist()
    )
    # Flip the held-out labels so that any leakage into training changes the predictions.
    flipped_labels = pc.if_else(
        is_held_out, pc.subtract(1, labels["quality"]), labels["quality"]
    )
    pq.write_table(
        pa.table({"doc_id": labels["doc_id"], "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_root}/sf0.1/documents.parquet")

    rows = {
        row.doc_id: row for row in predicted_quality(spark, str(tmp_path)).collect()
    }
    assert rows == {
        row.doc_id: row
        for row in predicted_quality(spark, f"{data_root}/sf0.1").collect()
    }
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1
        for row in rows.values()
    )
    for label in (0, 1):
        test_rows = [
            rows[row["doc_id"]]
            for row in labels.filter(is_held_out).to_pylist()
            if row["quality"] == label
        ]
        assert len(test_rows) > 100 and all(row.held_out for row in test_rows)
        assert np.mean([row.predicted == label for row in test_rows]) > 0.95
