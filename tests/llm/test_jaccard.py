from __future__ import annotations

import math
import random

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents_df,
    make_near_duplicate,
    sort_rows,
    make_text,
    collect_sorted,
)
from trackspark.llm import jaccard, shingles
from trackspark.llm.jaccard import (
    SimilarityOptions,
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from trackspark.llm.queries import near_duplicate_groups


def make_near_duplicate_corpus() -> list[str]:
    """Generate near-duplicates with and without their original, edit chains, and short texts from a tiny vocabulary."""
    rng, texts = random.Random(1), []
    for seed in range(6):
        original = make_text(seed, 40 + 30 * seed)
        texts += [
            make_near_duplicate(original, 100 * seed + variant, seed % 2 + variant % 5)
            for variant in range(18)
        ]
    for step in range(25):
        texts.append(make_near_duplicate(texts[-1], 1000 + step, 2))
    texts += [
        " ".join(rng.choices(["a", "B", "b"], k=rng.randrange(12))) for _ in range(80)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n_words", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_components_match_brute_force(spark, scattered, n_words, threshold):
    rows = list(enumerate(make_near_duplicate_corpus()))
    shingle_sets = {key: brute_force.shingle_set(text, n_words) for key, text in rows}
    options = SimilarityOptions(
        n_words, float(threshold), block_bytes=9000, tile_size=4
    )
    assert collect_sorted(
        near_duplicate_components(make_documents_df(spark, rows), options)
    ) == sort_rows(
        (key, len(shingle_sets[key]), label)
        for key, label in brute_force.jaccard_components(
            shingle_sets, threshold
        ).items()
    )


def test_pairs_match_brute_force(spark):
    rows = list(enumerate(make_near_duplicate_corpus()))
    first_ids = {brute_force.shingle_set(text, 2): key for key, text in reversed(rows)}
    expected = brute_force.links(
        {key: doc_shingles for doc_shingles, key in first_ids.items()}, "0.75"
    )
    assert collect_sorted(
        find_similar_pairs(
            make_documents_df(spark, rows), SimilarityOptions(2, 0.75, tile_size=4)
        )
    ) == sort_rows(expected)


def test_deduplication_handles_ties_and_edge_case_rows(spark):
    def make_numbered_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    long_text = make_text(1, 100_000)
    retained = [
        (1, make_numbered_text("a", 12)),
        (3, make_numbered_text("b", 11)),
        (4, make_numbered_text("b", 10)),
        (5, None),
        (6, ""),
        (7, " "),
    ]
    retained += [
        (8, long_text),
        (9, "Two words"),
        (11, "É"),
        (12, "é"),
        (12, "same id"),
        (None, "no id"),
    ]
    duplicates = [
        (2, make_numbered_text("a", 11)),
        (10, "\ttwo\x0bWORDS "),
        (None, make_near_duplicate(long_text, 1, 50)),
        (9, "Two words"),
        (6, ""),
    ]
    extra_columns = ["row", "doc_hash", "size"]
    result_df = drop_near_duplicates(
        make_documents_df(spark, duplicates + retained, extra_columns),
        SimilarityOptions(3, 0.9),
    )
    assert collect_sorted(result_df) == sort_rows(
        (*row, *extra_columns) for row in retained
    )


@pytest.mark.parametrize("texts", [[], [None, "", ""]], ids=["no rows", "no words"])
def test_tables_without_shingles(spark, texts):
    result_df = near_duplicate_components(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted(result_df) == [(n, 0, n) for n in range(len(texts))]


def test_empty_table_has_no_pairs(spark):
    assert find_similar_pairs(make_documents_df(spark, [])).isEmpty()


@pytest.fixture
def n_verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each ``_verify`` call."""
    verify, counts = jaccard._verify, []

    def verify_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    return counts


def test_prunes_candidates_for_templated_texts_without_false_negatives(
    spark, n_verified
):
    template = make_text(1, 200).split()
    rng = random.Random(2)
    texts = [
        " ".join(
            f"slot{i}-{rng.randrange(4)}" if i % 10 == 5 else word
            for i, word in enumerate(template)
        )
        for _ in range(700)
    ]
    texts += [
        make_near_duplicate(text, seed, 1 + seed % 6)
        for seed, text in enumerate(texts[:60])
    ]
    expected = brute_force.jaccard_components(
        {key: brute_force.shingle_set(text, 5) for key, text in enumerate(texts)}, "0.8"
    )
    result_df = near_duplicate_components(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted(result_df.drop("n_shingles")) == sort_rows(expected.items())
    assert 650 < len(set(expected.values())) < 740
    assert sum(n_verified) < 0.05 * math.comb(len(texts), 2)


def test_verification_is_linear_for_large_near_duplicate_cluster(spark, n_verified):
    original = make_text(1, 200)
    texts = [
        *(make_near_duplicate(original, seed, 1 + seed % 3) for seed in range(1500)),
        *[original] * 500,
    ]
    # Many near-duplicates drop the same words, so their edits are no longer unique to one document.
    deletions = (
        random.Random(seed).sample(range(200), 1 + seed % 3) for seed in range(6000)
    )
    texts += [
        " ".join(word for i, word in enumerate(original.split()) if i not in indexes)
        for indexes in deletions
    ]
    result_df = near_duplicate_components(
        make_documents_df(spark, enumerate(texts)), SimilarityOptions(3, 0.9)
    )
    assert collect_sorted(result_df.groupBy("component_id").count()) == [(0, 8000)]
    assert sum(n_verified) < 4 * len(texts)


def test_heavily_duplicated_row_does_not_skew_blocks(spark, monkeypatch):
    map_group_pairs = shingles.map_group_pairs
    block_sizes = []

    def map_group_pairs_spy(blocks, *args):
        block_sizes.extend(size for _, size in blocks.count().collect())
        return map_group_pairs(blocks, *args)

    monkeypatch.setattr(shingles, "map_group_pairs", map_group_pairs_spy)
    rows = [
        (None, make_text(1, 10)) if n % 3 == 0 else (n, make_text(n, 10))
        for n in range(3000)
    ]
    result_df = near_duplicate_components(
        make_documents_df(spark, rows), SimilarityOptions(block_bytes=20_000)
    )
    assert collect_sorted(result_df.drop("n_shingles")) == sort_rows(
        (key, key or 1) for key, _ in rows
    )
    assert len(block_sizes) > 10 and max(block_sizes) < 1.5 * len(rows) / len(
        block_sizes
    )


def test_sample_table_matches_brute_force(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    shingle_sets = {row.doc_id: brute_force.shingle_set(row.text, 3) for row in rows}
    assert collect_sorted(near_duplicate_groups(spark, sample_dir)) == sort_rows(
        (key, len(shingle_sets[key]), label)
        for key, label in brute_force.jaccard_components(shingle_sets, "0.9").items()
    )
