from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.made_up import make_documents_df, sort_rows, collect_sorted
from trackspark.llm.collocations import (
    TOP_COLLOCATIONS_SQL,
    CollocationOptions,
    find_collocations,
    rank_collocations,
)
from trackspark.llm.frequent_phrases import PhraseCounts, count_phrases
from trackspark.llm.queries import top_collocations
from trackspark.llm.ranking import top_k_per_group
from trackspark.sources.tables import create_small_table


def make_texts_df(spark, rows):
    return create_small_table(spark, rows, "lang string, text string")


def count_all_phrases(rows, max_words: int) -> Counter:
    """Count the n-grams in each text segment by brute force. The empty n-gram holds the language's total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return counts


def brute_force_collocations(rows, options: CollocationOptions) -> list[tuple]:
    counts = count_all_phrases(rows, options.max_words)
    by_lang = {}
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= options.min_count
    }
    for (lang, words), freq in candidates.items():
        phrase = " ".join(words)
        containing_counts = [
            count
            for (other_lang, longer), count in candidates.items()
            if other_lang == lang
            and longer != words
            and f" {phrase} " in f" {' '.join(longer)} "
        ]
        if all(
            100 * count < options.absorbed_percent * freq for count in containing_counts
        ):
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, weakest_split = min(
                (10**6 * freq * freq // (split[0] * split[1]), k, split)
                for k, split in enumerate(split_counts)
            )
            row = (phrase, freq, *weakest_split, counts[lang, ()], score)
            by_lang.setdefault(lang, []).append((-score, -freq, phrase.encode(), row))
    return sort_rows(
        (lang, rank, *entry[-1])
        for lang, entries in by_lang.items()
        for rank, entry in enumerate(sorted(entries)[: options.top], 1)
    )


def test_counts_splits_and_subsumption_match_known_values(spark):
    rows = [
        ("en", "New York city, new york CITY. new\tyork; york new"),
        ("en", "ha ha ha! a b: a b? b"),
        ("de", "a b"),
    ]
    result_df = find_collocations(
        make_texts_df(spark, rows), CollocationOptions(min_count=2)
    )
    # "new york" occurs three times, twice within "new york city". The occurrences of "ha ha" overlap.
    assert collect_sorted(result_df) == [
        ("en", 1, "a b", 2, 2, 3, 18, 666_666),
        ("en", 2, "new york city", 2, 4, 2, 18, 500_000),
        ("en", 3, "ha ha", 2, 3, 3, 18, 444_444),
    ]


@pytest.mark.parametrize(
    "options", [CollocationOptions(min_count=3), CollocationOptions(5, 2, 80, top=40)]
)
def test_edge_case_rows_match_brute_force_across_blocks_and_buckets(
    spark, scattered, options
):
    rng = random.Random(3)
    tokens = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "c\x00",
        "\U0001f6e9",
        "～",
        "x\xa0y",
        "-",
        ",",
        "\n",
        "\x0c",
        "\t",
        "d.",
    ]
    langs = ["en", "en", None, "und", "", "a b\n%+"]
    rows = [
        (rng.choice(langs), " ".join(rng.choices(tokens, k=rng.randrange(40))))
        for _ in range(200)
    ]
    rows += [
        ("en", None),
        (None, ""),
        ("quiet", "..."),
        ("long", "p q r " * 50_000),
        *[("en", "a copied row")] * 100,
    ]
    conflicting_columns = {
        name: F.lit(name) for name in ("block", "phrase", "count", "n")
    }
    counts = count_phrases(
        make_texts_df(spark, rows).withColumns(conflicting_columns),
        options.max_words,
        options.min_count,
        500,
        200,
    )
    assert collect_sorted(counts.phrases) == sort_rows(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_all_phrases(rows, options.max_words).items()
        if words and count >= options.min_count
    )
    assert collect_sorted(
        rank_collocations(counts, options)
    ) == brute_force_collocations(rows, options)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n = 10**15 + 1
    rows = [
        ("x y z", 3, n),
        ("x y", 2, n + 1),
        ("y z", 2, n),
        ("x", 1, n + 1),
        ("y", 1, n + 1),
        ("z", 1, n + 7),
    ]
    phrases_df = create_small_table(
        spark, rows, "phrase string, n_words int, count long"
    ).withColumn("lang", F.lit("en"))
    counts = PhraseCounts(
        phrases_df, create_small_table(spark, [("en", 4 * n)], "lang string, n long")
    )
    assert collect_sorted(rank_collocations(counts)) == [
        ("en", 1, "x y z", n, n + 1, n, 4 * n, 999_999)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert find_collocations(make_documents_df(spark, rows)).isEmpty()


def test_large_top_k_is_pruned_in_stages(spark):
    ranked_df = top_k_per_group(
        spark.range(20_000).selectExpr("id % 2 AS side", "id"),
        "side",
        [F.desc("id")],
        1200,
    )
    assert collect_sorted(ranked_df) == sort_rows(
        (n % 2, n, (19_999 - n) // 2 + 1) for n in range(17_600, 20_000)
    )
    plan = ranked_df._jdf.queryExecution().optimizedPlan().toString()
    n_buckets = [
        int(modulus) for modulus in re.findall(r"pmod\(xxhash64\(.*?\), (\d+)\)", plan)
    ]
    assert (
        n_buckets == [4**level for level in range(1, len(n_buckets) + 1)]
        and n_buckets[-1] >= 8
    )


def test_sample_table_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = pa.table(connection.sql(TOP_COLLOCATIONS_SQL))
    assert expected.num_rows > 1000
    assert_same_rows(top_collocations(spark, sample_dir), expected)
