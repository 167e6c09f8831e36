from __future__ import annotations

import math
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
from trackspark.llm.lexical_search import (
    BENCHMARK_MATCHES_SQL,
    SearchOptions,
    rank_documents,
    search_index,
)
from trackspark.llm.queries import benchmark_matches
from trackspark.llm.term_index import build_term_index, extract_terms
from trackspark.sources.tables import create_small_table


def make_items_df(spark, rows):
    return create_small_table(spark, rows, "item_id string, text string")


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force_bm25(docs, items, k: int, k1: int = 20, b: int = 50) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_freqs)
    n_tokens = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    ranked = []
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    for item_id in {item_id for item_id, _ in items}:
        query_terms, scored = {
            term for key, text in items if key == item_id for term in terms(text)
        }, []
        for doc_id, tf in term_freqs:
            norm = 100 - b + b * tf.total() * n_docs // n_tokens
            term_scores = (
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * norm))
                for term in query_terms & set(tf)
            )
            if score := sum(term_scores):
                scored.append((-score, doc_id is None, doc_id or 0, (doc_id, score)))
        ranked += [
            (item_id, rank, *entry[-1])
            for rank, entry in enumerate(sorted(scored)[:k], 1)
        ]
    return sort_rows(ranked)


def test_bm25_scores_match_known_values(spark):
    docs_df = make_documents_df(
        spark, [(1, "Cat, cat; dog."), (2, "dog"), (3, "..."), (4, "bird_seed")]
    )
    result_df = rank_documents(
        docs_df, make_items_df(spark, [("q", "dog CAT cat fish")]), 5
    )
    # With 3 documents and 6 tokens, IDF is 980 for "cat" and 470 for "dog"; docs 1 and 2 have length norms 125 and 75.
    assert collect_sorted(result_df) == [
        ("q", 1, 1, 980 * 444_444 + 470 * 285_714),
        ("q", 2, 2, 470 * 400_000),
    ]


@pytest.mark.parametrize(
    "options", [SearchOptions(bundle_items=4), SearchOptions(12, 75, n_owners=1)]
)
def test_edge_case_rows_match_brute_force_across_shards(spark, scattered, options):
    rng = random.Random(5)
    vocabulary = [
        "the",
        "Éa",
        "éa",
        "\U0001f6e9",
        "x\xa0y",
        "a-B",
        "0",
        *(f"w{i}" for i in range(800)),
    ]

    def sample_text(n_words: int) -> str:
        return " ".join(
            rng.choices(
                vocabulary,
                [1 / (1 + n) ** 1.3 for n in range(len(vocabulary))],
                k=n_words,
            )
        )

    docs = [
        (doc_id, sample_text(rng.randrange(25)))
        for doc_id in rng.sample(range(-500, 500), 600)
    ]
    docs += [(1000 + n, "a copied w5") for n in range(300)] + [
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
    ]
    docs += [(2000, None), (2001, ""), (2002, sample_text(100_000) + " ending")]
    items = [(str(i), sample_text(8)) for i in range(12)]
    items += [
        ("0", "ending"),
        (None, "twice"),
        ("copies", "copied"),
        ("null", None),
        ("unknown", "zzz"),
    ]
    index = build_term_index(
        make_documents_df(spark, docs, ["shard", "term", "score"]), shard_bytes=2000
    )
    result_df = search_index(
        index,
        make_items_df(spark, items).withColumn("item", F.lit("clash")),
        7,
        options,
    )
    assert index.n_shards > 10
    assert collect_sorted(result_df) == brute_force_bm25(
        docs, items, 7, options.k1_tenths, options.b_percent
    )
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("FlatMapCoGroups")
        == options.n_owners
    )


def test_index_stores_only_query_term_postings_but_counts_all_terms(spark):
    query_terms_df = extract_terms(
        create_small_table(spark, [(1, "B")], "item long, text string"), "item"
    )
    index = build_term_index(
        make_documents_df(spark, [(1, "a b c"), (2, "c"), (3, None)]), query_terms_df
    )
    assert (
        collect_sorted(index.postings.select("term", "n_docs")),
        index.n_documents,
        index.n_uses,
    ) == ([(b"b", 1)], 2, 4)


def test_term_in_every_document_scores_zero(spark):
    docs_df = make_documents_df(spark, [(doc_id, "the") for doc_id in range(600)])
    assert rank_documents(docs_df, make_items_df(spark, [("q", "the")]), 5).isEmpty()


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [("q", "a")]), ([(1, "a")], []), ([(1, None)], [("q", "a")])],
)
def test_empty_or_null_input_returns_no_matches(spark, docs, items):
    assert (
        rank_documents(
            make_documents_df(spark, docs), make_items_df(spark, items), 5
        ).collect()
        == []
    )


def test_sample_tables_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        expected = pa.table(connection.sql(BENCHMARK_MATCHES_SQL))
    assert expected.num_rows > 1000
    assert_same_rows(benchmark_matches(spark, sample_dir), expected)
