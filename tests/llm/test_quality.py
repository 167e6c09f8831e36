from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa

from tests.comparison import assert_same_rows
from tests.llm.made_up import make_documents_df, make_text, collect_sorted, make_words
from trackspark.llm.quality import (
    DOCUMENT_QUALITY_SQL,
    QualityRule,
    assess_documents,
    filter_by_quality,
)
from trackspark.llm.queries import document_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_known_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0),
        "a\x0bb\x0cc\rd e 😀": (5, 7, 0, 0, 0),
        "#a *$ %&|<> +": (4, 10, 8, 0, 0),
        "x\ny\nx\nx \nx": (5, 5, 0, 2, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c d a b c": (7, 7, 0, 0, 6),
        "a b c d a b C": (7, 7, 0, 0, 0),
    }
    rows = (
        assess_documents(make_documents_df(spark, enumerate(expected)))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in rows] == list(expected.values())


def plain_counts(text: str) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x85",
        "#",
        "<|",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1000)]
    rows = (
        assess_documents(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in rows] == list(map(plain_counts, texts))


def test_each_rule_rejects_violating_documents(spark):
    repeated_passage = " ".join(f"word{i}" for i in range(25))
    lines = [make_text(seed, 12) for seed in range(10)]
    expected = {
        make_text(1, 50): [],
        make_text(1, 49): ["length"],
        f"{repeated_passage} {make_text(2, 50)} {repeated_passage}": [],
        f"{repeated_passage} {make_text(2, 49)} {repeated_passage}": ["repetition"],
        " ".join(word * 2 if len(word) > 3 else word for word in make_words(3, 80)): [
            "word_length"
        ],
        make_text(4, 80) + " " + "#" * 9: ["symbols"],
        " ".join(word for word in make_words(5, 120) if len(word) > 3): ["stop_words"],
        make_text(6, 80) + "\nhome" * 4: ["duplicate_lines"],
        "\n".join(f" - {line}" for line in lines): ["bullet_lines"],
        "... \n".join(lines): ["ellipsis_lines"],
    }
    rows = (
        assess_documents(make_documents_df(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (rules, not rules) for rules in expected.values()
    ]


def test_handles_edge_case_rows_and_custom_rules(spark):
    valid_text = make_text(1, 80)
    large_text = make_text(2, 100_000)
    docs_df = make_documents_df(
        spark,
        [(1, valid_text), (1, valid_text), (None, large_text), (2, None), (3, "")],
        ["kept", "quality"],
    )
    assert collect_sorted(filter_by_quality(docs_df).drop("text")) == [
        (doc_id, "kept", "quality") for doc_id in (1, 1, None)
    ]
    rejected_df = assess_documents(
        docs_df, [QualityRule("long", "n_words", at_most=80)]
    ).where("NOT kept")
    assert collect_sorted(rejected_df.select("n_words")) == [(100_000,)]
    assert assess_documents(make_documents_df(spark, [])).isEmpty()


def test_sample_table_matches_sql_and_uses_single_projection(spark, sample_dir):
    result_df = document_quality(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(result_df, pa.table(connection.sql(DOCUMENT_QUALITY_SQL)))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("array_distinct(flatten") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Generate"))
