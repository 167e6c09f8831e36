"""Synthetic texts and DataFrames for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.sources.tables import create_small_table

_SYLLABLES = "ka lo mi ne su ta ré vo ün zi bo fe".split()


def make_words(seed: int, count: int) -> list[str]:
    """Generate random words, about a quarter of which are English stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=4))
        )
        for _ in range(count)
    ]


def make_text(seed: int, count: int) -> str:
    return " ".join(make_words(seed, count))


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Create a near-duplicate of ``text`` by randomly replacing, deleting or inserting words."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_no in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{seed}y{edit_no}"], [], [words[index], "the"]]
        )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. Each extra column is filled with its own name."""
    docs_df = create_small_table(spark, list(rows), "doc_id long, text string")
    return docs_df.select("*", *(F.lit(name).alias(name) for name in extra_columns))


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable) -> list:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
