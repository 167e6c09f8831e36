from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm.brute_force import find_repeated_spans
from tests.llm.made_up import (
    make_documents_df,
    make_near_duplicate,
    sort_rows,
    make_text,
    collect_sorted,
)
from trackspark.llm.queries import repeated_passages
from trackspark.llm.suffix_dedup import find_duplicate_spans, remove_duplicate_spans


def make_overlapping_texts(length: int) -> list[str | None]:
    """Generate texts that share substrings close to the minimum match length, over small and large alphabets."""
    rng = random.Random(length)
    passage = make_text(1, 150)
    texts = [
        passage,
        *(make_near_duplicate(passage, seed, seed % 9) for seed in range(25)),
    ]
    texts += [
        "a" * (length - 1),
        "a" * length,
        "a" * 5 * length,
        "abc" * length,
        "x" + "abcdefg" * length,
    ]
    for alphabet in ["ab", "abcdefgh é"] * 60:
        parts = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            parts += [
                source[
                    start : start
                    + rng.choice([length - 1, length, length + 1, 2 * length])
                ]
            ]
            parts += rng.choices(alphabet, k=rng.choice([0, 1, 3 * length]))
        texts.append("".join(parts))
    return [None, *texts]


@pytest.mark.parametrize(("length", "stride"), [(100, None), (12, 1)])
def test_spans_match_brute_force(spark, scattered, length, stride):
    texts = make_overlapping_texts(length)
    rows = [(i - 50, text) for i, text in enumerate(texts)]
    actual = (
        find_duplicate_spans(make_documents_df(spark, rows[::-1]), length, stride)
        .orderBy("document.doc_id")
        .collect()
    )
    assert [
        [tuple(span) for span in row.spans] for row in actual
    ] == find_repeated_spans(texts, length)


def test_preserves_columns_and_utf8_boundaries_for_edge_case_rows(spark):
    passage = "".join(f"{i:03}-" for i in range(25))
    large_text = make_text(2, 40_000)
    cases = [
        ((1, f"é{passage}é"), f"é{passage}é"),
        ((1, f"é{passage}é"), f"é{passage}é"),
        # The first and last characters each share one UTF-8 byte with "é".
        ((2, f"©{passage}è"), "©è"),
        ((3, passage[:99] + "."), passage[:99] + "."),
        ((4, None), None),
        ((5, ""), ""),
        ((6, large_text), large_text),
        ((7, f"<{large_text}>{large_text[::-1]}"), f"<>{large_text[::-1]}"),
        ((None, passage), ""),
    ]
    extra_columns = ["spans", "document", "doc_hash"]
    result_df = remove_duplicate_spans(
        make_documents_df(spark, [row for row, _ in cases], extra_columns)
    )
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, text, *extra_columns) for (doc_id, _), text in cases
    )


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_duplicate_spans(make_documents_df(spark, []), min_bytes=20, stride=12)


def test_sample_table_digests_match_brute_force(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )

    def summarise_dedup(data: bytes, spans: list[tuple[int, int]]) -> tuple:
        deduplicated = bytearray(data)
        for start, end in reversed(spans):
            del deduplicated[start:end]
        return (
            len(data),
            len(data) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )

    all_spans = find_repeated_spans([row.text for row in rows], 100)
    expected = [
        (row.doc_id, *summarise_dedup(row.text.encode(), spans))
        for row, spans in zip(rows, all_spans)
    ]
    assert collect_sorted(
        repeated_passages(spark, f"{data_root}/sf0.001")
    ) == sort_rows(expected)
