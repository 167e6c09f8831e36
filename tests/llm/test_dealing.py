from __future__ import annotations

from tests.llm.made_up import make_documents_df, sort_rows, collect_sorted
from trackspark.llm.dealing import prepare_salted_texts


def test_salts_only_skewed_duplicates_and_preserves_all_rows(spark, scattered):
    unskewed_rows = [
        (1, "twice"),
        (1, "twice"),
        (7, "same id"),
        (8, "often"),
        (9, "long " * 1000),
    ]
    rows = (
        unskewed_rows
        + [(7, "often")] * 300
        + [(None, None)] * 100
        + [(2, "long " * 1000)] * 2
    )
    salted_df, n_groups = prepare_salted_texts(
        make_documents_df(spark, rows, ["copy", "n_rows", "lot"]), group_bytes=1000
    )
    assert n_groups == sum(len(text or "") + 16 for _, text in rows) // 1000 + 1
    assert collect_sorted(salted_df) == sort_rows(
        [(*row, 0) for row in unskewed_rows]
        + [(7, "often", salt) for salt in range(300)]
        + [(None, "", salt) for salt in range(100)]
        + [(2, "long " * 1000, salt) for salt in range(2)]
    )


def test_empty_table_returns_one_empty_group(spark):
    salted_df, n_groups = prepare_salted_texts(
        make_documents_df(spark, []), group_bytes=1000
    )
    assert (salted_df.columns, salted_df.count(), n_groups) == (
        ["doc_id", "text", "copy"],
        0,
        1,
    )
