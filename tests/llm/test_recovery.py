"""Tests that task failures and retries do not change query results."""

from __future__ import annotations

import pytest

from tests.llm.made_up import (
    make_documents_df,
    make_near_duplicate,
    make_text,
    collect_sorted,
)
from trackspark.llm import queries

TEXTS = [
    make_near_duplicate(make_text(seed % 3, 150), seed, seed % 4) for seed in range(36)
]


@pytest.mark.parametrize(
    "job",
    [
        queries.archived_pages,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.predicted_quality,
        queries.top_collocations,
        queries.benchmark_matches,
    ],
    ids=lambda job: job.__name__,
)
def test_task_retries_do_not_change_results(spark, request, monkeypatch, job):
    extra_columns = (
        "doc_id AS page_id",
        "doc_id AS item_id",
        "int(doc_id % 3 > 0) AS quality",
    )
    input_df = make_documents_df(spark, enumerate(TEXTS), ["url", "lang"]).selectExpr(
        "*", "text AS html", *extra_columns
    )
    monkeypatch.setattr(queries, "read_table", lambda *_: input_df)
    expected = collect_sorted(job(spark, ""))
    inject_failures = request.getfixturevalue("unreliable")
    monkeypatch.setattr(queries, "read_table", lambda *_: inject_failures(input_df))
    assert expected and collect_sorted(job(spark, "")) == expected
