"""Tests that feature job variants share one scan of the reports and produce the same blocks as standalone runs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import simulate_flight, make_report, make_reports_df
from trackspark.operators import blocks
from trackspark.options import CARRY_FILL, DATED_DEDUP, STANDARD
from trackspark.plans.feature_reports import fill_variant_diff
from trackspark.scratch import stage_table


def test_variant_blocks_match_standalone_runs(spark, either_layout):
    null_fields = dict.fromkeys(("lat", "lon", "heading", "speed"))
    flight_rows = [
        row | (null_fields if i % 3 == 0 else {"speed": i})
        for i, row in enumerate(simulate_flight("a", range(21), turn_rate=5))
    ]
    undated_rows = [
        row | {"report_date": None} for row in simulate_flight("undated", range(12))
    ]
    no_position_rows = [make_report("nowhere", second) for second in range(10)] + [
        make_report("nowhere", 0, report_time=None)
    ]
    reports_df = make_reports_df(
        spark,
        [
            *flight_rows[10:],
            *flight_rows[:12],
            *undated_rows,
            *no_position_rows,
            *simulate_flight("short", range(7)),
        ],
    )
    variants = [
        replace(STANDARD, min_rows=10, sample_size=4),
        replace(CARRY_FILL, min_rows=5, sample_size=3),
    ]
    for variant_df, options in zip(
        blocks.extract_variant_blocks(reports_df, variants), variants, strict=True
    ):
        assert_same_rows(
            variant_df.toArrow(), blocks.extract_blocks(reports_df, options).toArrow()
        )


def test_variant_diff_shuffles_reports_once(spark, sample_dir, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return stage_table(df)

    monkeypatch.setattr(blocks, "stage_table", explain_and_stage)
    assert not fill_variant_diff(spark, sample_dir).where("found_in = 'both'").isEmpty()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("FileScan") == 1


def test_rejects_variants_with_conflicting_dedup_options(spark):
    with pytest.raises(ValueError, match="dedup_by_date"):
        blocks.extract_variant_blocks(
            make_reports_df(spark, [make_report("a", 0)]), [STANDARD, DATED_DEDUP]
        )
