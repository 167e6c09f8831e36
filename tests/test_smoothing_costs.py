"""Tests for the sort, shuffle and staging costs of track smoothing."""

from __future__ import annotations

from tests.made_up import simulate_flight, make_reports_df
from trackspark.operators import smoothing
from trackspark.operators.chains import find_off_path_segments
from trackspark.operators.groups import HOT_ROWS_SETTING
from trackspark.scratch import stage_table, watched_stages


def test_stages_fixes_without_coordinates_and_hash_aggregates_segments(
    spark, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain()
        return stage_table(df)

    monkeypatch.setattr(smoothing, "stage_table", explain_and_stage)
    with watched_stages() as staged_dfs:
        smoothing.smooth_legs(make_reports_df(spark, simulate_flight("a", range(20))))
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "SortAggregate" not in plans
    assert not any("x" in df.columns for df in staged_dfs)


def test_off_path_detection_avoids_apply_in_pandas_for_short_legs(spark, monkeypatch):
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandas", None)
    # Each leg has three segments. In every other leg, the middle one is 1,000 km off the path.
    point_expr = "array(double(id % 3), if(id % 6 = 1, 1e6, 0), 0D, 0D)"
    legs_df = spark.range(600).selectExpr(
        "*", "'a' AS aircraft_id", "id div 3 AS leg_index", "id % 3 AS segment"
    )
    segments_df = legs_df.selectExpr(
        "* EXCEPT (id)",
        "5L AS weight",
        f"{point_expr} AS start",
        f"{point_expr} AS end",
    )
    assert sorted(find_off_path_segments(segments_df, 0).collect()) == [
        ("a", leg, 1) for leg in range(0, 200, 2)
    ]


def test_intermediate_columns_are_pruned_before_staging_long_leg(spark, configure):
    configure(HOT_ROWS_SETTING, 3)
    with watched_stages() as staged_dfs:
        smoothed_df = smoothing.smooth_legs(
            make_reports_df(spark, simulate_flight("a", range(20)))
        )
    assert smoothed_df.where("NOT is_stray AND correction_m < 1").count() == 20
    for column in ("last_place", "v_x", "move_x", "x"):
        assert (
            sum(column in df.columns and "ts" in df.columns for df in staged_dfs) == 1
        ), column
    (offsets_df,) = (df for df in staged_dfs if "offset_x" in df.columns)
    assert offsets_df.where("earlier IS NOT NULL OR later IS NOT NULL").isEmpty()
