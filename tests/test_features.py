"""Tests for feature extraction: results on small hand-computed tracks, and query plan checks."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.made_up import NOON, make_report, make_reports_df
from trackspark import CARRY_FILL, FeatureOptions, extract_features, write_features
from trackspark.operators import groups
from trackspark.operators.blocks import extract_blocks
from trackspark.operators.cleaning import clean_points
from trackspark.operators.groups import HOT_ROWS_SETTING
from trackspark.operators.labels import assign_type_codes
from trackspark.scratch import stage_table
from trackspark.sources.tables import read_reports, create_small_table

SMALL_OPTIONS = FeatureOptions(min_rows=2, sample_size=3)
REGISTRY_SCHEMA = "reg_seq bigint, registration string, icao24 string, icaoaircrafttype string, duration string"


def test_block_features_match_hand_computed_values(spark):
    rows = [
        make_report("turn", 0, heading=350, speed=0, lat=0, lon=0),
        make_report("turn", 1, heading=10, speed=10, lat=0, lon=90),
        make_report("turn", 2, heading=190, speed=20, lat=0, lon=180),
        make_report("turn", 3, heading=0, speed=999, lat=0, lon=0),
        *(
            make_report("untimed end", n, tail=tail)
            for n, tail in enumerate([None, " n1"])
        ),
        make_report("untimed end", 2, report_date=None),
        make_report("too short", 0),
        make_report("too short", 0, report_date="2024-03-06"),
        *(make_report("dateless", n, report_date=None) for n in range(3)),
    ]
    turn, untimed = (
        extract_blocks(make_reports_df(spark, rows), SMALL_OPTIONS)
        .orderBy("aircraft_id")
        .collect()
    )
    quarter_chord = (6378137 + 9144) * 2**0.5
    assert turn[:8] == (
        "turn",
        "UNKNOWN",
        0,
        NOON,
        NOON + timedelta(seconds=2),
        2.0,
        10.0,
        100.0,
    )
    assert turn.distance == pytest.approx(2 * quarter_chord)
    assert tuple(untimed) == ("untimed end", " n1", 0, NOON, None, 0.0, 0.0, 0.0, None)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (SMALL_OPTIONS, [40, 40, 30, 20, 10, 10]),
        (replace(CARRY_FILL, min_rows=2), [40, 40, 10, 10, 10, 10]),
    ],
    ids=["linear", "carry"],
)
def test_missing_values_are_filled_in_arrival_order_before_sorting(
    spark, options, expected
):
    speeds = [None, 10, "bad", None, 40, None]
    reports = make_reports_df(
        spark,
        [make_report("a", -(n**2), speed=speed) for n, speed in enumerate(speeds)],
    )
    points = clean_points(reports, options, ["speed"]).rows().orderBy("point_index")
    assert [point.speed for point in points.collect()] == expected


def test_duplicate_registrations_weight_the_median_and_conflicting_columns_are_renamed(
    spark,
):
    times = {"N1": (0, 1, 2), "N2": (10, 15, 20), "N3": (30, 35, 40)}
    reports = make_reports_df(
        spark,
        [
            make_report("a", second, tail=tail)
            for tail in times
            for second in times[tail]
        ],
    )
    entries = [
        (3, "n1", "a", "L2J", "x"),
        (1, " N1", None, "L1P", "y"),
        (2, "N1", "c", None, "z"),
    ]
    features = extract_features(
        reports, create_small_table(spark, entries, REGISTRY_SCHEMA), SMALL_OPTIONS
    ).orderBy("reg_seq")
    labels = features.select(
        "sample_index",
        "duration",
        "icao24",
        "icaoaircrafttype",
        "duration_db",
        "type_code",
    )
    assert labels.collect() == [
        (0, 2, "UNKNOWN", "L1P", "y", 1),
        (0, 2, "c", "UNKNOWN", "z", 2),
        (0, 2, "a", "L2J", "x", 3),
    ]


@pytest.mark.parametrize("max_local", [2, 3], ids=["distributed", "constant"])
def test_type_codes_match_on_local_and_distributed_paths(spark, max_local):
    types = create_small_table(
        spark,
        [("L2J", 5), ("H1T", 9), ("L1P", 2)],
        "icaoaircrafttype string, first_seen int",
    )
    codes = assign_type_codes(types, "first_seen", first_code=4, max_local=max_local)
    assert dict(codes.collect()) == {"L1P": 4, "L2J": 5, "H1T": 6}


def test_only_id_and_time_columns_are_required(spark):
    reports = make_reports_df(spark, [make_report("a", n) for n in range(3)]).select(
        "seq", "aircraft_id", "report_time"
    )
    (block,) = extract_features(
        reports, options=replace(CARRY_FILL, min_rows=2)
    ).collect()
    assert (block.entry_time.year, block.duration, block.distance, block.type_code) == (
        1970,
        2.0,
        0.0,
        1,
    )
    for column in ("aircraft_id", "report_time"):
        with pytest.raises(ValueError, match=column):
            extract_features(reports.drop(column))


def test_write_is_skipped_when_features_are_empty(spark, tmp_path):
    features = write_features(
        make_reports_df(spark, []),
        create_small_table(spark, [], REGISTRY_SCHEMA),
        str(tmp_path / "out"),
    )
    assert features.isEmpty() and "type_code" in features.columns
    assert not (tmp_path / "out").exists()


def test_missing_registry_file_logs_warning_and_uses_placeholder_labels(
    spark, tmp_path, caplog
):
    reports = make_reports_df(
        spark, [make_report("a", n, tail=" n1") for n in range(2)]
    )
    write_features(
        reports, str(tmp_path / "absent.csv"), str(tmp_path / "out"), SMALL_OPTIONS
    )
    assert "registry not found" in caplog.text
    output_df = spark.read.csv(str(tmp_path / "out"), header=True).select(
        "tail", "icaoaircrafttype", "type_code"
    )
    assert output_df.collect() == [(" n1", "UNKNOWN", "1")]


@pytest.mark.parametrize(
    "setting", [{"sample_size": 0}, {"fill": "spline"}, {"outlier_factor": 0.5}]
)
def test_invalid_options_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        FeatureOptions(**setting)


def test_unskewed_plan_has_one_shuffle_no_python_udfs_and_prunes_columns(
    spark, sample_dir, capsys
):
    extract_blocks(read_reports(spark, sample_dir)).explain("formatted")
    plan = capsys.readouterr().out
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow", " ".join(operators))
    assert "IsNotNull(aircraft_id)" in re.search("PushedFilters: .*", plan).group()
    assert not re.search("ReadSchema: .*(metar|altitude|source_file)", plan)


def test_hot_key_is_staged_and_excluded_by_predicate_pushdown(
    spark, sample_dir, configure, capsys
):
    reports = read_reports(spark, sample_dir)
    largest_group = (
        reports.groupBy("aircraft_id").count().orderBy("count", ascending=False).first()
    )
    configure(HOT_ROWS_SETTING, largest_group["count"] - 1)
    extract_blocks(reports).explain("formatted")
    (source_filters,) = re.findall(
        r"position_reports.parquet]\nPushedFilters: (.*)", capsys.readouterr().out
    )
    assert f"Not(EqualTo(aircraft_id,{largest_group.aircraft_id}))" in source_filters


def test_generated_methods_stay_within_jit_size_limit(
    spark, either_layout, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain("codegen")
        return stage_table(df)

    monkeypatch.setattr(groups, "stage_table", explain_and_stage)
    reports = make_reports_df(
        spark, [make_report("a", second, lat=second) for second in range(2000)]
    )
    # Disable AQE, since an adaptive plan shows no generated code until it is executed.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (extract_blocks(reports), clean_points(reports).rows()):
            df.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_registry_sequence_column_is_optional(spark):
    reports = make_reports_df(
        spark, [make_report("a", second, tail="N1") for second in range(3)]
    )
    registry = create_small_table(
        spark, [(1, "N1", "a", "L2J", "x"), (2, "N1", "b", "H1T", "y")], REGISTRY_SCHEMA
    )
    features = extract_features(reports, registry.drop("reg_seq"), SMALL_OPTIONS)
    assert dict(features.select("icaoaircrafttype", "type_code").collect()) == {
        "H1T": 1,
        "L2J": 2,
    }


def test_custom_date_and_time_formats_are_parsed(spark):
    timestamps = [
        ("2024/03/05", "120000"),
        ("2024-03-05", "12:00:01"),
        ("5.3.2024", "120007"),
    ]
    reports = make_reports_df(
        spark,
        [
            make_report("a", 0, report_date=date, report_time=time)
            for date, time in timestamps
        ],
    )
    date_formats = (*SMALL_OPTIONS.date_formats, "yyyy/MM/dd", "d.M.yyyy")
    time_formats = (*SMALL_OPTIONS.time_formats, "HHmmss")
    options = replace(
        SMALL_OPTIONS, date_formats=date_formats, time_formats=time_formats
    )
    assert extract_blocks(reports, options).select(
        "entry_time", "duration"
    ).collect() == [(NOON, 7.0)]


def test_interpolation_between_extreme_values_does_not_overflow(spark):
    reports = make_reports_df(
        spark,
        [
            make_report("a", n, speed=speed)
            for n, speed in enumerate([1e308, None, -1e308])
        ],
    )
    assert (
        clean_points(reports, SMALL_OPTIONS, ["speed"])
        .rows()
        .where("point_index = 1")
        .first()
        .speed
        == 0
    )
