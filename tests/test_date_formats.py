"""Test alternative date formats, passed to the feature job or inferred per receiver. All reports are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.made_up import NOON, make_report, make_reports_df, write_tree
from trackspark import FeatureOptions, extract_features
from trackspark.cli import main
from trackspark.operators.date_formats import standardise_dates
from trackspark.plans.input_quality import audit_dates
from trackspark.sources.tables import create_small_table

SCHEMA = "seq bigint, source_file string, report_date string, report_time string"
MONTH_FIRST = "MM/dd/yyyy"
DAY_FIRST = "dd/MM/yyyy"


def make_date_reports_df(spark, rows):
    return create_small_table(
        spark, [(seq, *row) for seq, row in enumerate(rows)], SCHEMA
    )


def run_date_audit(spark, rows, **formats):
    return [
        row[1:]
        for row in sorted(
            audit_dates(make_date_reports_df(spark, rows), **formats).collect()
        )
    ]


def test_each_format_parses_only_valid_dates_matching_its_exact_pattern(spark):
    valid_dates = {
        "2024-02-29": ("yyyy-MM-dd", datetime(2024, 2, 29, 2, 30)),
        "2024/03/10": ("yyyy/MM/dd", datetime(2024, 3, 10, 2, 30)),
        "15821010": ("yyyyMMdd", datetime(1582, 10, 10, 2, 30)),
        "12/31/9999": (MONTH_FIRST, datetime(9999, 12, 31, 2, 30)),
        "13/01/0001": (DAY_FIRST, datetime(1, 1, 13, 2, 30)),
    }
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "0000/01/01",
        "13/13/2024",
        "1/2/2024",
        " 20240301",
        "20240301\n",
        "٢٠٢٤٠٣٠١",
    ]
    actual = run_date_audit(
        spark, [("rx", date, "2:30:00") for date in [*valid_dates, *invalid_dates]]
    )
    assert actual[: len(valid_dates)] == [
        ("rx", date_format, False, ts) for date_format, ts in valid_dates.values()
    ]
    assert actual[len(valid_dates) :] == [("rx", None, False, None)] * len(
        invalid_dates
    )


def test_ambiguous_date_is_day_first_only_by_per_receiver_majority_vote(spark):
    dates_by_receiver = {
        "majority": ["13/03/2024"] * 3 + ["03/13/2024", "03/14/2024"],
        "tie": ["13/03/2024", "03/13/2024"],
        "minority": ["13/03/2024", "03/13/2024", "03/13/2024"],
        "silent": ["2024-03-13", "31/02/2024"],
    }
    ambiguous_rows = [
        (f"{receiver}/a/1.csv", "05/03/2024", "12:00:00")
        for receiver in dates_by_receiver
    ]
    edge_case_rows = [
        ("majority", "03/03/2024", "12:00:00"),
        (None, "05/03/2024", "24:00:00"),
    ]
    vote_rows = [
        (f"{receiver}/b.csv", date, None)
        for receiver, dates in dates_by_receiver.items()
        for date in dates
    ]
    month_first_ts = datetime(2024, 5, 3, 12)
    assert run_date_audit(spark, ambiguous_rows + edge_case_rows + vote_rows)[:6] == [
        ("majority", DAY_FIRST, True, NOON),
        ("tie", MONTH_FIRST, True, month_first_ts),
        ("minority", MONTH_FIRST, True, month_first_ts),
        ("silent", MONTH_FIRST, True, month_first_ts),
        ("majority", DAY_FIRST, True, datetime(2024, 3, 3, 12)),
        (None, MONTH_FIRST, True, None),
    ]


def test_warns_for_each_receiver_without_a_valid_timestamp(spark, caplog):
    valid_receiver_rows = [
        ("sound/1", "2024-03-05", "12:00:00"),
        ("sound/1", None, None),
    ]
    incomplete_rows = [
        ("apart/1", "2024-03-05", "no sync"),
        ("apart/2", None, "12:00:00"),
    ]
    audit_dates(
        make_date_reports_df(
            spark,
            [
                *valid_receiver_rows,
                *incomplete_rows,
                ("dotted/1", "5.3.2024", "12:00:00"),
            ],
        )
    )
    assert sorted(
        record.args[0] for record in caplog.records if record.levelname == "WARNING"
    ) == ["apart", "dotted"]


def test_candidate_formats_are_configurable(spark):
    rows = [
        ("rx", "5.3.2024", "120000"),
        ("rx", "25.3.2024", "12:00:00"),
        ("rx", "2024-03-05", "120000"),
    ]
    actual = run_date_audit(
        spark, rows, date_formats=("M.d.yyyy", "d.M.yyyy"), time_formats=("HHmmss",)
    )
    assert actual == [
        ("rx", "d.M.yyyy", True, NOON),
        ("rx", "d.M.yyyy", False, None),
        ("rx", None, False, None),
    ]


def test_audit_handles_empty_input(spark):
    assert run_date_audit(spark, []) == []


def test_standardise_dates_changes_only_parseable_dates(spark):
    dates = {
        "05/03/2024": "2024-03-05",
        "25/03/2024": "2024-03-25",
        "junk": "junk",
        None: None,
    }
    actual_df = standardise_dates(
        make_date_reports_df(spark, [("rx", date, None) for date in dates])
    )
    assert sorted(actual_df.collect()) == [
        (seq, "rx", date, None) for seq, date in enumerate(dates.values())
    ]


@pytest.mark.parametrize(
    ("formats", "entry"),
    [((DAY_FIRST,), NOON), ((MONTH_FIRST, DAY_FIRST), datetime(2024, 5, 3, 12))],
)
def test_feature_job_uses_first_format_that_parses(spark, formats, entry):
    rows = [
        make_report("a", 0, report_date="05/03/2024"),
        make_report("a", 1, report_date="25/12/2024"),
    ]
    features_df = extract_features(
        make_reports_df(spark, rows),
        options=FeatureOptions(min_rows=2, date_formats=formats),
    )
    assert features_df.select("entry_time", "exit_time").collect() == [
        (entry, datetime(2024, 12, 25, 12, 0, 1))
    ]


@pytest.mark.parametrize("formats", [(), DAY_FIRST])
def test_formats_must_be_a_list_of_patterns(formats):
    with pytest.raises(ValueError, match="date_formats"):
        FeatureOptions(date_formats=formats)


def test_feature_job_merges_track_across_receivers_with_different_date_formats(
    spark, tmp_path, capsys
):
    files = {
        "east/1.csv": b"ID,Date,Time\n1,05/03/2024,12:00:00\n2,25/03/2024,12:00:00\n",
        "west/1.csv": b"ID,Date,Time\n1,03/05/2024,12:00:04\n",
        "north/1.csv": b"ID,Date,Time\n1,20240305,12:00:09\n",
    }
    input_dir = write_tree(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "features",
                input_dir,
                output_dir,
                "--infer-dates",
                "--min-rows",
                "3",
                "--format",
                "parquet",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["extracted_features"] == 1
    assert spark.read.parquet(output_dir).select(
        "entry_time", "duration"
    ).collect() == [(NOON, 9.0)]
