"""Tests for receiver outage detection and parsing of spreadsheet-style date and time formats."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.made_up import NOON, make_report
from trackspark.functions.times import (
    LENIENT_DATE_FORMATS,
    LENIENT_TIME_FORMATS,
    to_timestamp,
)
from trackspark.plans.outages import find_outages
from trackspark.sources.tables import create_small_table

SCHEMA = "source_file string, report_date string, report_time string"


def test_unpadded_dates_and_12_hour_times_parse_only_with_lenient_formats(spark):
    expected = {
        ("3/5/2024", "2:03:02.861 PM"): datetime(2024, 3, 5, 14, 3, 2, 861000),
        ("03/5/2024", "12:00:00 AM"): datetime(2024, 3, 5),
        ("2024-03-05", "12:30:00 pm"): datetime(2024, 3, 5, 12, 30),
        ("3/10/2024", "02:30:00 AM"): datetime(2024, 3, 10, 2, 30),
        ("1/1/0001", "23:00:00"): datetime(1, 1, 1, 23),
        **{
            (date, "1:00:00 AM"): None
            for date in (
                "2/30/2024",
                "13/1/2024",
                "3/5/24",
                "1/1/0000",
                "3/5/2024 ",
                None,
            )
        },
        **{
            ("3/5/2024", time): None
            for time in (
                "0:10:00 AM",
                "13:00:00 PM",
                "1:00 PM",
                "1:00:00PM",
                "x:00:00 AM",
            )
        },
        ("3/5/2024", None): None,
    }
    date, time = F.col("date"), F.col("time")
    lenient = to_timestamp(
        date, time, LENIENT_DATE_FORMATS, LENIENT_TIME_FORMATS
    ).alias("lenient")
    parsed_df = create_small_table(
        spark, list(expected), "date string, time string"
    ).select(lenient, to_timestamp(date, time))
    assert [column.to_pylist() for column in parsed_df.toArrow()] == [
        list(expected.values()),
        [None] * len(expected),
    ]


def test_outages_match_hand_computed_values(spark):
    seconds_by_file = {
        "a/1.csv": [0, 3600, 3600, 7200.001],
        "a/x/2.csv": [20_000],
        "b": [3599, 3600, 3600.5, 3600.5, 7200, 7200.001, 7201],
        "A/1.csv": [30_000, 40_000],
    }
    reports = [
        (path, make_report(None, second))
        for path, seconds in seconds_by_file.items()
        for second in seconds
    ]
    rows = [(path, row["report_date"], row["report_time"]) for path, row in reports]
    rows += [
        ("c/1.csv", "3/5/2024", "3:00:00 PM"),
        ("a/1.csv", "2024-03-05", "no sync"),
    ]

    def make_outage(
        receiver: str, start: float, end: float, n_other_reports: int
    ) -> tuple:
        return (
            receiver,
            NOON + timedelta(seconds=start),
            NOON + timedelta(seconds=end),
            round(end - start, 3),
            n_other_reports,
        )

    assert sorted(find_outages(create_small_table(spark, rows, SCHEMA)).collect()) == [
        make_outage("A", 30_000, 40_000, 0),
        make_outage("a", 3600, 7200.001, 3),
        make_outage("a", 7200.001, 20_000, 2),
    ]
    assert find_outages(create_small_table(spark, [], SCHEMA)).isEmpty()
