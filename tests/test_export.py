"""Test the ordered CSV export by reading its output outside Spark."""

from __future__ import annotations

import csv
import random

import pyarrow.parquet as pq
import pytest

from tests.made_up import NOON, make_report, make_reports_table, write_tree
from trackspark import cli
from trackspark.sources.export import export_features, read_export
from trackspark.sources.tables import create_small_table

SCHEMA = "aircraft_id string, tail string, sample_index long, entry_time timestamp_ntz, reg_seq long, notes string"
# Synthetic notes covering edge cases in CSV quoting and parsing.
NOTES = [
    None,
    "",
    " ",
    '"',
    "a,b",
    "\r",
    "\n",
    "two\r\nlines",
    "ends\r",
    "\\",
    "NA",
    "007",
    "a\x00b",
    "\U0001f6e9",
]
IDS = ["", "#", "007", "10", "9", "～", "\U0001f6e9"]
ROWS = [
    (aircraft_id, " T ", index, NOON.replace(microsecond=index), reg_seq, note)
    for aircraft_id in IDS
    for index in (2, 10)
    for reg_seq, note in enumerate(NOTES)
]


def read_csv_records(path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.mark.parametrize("single_file", [False, True], ids=["parts", "one file"])
def test_export_is_sorted_and_round_trips(spark, tmp_path, configure, single_file):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    features_df = create_small_table(
        spark, random.Random(1).sample(ROWS, len(ROWS)), SCHEMA
    )
    path = tmp_path / "new/out.csv"
    for df in (features_df.limit(3), features_df.repartition(3)):
        assert export_features(df, str(path), single_file) == df.count()
    assert export_features(features_df.limit(0), str(path), single_file) == 0

    parts = [
        read_csv_records(part)
        for part in ([path] if single_file else sorted(path.glob("*.csv")))
    ]
    assert (len(parts) == 1) == single_file
    assert {tuple(part[0]) for part in parts} == {
        ("ID", "Tail", "sample_index", "entry_time", "notes")
    }
    records = [
        (aircraft_id, tail, int(index), note)
        for part in parts
        for aircraft_id, tail, index, _, note in part[1:]
    ]
    assert records == [(*row[:3], row[-1] or "") for row in ROWS]
    expected = [
        (row_number, *row[:4], row[-1]) for row_number, row in enumerate(ROWS, 1)
    ]
    assert (
        sorted(read_export(spark, str(path), features_df.schema).collect()) == expected
    )


def test_export_skips_empty_input_and_does_not_overwrite_unrelated_files(
    spark, tmp_path
):
    features_df = create_small_table(spark, ROWS, SCHEMA)
    assert (
        export_features(features_df.limit(0), str(tmp_path / "none"), single_file=True)
        == 0
    )
    assert (
        not (tmp_path / "none").exists()
        and read_export(spark, str(tmp_path / "none"), features_df.schema).isEmpty()
    )
    write_tree(tmp_path, {"reports.csv": b"ID,Time\n"})
    for path in (tmp_path, tmp_path / "reports.csv"):
        with pytest.raises(FileExistsError):
            export_features(features_df, str(path), single_file=True)
    assert (tmp_path / "reports.csv").read_bytes() == b"ID,Time\n"


def test_cli_writes_same_sorted_csv_from_files_and_via_track_store(spark, tmp_path):
    times = ["11:59:58 AM", "11:59:59.5 AM", "12:00:00 PM", "12:00:01.5 PM"]
    lines = "".join(
        f"{aircraft_id},3/5/2024,{time}\n" for aircraft_id in "ba" for time in times
    )
    write_tree(tmp_path / "in", {"rx/1.csv": f"ID,Date,Time\n{lines}".encode()})
    rows = [
        make_report(aircraft_id, second)
        for aircraft_id in "ba"
        for second in (-2, -0.5, 0, 1.5)
    ]
    pq.write_table(make_reports_table(rows), tmp_path / "reports")

    size_args = "--min-rows 4 --sample-size 2"
    for command, source, target, extra_args in (
        (
            "features",
            "in",
            "main.csv",
            f"{size_args} --format single-csv --infer-dates",
        ),
        ("gather", "reports", "store", ""),
        ("measure", "store", "table", f"{size_args} --format parquet"),
        ("export", "table", "stored.csv", "--single-file"),
    ):
        assert (
            cli.main(
                [
                    command,
                    str(tmp_path / source),
                    str(tmp_path / target),
                    *extra_args.split(),
                ]
            )
            == 0
        )
    records = read_csv_records(tmp_path / "main.csv")
    assert records == read_csv_records(tmp_path / "stored.csv")
    blocks = [
        ("0", "2024-03-05 11:59:58.000000", "1.5"),
        ("1", "2024-03-05 12:00:00.000000", "1.5"),
    ]
    assert [(row[0], *row[2:4], row[5]) for row in records[1:]] == [
        (aircraft_id, *block) for aircraft_id in "ab" for block in blocks
    ]
