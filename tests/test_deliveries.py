"""Test the jobs that read a directory tree, through both the Python API and the CLI."""

from __future__ import annotations

import csv
import json
from datetime import date

import pytest

from tests.brute_force import read_delivery
from tests.made_up import write_tree
from trackspark import FeatureOptions, run_feature_job
from trackspark.cli import main
from trackspark.plans.deliveries import (
    compact_delivery,
    run_size_tiers,
    tier_file_counts,
)
from trackspark.streaming.files import FileIngest

# A synthetic delivery in which aircraft 1 is spread over three files, one of them malformed.
DELIVERY = {
    "a/1.csv": b"ID,Time,Date,Speed,Tail\n1,10:00:00,2024-03-05,100,n1\n1,10:00:01,2024-03-05,,\n2,10:00:00,,,\n",
    "a/2.csv": b"ID,Time,Date,Speed\n1,10:00:02,2024-03-05,999,one too many\n",
    "b/deep/1.csv": b"Speed,Date,Time,ID\n555,03/06/2024,10:00:01,1\n120,03/05/2024,10:00:04,1\n",
    "b/notes.txt": b"ID,Time\n3,10:00:00\n",
}
REGISTRY = b"registration,icao24,icaoaircrafttype\nN1,007512,L1P\n"


def read_csv(directory):
    return [
        row
        for part in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_features_command_writes_output_and_prints_metrics(spark, tmp_path, capsys):
    input_dir = write_tree(tmp_path / "in", DELIVERY)
    (tmp_path / "registry.csv").write_bytes(REGISTRY)
    options = [
        "--registry",
        str(tmp_path / "registry.csv"),
        "--min-rows",
        "3",
        "--sample-size",
        "5",
    ]
    assert main(["features", input_dir, str(tmp_path / "out"), *options]) == 0

    metrics = json.loads(capsys.readouterr().out)
    expected_counts = {
        "files_processed": 3,
        "aircraft_found": 2,
        "processed_aircraft": 1,
        "extracted_features": 1,
    }
    assert expected_counts.items() <= metrics.items()
    assert metrics["throughput"] == pytest.approx(1 / metrics["total_time"])
    assert read_csv(tmp_path / "out") == [
        {
            "aircraft_id": "1",
            "tail": "N1",
            "sample_index": "0",
            "entry_time": "2024-03-05 10:00:00.000000",
            "exit_time": "2024-03-05 10:00:04.000000",
            "duration": "4.0",
            "mean_speed": "110.0",
            "mean_changeofheading": "0.0",
            "distance": "",
            "reg_seq": "1",
            "icao24": "007512",
            "icaoaircrafttype": "L1P",
            "type_code": "1",
        }
    ]


def test_missing_input_directory_fails_with_clear_error(spark, tmp_path, caplog):
    assert main(["features", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "input folder not found" in caplog.text


def test_rejects_output_that_would_overwrite_input(spark, tmp_path):
    input_dir = write_tree(tmp_path, {"part-1.csv": DELIVERY["a/1.csv"]})
    with pytest.raises(ValueError, match="would replace the input"):
        run_feature_job(
            spark, input_dir, f"file://{input_dir}/", options=FeatureOptions(min_rows=2)
        )


def test_table_command_runs_job_by_name(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "table",
                odd_dir,
                str(tmp_path),
                "--job",
                "plans.tracks.rejected_tracks",
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert {row["aircraft_id"]: row["reason"] for row in read_csv(tmp_path)}[
        "dateless"
    ] == "missing_date"


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        (["audit", "--format", "parquet"], "", 4),
        (["salvage"], "quarantine", 1),
        (["compact"], "", 5),
    ],
    ids=["audit", "salvage", "compact"],
)
def test_file_commands_accept_uris(spark, tmp_path, command, table, n_rows):
    input_dir = write_tree(tmp_path / "in", DELIVERY)
    assert main([*command, f"file://{input_dir}/", f"file://{tmp_path}/out"]) == 0
    assert spark.read.parquet(str(tmp_path / "out" / table)).count() == n_rows


def test_ingest_command_is_idempotent(spark, tmp_path):
    arguments = [
        f"file://{write_tree(tmp_path / 'in', DELIVERY)}/",
        f"file://{tmp_path}/out",
    ]
    assert [main(["ingest", *arguments]) for _ in range(2)] == [0, 0]
    assert (
        sorted(FileIngest(spark, *reversed(arguments)).table().collect())
        == read_delivery(DELIVERY)["scan"]
    )


def test_resume_command_reports_progress(spark, odd_dir, tmp_path, capsys):
    paths = [
        f"{odd_dir}/position_reports.parquet",
        str(tmp_path / "out"),
        "--work-dir",
        str(tmp_path / "work"),
    ]
    assert main(["resume", *paths, "--shards", "3", "--max-shards", "0"]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "published": False,
        "pending_shards": 3,
    }


def test_empty_input_directory_gives_zero_counts_and_no_output(spark, tmp_path):
    run = run_feature_job(
        spark,
        write_tree(tmp_path / "in", {}),
        str(tmp_path / "out"),
        str(tmp_path / "absent.csv"),
    )
    assert run.metrics_table().drop(
        "total_time", "read_time", "process_time", "post_time"
    ).collect() == [(0,) * 5]
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("n_files", "expected"),
    [(0, []), (1, [1, 1, 1]), (7, [1, 5, 7]), (23, [5, 11, 23]), (500, [10, 30, 500])],
)
def test_tier_sizes(n_files, expected):
    assert list(tier_file_counts(n_files).values()) == expected


def test_each_tier_reads_only_its_own_files(spark, tmp_path):
    input_dir = write_tree(tmp_path / "in", DELIVERY)
    tiers_df = run_size_tiers(
        spark, input_dir, str(tmp_path / "out"), options=FeatureOptions(min_rows=3)
    )
    assert tiers_df.collect() == [
        ("small", 1, 0, 0),
        ("medium", 3, 1, 1),
        ("large", 3, 1, 1),
    ]
    assert sorted(directory.name for directory in (tmp_path / "out").iterdir()) == [
        "large",
        "medium",
    ]


def test_compaction_overwrites_existing_table(spark, tmp_path):
    table_path = str(tmp_path / "table")
    compact_delivery(
        spark,
        write_tree(
            tmp_path / "old", {"1.csv": b"ID,Date,Time\n1,0001-01-01,0:00:00\n"}
        ),
        table_path,
    )
    actual_df = compact_delivery(
        spark, write_tree(tmp_path / "in", DELIVERY), table_path
    ).orderBy("file_path", "record_no")
    day = date(2024, 3, 5)
    expected = [
        (day, 100.0),
        (day, None),
        (None, None),
        (date(2024, 3, 6), 555.0),
        (day, 120.0),
    ]
    assert actual_df.select("report_day", "speed").collect() == expected
    assert (tmp_path / "table" / "report_day=2024-03-06").is_dir()


@pytest.mark.parametrize("job", [run_feature_job, run_size_tiers, compact_delivery])
def test_rejects_output_inside_input_directory(spark, tmp_path, job):
    with pytest.raises(ValueError, match="inside the input"):
        job(spark, write_tree(tmp_path, DELIVERY), str(tmp_path / "a/out"))
