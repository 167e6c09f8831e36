"""Tests for streaming jobs under restarts, late-arriving reports and mid-batch failures."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest

from tests.brute_force import read_delivery
from tests.made_up import write_tree
from trackspark.scratch import shared_folder
from trackspark.sources.tables import create_small_table
from trackspark.streaming.files import FileIngest

DEFAULT_POSITION = {"lat": 46, "lon": 8}


def inject_failure_after(touch, table_name):
    def touch_and_fail(spark, path):
        touch(spark, path)
        if f"/{table_name}/" in path:
            raise OSError("made-up failure")

    return touch_and_fail


@pytest.fixture(scope="module")
def registry(spark):
    rows = [(2, "N1", "a", "L2J"), (1, "n1 ", "b", "L1P"), (3, "N2", "c", None)]
    return create_small_table(
        spark,
        rows,
        "reg_seq bigint, registration string, icao24 string, icaoaircrafttype string",
    )


def test_file_ingest_processes_each_file_exactly_once(spark, tmp_path):
    # Synthetic deliveries. Later ones add a new header, a malformed file and paths that Spark's file source ignores.
    deliveries = [
        {"b/1.csv": b"ID,Time\n1,1:00:00\n", "zero.csv": b""},
        {
            "a b/100%25 +.csv": b"Tail,ID\nN1,2\n",
            "torn.csv": b'ID\n"3\n',
            "_old/1.csv": b"ID\n4\n",
        },
        {"x.txt": b"ID\n5\n", "_old/2.csv": b"ID\n6\n", ".part/1.csv": b"ID\n7\n"},
    ]
    for files in deliveries:
        ingest = FileIngest(
            spark, str(tmp_path / "job"), write_tree(tmp_path / "in box", files)
        )
        ingest.catch_up(ingest.ticks())
    expected = read_delivery(
        {path: content for files in deliveries for path, content in files.items()}
    )
    assert sorted(ingest.table().collect()) == expected["scan"]
    assert sorted(ingest.skipped_files().collect()) == [
        ("torn.csv", "malformed"),
        ("zero.csv", "empty"),
    ]


def test_running_ingest_discovers_underscore_prefixed_file(spark, tmp_path):
    ingest = FileIngest(
        spark, str(tmp_path / "job"), write_tree(tmp_path / "inbox", {})
    )

    def wait_for_batches(n_batches: int) -> None:
        deadline = time.monotonic() + 120
        while (
            len(ingest.records.batches()) < n_batches
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    query = ingest.start(ingest.ticks(), processingTime="1 second")
    try:
        wait_for_batches(1)
        (tmp_path / "whole").write_bytes(b"ID\n4\n")
        (tmp_path / "inbox/_late.csv").hardlink_to(tmp_path / "whole")
        wait_for_batches(2)
    finally:
        query.stop()
    assert ingest.table().select("file_path", "aircraft_id").collect() == [
        ("_late.csv", "4")
    ]
