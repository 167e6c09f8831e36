"""Tests for reading report and registry CSV files and writing output tables."""

from __future__ import annotations

import csv
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute_force import read_delivery
from tests.made_up import NOON, write_tree
from trackspark.sources.csv_files import PIECE_BYTES_SETTING
from trackspark.sources.file_tree import list_files, storage_at
from trackspark.sources.registry_file import read_registry_csv
from trackspark.sources.report_files import (
    audit_tree,
    report_file_audit,
    salvage_reports,
    scan_reports,
)
from trackspark.sources.sinks import write_table
from trackspark.sources.tables import create_small_table

# Synthetic test files, some of them deliberately corrupt.
EDGE_CASE_FILENAME = "with space/100% [odd] #1+é=?.csv"
EDGE_CASE_FILES = {
    "plain.csv": b'ID,Time,Date,Speed\n007,1:00:00,2024-03-05, 12 \n,NA,"N/A",n/a \n',
    "deep/er/reordered.csv": b"\xef\xbb\xbfTime,Extra,ID,ID\r\n\r\n \t\r\n1:00:00,x,first,second\r\n2:00:00",
    EDGE_CASE_FILENAME: b'"ID","Metar"\n"a ""b""","one,\r\n\r\ntwo"\n12",a"b\n"c"d"e",\xef\xbf\xbd\rx\r',
    "_archive/_kept.csv": b'\n\nID\nID\n""\n\xef\xbb\xbf1\n',
    "header only.csv": b"ID,Time",
    "short.csv": b"ID,Time,Date\n1\n,\n",
    "long.csv": b"ID,Time\n1,2\n1,2,\n3,4\n",
    "open.csv": b'ID,Metar\n1,fine\n2,"cut ""off\n3,lost\n',
    "open header.csv": b'ID,"Time\n1,2\n',
    "bytes.csv": b"ID,Tail\n1,caf\xc3\xa9\n2,caf\xe9,x\n3,\xed\xa0\x80\n4,\xc3\n5,ok\n",
    "bad header.csv": b"ID,T\xffme\n1,2\n",
    "no id.csv": b"id, ID\n1,2\n",
    "zero.csv": b"",
    "blank.csv": b"\xef\xbb\xbf \n\t\r\n ",
    "notes.txt": b"ID\n1\n",
    "upper.CSV": b"ID\n1\n",
    ".hidden.csv": b"ID\n1\n",
    ".staging/inside.csv": b"ID\n1\n",
}


@pytest.fixture(scope="module")
def files() -> dict[str, bytes]:
    """Return the edge-case files plus fuzzed files built from characters that affect CSV parsing."""
    rng = random.Random(3)
    token_weights = {
        b"a": 12,
        b",": 4,
        b'"': 6,
        b"\n": 8,
        b"\r\n": 2,
        b"\r": 1,
        b" ": 2,
        "é".encode(): 1,
        b"\xff": 0.1,
    }
    fuzzed_bodies = (
        b"".join(
            rng.choices(
                list(token_weights), list(token_weights.values()), k=rng.randrange(90)
            )
        )
        for _ in range(300)
    )
    return EDGE_CASE_FILES | {
        f"random/{i % 7}/{i}.csv": b"ID,Tail,Metar,Time\n" + body
        for i, body in enumerate(fuzzed_bodies)
    }


@pytest.fixture(scope="module")
def tree(files, tmp_path_factory) -> str:
    return write_tree(tmp_path_factory.mktemp("delivery") / "a tree", files)


@pytest.fixture(params=["whole files", "pieces"])
def either_file_size(request, configure) -> None:
    if request.param == "pieces":
        configure(PIECE_BYTES_SETTING, 7)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[:2])


def test_scan_parses_each_valid_file_with_its_own_header(
    spark, files, tree, either_file_size, caplog
):
    scan_result = scan_reports(spark, tree)
    expected = read_delivery(files)
    assert [
        tuple(row)[1:] for row in scan_result.reports.orderBy("seq").collect()
    ] == expected["scan"]
    assert collect_sorted(scan_result.files) == [
        row[:2] for row in expected["audit"] if row[1] != "ignored"
    ]
    assert scan_result.n_files == len(files) - 4
    assert "as no_id, such as no id.csv" in caplog.text


def test_scan_preserves_raw_text(spark, tmp_path):
    records_df = scan_reports(spark, write_tree(tmp_path, EDGE_CASE_FILES)).records
    actual = {
        (row.file_path, row.record_no): (row.aircraft_id, row.speed, row.metar)
        for row in records_df.collect()
    }
    assert actual["plain.csv", 1] == ("007", " 12 ", None)
    assert actual["plain.csv", 2] == (None, "n/a ", None)
    assert actual["deep/er/reordered.csv", 1] == ("first", None, None)
    assert actual[EDGE_CASE_FILENAME, 1] == ('a "b"', None, "one,\r\n\r\ntwo")
    assert actual["_archive/_kept.csv", 1] == ("ID", None, None)


def test_salvage_drops_only_malformed_records(spark, files, tree, either_file_size):
    valid_df, malformed_df = salvage_reports(spark, tree)
    expected = read_delivery(files)
    assert collect_sorted(valid_df) == expected["salvage"]
    assert collect_sorted(malformed_df.drop("content")) == expected["quarantine"]
    assert (
        malformed_df.where("file_path = 'bytes.csv' AND record_no = 2").first().content
        == b"2,caf\xe9,x"
    )


def test_directory_audit_matches_reference(spark, files, tree, either_file_size):
    assert collect_sorted(audit_tree(spark, tree)) == read_delivery(files)["audit"]


def test_file_table_audit_matches_reference(spark, files, sample_dir, tmp_path):
    sample = pq.read_table(f"{sample_dir}/report_files.parquet").to_pydict()
    files = files | dict(zip(sample["file_path"], sample["content"]))
    table = pa.table({"file_path": list(files), "content": list(files.values())})
    pq.write_table(table, tmp_path / "report_files.parquet")
    assert (
        collect_sorted(report_file_audit(spark, str(tmp_path)))
        == read_delivery(files)["audit"]
    )


def test_multi_pass_listing_returns_each_file_once(spark, files, tree):
    assert collect_sorted(list_files(spark, tree, entries_per_task=40)) == sorted(
        (name, len(files[name])) for name in files
    )


def test_wide_directory_tree_is_listed_in_parallel(spark, tmp_path):
    root = write_tree(
        tmp_path,
        {
            f"{dir_no}/{file_no}.csv": b""
            for dir_no in range(12)
            for file_no in range(50)
        },
    )
    partition_counts = (
        list_files(spark, root, entries_per_task=140)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 600
        and max(row["count"] for row in partition_counts) <= 100
    )


def test_tasks_use_session_s3_settings():
    # Dummy settings and credentials.
    settings = {
        "fs.s3a.access.key": "id",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint.region": "us-east-2",
    }
    settings["fs.s3a.bucket.reports.endpoint.region"] = "eu-west-1"
    file_system, path = storage_at("s3a://reports/in%20box/", settings.get)
    assert (file_system.region, path) == ("eu-west-1", "reports/in box")


def test_registry_reader_preserves_columns_and_raw_text(
    spark, tmp_path, either_file_size
):
    content = 'icao24,registration,icaoaircrafttype,op.name\n007512,\xa0n1 ,NA," a,\r\n""b"" "\n3e0713,,l1p\n'
    (tmp_path / "registry.csv").write_bytes(content.encode())
    registry_df = read_registry_csv(spark, str(tmp_path / "registry.csv"))
    assert registry_df.columns == [
        "reg_seq",
        "icao24",
        "registration",
        "icaoaircrafttype",
        "op.name",
    ]
    assert collect_sorted(registry_df) == [
        (1, "007512", "N1", None, ' a,\r\n"b" '),
        (2, "3e0713", None, "l1p", None),
    ]


def test_missing_registry_warns_and_invalid_registry_raises(spark, tmp_path, caplog):
    assert read_registry_csv(spark, str(tmp_path / "absent.csv")) is None
    assert "registry not found" in caplog.text
    write_tree(
        tmp_path,
        {"narrow.csv": b"registration,icao24\n", "torn.csv": b'registration\n"N1\n'},
    )
    with pytest.raises(ValueError, match="icaoaircrafttype"):
        read_registry_csv(spark, str(tmp_path / "narrow.csv"))
    with pytest.raises(ValueError, match="malformed"):
        read_registry_csv(spark, str(tmp_path / "torn.csv"))


def test_csv_output_has_header_and_empty_nulls_and_overwrites_previous_output(
    spark, tmp_path
):
    schema = "text string, n double, ts timestamp_ntz"
    write_table(
        create_small_table(spark, [("old", 1.0, None)], schema), str(tmp_path), "csv"
    )
    write_table(
        create_small_table(
            spark, [(' a "b",\r\n\\ ', None, NOON), (None, 0.1, None)], schema
        ),
        str(tmp_path),
        "csv",
    )
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        rows = list(csv.reader(csv_file))
    assert rows == [
        ["text", "n", "ts"],
        [' a "b",\r\n\\ ', "", "2024-03-05 12:00:00.000000"],
        ["", "0.1", ""],
    ]


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_tree(tmp_path, {"reports.csv": b"ID\n1\n"})
    for target in (tmp_path, tmp_path / "reports.csv"):
        with pytest.raises(FileExistsError, match="reports.csv"):
            write_table(spark.range(1), str(target))
    assert (tmp_path / "reports.csv").read_bytes() == b"ID\n1\n"
