"""Tests for expiring old reports and vacuuming superseded batches."""

from __future__ import annotations

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.made_up import make_report, make_reports_df
from trackspark import FeatureOptions
from trackspark.plans.archive import ReportArchive
from trackspark.sources.batch_table import AppendTable, KeyedTable
from trackspark.sources.tables import create_small_table

SECONDS_PER_DAY = 86400


def get_disk_usage(directory) -> int:
    return sum(path.stat().st_size for path in directory.rglob("*") if path.is_file())


def list_batch_partitions(table_dir) -> list[str]:
    return sorted(
        path.name.removeprefix("batch_no=") for path in table_dir.glob("batch_no=*")
    )


def test_disk_usage_stays_proportional_to_live_rows_over_100_batches(spark, tmp_path):
    def make_batch_df(batch_no: int):
        return spark.range(500, numPartitions=1).select(
            "id", F.sha(F.concat_ws(" ", "id", F.lit(batch_no))).alias("text")
        )

    append_table = AppendTable(spark, str(tmp_path / "growing"), fan_in=4)
    keyed_table = KeyedTable(spark, str(tmp_path / "rewritten"), ["id"])
    make_batch_df(0).write.parquet(str(tmp_path / "one"))
    for batch_no in range(100):
        append_table.append(make_batch_df(batch_no))
        keyed_table.replace(make_batch_df(batch_no))
        assert append_table.free_superseded() == keyed_table.free_superseded() == []
        assert get_disk_usage(tmp_path / "growing") < 1.3 * (
            batch_no + 1
        ) * get_disk_usage(tmp_path / "one")
        assert get_disk_usage(tmp_path / "rewritten") < 4.5 * get_disk_usage(
            tmp_path / "one"
        )
    assert (
        append_table.read().distinct().count() == append_table.read().count() == 50_000
    )
    assert sorted(keyed_table.read().collect()) == make_batch_df(99).collect()


def test_vacuum_reports_but_does_not_delete_directories_from_previous_run(
    spark, tmp_path
):
    original_table = AppendTable(spark, str(tmp_path / "original"), fan_in=3)
    original_table.append(spark.range(1))
    shutil.copytree(tmp_path / "original", tmp_path / "inherited")
    (tmp_path / "inherited/batch_no=notes").mkdir()
    table = AppendTable(spark, str(tmp_path / "inherited"), fan_in=3)
    for batch_no in (1, 2, 3):
        table.append(spark.range(batch_no, batch_no + 1))
    assert table.free_superseded() == [str(tmp_path / "inherited/batch_no=0")]
    assert list_batch_partitions(tmp_path / "inherited") == ["0", "0-2", "3", "notes"]
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]


def test_expire_recomputes_only_affected_aircraft_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def collect_blocks() -> list[tuple]:
        return sorted(
            archive.features()
            .select("aircraft_id", "sample_index", "mean_speed")
            .collect()
        )

    rows = [
        make_report("echo", SECONDS_PER_DAY * day + second, speed=day)
        for day in (0, 1)
        for second in range(4)
    ]
    rows += [
        make_report("short", second, speed=7)
        for second in (0, 1, SECONDS_PER_DAY + 2, SECONDS_PER_DAY + 3)
    ]
    rows += [
        make_report("recent", 2 * SECONDS_PER_DAY + second, speed=9)
        for second in range(4)
    ]
    rows += [
        make_report(None, 0),
        make_report("odd", 0, report_date=None),
        make_report("odd", 1, report_date="2024-02-30"),
    ]
    registry_df = create_small_table(
        spark, [], "registration string, icao24 string, icaoaircrafttype string"
    )
    archive = ReportArchive(
        spark, str(tmp_path), registry_df, FeatureOptions(min_rows=4, sample_size=4)
    )
    archive.add(make_reports_df(spark, rows), delivery=0)
    assert collect_blocks() == [("echo", 0, 0), ("recent", 0, 9), ("short", 0, 7)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AppendTable, "drop_parts_below", lambda *_: 1 / 0)
        archive.expire(date(2024, 3, 6))
    for cutoff in (date(2024, 3, 1), date(2024, 3, 6)):
        archive.expire(cutoff)
        assert collect_blocks() == [("echo", 0, 1), ("recent", 0, 9)]
    assert list_batch_partitions(tmp_path / "features") == ["0", "1", "2"]
    assert set(
        pq.read_table(tmp_path / "features/batch_no=1")["aircraft_id"].to_pylist()
    ) == {"echo", "short"}

    assert archive.free_space() == []
    n_rows_on_disk = sum(
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "reports").rglob("*.parquet")
    )
    assert n_rows_on_disk == archive.reports().count() == 12 and list_batch_partitions(
        tmp_path / "features"
    ) == ["3"]
    late_rows = [
        make_report("short", second, seq=100 + second, speed=9)
        for second in (5, SECONDS_PER_DAY + 4, SECONDS_PER_DAY + 5)
    ]
    archive.add(make_reports_df(spark, late_rows), delivery=1)
    assert collect_blocks() == [("echo", 0, 1), ("recent", 0, 9), ("short", 0, 8)]
