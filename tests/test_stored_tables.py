"""Tests for idempotent writes and failure recovery in stored tables, and for job side outputs."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.made_up import make_report, make_reports_df
from trackspark import FeatureOptions, filesystem, scratch
from trackspark.plans import run_log, sql
from trackspark.plans.resumable import ResumableRun
from trackspark.plans.tracks import validate_reports
from trackspark.sources.batch_table import AppendTable, KeyedTable, PartitionLayout
from trackspark.sources.tables import (
    read_registry,
    read_table,
    create_small_table,
    table_path,
)
from trackspark.sources.versions import latest_version_path


def make_key_value_df(spark, *rows):
    return create_small_table(spark, rows, "value int, key string")


def modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_uncommitted_batch_is_ignored_and_committed_batch_is_not_rewritten(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_key_value_df(spark, (1, "a")))
    make_key_value_df(spark, (99, "left behind")).write.parquet(
        str(tmp_path / "batch_no=1")
    )
    assert table.read().collect() == [(1, "a")]
    table.append(make_key_value_df(spark, (2, "b")))
    table.append(make_key_value_df(spark, (3, "again")), batch=1)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_and_reduces_directories_scanned(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), PartitionLayout("value", "value div 2"), fan_in=2
    )
    for value in range(5):
        table.append(make_key_value_df(spark, (value, "a")))
    assert sorted(table.read().collect()) == [(value, "a") for value in range(5)]
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch_no=0-3",
        "batch_no=4",
    }
    assert (
        table.read([2]).collect()
        == table.read(near=make_key_value_df(spark, (2, "b"), (None, "b"))).collect()
        == [(2, "a")]
    )
    many_keys_df = spark.range(3, 3000).selectExpr("int(id) AS value")
    assert sorted(row.value for row in table.read(near=many_keys_df).collect()) == [
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("max_batches", [2, 32], ids=["with snapshots", "changes only"])
def test_keyed_table_replaces_all_rows_for_each_key(spark, tmp_path, max_batches):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_batches)
    table.replace(
        make_key_value_df(spark, (1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None))
    )
    table.replace(
        make_key_value_df(spark, (6, "a")),
        keys=make_key_value_df(spark, (0, "a"), (0, "b"), (0, None)),
    )
    assert sorted(table.read().collect()) == [(4, "c"), (5, None), (6, "a")]
    table.replace(make_key_value_df(spark, (7, "b"), (8, "c")))
    table.replace(make_key_value_df(spark, (9, "c")))
    assert sorted(table.read().collect()) == [(5, None), (6, "a"), (7, "b"), (9, "c")]


def test_resumed_run_reuses_completed_shards_and_publishes_only_on_completion(
    spark, odd_dir, tmp_path
):
    def run_job(n_shards=2, **advance_kwargs):
        reports_path = table_path(odd_dir, "position_reports")
        registry_df = read_registry(spark, odd_dir)
        run = ResumableRun(
            spark,
            reports_path,
            registry_df,
            str(tmp_path / "work"),
            str(tmp_path / "out"),
            n_shards=n_shards,
        )
        return run.advance(**advance_kwargs)

    assert run_job(max_shards=1) is None
    assert not (tmp_path / "out").exists()
    partial_run_mtimes = modification_times(tmp_path)
    make_key_value_df(spark, (1, "half written")).write.parquet(
        str(tmp_path / "work/blocks/batch_no=1")
    )

    assert_same_rows(
        run_job(), run_sql(sql.build_statement("flight_features"), odd_dir)
    )
    published_mtimes = modification_times(tmp_path)
    assert partial_run_mtimes.items() <= published_mtimes.items()
    assert run_job() is not None and modification_times(tmp_path) == published_mtimes
    with pytest.raises(ValueError, match="other arguments"):
        run_job(n_shards=3)


def test_failed_publish_keeps_previous_output_and_resume_rejects_changed_inputs(
    spark, tmp_path, monkeypatch
):
    reports_path = str(tmp_path / "reports")
    output_path = str(tmp_path / "out")
    original_touch = filesystem.touch
    make_reports_df(
        spark, [make_report("a", second, tail="N1") for second in range(3)]
    ).write.parquet(reports_path)

    def run_job(work_dir: str, aircraft_type: str):
        schema = "registration string, icao24 string, icaoaircrafttype string"
        options = FeatureOptions(min_rows=2)
        registry_df = create_small_table(spark, [("N1", "x", aircraft_type)], schema)
        return ResumableRun(
            spark,
            reports_path,
            registry_df,
            str(tmp_path / work_dir),
            output_path,
            options,
            n_shards=1,
        ).advance()

    def fail_on_publish(session, path):
        if "_published" in path:
            raise OSError("made-up failure")
        original_touch(session, path)

    run_job("first", "L1P")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(filesystem, "touch", fail_on_publish)
        run_job("second", "L2J")
    assert [
        row.icaoaircrafttype
        for row in spark.read.parquet(latest_version_path(spark, output_path)).collect()
    ] == ["L1P"]
    assert [row.icaoaircrafttype for row in run_job("second", "L2J").collect()] == [
        "L2J"
    ]
    with pytest.raises(ValueError, match="other arguments or inputs"):
        run_job("second", "H1T")
    make_reports_df(spark, [make_report("a", 9)]).write.mode("append").parquet(
        reports_path
    )
    with pytest.raises(ValueError, match="other arguments or inputs"):
        run_job("second", "L2J")


def test_validation_routes_every_report_to_fixes_or_quarantine(spark, tmp_path):
    rows = [
        make_report("a", 0, lat=91, lon=0),
        make_report("a", 0, lat=90, lon=-180),
        make_report(
            "a", 0, report_date="03/05/2024", report_time="12:00:00.0", lat=1, lon=1
        ),
        make_report(None, 0, report_time="no sync", lat="bad"),
        make_report("a", 0, report_time="no sync"),
        make_report("a", 1, lat=1),
    ]
    fixes_df = validate_reports(
        make_reports_df(spark, rows),
        str(tmp_path / "fixes"),
        str(tmp_path / "quarantine"),
    )
    assert [fix.seq for fix in fixes_df.collect()] == [1]
    quarantine_df = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .orderBy("seq")
        .select("seq", "lat", "reason")
    )
    expected_rows = [
        (0, "91", "bad_position"),
        (2, "1", "repeat"),
        (3, "bad", "no_id"),
        (4, None, "bad_time"),
    ]
    assert quarantine_df.collect() == [*expected_rows, (5, "1", "bad_position")]


def test_writes_json_and_csv_speedup_reports_from_run_log(spark, tmp_path):
    metrics = dict.fromkeys(
        ("processed_aircraft", "extracted_features", "files_processed"), 7
    )
    metrics |= dict.fromkeys(("read_time", "process_time", "post_time"), 1.0)
    for method, seconds in (
        ("cpu", 99.0),
        ("cpu", 9.0),
        ("GPU", 4.0),
        ("cpu_parallel", 8.0),
    ):
        run_log.log_run(
            spark, str(tmp_path), metrics | {"total_time": seconds}, 1, method, "small"
        )
    failure_columns = {"dataset_size": F.lit("large"), "error_text": F.lit("no device")}
    failed_run_df = (
        read_table(spark, str(tmp_path), "job_runs")
        .where("run_method = 'GPU'")
        .withColumns(failure_columns)
    )
    failed_run_df.write.mode("append").parquet(table_path(str(tmp_path), "job_runs"))

    run_log.speedup_report(spark, str(tmp_path), str(tmp_path / "json"))
    report = json.loads(
        "".join(part.read_text() for part in (tmp_path / "json").glob("*.json"))
    )
    assert (report["datasets_tested"], report["average_speedup"]) == (
        2,
        2.25,
    ) and report["report_time"]
    assert report["detailed_results"]["gpu"]["large"]["error"] == "no device"
    assert report["detailed_results"]["cpu"]["small"]["total_time"] == 9.0

    assert (
        run_log.parallel_speedup_table(spark, str(tmp_path), str(tmp_path / "csv"))
        .first()
        .speedup
        == 1.12
    )
    timings_df = spark.read.csv(str(tmp_path / "csv"), header=True).select(
        "mode", "time_sec", "rows"
    )
    assert sorted(timings_df.collect()) == [
        ("cpu", "9.0", "7"),
        ("cpu_parallel", "8.0", "7"),
    ]


def test_intermediate_results_use_shared_scratch_dir(spark):
    scratch_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert all(
        scratch_dir in path for path in scratch.stage_table(spark.range(3)).inputFiles()
    )
    assert scratch_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_context_exit_deletes_only_tables_staged_inside_it(spark):
    outer_df = scratch.stage_table(spark.range(3))
    with scratch.short_lived_stages():
        temp_files = (
            scratch.stage_table(outer_df).inputFiles()
            + scratch.checkpoint(outer_df).inputFiles()
        )
    assert temp_files and not any(filesystem.exists(spark, path) for path in temp_files)
    assert scratch.stage_table(outer_df).count() == 3
