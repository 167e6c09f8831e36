"""Tests that track jobs scale their task count with input size and return the same rows at any task count."""

from __future__ import annotations

import shutil
import uuid
from dataclasses import replace
from pkgutil import resolve_name

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.made_up import simulate_flight, make_report, make_reports_table
from trackspark.operators import cleaning, phases
from trackspark.operators.groups import HOT_ROWS_SETTING, SkewAwareGroups
from trackspark.operators.scans import position
from trackspark.options import CARRY_FILL, STANDARD, FeatureOptions
from trackspark.scratch import watched_stages
from trackspark.session import TASK_ROWS_SETTING
from trackspark.sources.tables import read_reports

N_AIRCRAFT, N_SECONDS, TASK_ROWS = 3, 1000, 100

JOBS = [
    "tracks:track_order_fallback",
    "block_extras:block_wind",
    "flights:flight_phases",
    "feature_reports:fill_variant_diff",
    "identity:registry_match_audit",
    "input_quality:cross_day_dedup_loss",
    "feature_reports:stage_funnel",
    "tracks:rejected_tracks",
    "feature_reports:approx_outlier_limits",
    "feature_reports:outlier_filter_fixpoint",
    "tracks:carry_filled_tracks",
    "tracks:clean_tracks",
]


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory) -> str:
    """Write synthetic flights with a dummy tail number and METAR, and return the data directory."""
    data_dir = tmp_path_factory.mktemp("fleet")
    aircraft_ids = [str(i) for i in range(N_AIRCRAFT)]
    flight_rows = (
        row
        for aircraft_id in aircraft_ids
        for row in simulate_flight(aircraft_id, range(N_SECONDS))
    )
    rows = [
        row | {"altitude": 3000, "tail": "N1", "metar": "24008KT"}
        for row in flight_rows
    ] + [make_report("short", 0)]
    pq.write_table(
        make_reports_table(
            rows + [make_report(aircraft_id, 86400) for aircraft_id in aircraft_ids]
        ),
        data_dir / "position_reports.parquet",
    )
    registry_row = {
        "reg_seq": 1,
        "registration": "N1",
        "icao24": "a",
        "icaoaircrafttype": "L2J",
    }
    pq.write_table(
        pa.Table.from_pylist([registry_row]), data_dir / "aircraft_registry.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_task_count_scales_with_report_count(spark, fleet_dir, configure, name):
    job = resolve_name(f"trackspark.plans.{name}")
    job_group = uuid.uuid4().hex
    tracker = spark.sparkContext.statusTracker()
    expected = job(spark, fleet_dir).toArrow()
    configure(TASK_ROWS_SETTING, TASK_ROWS)
    spark.sparkContext.setJobGroup(job_group, "")
    try:
        actual = job(spark, fleet_dir).toArrow()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert expected.num_rows
    assert_same_rows(actual, expected)
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    max_tasks = max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )
    assert max_tasks >= N_AIRCRAFT * N_SECONDS / TASK_ROWS


@pytest.mark.parametrize("shares_slices", [False, True])
def test_hot_group_slicing_bounds_partition_size(spark, configure, shares_slices):
    configure(HOT_ROWS_SETTING, 3)
    configure(TASK_ROWS_SETTING, 500)
    groups = SkewAwareGroups.of(
        spark.range(20_000).selectExpr("'a' AS key", "id"), "key"
    ).ordered_by("id")
    with watched_stages() as staged_dfs:
        numbered_df = (
            (groups.sharing_slices() if shares_slices else groups)
            .scan(n=position())
            .rows()
        )
    assert numbered_df.where("n = id").count() == 20_000
    assert (
        max(pq.read_table(file).num_rows for file in staged_dfs[0].inputFiles()) < 1200
    )


def test_hot_group_deduplication_bounds_partition_size(spark, configure):
    configure(HOT_ROWS_SETTING, 3)
    configure(TASK_ROWS_SETTING, 500)
    n_rows = 2500 * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows).selectExpr(
        "'a' AS key", "id", "if(id % 4 = 3, NULL, id - id % 4 div 2) AS clock"
    )
    deduplicated_df = (
        SkewAwareGroups.of(df, "key").keep_first(["key", "clock"], "id").rows()
    )
    partitions = (
        deduplicated_df.groupBy(F.spark_partition_id())
        .agg(F.collect_list("id").alias("ids"))
        .collect()
    )
    assert sorted(i for partition in partitions for i in partition.ids) == [
        i for i in range(n_rows) if i % 4 < 2 or i == 3
    ]
    assert max(len(partition.ids) for partition in partitions) < 500


def test_hot_leg_span_lookup_bounds_partition_size(spark, configure):
    configure(HOT_ROWS_SETTING, 3)
    configure(TASK_ROWS_SETTING, 1000)
    ts_expr = "TIMESTAMP_NTZ '2024-03-05 12:00:00' + id * INTERVAL 1 SECOND AS ts"
    fixes_df = spark.range(10_000).selectExpr(
        "'a' aircraft_id", "0 leg_index", ts_expr, "double(id) altitude", "1D speed"
    )
    with watched_stages() as staged_dfs:
        spans_df = phases._with_span_endpoints(
            SkewAwareGroups.of(fixes_df, "aircraft_id", "leg_index"), 30
        ).rows()
    is_correct = F.expr(
        "first_altitude = greatest(altitude - 30, 0) AND last_altitude = least(altitude + 30, 9999)"
    )
    partition_sizes = [
        size
        for _, size in spans_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(is_correct))
        .collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 1000
    (markers_df,) = (df for df in staged_dfs if "mark" in df.columns)
    assert max(pq.read_table(file).num_rows for file in markers_df.inputFiles()) < 2400


SKEWED_TRACK_JOBS = [
    "block_extras:block_wind",
    "identity:registry_match_audit",
    "feature_reports:approx_outlier_limits",
    "feature_reports:outlier_filter_fixpoint",
    "tracks:carry_filled_tracks",
    "tracks:clean_tracks",
]


class SortReached(Exception):
    """Raised to abort a job at its first sort. ``args`` holds the row count of each partition of the sort's input."""


@pytest.mark.parametrize("name", SKEWED_TRACK_JOBS)
def test_hot_track_is_repartitioned_before_first_sort(
    spark, fleet_dir, configure, monkeypatch, name
):
    def abort_at_sort(df, *_):
        raise SortReached(
            *(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())
        )

    rows_per_task = (
        N_AIRCRAFT * N_SECONDS // (2 * spark.sparkContext.defaultParallelism)
    )
    configure(HOT_ROWS_SETTING, 3)
    configure(TASK_ROWS_SETTING, rows_per_task)
    monkeypatch.setattr("trackspark.operators.groups.keep_first", abort_at_sort)
    with pytest.raises(SortReached) as exc_info:
        resolve_name(f"trackspark.plans.{name}")(spark, fleet_dir)
    partition_sizes = exc_info.value.args
    assert (
        sum(partition_sizes) == N_AIRCRAFT * (N_SECONDS + 1)
        and max(partition_sizes) < 2 * rows_per_task
    )


LONG_TRACK_JOBS = [
    "identity:registry_match_audit",
    "feature_reports:approx_outlier_limits",
    "feature_reports:outlier_filter_fixpoint",
    "tracks:carry_filled_tracks",
    "tracks:clean_tracks",
]


@pytest.fixture(scope="module")
def crowded_dir(spark, fleet_dir, tmp_path_factory) -> str:
    """Write long synthetic flights plus enough short ones that no flight reaches the average row count per core."""
    data_dir = tmp_path_factory.mktemp("crowded")
    n_short_flights = spark.sparkContext.defaultParallelism * N_SECONDS // 5
    flight_rows = [
        row
        for i in range(N_AIRCRAFT)
        for row in simulate_flight(str(i), range(N_SECONDS))
    ]
    interleaved_rows = [
        row for second in range(N_SECONDS) for row in flight_rows[second::N_SECONDS]
    ]
    rows = [
        row | {"altitude": None if n % 70 else n, "tail": "N1"}
        for n, row in enumerate(interleaved_rows)
    ]
    short_flight_rows = [
        make_report(f"short{i}", second)
        for i in range(n_short_flights)
        for second in range(5)
    ]
    pq.write_table(
        make_reports_table(rows + short_flight_rows),
        data_dir / "position_reports.parquet",
    )
    shutil.copy(f"{fleet_dir}/aircraft_registry.parquet", data_dir)
    return str(data_dir)


@pytest.mark.parametrize("name", LONG_TRACK_JOBS)
def test_oversized_track_is_not_sorted_in_single_task(
    spark, crowded_dir, configure, monkeypatch, name
):
    job = resolve_name(f"trackspark.plans.{name}")
    original_raw_tracks = cleaning.raw_tracks
    rows_per_task = 500
    partition_sizes = []

    def capture_partition_sizes(*args):
        tracks = original_raw_tracks(*args)
        partition_sizes.extend(
            size
            for _, size in tracks.whole.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return tracks

    expected = job(spark, crowded_dir).toArrow()
    configure(TASK_ROWS_SETTING, rows_per_task)
    monkeypatch.setattr("trackspark.operators.groups.NEVER_HOT_ROWS", 100)
    monkeypatch.setattr(cleaning, "raw_tracks", capture_partition_sizes)
    assert expected.num_rows
    assert_same_rows(job(spark, crowded_dir).toArrow(), expected)
    assert max(partition_sizes) < 2 * rows_per_task


FORWARD_FILL_JOBS = [
    "feature_reports:approx_outlier_limits",
    "feature_reports:outlier_filter_fixpoint",
    "tracks:carry_filled_tracks",
    "tracks:clean_tracks",
]


@pytest.mark.parametrize("name", FORWARD_FILL_JOBS)
def test_slice_summaries_are_joined_without_extra_sort(
    spark, fleet_dir, configure, monkeypatch, capsys, name
):
    job = resolve_name(f"trackspark.plans.{name}")
    original_method = SkewAwareGroups._carry_over_cuts
    plans = []

    def capture_plan(*args):
        df = original_method(*args)
        df.explain()
        plans.append(capsys.readouterr().out)
        return df

    expected = job(spark, fleet_dir).toArrow()
    configure(HOT_ROWS_SETTING, 500)
    configure(TASK_ROWS_SETTING, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    monkeypatch.setattr(SkewAwareGroups, "_carry_over_cuts", capture_plan)
    assert expected.num_rows
    assert_same_rows(job(spark, fleet_dir).toArrow(), expected)
    assert plans and not any(
        "Sort" in plan or "hashpartitioning" in plan for plan in plans
    )


def test_non_broadcast_summary_join_bounds_partition_size(
    spark, configure, monkeypatch
):
    configure(HOT_ROWS_SETTING, 3)
    configure(TASK_ROWS_SETTING, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("trackspark.operators.groups.MAX_BROADCAST_BYTES", 0)
    df = spark.range(20_000).selectExpr("string(id % 4) AS key", "id")
    numbered_df = SkewAwareGroups.of(df, "key").ordered_by("id").scan(n=position()).hot
    is_correct = F.expr("n = id div 4")
    partition_sizes = [
        size
        for _, size in numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(is_correct))
        .collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1200


def test_summary_count_is_bounded_by_slices_plus_hot_groups(spark, configure):
    configure(HOT_ROWS_SETTING, 3)
    configure(TASK_ROWS_SETTING, 2000)
    n_groups, n_rows = 40, 40_000
    groups = SkewAwareGroups.of(
        spark.range(n_rows).selectExpr(f"string(id % {n_groups}) AS key", "id"), "key"
    ).ordered_by("id")
    with watched_stages() as staged_dfs:
        numbered_df = groups.scan(n=position()).rows()
    assert numbered_df.where(f"n = id div {n_groups}").count() == n_rows
    sliced_df, summaries_df = staged_dfs
    assert (
        summaries_df.count() < sliced_df.select("_slice").distinct().count() + n_groups
    )


@pytest.mark.parametrize("n_groups", [1, 7])
def test_slices_are_evenly_distributed_across_tasks(spark, configure, n_groups):
    configure(HOT_ROWS_SETTING, 3)
    configure(TASK_ROWS_SETTING, 1000)
    groups = SkewAwareGroups.of(
        spark.range(40_000).selectExpr(f"string(id % {n_groups}) AS key", "id"), "key"
    ).ordered_by("id")
    with watched_stages() as staged_dfs:
        groups.scan(n=position())
    slices_per_task = [
        len(pq.read_table(file)["_slice"].unique())
        for file in staged_dfs[0].inputFiles()
    ]
    assert (
        len(slices_per_task) >= 40 and max(slices_per_task) - min(slices_per_task) <= 1
    )


def test_long_tracks_from_single_file_are_repartitioned_before_first_sort(
    spark, fleet_dir, configure, monkeypatch
):
    def abort_at_sort(df, *_):
        raise SortReached(
            *(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())
        )

    n_rows = N_AIRCRAFT * (N_SECONDS + 1)
    rows_per_task = n_rows // spark.sparkContext.defaultParallelism + 1
    configure(HOT_ROWS_SETTING, 3)
    configure(TASK_ROWS_SETTING, rows_per_task)
    monkeypatch.setattr("trackspark.operators.groups.keep_first", abort_at_sort)
    with pytest.raises(SortReached) as exc_info:
        resolve_name("trackspark.plans.tracks:clean_tracks")(spark, fleet_dir)
    partition_sizes = exc_info.value.args
    assert sum(partition_sizes) == n_rows and max(partition_sizes) <= 2 * rows_per_task


@pytest.mark.parametrize(
    "key_type, n_named", [("string", 1000), ("bigint", 1000), ("string", 2)]
)
def test_task_sized_groups_do_not_cause_partition_skew(
    spark, configure, monkeypatch, key_type, n_named
):
    configure(HOT_ROWS_SETTING, 500)
    configure(TASK_ROWS_SETTING, 500)
    monkeypatch.setattr("trackspark.operators.groups.MAX_NAMED_GROUPS", n_named)
    group_start_expr = "id - id % if(id < 2000, 1000, 500)"
    df = spark.range(30_000).selectExpr(f"{key_type}({group_start_expr}) AS key", "id")
    groups = SkewAwareGroups.of(df, "key")
    assert (
        max(
            size
            for _, size in groups.whole.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 1000
    )
    assert groups.n_hot_rows == groups.hot.count() < 10_000
    numbered_df = groups.ordered_by("id").scan(n=position()).rows()
    assert numbered_df.groupBy(
        F.expr(f"n = id - ({group_start_expr})")
    ).count().collect() == [(True, 30_000)]


def write_long_text_flights(data_dir, n_aircraft: int, n_texts: int) -> str:
    """Write synthetic flights with 4,000 reports in total. The first ``n_texts`` reports per flight have a long METAR."""
    flights = (
        enumerate(simulate_flight(str(i), range(4000 // n_aircraft)))
        for i in range(n_aircraft)
    )
    rows = [
        row | {"metar": "24008KT " * 320 if n < n_texts else None}
        for flight in flights
        for n, row in flight
    ]
    pq.write_table(make_reports_table(rows), data_dir / "position_reports.parquet")
    return str(data_dir)


def assert_text_not_skewed(
    spark, configure, data_dir: str, options: FeatureOptions
) -> None:
    """Assert that no task in the final sort holds over 1 MB of the 10 MB of text and that the points are unchanged."""
    reports_df = read_reports(spark, data_dir)
    options = replace(options, min_rows=10)
    expected = cleaning.clean_points(reports_df, options).rows().toArrow()
    configure(HOT_ROWS_SETTING, 2000)
    configure(TASK_ROWS_SETTING, 2000)
    with watched_stages() as staged_dfs:
        points = cleaning.clean_points(reports_df, options)
    partition_sizes = [
        size
        for _, size in points.whole.groupBy(F.spark_partition_id()).count().collect()
    ]
    sorted_slice_dfs = (df for df in staged_dfs if "point_index" in df.columns)
    partition_sizes += [
        pq.read_table(file).num_rows
        for df in sorted_slice_dfs
        for file in df.inputFiles()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 400
    assert_same_rows(points.rows().toArrow(), expected)


@pytest.mark.parametrize("n_aircraft", [1, 100])
def test_long_text_reduces_rows_per_sort_task(spark, configure, tmp_path, n_aircraft):
    assert_text_not_skewed(
        spark,
        configure,
        write_long_text_flights(tmp_path, n_aircraft, n_texts=4000),
        CARRY_FILL,
    )


@pytest.mark.parametrize("n_aircraft", [1, 100])
def test_filling_nulls_with_long_text_reduces_rows_per_sort_task(
    spark, configure, tmp_path, n_aircraft
):
    assert_text_not_skewed(
        spark,
        configure,
        write_long_text_flights(tmp_path, n_aircraft, n_texts=1),
        STANDARD,
    )
