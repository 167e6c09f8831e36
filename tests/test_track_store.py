"""Tests for feature extraction and lookups on the bucketed track store."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.made_up import make_report, make_reports_df
from trackspark import DATED_DEDUP, FeatureOptions
from trackspark.operators.groups import HOT_ROWS_SETTING
from trackspark.plans import sql
from trackspark.plans.stored_tracks import TrackStore
from trackspark.session import TASK_ROWS_SETTING
from trackspark.sources.tables import read_registry, read_reports


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory) -> TrackStore:
    return TrackStore.build(
        read_reports(spark, odd_dir),
        str(tmp_path_factory.mktemp("store") / "it's a store"),
    )


def test_store_matches_results_from_raw_reports(spark, odd_dir, store):
    assert_same_rows(
        store.reports(), run_sql(sql.build_statement("dedup_reports"), odd_dir)
    )
    features_sql = sql.build_statement(
        "flight_features", settings="SELECT 40 AS min_rows, 7 AS sample_size"
    )
    assert_same_rows(
        store.features(read_registry(spark, odd_dir), FeatureOptions(40, 7)),
        run_sql(features_sql, odd_dir),
    )
    assert spark.catalog.listTables() == []
    with pytest.raises(ValueError, match="by_date"):
        store.blocks(DATED_DEDUP)


def test_block_extraction_runs_single_job_without_count_or_shuffle(spark, store):
    spark.sparkContext.setJobGroup("blocks from the store", "")
    try:
        blocks_df = store.blocks()
        assert blocks_df.collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                "blocks from the store"
            )
        )
        == 1
    )
    plan = blocks_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan and "metar" not in plan


def test_rebuild_replaces_rows_and_lookup_reads_single_bucket(
    spark, tmp_path, configure
):
    assert (
        TrackStore.build(make_reports_df(spark, []), str(tmp_path)).blocks().isEmpty()
    )
    configure(HOT_ROWS_SETTING, 10)
    rows = [
        make_report(str(aircraft_id), second)
        for second in (2, 1, 1)
        for aircraft_id in range(40)
    ]
    TrackStore.build(
        make_reports_df(
            spark, rows + [make_report("long", second % 15) for second in range(20)]
        ),
        str(tmp_path),
    )
    store = TrackStore(spark, str(tmp_path))
    assert dict(store.catalogue().groupBy("n_reports").count().collect()) == {
        2: 40,
        15: 1,
    }
    assert [row.seq for row in store.track("long").collect()] == list(range(120, 135))

    bucket_files = list(tmp_path.glob("v2/tracks/*.parquet"))
    other_bucket_files = [
        path
        for path in bucket_files
        if "7" not in pq.read_table(path)["aircraft_id"].to_pylist()
    ]
    assert len(other_bucket_files) == len(bucket_files) - 1
    # Deliberately corrupt the other buckets so the lookup fails if it reads any of them.
    for path in other_bucket_files:
        path.write_bytes(b"no longer Parquet")
    assert [
        row.seq for row in TrackStore(spark, str(tmp_path)).track("7").collect()
    ] == [7, 47]


def test_bucket_count_scales_with_report_count(spark, tmp_path, configure):
    configure(TASK_ROWS_SETTING, 50)
    n_reports = 150 * spark.sparkContext.defaultParallelism
    TrackStore.build(
        make_reports_df(
            spark,
            [make_report(str(aircraft_id), 0) for aircraft_id in range(n_reports)],
        ),
        str(tmp_path),
    )
    bucket_sizes = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("v*/tracks/*.parquet")
    ]
    assert sum(bucket_sizes) == n_reports and max(bucket_sizes) < 100
