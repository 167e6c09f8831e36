"""Compare jobs that can be expressed in SQL with their reference queries, on sample and edge-case tables."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, run_sql
from trackspark.operators.groups import HOT_ROWS_SETTING
from trackspark.plans import (
    airspace,
    archive,
    block_extras,
    feature_reports,
    features,
    flights,
    identity,
    input_quality,
    outages,
    resumable,
    run_log,
    sql,
    stored_tracks,
    tracks,
)

# Together, these jobs cover every order-dependent operator in the library.
ORDERED_JOBS = [
    features.flight_features,
    tracks.clean_tracks,
    tracks.carry_filled_tracks,
    tracks.track_order_fallback,
    tracks.time_weighted_fill,
    tracks.valid_fixes,
    block_extras.valid_point_distance,
    input_quality.arrival_disorder,
    identity.tail_history,
    flights.flight_legs,
    flights.leg_block_features,
    flights.leg_turning,
    flights.flight_phases,
    flights.resampled_tracks,
    flights.position_jumps,
    airspace.traffic_density_grid,
    airspace.close_encounters,
    stored_tracks.track_store,
    outages.receiver_outages,
]
SAMPLE_JOBS = [
    features.flight_features,
    identity.address_label_audit,
    flights.flight_legs,
    flights.flight_phases,
    airspace.close_encounters,
    run_log.speedup_report,
    archive.expire_old_reports,
]
COMPOSED_SQL = {
    features.flight_features_dated_dedup: sql.FLIGHT_FEATURES_DATED_DEDUP,
    resumable.resumable_feature_run: sql.build_statement("flight_features"),
    archive.expire_old_reports: sql.UNEXPIRED_FEATURES,
    feature_reports.parameter_sweep: sql.PARAMETER_SWEEP,
}


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def assert_job_matches_sql(job, spark, data_dir):
    expected = run_sql(
        COMPOSED_SQL.get(job) or sql.build_statement(job.__name__), data_dir
    )
    assert expected.num_rows > 0
    angle_columns = ("heading", "lon") if job is tracks.time_weighted_fill else ()
    assert_same_rows(job(spark, data_dir), expected, angle_columns)


@parametrize_jobs(SAMPLE_JOBS)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_job_matches_sql(job, spark, sample_dir)


@parametrize_jobs(ORDERED_JOBS)
def test_job_matches_sql_when_skewed_groups_are_split(spark, odd_dir, configure, job):
    configure(HOT_ROWS_SETTING, 12)
    assert_job_matches_sql(job, spark, odd_dir)
