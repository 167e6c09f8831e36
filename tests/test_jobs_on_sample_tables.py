"""Tests for jobs with no SQL equivalent, run on the sample tables and checked against SQL-derived blocks and fixes."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import run_sql
from tests.made_up import make_reports_df
from trackspark.learning import aircraft_types, anomalies, flight_styles, routes
from trackspark.plans import feature_reports, flights, sql


@pytest.fixture(scope="module")
def stated(sample_dir):
    """Return a function that runs a named SQL statement and indexes its rows by the given key columns."""

    def get_rows_by_key(name: str, *key_cols: str) -> dict[tuple, dict]:
        key_cols, table = key_cols or ("aircraft_id", "sample_index"), run_sql(
            sql.build_statement(name), sample_dir
        )
        return {
            tuple(row[column] for column in key_cols): row for row in table.to_pylist()
        }

    return get_rows_by_key


def test_classifier_predicts_a_training_label_for_every_feature_block(
    spark, sample_dir, stated
):
    rows = aircraft_types.aircraft_type_classifier(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(stated("flight_features"))
    assert all(row.held_out == (row.aircraft_id[-1] in "789") for row in rows)
    training_labels = {row.icaoaircrafttype for row in rows if not row.held_out} - {
        "UNKNOWN"
    }
    assert {row.predicted_type for row in rows} <= training_labels


def test_type_is_inferred_for_every_aircraft(spark, sample_dir, stated):
    rows = aircraft_types.infer_aircraft_types(spark, sample_dir).collect()
    assert dict(row[:2] for row in rows) == Counter(
        aircraft for aircraft, _ in stated("flight_features")
    )
    assert {row.inferred_type for row in rows} <= {
        row.listed_type for row in rows if not row.held_out
    } - {None}


def test_all_blocks_are_scored_and_anomaly_rate_is_low(spark, sample_dir, stated):
    rows = anomalies.anomalous_blocks(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(stated("flight_features"))
    assert 0 < sum(row.is_anomalous for row in rows) < 0.1 * len(rows)


def test_nearest_neighbours_and_clusters_cover_all_blocks_with_non_null_distance(
    spark, sample_dir, stated
):
    blocks = {
        key: row
        for key, row in stated("flight_features_no_registry").items()
        if row["distance"] is not None
    }
    points = np.array(
        [
            (b["mean_speed"], b["mean_changeofheading"], np.log1p(b["distance"]))
            for b in blocks.values()
        ]
    )
    points, aircraft_ids = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), np.array([key[0] for key in blocks])
    distances = defaultdict(list)
    for row in sorted(flight_styles.similar_blocks(spark, sample_dir).collect()):
        distances[row[:2]].append(row.separation)
    for key, point in zip(blocks, points):
        assert distances[key] == pytest.approx(
            np.sort(np.linalg.norm(points[aircraft_ids != key[0]] - point, axis=1))[:5]
        )

    clusters = {
        row[:2]: row.cluster_id
        for row in flight_styles.flight_regime_clusters(spark, sample_dir).collect()
    }
    labels = np.array([clusters.pop(key) for key in blocks])
    inertia = sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )
    assert not clusters and inertia < 0.4 * (points**2).sum()


def test_duration_outlier_filters_match_reference_per_aircraft(
    spark, sample_dir, stated
):
    durations = defaultdict(list)
    for (aircraft, _), block in sorted(stated("block_features").items()):
        durations[aircraft].append(block["duration"])
    fixpoint_df = feature_reports.outlier_filter_fixpoint(spark, sample_dir)
    removal_rounds = [row.removed_in_round for row in sorted(fixpoint_df.collect())]
    assert removal_rounds == [
        n
        for values in durations.values()
        for n in brute_force.iterative_duration_filter(values)[0]
    ]
    limits = {
        row.aircraft_id: row
        for row in feature_reports.approx_outlier_limits(spark, sample_dir).collect()
    }
    for aircraft, values in durations.items():
        assert (
            limits[aircraft].approx_median
            in sorted(values)[(len(values) - 1) // 2 : len(values) // 2 + 1]
        )
        assert limits[aircraft].n_kept == sum(
            duration <= limits[aircraft].duration_limit for duration in values
        )


def test_leg_simplification_keeps_endpoints_and_drops_most_fixes(
    spark, sample_dir, stated
):
    retained = {
        (row.aircraft_id, row.ts)
        for row in flights.simplified_legs(spark, sample_dir).collect()
    }
    endpoints = {
        *stated("flight_legs", "aircraft_id", "start_time"),
        *stated("flight_legs", "aircraft_id", "end_time"),
    }
    fixes = set(stated("valid_fixes", "aircraft_id", "ts"))
    assert endpoints < retained < fixes and len(retained) < 0.2 * len(fixes)


def test_smoothing_covers_every_fix_and_flags_zero_coordinates_as_outliers(
    spark, sample_dir, stated
):
    rows = {
        (row.aircraft_id, row.ts): row
        for row in flights.smoothed_tracks(spark, sample_dir).collect()
    }
    fixes = stated("valid_fixes", "aircraft_id", "ts")
    origin_keys = [key for key, fix in fixes.items() if fix["lat"] == fix["lon"] == 0]
    assert (
        rows.keys() == fixes.keys()
        and origin_keys
        and all(rows[key].is_stray for key in origin_keys)
    )
    assert sum(row.is_stray for row in rows.values()) < 0.02 * len(rows)


def test_every_flight_is_classified_and_route_counts_are_consistent(
    spark, sample_dir, stated
):
    rows = routes.route_patterns(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        stated("flight_legs", "aircraft_id", "leg_index")
    )
    route_sizes = Counter(row.route_id for row in rows if row.route_id is not None)
    assert route_sizes and all(
        row.kind and row.route_flights == route_sizes.get(row.route_id) for row in rows
    )


@pytest.mark.parametrize(
    "job",
    [routes.route_patterns, flights.simplified_legs],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    make_reports_df(spark, []).write.parquet(str(tmp_path / "position_reports.parquet"))
    assert job(spark, str(tmp_path)).isEmpty()
