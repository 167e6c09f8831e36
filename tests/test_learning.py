"""Tests for the ML models, using held-out aircraft and synthetic flights with known ground truth."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import (
    simulate_flight,
    make_report,
    make_reports_df,
    make_reports_table,
)
from trackspark.learning import (
    aircraft_types,
    anomalies,
    flight_styles,
    forecast,
    routes,
)
from trackspark.learning.holdout import held_out
from trackspark.operators.outlines import cluster_outlines
from trackspark.operators.smoothing import smooth_legs
from trackspark.scratch import stage_table
from trackspark.sources.tables import read_reports, create_small_table
from trackspark.sources.versions import latest_version_path

BLOCK_SCHEMA = (
    "aircraft_id string, sample_index bigint, icaoaircrafttype string,"
    " duration double, mean_speed double, mean_changeofheading double, distance double"
)


@pytest.fixture(scope="module")
def blocks(spark, data_root):
    return aircraft_types.load_labelled_blocks(spark, f"{data_root}/sf0.1")


def accuracy_gain_over_baseline(rows, label_col, prediction_col):
    majority_class = statistics.mode(row[label_col] for row in rows if not row.held_out)
    holdout_rows = [row for row in rows if row.held_out]
    assert len({row.aircraft_id for row in holdout_rows}) >= 40
    return statistics.mean(
        (row[prediction_col] == row[label_col]) - (majority_class == row[label_col])
        for row in holdout_rows
    )


def test_block_classifier_beats_baseline_without_label_leakage(spark, blocks, tmp_path):
    predictions = aircraft_types.classify_blocks(blocks, str(tmp_path / "first"))
    labelled = predictions.where("icaoaircrafttype != 'UNKNOWN'").collect()
    assert (
        accuracy_gain_over_baseline(labelled, "icaoaircrafttype", "predicted_type")
        >= 0.10
    )
    assert (
        predictions.where(
            "confidence BETWEEN 0 AND 1 AND predicted_type != 'UNKNOWN'"
        ).count()
        == blocks.count()
    )
    is_correct = [
        row.icaoaircrafttype == row.predicted_type for row in labelled if row.held_out
    ]
    assert spark.read.json(
        str(tmp_path / "first/accuracy")
    ).first().accuracy == pytest.approx(statistics.mean(is_correct))

    relabelled = blocks.withColumn(
        "icaoaircrafttype", F.when(held_out(), "X").otherwise(F.col("icaoaircrafttype"))
    )
    retrained_predictions = aircraft_types.classify_blocks(
        relabelled.repartition(3), str(tmp_path / "second")
    )
    assert_same_rows(
        retrained_predictions.drop("icaoaircrafttype"),
        predictions.drop("icaoaircrafttype"),
    )


def test_aircraft_type_inference_beats_baseline(blocks, tmp_path):
    aircraft = aircraft_types.infer_types(blocks, str(tmp_path / "model")).collect()
    assert sum(row.n_blocks for row in aircraft) == blocks.count() and all(
        row.inferred_type for row in aircraft
    )
    assert (
        accuracy_gain_over_baseline(
            [row for row in aircraft if row.listed_type], "listed_type", "inferred_type"
        )
        >= 0.15
    )


def test_type_models_handle_single_class_and_empty_training_sets(spark, tmp_path):
    labels = [("1", "L1P"), ("1", "UNKNOWN"), ("2", "L1P"), ("2", "L2J"), ("7", "H1T")]
    features = create_small_table(
        spark,
        [(name, 0, label, 0.0, 90.0, 1.0, None) for name, label in labels],
        BLOCK_SCHEMA,
    )
    actual = sorted(
        aircraft_types.infer_types(features, str(tmp_path / "model")).collect()
    )
    assert actual == [
        ("1", 1, "L1P", False, "L1P"),
        ("2", 1, None, False, "L1P"),
        ("7", 1, "H1T", True, "L1P"),
    ]
    untrained_predictions = aircraft_types.classify_blocks(
        features.where(held_out()), str(tmp_path / "none")
    )
    assert untrained_predictions.collect() == [("7", 0, "H1T", True, None, None)]


def test_retraining_learns_all_labels_and_saves_new_model_version(spark, tmp_path):
    rows = [
        (f"{n}-{copy}", 0, f"T{n:03}", 99.0, 90.0, 1.0, 5.0)
        for n in range(299)
        for copy in range(9)
    ]
    rare_class_rows = [
        (f"rare-{copy}", 0, "rarest", 99.0, 900.0, 80.0, 50.0) for copy in range(8)
    ]
    aircraft_types.train_type_model(
        create_small_table(spark, rows[:20], BLOCK_SCHEMA),
        "icaoaircrafttype",
        str(tmp_path),
    )
    df = create_small_table(spark, rows + rare_class_rows, BLOCK_SCHEMA)
    model = aircraft_types.train_type_model(df, "icaoaircrafttype", str(tmp_path))
    assert len(model.stages[1].getLabels()) == 300 and latest_version_path(
        spark, str(tmp_path)
    ).endswith("/v2")
    assert (
        aircraft_types.predict_types(df.where("mean_speed = 900"), model)
        .first()
        .predicted_type
        == "rarest"
    )


def test_regime_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, blocks, tmp_path
):
    clustered = flight_styles.cluster_regimes(blocks, str(tmp_path / "model"))
    rows = clustered.join(blocks, ["aircraft_id", "sample_index"]).collect()
    assert len(rows) == blocks.where("distance IS NOT NULL").count()
    points = np.array(
        [
            (row.mean_speed, row.mean_changeofheading, np.log1p(row.distance))
            for row in rows
        ]
    )
    points, clusters = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row.cluster_id for row in rows]
    )
    distances = np.array(
        [
            np.linalg.norm(points - points[clusters == n].mean(axis=0), axis=1)
            for n in range(6)
        ]
    )
    assigned_distances = distances[clusters, np.arange(len(rows))]
    assert [row.centre_distance for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=0)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.4 * (points**2).sum()

    saved_model = flight_styles.RegimeModel.load(spark, str(tmp_path / "model"))
    assignments = saved_model.assign(flight_styles.extract_style_features(blocks)).drop(
        *flight_styles.STYLE_FEATURES
    )
    assert_same_rows(assignments, clustered.drop("centre_distance"))


def test_flight_styles_handle_identical_blocks_and_empty_input(spark, tmp_path):
    identical_df = create_small_table(
        spark, [(name, 0, "L1P", 99.0, 0.1, 0.7, 5.0) for name in "abc"], BLOCK_SCHEMA
    )
    assert {
        row[2:]
        for row in flight_styles.cluster_regimes(
            identical_df, str(tmp_path / "model")
        ).collect()
    } == {(0, 0.0)}
    assert [
        row.separation for row in flight_styles.find_similar(identical_df).collect()
    ] == [0.0] * 6
    assert flight_styles.cluster_regimes(
        identical_df.limit(0), str(tmp_path / "none")
    ).isEmpty()
    assert flight_styles.find_similar(identical_df.limit(0)).isEmpty()


def test_forecast_generalises_to_held_out_aircraft(spark, sample_dir, tmp_path):
    holdout_rows = (
        forecast.position_forecast(spark, sample_dir, str(tmp_path / "model"))
        .where("held_out")
        .collect()
    )
    assert len(holdout_rows) >= 500
    assert (
        statistics.median(row.error_m for row in holdout_rows)
        <= statistics.median(row.moved_m for row in holdout_rows) / 3
    )
    assert (
        tuple(row.term for row in spark.read.parquet(str(tmp_path / "model")).collect())
        == forecast.TERMS
    )


def test_forecast_learns_turns_despite_outliers(spark, tmp_path):
    rows = [
        row
        for n in range(1, 6)
        for row in simulate_flight(str(n), range(0, 600, 5), turn_rate=n - 3.5)
    ]
    rows += [
        make_report("1", second, seq=-second, lat=0, lon=0, altitude=0)
        for second in (100, 300)
    ]
    rows += simulate_flight(
        "7", [0, 10, 20, 30, 40, 110, 120, 130, 140, 200], turn_rate=0
    )
    rows += [make_report("7", 120, seq=-1, lat=0, lon=0, altitude=0)]
    rows += simulate_flight("8", range(0, 100, 5), turn_rate=2)
    pq.write_table(make_reports_table(rows), tmp_path / "position_reports.parquet")
    straight, turning = sorted(
        forecast.position_forecast(spark, str(tmp_path)).where("held_out").collect()
    )
    assert (straight.grid_time.minute, straight.grid_time.second) == (2, 20)
    assert straight.moved_m == pytest.approx(60 * 120 * 1852 / 3600, rel=0.01)
    assert max(straight.error_m, turning.error_m) < 0.02 * turning.moved_m


def test_anomalies_are_scored_against_per_type_baselines(spark):
    rng = random.Random(9)

    def make_block(name, label, speed, turning=1.0, detour=1.0):
        return (
            name,
            0,
            label,
            100.0,
            speed,
            turning * rng.uniform(0.5, 1.5),
            speed * 51.4 * detour,
        )

    speeds = {"L1P": 100, "L2J": 450}
    inliers = [
        make_block(f"{label}{n}", label, rng.gauss(speeds[label], 8))
        for label in speeds
        for n in range(80)
    ]
    inliers += [
        make_block("rare", "G1P", 450.0),
        ("blank", 0, "L1P", 0.0, 100.0, 1.0, None),
    ]
    outliers = [
        make_block("fast", "L1P", 450.0),
        make_block("wild", "L2J", 450.0, turning=60),
        make_block("jumpy", "L1P", 100.0, detour=9),
    ]
    df = create_small_table(spark, inliers + outliers, BLOCK_SCHEMA)
    scored = {
        row.aircraft_id: row
        for row in anomalies.score_blocks(df, anomalies.fit_baselines(df)).collect()
    }
    flagged = {name: row.main_cause for name, row in scored.items() if row.is_anomalous}
    assert flagged == {"fast": "speed", "wild": "turning", "jumpy": "path_mismatch"}
    assert (len(scored), scored["rare"].type_share, scored["fast"].type_share) == (
        165,
        1 / 6,
        83 / 88,
    )


def test_routes_group_flights_by_shape_and_direction(spark):
    rng = random.Random(10)
    patterns = {
        "departure east": {"heading": 90, "climb_rate": 12},
        "departure north": {"heading": 20, "climb_rate": 12},
        "arrival": {"heading": 270, "lon": 8.24, "climb_rate": -12},
        "transit": {"heading": 90},
        "transit back": {"heading": 270, "lon": 8.24},
        "circuit": {"heading": 0, "turn_rate": 2.4},
    }
    rows = [
        make_report("arrival/0", 101, lat=0, lon=0),
        *simulate_flight("lone/0", range(0, 300, 2), lat=-20),
        *simulate_flight("hop/0", range(9)),
    ]
    for name, pattern in patterns.items():
        for n in range(6):
            jittered = pattern | {
                "heading": pattern["heading"] + rng.uniform(-2, 2),
                "speed": rng.uniform(112, 128),
            }
            # One flight on each straight route has a coverage gap spanning a third of its track.
            seconds = [
                second
                for second in range(0, 300, 2)
                if n != 5 or name == "circuit" or not 90 < second < 200
            ]
            rows += simulate_flight(
                f"{name}/{n}", seconds, lat=46 + rng.uniform(-0.003, 0.003), **jittered
            )
    actual = routes.find_routes(
        routes.build_flight_outlines(smooth_legs(make_reports_df(spark, rows)))
    ).collect()

    groups = Counter(
        (row.aircraft_id.split("/")[0], row.kind, row.route_flights, row.route_id)
        for row in actual
    )
    expected = {(name, name.split()[0], 6): 6 for name in patterns}
    expected |= {("lone", "transit", None): 1, ("hop", "fragment", None): 1}
    assert {key[:3]: count for key, count in groups.items()} == expected


def brute_force_groups(flights: list) -> set[frozenset[int]]:
    """Return the connected components of the all-pairs flight similarity graph as sets of row indices."""
    outlines, tolerances = (
        np.array([flight[name] for flight in flights])
        for name in ("outline", "tolerance_m")
    )
    kinds = np.array([flight.kind for flight in flights])
    edges = []
    for n, outline in enumerate(outlines):
        is_similar = np.linalg.norm(outlines - outline, axis=2).mean(
            axis=1
        ) <= np.maximum(tolerances, tolerances[n])
        edges += [
            (n, int(neighbour))
            for neighbour in np.flatnonzero(is_similar & (kinds == kinds[n]))
        ]
    return labels_to_groups(brute_force.components(edges))


def labels_to_groups(labels: dict) -> set[frozenset]:
    return {
        frozenset(key for key in labels if labels[key] == label)
        for label in set(labels.values()) - {None}
    }


def test_dense_cluster_does_not_mask_small_or_chained_clusters(spark):
    rng = np.random.default_rng(11)
    line = np.linspace([-6000, 0, 0], [6000, 0, 0], routes.N_WAYPOINTS)
    outlines = [line + rng.normal(0, 150, line.shape) for _ in range(250)]
    outlines += [line[::-1] + rng.normal(0, 150, line.shape) for _ in range(3)]
    outlines += [
        line[:, ::-1] + rng.uniform(-30_000, 30_000, 3) * [1, 1, 0] for _ in range(300)
    ]
    tolerances = [1500.0] * 253 + rng.uniform(1500, 4500, 300).tolist()
    rows = [
        (n, "transit", list(map(tuple, outlines[n].tolist())), tolerance)
        for n, tolerance in enumerate(tolerances)
    ]
    schema = "node long, kind string, outline array<struct<x: double, y: double, z: double>>, tolerance_m double"
    flights = create_small_table(spark, rows, schema)
    clusters = labels_to_groups(
        dict(cluster_outlines(flights, pivot_candidates=16).collect())
    )
    assert frozenset([250, 251, 252]) in clusters and clusters == brute_force_groups(
        flights.collect()
    )


def test_adjacent_clusters_merge_only_when_a_pair_is_within_tolerance(spark):
    rng, points = np.random.default_rng(3), []
    # Each pair of clusters has two boundary points, 1,499 m or 1,501 m apart: just inside or outside the tolerance.
    for pair_index, gap_m in enumerate([1499, 1501] * 4):
        core_points = [
            rng.uniform(-5, 5, 2) + [x, 0] for x in (0, 1900) for _ in range(12)
        ]
        boundary_points = [[200, 600], [200 + gap_m, 600], [300, 0], [1850, -300]]
        points += [
            np.add(point, [50_000 * pair_index + 2000, 2000]).tolist()
            for point in core_points + boundary_points
        ]
    rows = [
        (n, "transit", [(x, y, 0.0), (x, y, 900.0)], 1500.0)
        for n, (x, y) in enumerate(np.array(points).tolist())
    ]
    schema = "node long, kind string, outline array<struct<x: double, y: double, z: double>>, tolerance_m double"
    flights = create_small_table(spark, rows, schema)
    clusters = labels_to_groups(dict(cluster_outlines(flights, tile=3).collect()))
    assert len(clusters) == 12 and clusters == brute_force_groups(flights.collect())


def test_sample_flight_routes_match_brute_force(spark, data_root):
    outlines = stage_table(
        routes.build_flight_outlines(
            smooth_legs(read_reports(spark, f"{data_root}/sf0.1"))
        )
    )
    assert outlines.where(
        f"outline IS NULL AND length_m >= {routes.MIN_FLIGHT_LENGTH_M}"
    ).isEmpty()
    flights = outlines.where("outline IS NOT NULL").collect()
    route_ids = {
        row[:2]: row.route_id for row in routes.find_routes(outlines).collect()
    }
    expected = {
        group
        for group in brute_force_groups(flights)
        if len(group) >= routes.MIN_ROUTE_FLIGHTS
    }
    assert (
        len(expected) > 10
        and labels_to_groups(
            {n: route_ids[flight[:2]] for n, flight in enumerate(flights)}
        )
        == expected
    )
