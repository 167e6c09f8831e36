"""Test iterative, geometric and approximate operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import (
    METRES_PER_DEGREE,
    NOON,
    simulate_flight,
    make_report,
    make_reports_df,
)
from trackspark.functions.geo import ecef
from trackspark.operators import simplify
from trackspark.operators.chains import find_max_weight_chain, find_off_path_segments
from trackspark.operators.components import connected_components
from trackspark.operators.fixes import MAX_PLAUSIBLE_SPEED_M_S
from trackspark.operators.groups import HOT_ROWS_SETTING
from trackspark.operators.legs import build_leg_fixes
from trackspark.operators.neighbours import find_nearest_blocks
from trackspark.operators.outliers import (
    approximate_outlier_limits,
    filter_until_stable,
)
from trackspark.operators.proximity import find_close_pairs
from trackspark.operators.simplify import simplify_legs
from trackspark.operators.smoothing import smooth_legs
from trackspark.plans import input_quality, sql
from trackspark.sources.tables import create_small_table


def make_durations_df(spark, durations):
    rows = [
        (aircraft, i, float(value))
        for aircraft, values in durations.items()
        for i, value in enumerate(values)
    ]
    return create_small_table(
        spark, rows, "aircraft_id string, sample_index bigint, duration double"
    )


def test_iterative_duration_filter_matches_brute_force(spark, either_layout):
    durations = {
        "steep": [2**n for n in range(11)],
        "zero": [0, 0, 0, 1, 5],
        "edge": [2, 2, 2, 3],
        "one": [7],
    }
    actual = (
        filter_until_stable(make_durations_df(spark, durations))
        .orderBy("sample_index")
        .collect()
    )
    for aircraft, values in durations.items():
        removal_rounds, median = brute_force.iterative_duration_filter(values)
        expected = [
            (value, removal_round, median)
            for value, removal_round in zip(values, removal_rounds)
        ]
        assert [row[2:] for row in actual if row.aircraft_id == aircraft] == expected


def test_approximate_outlier_limits_stay_within_rank_error(spark):
    rng = random.Random(4)
    durations = {
        "long": [rng.expovariate(0.01) for _ in range(30_000)],
        "pair": [1, 9],
        "zero": [0, 0, 4],
    }
    for row in approximate_outlier_limits(
        make_durations_df(spark, durations).repartition(5)
    ).collect():
        values = np.array(durations[row.aircraft_id])
        median = row.approx_median
        assert max((values < median).sum(), (values > median).sum()) <= math.ceil(
            0.51 * len(values)
        )
        assert row[1:] == (
            len(values),
            median,
            1.5 * median,
            (values <= 1.5 * median).sum(),
        )


def test_connected_components_span_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    nodes = [f"n{number}" for number in random.Random(5).sample(range(200), 200)]
    chain = list(itertools.pairwise(nodes[:100]))
    star = [(nodes[100], leaf) for leaf in nodes[101:190]]
    edges = [
        *chain,
        *star,
        *chain[:5],
        (nodes[190], nodes[191]),
        (nodes[192], nodes[192]),
    ]
    actual = connected_components(
        create_small_table(spark, edges, "a string, b string")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in brute_force.components(edges).items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("crowd_size", [5, 1000], ids=["salted", "plain"])
def test_close_pairs_match_brute_force(spark, crowd_size):
    rng = random.Random(6)
    coords = {
        f"a{i:03}": tuple(rng.uniform(-400, 400) for _ in range(3)) for i in range(250)
    }
    coords |= {f"b{i:02}": (0.0, 0.0, 0.0) for i in range(20)} | {
        "c": (100.0, 0.0, 0.0)
    }
    coords |= {"d": (1e300, 0.0, 0.0), "e": (1e300, 0.0, 5.0), "f": (2e300, 0.0, 0.0)}
    rows = [(aircraft_id, NOON, *point) for aircraft_id, point in coords.items()]
    rows.append(("g", NOON + timedelta(seconds=10), 0.0, 0.0, 0.0))
    positions_df = create_small_table(
        spark,
        rows,
        "aircraft_id string, grid_time timestamp_ntz, x double, y double, z double",
    )
    actual = sorted(
        row[:2] for row in find_close_pairs(positions_df, 100.0, crowd_size).collect()
    )
    assert actual == [
        (a, b)
        for a, b in itertools.combinations(coords, 2)
        if math.dist(coords[a], coords[b]) < 100
    ]


def test_simplify_legs_matches_douglas_peucker_with_bounded_task_size(
    spark, either_layout, monkeypatch
):
    original_thin = simplify._thin
    monkeypatch.setattr(
        simplify,
        "_thin",
        lambda fixes, tolerance_m: (
            original_thin(fixes, tolerance_m) if len(fixes) <= 120 else None
        ),
    )
    rows = [
        *simulate_flight("circling", range(400), turn_rate=1.7),
        *simulate_flight("circling", range(2000, 2050), turn_rate=-3),
        make_report("circling", 100.5, lat=0, lon=0),
        make_report("circling", 9000, lat=1, lon=1),
        *(
            make_report("back again", i, lat=lat, lon=0)
            for i, lat in enumerate([0, 0.01, 0.01, 0.005, 0])
        ),
        *(make_report("parked", i, lat=5, lon=5) for i in range(200)),
        *simulate_flight("pair", range(2)),
    ]
    legs = build_leg_fixes(make_reports_df(spark, rows))
    fixes = (
        legs.rows()
        .withColumns(ecef(F.col("lat"), F.col("lon")))
        .orderBy("aircraft_id", "ts")
        .collect()
    )
    expected = []
    for key, group in itertools.groupby(
        fixes, lambda fix: (fix.aircraft_id, fix.leg_index)
    ):
        leg = list(group)
        retained_indices = brute_force.douglas_peucker(
            np.array([(fix.x, fix.y, fix.z) for fix in leg]), 50
        )
        expected += [
            (*key, leg[i].ts, leg[i].lat, leg[i].lon) for i in retained_indices
        ]
    assert sorted(simplify_legs(legs, max_task_points=120).collect()) == expected


@pytest.mark.parametrize(
    ("fleet", "cell_points"), [("mixed", 12), ("mixed", 3), ("nearly alone", 12)]
)
def test_nearest_blocks_match_brute_force(spark, fleet, cell_points):
    rng = np.random.default_rng(7)
    clusters = [
        (["patrol"] * 400, rng.normal(4, 0.01, (400, 3))),
        (["stray"] * 3, rng.normal(0, 90, (3, 3))),
    ]
    if fleet == "mixed":
        clusters.append((rng.choice(list("abcdefgh"), 500), rng.normal(0, 1, (500, 3))))
        clusters.append((rng.choice(list("abcdefgh"), 300), np.zeros((300, 3))))
    aircraft_ids, points = (np.concatenate(part) for part in zip(*clusters))
    rows = [
        (str(aircraft_id), i, *point)
        for i, (aircraft_id, point) in enumerate(zip(aircraft_ids, points.tolist()))
    ]
    blocks_df = create_small_table(
        spark,
        rows,
        "aircraft_id string, sample_index bigint, a double, b double, c double",
    )

    actual_df = find_nearest_blocks(blocks_df, ["a", "b", "c"], 5, cell_points).orderBy(
        "sample_index", "neighbour_rank"
    )
    neighbours = {
        i: list(group)
        for i, group in itertools.groupby(
            actual_df.collect(), lambda row: row.sample_index
        )
    }
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        indices = [row.neighbour_index for row in neighbours[i]]
        assert (
            len(set(indices)) == len(indices)
            and aircraft_ids[i] not in aircraft_ids[indices]
        )
        assert [row.separation for row in neighbours[i]] == pytest.approx(
            distances[indices]
        )
        assert distances[indices] == pytest.approx(
            np.sort(distances[aircraft_ids != aircraft_ids[i]])[:5]
        )


@pytest.fixture(scope="module")
def noisy_flights() -> tuple[list[dict], list[dict], set[int]]:
    """Return ground-truth reports, a copy with 30 m Gaussian noise and a few outliers, and the outlier indices."""
    rng = random.Random(8)
    ground_truth = [
        *simulate_flight("a", [*range(300), *range(400, 600)], turn_rate=3),
        *simulate_flight("b", range(0, 400, 2), speed=450),
    ]
    outlier_indices = {0, 50, 51, 299, 420, 600}
    noisy = []
    for i, row in enumerate(ground_truth):
        errors = [
            rng.gauss(0, 30)
            + (rng.choice([-1, 1]) * 9000 if i in outlier_indices else 0)
            for _ in range(2)
        ]
        noisy.append(
            row
            | {
                name: row[name] + error / METRES_PER_DEGREE
                for name, error in zip(("lat", "lon"), errors)
            }
        )
        if row["aircraft_id"] == "b" or i % 17 == 5:
            noisy[-1]["speed"] = None if i % 2 else 1023
    return ground_truth, noisy, outlier_indices


def test_smoothing_rejects_outliers_and_reduces_position_error(spark, noisy_flights):
    ground_truth, noisy, outlier_indices = noisy_flights
    smoothed = (
        smooth_legs(make_reports_df(spark, noisy))
        .orderBy("aircraft_id", "ts")
        .collect()
    )
    assert {i for i, fix in enumerate(smoothed) if fix.is_stray} == outlier_indices

    def compute_errors(path):
        offsets = [
            (fix["lat"] - true_fix["lat"], 0.7 * (fix["lon"] - true_fix["lon"]))
            for fix, true_fix in zip(path, ground_truth)
        ]
        return np.linalg.norm(offsets, axis=1) * METRES_PER_DEGREE

    assert np.median(compute_errors(smoothed)) < 0.5 * np.median(compute_errors(noisy))
    assert compute_errors(smoothed).max() < 120
    assert sum(fix.step_m for fix in smoothed[:300]) == pytest.approx(
        299 * 120 * 1852 / 3600, rel=0.02
    )


def test_stuck_receiver_does_not_inflate_path_length(spark):
    outlier_runs = {
        f"{start}+{n}": range(start, start + n)
        for n in (3, 6, 30)
        for start in (0, 4, 40, 100 - n)
    }
    indexed_fixes = [
        (i, fix)
        for name in outlier_runs
        for i, fix in enumerate(simulate_flight(name, range(100), turn_rate=1))
    ]
    rows = [
        fix | {"lat": 0, "lon": 0} if i in outlier_runs[fix["aircraft_id"]] else fix
        for i, fix in indexed_fixes
    ]
    smoothed = smooth_legs(make_reports_df(spark, rows)).orderBy("ts").collect()
    for name, run in outlier_runs.items():
        path = [fix for fix in smoothed if fix.aircraft_id == name]
        assert [i for i, fix in enumerate(path) if fix.is_stray] == list(run)
        assert sum(fix.step_m for fix in path) == pytest.approx(
            99 * 120 * 1852 / 3600, rel=0.02
        )


def test_long_runs_of_jittering_or_scattered_outliers_do_not_inflate_path_length(spark):
    rng = random.Random(4)
    spreads = {"jittering": 0.012, "scattered": 40}
    outlier_runs = {
        (kind, start, n): range(start, start + n)
        for kind in spreads
        for n in (30, 300)
        for start in (0, 200)
    }
    rows = [
        fix
        | {
            name: rng.uniform(-1, 1) * spreads[key[0]]
            for name in ("lat", "lon")
            if i in run
        }
        for key, run in outlier_runs.items()
        for i, fix in enumerate(simulate_flight(str(key), range(700), turn_rate=0.2))
    ]
    smoothed = smooth_legs(make_reports_df(spark, rows)).orderBy("ts").collect()
    for key, run in outlier_runs.items():
        path = [fix for fix in smoothed if fix.aircraft_id == str(key)]
        assert [i for i, fix in enumerate(path) if fix.is_stray] == list(run)
        assert sum(fix.step_m for fix in path) == pytest.approx(
            699 * 120 * 1852 / 3600, rel=0.02
        )


def test_max_weight_chain_matches_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(50):
        points = np.column_stack([np.arange(8) * 10, rng.uniform(0, 20_000, (8, 3))])
        weights = rng.integers(1, 9, 8)

        def score_chain(mask) -> int:
            steps = np.diff(points[mask], axis=0)
            is_plausible = (
                np.linalg.norm(steps[:, 1:], axis=1)
                <= MAX_PLAUSIBLE_SPEED_M_S * steps[:, 0]
            )
            return weights[mask].sum() * is_plausible.all()

        subsets = (bitmask >> np.arange(8) & 1 == 1 for bitmask in range(256))
        assert score_chain(find_max_weight_chain(weights, points, points, 0)) == max(
            map(score_chain, subsets)
        )


def test_detects_outlier_runs_spanning_whole_tiles(spark):
    outlier_indices = [1, *range(8, 16), *range(32, 48), 70]
    points = [[float(i), 1e6 * (i in outlier_indices), 0.0, 0.0] for i in range(100)]
    rows = [("a", 0, i, 1, point, point) for i, point in enumerate(points)]
    schema = "aircraft_id string, leg_index long, segment long, weight long, start array<double>, end array<double>"
    actual_df = find_off_path_segments(
        create_small_table(spark, rows, schema), 0, tile_segments=4
    )
    assert sorted(row.segment for row in actual_df.collect()) == outlier_indices


def test_smoothing_is_independent_of_leg_partitioning(spark, noisy_flights, configure):
    reports_df = make_reports_df(
        spark, [*noisy_flights[1], make_report("single", 0, lat=1, lon=2)]
    )
    rounded_columns = {name: F.round(name, 2) for name in ("correction_m", "step_m")}
    expected = smooth_legs(reports_df).withColumns(rounded_columns).toArrow()
    configure(HOT_ROWS_SETTING, 100)
    assert_same_rows(
        smooth_legs(reports_df, tile_points=25).withColumns(rounded_columns), expected
    )


def test_distinct_aircraft_from_daily_sketches(spark, tmp_path):
    reports_df = spark.range(120_000).selectExpr(
        "nullif(string(id % 20000 + id div 30000 * 1000), '5') AS aircraft_id",
        "string(date_add(DATE '2024-03-09', int(id div 30000))) AS report_date",
        "if(id % 1000 = 7, 'no sync', '12:00:00') AS report_time",
    )
    reports_df.write.parquet(str(tmp_path / "position_reports.parquet"))
    actual = input_quality.approx_distinct_aircraft(spark, str(tmp_path)).collect()
    valid_pdf = (
        reports_df.where("report_time != 'no sync'").dropna().toArrow().to_pandas()
    )
    assert sorted(row.grain for row in actual) == ["all", *["day"] * 4, *["week"] * 2]
    assert sorted(row.period_start.day for row in actual if row.grain != "day") == [
        4,
        9,
        11,
    ]
    for row in actual:
        last_day = row.period_start + timedelta(
            days={"day": 0, "week": 6, "all": 99}[row.grain]
        )
        period_pdf = valid_pdf[
            valid_pdf["report_date"].between(str(row.period_start), str(last_day))
        ]
        assert row.n_reports == len(period_pdf)
        assert row.approx_aircraft == pytest.approx(
            period_pdf["aircraft_id"].nunique(), rel=0.05
        )


def test_daily_quantiles_stay_within_rank_error(spark, sample_dir):
    query = sql.prepend_ctes("""
        SELECT ts::DATE AS day, field, list(value) AS values
        FROM typed_reports UNPIVOT (value FOR field IN (altitude, speed))
        WHERE ts IS NOT NULL GROUP BY ALL""")
    values_by_key = {
        (row["day"], row["field"]): np.array(row["values"])
        for row in run_sql(query, sample_dir).to_pylist()
    }
    actual = input_quality.approx_field_quantiles(spark, sample_dir).collect()
    assert {row[:2]: row.n_values for row in actual} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in actual:
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values_by_key[row[:2]] < estimate).sum() <= math.ceil(
                (quantile + 0.005) * row.n_values
            )
            assert (values_by_key[row[:2]] > estimate).sum() <= math.ceil(
                (1.005 - quantile) * row.n_values
            )
