"""Tests for the keyed streaming state of incomplete blocks: emitted points and bounded state input."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trackspark import FeatureOptions
from trackspark.operators.groups import HOT_ROWS_SETTING
from trackspark.sources.batch_table import BUCKETS_SETTING
from trackspark.sources.tables import create_small_table
from trackspark.streaming.open_blocks import POINT_FIELDS, OpenBlocks

POINT_SCHEMA = "aircraft_id string, seq long, ts timestamp_ntz, speed double, heading double, lat double, lon double"
TIMES = [
    None,
    datetime.min,
    datetime.max,
    datetime(1582, 10, 10),
    datetime(2024, 3, 10, 2, 30, 0, 1),
]
NUMBERS = [None, None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308]


@pytest.mark.parametrize(("min_rows", "sample_size"), [(8, 3), (1, 4)])
def test_points_are_emitted_exactly_once_and_unchanged_when_block_is_ready(
    spark, tmp_path, min_rows, sample_size
):
    options = FeatureOptions(min_rows=min_rows, sample_size=sample_size)
    rng = random.Random(min_rows)
    tracks, emitted = defaultdict(list), []
    for batch_id, n_rows in enumerate([200, 0, 120, 300]):
        aircraft_ids = (str(int(rng.expovariate(0.06))) for _ in range(n_rows))
        rows = [
            (aircraft_id, seq, rng.choice(TIMES), *rng.choices(NUMBERS, k=4))
            for seq, aircraft_id in enumerate(aircraft_ids)
        ]
        for aircraft_id, _, *values in rows:
            tracks[aircraft_id].append((aircraft_id, len(tracks[aircraft_id]), *values))
        job = OpenBlocks(spark, str(tmp_path), options)
        emitted += job.advance(
            create_small_table(spark, rows[::-1], POINT_SCHEMA), batch_id
        ).collect()

        blocks = (
            track[start : start + sample_size]
            for track in tracks.values()
            if len(track) >= min_rows
            for start in range(0, len(track), sample_size)
        )
        assert sorted(emitted) == sorted(
            point for block in blocks if len(block) == sample_size for point in block
        )

    expected_state = [
        (aircraft_id, len(track), len(set(track) - set(emitted)))
        for aircraft_id, track in tracks.items()
    ]
    assert sorted(job.table().collect()) == sorted(expected_state)
    assert [path.name for path in tmp_path.glob("*/batch_no=*")] == ["batch_no=3"] * 2


def test_hot_key_sends_only_trailing_points_to_state(spark, tmp_path, configure):
    configure(HOT_ROWS_SETTING, 5_000)
    configure(BUCKETS_SETTING, 2)
    job = OpenBlocks(spark, str(tmp_path))
    numeric_cols = (f"double(id) AS {name}" for name in POINT_FIELDS[1:])
    columns = [
        "'patrol' AS aircraft_id",
        "id AS seq",
        "cast(NULL AS timestamp_ntz) AS ts",
        *numeric_cols,
    ]
    for batch_id, n_expected in enumerate([30_000, 30_100]):
        emitted_df = job.advance(
            spark.range(30_070 * batch_id, 30_070 * (batch_id + 1)).selectExpr(
                *columns
            ),
            batch_id,
        )
        assert emitted_df.agg(
            F.count("*"), F.count_if(F.col("point_index") == F.col("speed"))
        ).first() == (n_expected, n_expected)
        assert job.arrivals.read(batch_id).select(
            "n_new", F.size("last_points")
        ).collect() == [(30_070, 1_000)]
    assert job.table().collect() == [("patrol", 60_140, 40)]
    assert sorted(path.name for path in tmp_path.glob("progress/state/0/[0-9]*")) == [
        "0",
        "1",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
