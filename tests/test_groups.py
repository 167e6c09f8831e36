"""Tests that slicing skewed groups balances the load without changing the results of ordered scans or medians."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from trackspark.operators import scans
from trackspark.operators.groups import (
    HOT_ROWS_SETTING,
    MAX_NAMED_GROUPS,
    NEVER_HOT_ROWS,
    SkewAwareGroups,
    scan_table,
)
from trackspark.operators.joins import join_skewed
from trackspark.operators.medians import compute_exact_medians
from trackspark.scratch import watched_stages
from trackspark.sources.tables import create_small_table


@pytest.fixture(scope="module")
def series() -> dict[str, list[int | None]]:
    rng = random.Random(1)
    return {
        "dense": [rng.choice([None, *range(-5, 5)]) for _ in range(600)],
        "sparse": [None] * 150 + [3] + [None] * 300 + [1] + [None] * 150,
        "unknown": [None] * 40,
        "single": [4],
    }


def make_series_df(spark, series):
    rows = [
        (key, (n - 20) ** 5, value)
        for key, values in series.items()
        for n, value in enumerate(values)
    ]
    return create_small_table(
        spark,
        random.Random(2).sample(rows, len(rows)),
        "key string, place bigint, value bigint",
    )


def test_scans_match_python_reference(spark, series, either_layout):
    scanned = (
        SkewAwareGroups.of(
            make_series_df(spark, series).withColumn("filled", F.zeroifnull("value")),
            "key",
        )
        .ordered_by("place")
        .scan(
            position=scans.position(),
            size=scans.group_size(),
            running=scans.running_sum("filled"),
            total=scans.total("value"),
            record=scans.preceding_max("value"),
            greatest=scans.greatest("value"),
            previous=scans.previous("value"),
            following=scans.following("value"),
            first=scans.first_non_null("value"),
        )
        .rows()
        .collect()
    )
    assert len(scanned) == sum(map(len, series.values()))
    for row in scanned:
        values, n = series[row.key], row.position
        before, after, non_null = (
            [v for v in part if v is not None]
            for part in (values[:n], values[n + 1 :], values)
        )
        assert row.place == (n - 20) ** 5
        assert (row.size, row.running) == (len(values), sum(before) + row.filled)
        assert row.total == (sum(non_null) if non_null else None)
        assert (row.record, row.greatest) == (
            max(before, default=None),
            max(non_null, default=None),
        )
        expected = [
            next(iter(part), None) for part in (reversed(before), after, non_null)
        ]
        assert [row.previous, row.following, row.first] == expected


def test_chained_scans_shuffle_and_stage_hot_rows_once(
    spark, series, configure, capsys
):
    configure(HOT_ROWS_SETTING, 3)
    groups = (
        SkewAwareGroups.of(make_series_df(spark, series), "key")
        .ordered_by("place")
        .sharing_slices()
    )
    with watched_stages() as staged_tables:
        scanned = (
            groups.scan(position=scans.position())
            .where("value IS NOT NULL")
            .scan(running=scans.running_sum("value"))
            .with_columns({"is_negative": F.col("value") < 0})
            .within("is_negative")
            .scan(n_of_sign=scans.group_size())
            .drop("is_negative")
        )
    non_null = {
        key: {n: v for n, v in enumerate(values) if v is not None}
        for key, values in series.items()
    }
    assert sorted(scanned.rows().drop("place", "value").collect()) == sorted(
        (
            key,
            n,
            sum(v for i, v in group.items() if i <= n),
            sum((v < 0) == (value < 0) for v in group.values()),
        )
        for key, group in non_null.items()
        for n, value in group.items()
    )
    assert sum("place" in table.columns for table in staged_tables) == 1
    scanned.hot.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_medians_are_exact(spark, series, either_layout):
    medians = dict(
        compute_exact_medians(
            make_series_df(spark, series), ["key"], "value", "median"
        ).collect()
    )
    non_null = {
        key: [value for value in values if value is not None]
        for key, values in series.items()
    }
    assert medians == {
        key: statistics.median(values) for key, values in non_null.items() if values
    }


def test_weighted_medians_treat_weights_as_frequencies(spark, either_layout):
    rows = [
        ("even", 1, 2),
        ("even", 2, 1),
        ("even", 5, 1),
        ("even", 9, 2),
        ("odd", 1, 4),
        ("odd", 2, 1),
        ("odd", 3, 2),
    ]
    df = create_small_table(spark, rows, "key string, value bigint, n bigint")
    assert dict(
        compute_exact_medians(df, ["key"], "value", "median", weight="n").collect()
    ) == {"even": 3.5, "odd": 1}


def test_scan_table_numbers_rows_in_code_point_order(spark, either_layout):
    names = ["b", "B", "", "～", "\U0001f6e9", 'a"b', "10", "9", "ä"] + [
        f"n{n}" for n in range(40)
    ]
    numbered_df = scan_table(
        create_small_table(spark, [(name,) for name in names], "name string"),
        "name",
        n=scans.position(),
    )
    assert dict(numbered_df.collect()) == {
        name: n for n, name in enumerate(sorted(names))
    }


def test_hot_key_is_sliced_evenly_with_default_config(spark):
    n_rows = 6 * NEVER_HOT_ROWS
    skewed_sort_key = F.when(F.col("id") < n_rows - 100, F.col("id")).otherwise(
        F.col("id") * 10**12
    )
    df = spark.range(n_rows).select(
        F.expr("if(id % 3 = 0, -1, id % 1000) AS key"), skewed_sort_key.alias("place")
    )
    groups = SkewAwareGroups.of(df, "key").ordered_by("place")
    assert groups.n_hot_rows == n_rows // 3
    slice_counts = groups.hot.groupBy(groups.cuts.number()).count()
    assert slice_counts.agg(F.max("count")).first()[0] < n_rows / 50


def test_hot_groups_beyond_max_named_groups_are_sliced(spark, configure):
    configure(HOT_ROWS_SETTING, 3)
    n_hot = MAX_NAMED_GROUPS + 50
    groups = SkewAwareGroups.of(
        spark.range(4 * n_hot + 2).selectExpr("id div 4 AS key", "id"), "key"
    ).ordered_by("id")
    assert (groups.whole.count(), groups.n_hot_rows) == (2, 4 * n_hot)
    assert (
        groups.scan(n=scans.position()).rows().where("n = id % 4").count()
        == 4 * n_hot + 2
    )


def test_join_with_aggregate_uses_aqe_skew_join(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "if(id % 10 > 0, -1, nullif(id % 1000, 0)) AS key"
    )
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
    assert set(joined_df.toArrow()["count"].to_pylist()) == {54_000, 60, None}
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_scan_requires_ordering(spark):
    with pytest.raises(ValueError, match="ordered_by"):
        SkewAwareGroups.of(spark.range(3), "id").scan(position=scans.position())
