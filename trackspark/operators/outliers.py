"""Detect blocks with an unusually long duration for their aircraft, typically because they span a reporting gap."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.joins import join_skewed
from trackspark.operators.medians import with_median
from trackspark.options import STANDARD
from trackspark.schema import BLOCK_KEY
from trackspark.scratch import checkpoint, stage_table


def with_median_duration(
    blocks: DataFrame, keys: Sequence[str] = ("aircraft_id",)
) -> DataFrame:
    """Add each key's exact ``median_duration``. ``blocks`` should be a table or a checkpoint."""
    return with_median(blocks, keys, "duration", "median_duration")


def is_duration_outlier(factor: float = STANDARD.outlier_factor) -> Column:
    """Return the outlier predicate for rows from :func:`with_median_duration`. It is null for a null duration."""
    return F.col("duration") > factor * F.col("median_duration")


def drop_duration_outliers(
    blocks: DataFrame,
    factor: float = STANDARD.outlier_factor,
    keys: Sequence[str] = ("aircraft_id",),
) -> DataFrame:
    """Drop blocks whose duration is null or exceeds ``factor`` times the median for their key."""
    return (
        with_median_duration(blocks, keys)
        .where(~is_duration_outlier(factor))
        .drop("median_duration")
    )


def filter_until_stable(
    blocks: DataFrame, factor: float = STANDARD.outlier_factor
) -> DataFrame:
    """Repeat the duration filter until it converges, recording which iteration removed each block, if any.

    A regular aircraft runs all its iterations in one task. For hot aircraft, each iteration is distributed.
    """
    tracks = SkewAwareGroups.of(
        checkpoint(blocks.select(*BLOCK_KEY, "duration")), "aircraft_id"
    )
    schema = "aircraft_id string, sample_index bigint, duration double, removed_in_round int, final_median double"
    regular = tracks.whole.groupBy("aircraft_id").applyInPandas(
        lambda track: _filter_track_until_stable(track, factor), schema
    )
    return (
        regular
        if tracks.hot is None
        else regular.unionByName(_filter_skewed_tracks_until_stable(tracks.hot, factor))
    )


def _filter_track_until_stable(blocks: pd.DataFrame, factor: float) -> pd.DataFrame:
    durations = blocks["duration"].to_numpy()
    removal_round = np.zeros(len(durations), dtype=np.int32)
    for iteration in count(1):
        median = np.median(durations[removal_round == 0])
        is_outlier = (removal_round == 0) & (durations > factor * median)
        if not is_outlier.any():
            break
        removal_round[is_outlier] = iteration
    return blocks.assign(
        removed_in_round=pd.arrays.IntegerArray(removal_round, removal_round == 0),
        final_median=median,
    )


def _filter_skewed_tracks_until_stable(
    remaining: DataFrame, factor: float
) -> DataFrame:
    results = []
    for iteration in count(1):
        blocks_with_median = stage_table(with_median_duration(remaining))
        outliers = blocks_with_median.where(is_duration_outlier(factor)).drop(
            "median_duration"
        )
        remaining = blocks_with_median.where(~is_duration_outlier(factor)).drop(
            "median_duration"
        )
        if outliers.isEmpty():
            break
        results.append(outliers.withColumn("removed_in_round", F.lit(iteration)))
    results.append(remaining.withColumn("removed_in_round", F.lit(None).cast("int")))
    medians = blocks_with_median.groupBy("aircraft_id").agg(
        F.max("median_duration").alias("final_median")
    )
    return join_skewed(reduce(DataFrame.unionByName, results), medians, ["aircraft_id"])


def approximate_outlier_limits(
    blocks: DataFrame, factor: float = STANDARD.outlier_factor, accuracy: int = 1000
) -> DataFrame:
    """Return each aircraft's approximate median duration, outlier threshold and count of blocks within the threshold.

    The median has a relative rank error of at most ``1 / accuracy``.
    """
    durations = checkpoint(blocks.select("aircraft_id", "duration"))
    approx_median = F.percentile_approx("duration", 0.5, accuracy).alias(
        "approx_median"
    )
    # Quantile sketches depend on merge order, so checkpoint the estimates to give every task the same values.
    medians = checkpoint(durations.groupBy("aircraft_id").agg(approx_median))
    joined = join_skewed(durations, medians, ["aircraft_id"])
    threshold = factor * F.col("approx_median")
    return joined.groupBy("aircraft_id").agg(
        F.count("*").alias("n_blocks"),
        F.max("approx_median").alias("approx_median"),
        F.max(threshold).alias("duration_limit"),
        F.count_if(F.col("duration") <= threshold).alias("n_kept"),
    )
