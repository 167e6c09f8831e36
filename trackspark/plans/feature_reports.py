"""Reports that profile the feature table and show how the job's settings affect it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators.blocks import (
    MIN_BLOCK_POINTS,
    measure_blocks,
    compute_track_steps,
    drop_short_blocks,
)
from trackspark.operators.cleaning import screen_tracks
from trackspark.operators.labels import (
    join_registry,
    assign_type_codes,
    build_type_codes,
)
from trackspark.operators.medians import compute_exact_medians
from trackspark.operators.outliers import (
    approximate_outlier_limits,
    drop_duration_outliers,
    filter_until_stable,
)
from trackspark.options import CARRY_FILL, STANDARD
from trackspark.plans.features import (
    block_features,
    extract_features,
    labelled_blocks,
    uncoded_features,
    uncoded_variants,
)
from trackspark.schema import AIRCRAFT_TYPE, BLOCK_KEY, BLOCK_MEASURES
from trackspark.scratch import checkpoint
from trackspark.sources.tables import read_registry, read_reports

_COMPARED_MEASURES = {
    "speed": "mean_speed",
    "heading_change": "mean_changeofheading",
    "distance": "distance",
}


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct aircraft output by each stage of the feature job."""
    reports = read_reports(spark, data_dir)
    tracks = checkpoint(screen_tracks(reports))
    null_id_counts = (
        reports.where("aircraft_id IS NULL")
        .groupBy("aircraft_id")
        .agg(F.count("*").alias("n_reports"))
    )
    blocks = checkpoint(
        block_features(spark, data_dir).select(*BLOCK_KEY, "tail", "duration")
    )
    labelled = checkpoint(
        join_registry(blocks, read_registry(spark, data_dir)).select(
            "aircraft_id", "duration"
        )
    )
    stages = {
        "raw": (
            tracks.select(*null_id_counts.columns).union(null_id_counts),
            F.sum("n_reports"),
        ),
        "with_id": (tracks, F.sum("n_reports")),
        "deduplicated": (tracks, F.sum("n_rows")),
        "cleaned": (tracks.where("reason IS NULL"), F.sum("n_rows")),
        "blocks": (blocks, F.count("*")),
        "enriched": (labelled, F.count("*")),
        "kept": (drop_duration_outliers(labelled), F.count("*")),
    }
    stage_counts = (
        df.agg(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.zeroifnull(n_rows).alias("n_rows"),
            F.count_distinct("aircraft_id").alias("n_aircraft"),
        )
        for stage_no, (stage, (df, n_rows)) in enumerate(stages.items(), start=1)
    )
    return reduce(DataFrame.union, stage_counts)


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (500, 1000),
    sample_sizes: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Summarise the feature job's output for each ``min_rows`` in ``thresholds`` and each block size.

    Tracks are cleaned once. Thresholds only filter tracks, so block features are computed once per size.
    """
    size_col = _explode_distinct(sample_sizes)
    threshold_col = _explode_distinct(thresholds)
    track_key = ["aircraft_id", "sample_size", "track_rows"]
    blocks = checkpoint(
        compute_track_steps(
            read_reports(spark, data_dir), replace(STANDARD, min_rows=min(thresholds))
        )
        .with_columns({"sample_size": size_col})
        .map(measure_blocks, size=F.col("sample_size"), keep=track_key[1:])
        .rows()
        .select(*track_key, "tail", "n_points", "duration", "distance")
    )
    labelled = join_registry(drop_short_blocks(blocks), read_registry(spark, data_dir))
    filtered = drop_duration_outliers(
        checkpoint(labelled.select(*track_key, "duration", "distance")), keys=track_key
    )
    block_counts = blocks.groupBy(*track_key).agg(
        F.count_if(F.col("n_points") >= MIN_BLOCK_POINTS).alias("n_blocks")
    )
    totals = filtered.groupBy(*track_key).agg(
        F.count("*").alias("n_kept"),
        F.sum("duration").alias("duration"),
        F.sum("distance").alias("distance"),
        F.count("distance").alias("n_distances"),
    )
    tracks = (
        block_counts.join(totals, track_key, "left")
        .withColumn("min_rows", threshold_col)
        .where("track_rows >= min_rows")
    )
    param_grid = (
        spark.range(1)
        .select(threshold_col.alias("min_rows"))
        .withColumn("sample_size", size_col)
    )
    return (
        tracks.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("min_rows", "sample_size")
        .agg(
            F.count("aircraft_id").alias("processed_aircraft"),
            F.zeroifnull(F.sum("n_blocks")).alias("n_blocks"),
            F.zeroifnull(F.sum("n_kept")).alias("extracted_features"),
            F.try_divide(F.sum("duration"), F.sum("n_kept")).alias("mean_duration"),
            F.try_divide(F.sum("distance"), F.sum("n_distances")).alias(
                "mean_distance"
            ),
        )
    )


def fill_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature rows of the linear interpolation and carry-fill variants side by side."""
    reports = read_reports(spark, data_dir)
    registry = read_registry(spark, data_dir)
    variants = {"linear": STANDARD, "carry": CARRY_FILL}
    features = uncoded_variants(reports, registry, list(variants.values()))
    tagged_dfs = (
        df.withColumn("side", F.lit(variant))
        for variant, df in zip(variants, features, strict=True)
    )
    pivot_columns = (
        F.max(F.when(F.col("side") == variant, F.col(measure))).alias(
            f"{variant}_{name}"
        )
        for name, measure in _COMPARED_MEASURES.items()
        for variant in variants
    )
    found_in = F.expr("if(count(*) > 1, 'both', max(side) || '_only')")
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*BLOCK_KEY, "reg_seq")
        .agg(found_in.alias("found_in"), *pivot_columns)
    )


def type_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of aircraft types with their type code, alphabetical code, and row and aircraft counts."""
    labelled = labelled_blocks(spark, data_dir)
    type_counts = labelled.groupBy(AIRCRAFT_TYPE).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("aircraft_id").alias("n_aircraft"),
    )
    codes = build_type_codes(labelled)
    alphabetical_codes = assign_type_codes(codes, AIRCRAFT_TYPE).withColumnRenamed(
        "type_code", "label_code"
    )
    types = type_counts.join(codes, AIRCRAFT_TYPE).join(
        alphabetical_codes, AIRCRAFT_TYPE
    )
    return types.select(
        AIRCRAFT_TYPE, "type_code", "label_code", "n_rows", "n_aircraft"
    )


def type_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each block feature by aircraft type."""
    features = uncoded_features(
        read_reports(spark, data_dir), read_registry(spark, data_dir)
    )
    ids = ["aircraft_id", AIRCRAFT_TYPE]
    group_key = [AIRCRAFT_TYPE, "feature"]
    values = checkpoint(features.select(*ids, *BLOCK_MEASURES)).unpivot(
        ids, list(BLOCK_MEASURES), "feature", "value"
    )
    stats = values.groupBy(*group_key).agg(
        F.count("value").alias("n_values"),
        F.count_distinct(F.when(F.isnotnull("value"), F.col("aircraft_id"))).alias(
            "n_aircraft"
        ),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    profile = stats.join(
        compute_exact_medians(values, group_key, "value", "median_value"),
        group_key,
        "left",
    )
    return profile.select(*stats.columns[:-1], "median_value", "max_value")


def aircraft_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each aircraft's observed flying time and path length per day, excluding outlier blocks."""
    blocks = extract_features(read_reports(spark, data_dir)).where(
        "entry_time IS NOT NULL"
    )
    return blocks.groupBy(
        "aircraft_id", F.to_date("entry_time").alias("flight_day")
    ).agg(
        F.count("*").alias("n_blocks"),
        F.sum("duration").alias("total_duration"),
        F.sum("distance").alias("total_distance"),
        F.try_divide(
            F.sum(F.col("mean_speed") * F.col("duration")), F.sum("duration")
        ).alias("mean_speed"),
    )


def outlier_filter_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what iterating the duration filter would remove, since dropping long blocks lowers the median."""
    return filter_until_stable(block_features(spark, data_dir))


def approx_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each aircraft's outlier threshold from a quantile sketch of its block durations."""
    return approximate_outlier_limits(block_features(spark, data_dir))


def _explode_distinct(values: Sequence[int]) -> Column:
    return F.explode(F.lit(sorted(set(values))))
