"""Anomaly scoring for blocks, relative to a baseline for each aircraft type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.geo import METRES_PER_SECOND_PER_KNOT
from trackspark.functions.text import finite_or_null
from trackspark.learning.aircraft_types import load_labelled_blocks
from trackspark.schema import AIRCRAFT_TYPE, BLOCK_KEY, UNKNOWN
from trackspark.scratch import new_scratch_path
from trackspark.sources.sinks import write_and_reload

ANOMALY_THRESHOLD = 4.0
FLEET_WEIGHT_BLOCKS = 5

_PATH_SPEED_KT = f"try_divide(distance, duration) / {METRES_PER_SECOND_PER_KNOT}D"

# Log transforms make each feature's spread relative. path_mismatch compares path-derived speed with reported speed.
ANOMALY_FEATURES = {
    "speed": "log1p(greatest(mean_speed, 0))",
    "turning": "log1p(mean_changeofheading)",
    "report_interval": "log1p(nullif(duration, 0))",
    "path_mismatch": f"log1p({_PATH_SPEED_KT}) - log1p(nullif(mean_speed, 0))",
}

# The 5% and 95% quantiles of a normal distribution are 1.645 standard deviations from the median.
_QUANTILES = [0.05, 0.5, 0.95]
_QUANTILE_DEVIATIONS = 1.645
_MIN_DEVIATION = 0.1


def fit_baselines(blocks_df: DataFrame) -> DataFrame:
    """Compute three quantiles per feature for each known aircraft type, plus a fleet-wide row with a null type."""
    quantiles = (
        F.percentile_approx(feature, _QUANTILES).alias(f"usual_{feature}")
        for feature in ANOMALY_FEATURES
    )
    baselines_df = (
        _with_anomaly_features(blocks_df)
        .rollup(AIRCRAFT_TYPE)
        .agg(F.count("*").alias("n_blocks"), *quantiles)
    )
    return baselines_df.where(~F.col(AIRCRAFT_TYPE).eqNullSafe(UNKNOWN))


def score_blocks(
    blocks_df: DataFrame,
    baselines_df: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    fleet_weight: float = FLEET_WEIGHT_BLOCKS,
) -> DataFrame:
    """Score each block by its largest robust z-score, using the spread on each value's side of the median.

    The baseline is a weighted average of the type baseline, weighted by its block count, and the fleet baseline,
    weighted by ``fleet_weight``. ``type_share`` is the type's fraction of the total weight.
    """
    fleet_baseline = baselines_df.where(F.isnull(AIRCRAFT_TYPE)).first()
    type_share = F.col("type_share")

    def blend_quantiles(col_name: str) -> Column:
        fleet_quantiles = F.lit(fleet_baseline and fleet_baseline[col_name]).cast(
            "array<double>"
        )
        return F.zip_with(
            F.coalesce(col_name, fleet_quantiles),
            fleet_quantiles,
            lambda type_q, fleet_q: type_share * type_q + (1 - type_share) * fleet_q,
        )

    joined_df = (
        _with_anomaly_features(blocks_df)
        .join(baselines_df, AIRCRAFT_TYPE, "left")
        .withColumn(
            "type_share",
            F.zeroifnull(F.col("n_blocks") / (F.col("n_blocks") + fleet_weight)),
        )
        .withColumns(
            {
                col_name: blend_quantiles(col_name)
                for col_name in map("usual_{}".format, ANOMALY_FEATURES)
            }
        )
    )
    top_feature = F.greatest(
        *(
            F.struct(
                _robust_z_score(feature).alias("score"), F.lit(feature).alias("trait")
            )
            for feature in ANOMALY_FEATURES
        )
    )
    return joined_df.withColumn("worst", top_feature).select(
        *BLOCK_KEY,
        AIRCRAFT_TYPE,
        "type_share",
        F.col("worst.score").alias("anomaly_score"),
        F.col("worst.trait").alias("main_cause"),
        (F.col("worst.score") > threshold).alias("is_anomalous"),
    )


def anomalous_blocks(
    spark: SparkSession, data_dir: str, baselines_path: str | None = None
) -> DataFrame:
    """Fit and save baselines, then return the anomaly score and main cause of each block passing the duration filter."""
    blocks_df = load_labelled_blocks(spark, data_dir)
    return score_blocks(
        blocks_df,
        write_and_reload(
            fit_baselines(blocks_df),
            baselines_path or new_scratch_path(spark, "type-norms"),
        ),
    )


def _with_anomaly_features(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.withColumns(
        {
            feature: finite_or_null(F.expr(expr))
            for feature, expr in ANOMALY_FEATURES.items()
        }
    )


def _robust_z_score(feature: str) -> Column:
    low, median, high = (
        F.col(f"usual_{feature}")[index] for index in range(len(_QUANTILES))
    )
    value = F.col(feature)
    robust_stddev = (
        F.when(value < median, median - low).otherwise(high - median)
        / _QUANTILE_DEVIATIONS
    )
    return F.zeroifnull(
        F.abs(value - median) / F.greatest(robust_stddev, F.lit(_MIN_DEVIATION))
    )
