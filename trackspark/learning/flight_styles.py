"""Similarity search and clustering of blocks by flight style: standardised speed, heading change and path length."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.geo import norm
from trackspark.functions.text import finite_or_null
from trackspark.operators.neighbours import find_nearest_blocks
from trackspark.plans.features import extract_features
from trackspark.schema import BLOCK_KEY
from trackspark.scratch import checkpoint, new_scratch_path
from trackspark.sources.sinks import write_table
from trackspark.sources.tables import read_reports, create_small_table

N_REGIMES = 6
N_NEIGHBOURS = 5
STYLE_FEATURES = ("speed", "turning", "log_distance")


@dataclass(frozen=True)
class RegimeModel:
    """Scaling parameters and cluster centroids for the style features."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        write_table(create_small_table(spark, [astuple(self)], schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RegimeModel:
        return cls(*spark.read.parquet(path).first())

    def assign(self, styles_df: DataFrame) -> DataFrame:
        """Standardise the output of :func:`extract_style_features` and add the nearest centroid's ``cluster_id``."""
        distances = F.array(*(_distance_to(centroid) for centroid in self.centres))
        cluster_id = (F.array_position(distances, F.array_min(distances)) - 1).cast(
            "int"
        )
        return standardise(styles_df, self.means, self.deviations).withColumn(
            "cluster_id", cluster_id
        )


def extract_style_features(features_df: DataFrame) -> DataFrame:
    """Select and checkpoint the unscaled style features of blocks with a non-null distance."""
    feature_exprs = (
        "mean_speed AS speed",
        "mean_changeofheading AS turning",
        "log1p(distance) AS log_distance",
    )
    return checkpoint(
        features_df.where("distance IS NOT NULL").selectExpr(*BLOCK_KEY, *feature_exprs)
    )


def fit_scaler(styles_df: DataFrame) -> tuple[list[float], list[float]]:
    """Compute the mean and population standard deviation of each style feature."""
    feature_cols = [finite_or_null(F.col(feature)) for feature in STYLE_FEATURES]
    return tuple(
        styles_df.agg(
            F.array(*map(F.avg, feature_cols)),
            F.array(*map(F.stddev_pop, feature_cols)),
        ).first()
    )


def standardise(
    styles_df: DataFrame, means: Sequence[float], stddevs: Sequence[float]
) -> DataFrame:
    """Convert each style feature to a z-score. Constant features become 0."""
    scaled_cols = {
        feature: F.zeroifnull(
            finite_or_null(F.try_divide(F.col(feature) - F.lit(mean), F.lit(stddev)))
        )
        for feature, mean, stddev in zip(STYLE_FEATURES, means, stddevs)
    }
    return styles_df.withColumns(scaled_cols)


def find_similar(features_df: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """For each block with a non-null distance, find its ``k`` nearest neighbours by style among other aircraft."""
    styles_df = extract_style_features(features_df)
    return find_nearest_blocks(
        standardise(styles_df, *fit_scaler(styles_df)), STYLE_FEATURES, k
    )


def cluster_regimes(
    features_df: DataFrame, model_path: str, k: int = N_REGIMES
) -> DataFrame:
    """Run k-means, save the :class:`RegimeModel`, and return each block's cluster and distance to the cluster mean."""
    styles_df = extract_style_features(features_df)
    if styles_df.isEmpty():
        return styles_df.selectExpr(
            *BLOCK_KEY, "int(NULL) AS cluster_id", "double(NULL) AS centre_distance"
        )
    scaler_params = fit_scaler(styles_df)
    vectors_df = standardise(styles_df, *scaler_params).select(
        array_to_vector(F.array(*STYLE_FEATURES)).alias("features")
    )
    centroids = (
        KMeans(k=k, maxIter=60, tol=2e-3, seed=0).fit(vectors_df).clusterCenters()
    )
    model = RegimeModel(*scaler_params, [centroid.tolist() for centroid in centroids])
    model.save(features_df.sparkSession, model_path)

    clustered_df = model.assign(styles_df)
    cluster_means = dict(
        clustered_df.groupBy("cluster_id")
        .agg(F.array(*map(F.avg, STYLE_FEATURES)))
        .collect()
    )
    distances = (
        F.when(F.col("cluster_id") == cluster_id, _distance_to(mean))
        for cluster_id, mean in cluster_means.items()
    )
    return clustered_df.select(
        *BLOCK_KEY, "cluster_id", F.coalesce(*distances).alias("centre_distance")
    )


def similar_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar blocks from other aircraft for every retained block."""
    return find_similar(extract_features(read_reports(spark, data_dir)))


def flight_regime_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster the retained blocks into six unlabelled flight regimes, such as cruise, circuit and manoeuvre."""
    features_df = extract_features(read_reports(spark, data_dir))
    return cluster_regimes(
        features_df, model_path or new_scratch_path(spark, "regime-model")
    )


def _distance_to(point: Sequence[float]) -> Column:
    return norm(
        F.col(feature) - coordinate
        for feature, coordinate in zip(STYLE_FEATURES, point)
    )
