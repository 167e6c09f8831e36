"""Aircraft type classification from flight behaviour, the primary use case of the feature table."""

from __future__ import annotations

import logging
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.text import finite_or_null
from trackspark.learning.holdout import held_out
from trackspark.operators.joins import join_skewed
from trackspark.operators.rows import keep_first
from trackspark.plans.features import uncoded_features
from trackspark.schema import AIRCRAFT_TYPE, BLOCK_KEY, BLOCK_MEASURES, UNKNOWN
from trackspark.scratch import checkpoint, new_scratch_path
from trackspark.session import default_task_count
from trackspark.sources.sinks import write_and_reload, write_table
from trackspark.sources.tables import read_registry, read_reports, create_small_table
from trackspark.sources.versions import publish_version

log = logging.getLogger(__name__)

_RANDOM_FOREST_PARAMS = {
    "numTrees": 24,
    "maxDepth": 7,
    "maxBins": 64,
    "minInstancesPerNode": 3,
    "seed": 0,
}
_TRAINING_ROWS_PER_TASK = 10_000
_MISSING_SENTINEL = -1.0


def train_type_model(
    blocks_df: DataFrame, label_col: str, model_path: str
) -> PipelineModel | None:
    """Train a random forest on all given blocks and return the saved model, or None if the input is empty.

    The model includes the list of labels and is published as the next version in ``model_path``.
    """
    label_counts = (
        blocks_df.groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .collect()
    )
    if not label_counts:
        return None
    labels = [row[label_col] for row in label_counts]
    n_rows = sum(row["count"] for row in label_counts)
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}}
    label_index = (
        (F.array_position(F.lit(labels), F.col(label_col)) - 1)
        .cast("double")
        .alias("label", metadata=metadata)
    )
    # Trees sample rows by position within a partition, so fix the partitioning and sort order for reproducibility.
    n_partitions = min(
        math.ceil(n_rows / _TRAINING_ROWS_PER_TASK),
        default_task_count(blocks_df.sparkSession),
    )
    partitioned_df = (
        _with_feature_vector(_with_sample_weights(blocks_df))
        .repartition(n_partitions, *BLOCK_KEY)
        .sortWithinPartitions(*BLOCK_KEY)
    )
    train_df = checkpoint(partitioned_df.select("features", "weight", label_index))
    rf_model = RandomForestClassifier(weightCol="weight", **_RANDOM_FOREST_PARAMS).fit(
        train_df
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=labels
    )
    return PipelineModel.load(
        publish_version(
            blocks_df.sparkSession,
            model_path,
            PipelineModel([rf_model, label_decoder]).save,
        )
    )


def predict_types(blocks_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` columns. Both are null if ``model`` is None."""
    if model is None:
        return blocks_df.selectExpr(
            "*", "string(NULL) AS predicted_type", "double(NULL) AS confidence"
        )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(_with_feature_vector(blocks_df)).select(
        *blocks_df.columns, "predicted_type", confidence
    )


def load_labelled_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and checkpoint the retained blocks' features, labelled by their first registry entry's type."""
    features_df = uncoded_features(
        read_reports(spark, data_dir), read_registry(spark, data_dir)
    )
    return checkpoint(
        keep_first(features_df, BLOCK_KEY, "reg_seq").select(
            *BLOCK_KEY, AIRCRAFT_TYPE, *BLOCK_MEASURES
        )
    )


def classify_blocks(blocks_df: DataFrame, output_dir: str) -> DataFrame:
    """Train on the labelled blocks outside the holdout set and predict the aircraft type of every block.

    Writes the ``model`` and a ``confusion`` matrix (holdout block counts by true and predicted type) to ``output_dir``.
    """
    blocks_df = blocks_df.withColumn("held_out", held_out())
    is_labelled = F.col(AIRCRAFT_TYPE) != UNKNOWN
    model = train_type_model(
        blocks_df.where(is_labelled & ~F.col("held_out")),
        AIRCRAFT_TYPE,
        f"{output_dir}/model",
    )
    predictions_df = checkpoint(predict_types(blocks_df, model).drop(*BLOCK_MEASURES))

    holdout_groups = predictions_df.where(is_labelled & F.col("held_out")).groupBy(
        AIRCRAFT_TYPE, "predicted_type"
    )
    confusion_df = write_and_reload(
        holdout_groups.agg(F.count("*").alias("n_blocks")), f"{output_dir}/confusion"
    )
    correct_counts = F.when(
        F.col(AIRCRAFT_TYPE) == F.col("predicted_type"), F.col("n_blocks")
    ).otherwise(0)
    n_correct, n_holdout = confusion_df.agg(
        F.sum(correct_counts), F.sum("n_blocks")
    ).first()
    accuracy = n_correct / n_holdout if n_holdout else None
    log.info("held-out accuracy over %s blocks: %s", n_holdout or 0, accuracy)
    metrics_df = create_small_table(
        blocks_df.sparkSession,
        [(n_holdout or 0, accuracy)],
        "n_blocks bigint, accuracy double",
    )
    write_table(metrics_df, f"{output_dir}/accuracy", "json")
    return predictions_df


def infer_types(features_df: DataFrame, model_path: str) -> DataFrame:
    """Infer one type per aircraft by a confidence-weighted vote over its block predictions."""
    features_df = checkpoint(
        features_df.select(*BLOCK_KEY, AIRCRAFT_TYPE, *BLOCK_MEASURES)
    )
    known_type = F.nullif(F.col(AIRCRAFT_TYPE), F.lit(UNKNOWN))
    unambiguous_type = F.when(F.min(known_type) == F.max(known_type), F.min(known_type))
    labels_df = features_df.groupBy("aircraft_id").agg(
        unambiguous_type.alias("listed_type")
    )
    blocks_df = checkpoint(
        join_skewed(
            features_df.drop(AIRCRAFT_TYPE).distinct(), labels_df, ["aircraft_id"]
        )
    )
    model = train_type_model(
        blocks_df.where(F.isnotnull("listed_type") & ~held_out()),
        "listed_type",
        model_path,
    )
    votes_df = (
        predict_types(blocks_df, model)
        .groupBy("aircraft_id", "listed_type", "predicted_type")
        .agg(
            F.count("*").alias("n_blocks"),
            F.sum(F.col("confidence").cast("decimal(7, 6)")).alias("support"),
        )
    )
    aircraft_df = votes_df.groupBy("aircraft_id", "listed_type").agg(
        F.sum("n_blocks").alias("n_blocks"),
        F.max(F.struct("support", "predicted_type"))["predicted_type"].alias(
            "inferred_type"
        ),
    )
    return aircraft_df.select(
        "aircraft_id",
        "n_blocks",
        "listed_type",
        held_out().alias("held_out"),
        "inferred_type",
    )


def aircraft_type_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the aircraft type of every retained block and evaluate the model on held-out aircraft."""
    return classify_blocks(
        load_labelled_blocks(spark, data_dir),
        output_dir or new_scratch_path(spark, "type-classifier"),
    )


def infer_aircraft_types(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Infer a type for every aircraft, to impute missing registry types and cross-check existing ones."""
    features_df = uncoded_features(
        read_reports(spark, data_dir), read_registry(spark, data_dir)
    )
    return infer_types(features_df, model_path or new_scratch_path(spark, "type-model"))


def _with_sample_weights(blocks_df: DataFrame) -> DataFrame:
    """Give each aircraft a total weight of sqrt(block count), so high-volume aircraft don't dominate training."""
    weight = (1 / F.sqrt(F.count("*"))).alias("weight")
    return join_skewed(
        blocks_df, blocks_df.groupBy("aircraft_id").agg(weight), ["aircraft_id"]
    )


def _with_feature_vector(blocks_df: DataFrame) -> DataFrame:
    feature_cols = (*map(F.col, BLOCK_MEASURES), F.try_divide("distance", "duration"))
    imputed_cols = (
        F.coalesce(finite_or_null(feature), F.lit(_MISSING_SENTINEL))
        for feature in feature_cols
    )
    return blocks_df.withColumn("features", array_to_vector(F.array(*imputed_cols)))
