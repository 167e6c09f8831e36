"""The feature extraction job for a table of raw reports, with its variants and intermediate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackspark.operators.blocks import extract_blocks, extract_variant_blocks
from trackspark.operators.labels import (
    validate_registry,
    join_registry,
    build_type_codes,
    with_placeholder_labels,
    with_type_codes,
)
from trackspark.operators.outliers import (
    drop_duration_outliers,
    is_duration_outlier,
    with_median_duration,
)
from trackspark.options import CARRY_FILL, DATED_DEDUP, STANDARD, FeatureOptions
from trackspark.schema import AIRCRAFT_TYPE, BLOCK_KEY
from trackspark.scratch import checkpoint, new_scratch_path
from trackspark.sources.export import (
    EXPORT_FORMATS,
    SINGLE_FILE,
    export_features,
    read_export,
)
from trackspark.sources.registry_file import read_registry_csv
from trackspark.sources.sinks import write_and_reload, write_unless_empty
from trackspark.sources.tables import read_registry, read_reports


def checkpoint_blocks(blocks: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Join blocks to the registry, if provided, and checkpoint the result.

    This is the job's only checkpoint, since blocks are much smaller than the reports and are read several times.
    """
    return checkpoint(blocks if registry is None else join_registry(blocks, registry))


def finalise_features(
    blocks: DataFrame, options: FeatureOptions = STANDARD
) -> DataFrame:
    """Encode aircraft types and drop duration outliers from the output of :func:`checkpoint_blocks`.

    Type codes are built before filtering, and a block with several registry matches counts once per match in the median.
    """
    filtered = drop_duration_outliers(blocks, options.outlier_factor)
    if AIRCRAFT_TYPE not in blocks.columns:
        return with_placeholder_labels(filtered)
    return with_type_codes(filtered, build_type_codes(blocks))


def save_features(
    blocks: DataFrame, path: str, options: FeatureOptions, file_format: str
) -> tuple[DataFrame, int]:
    """Finalise the output of :func:`checkpoint_blocks` and write it if non-empty. Return the features and row count."""
    features = finalise_features(blocks, options)
    # The outlier filter always keeps at least one of an aircraft's blocks with a non-null duration.
    blocks_with_duration = blocks.where("duration IS NOT NULL")
    if file_format in EXPORT_FORMATS:
        return features, export_features(
            features, path, file_format == SINGLE_FILE, blocks_with_duration
        )
    return features, write_unless_empty(
        features, path, file_format, blocks_with_duration
    )


def uncoded_features(
    reports: DataFrame, registry: DataFrame, options: FeatureOptions = STANDARD
) -> DataFrame:
    """Return labelled, filtered blocks without ``type_code``, the only column that depends on other aircraft."""
    return _label_and_filter(extract_blocks(reports, options), registry, options)


def uncoded_variants(
    reports: DataFrame, registry: DataFrame, variants: Sequence[FeatureOptions]
) -> list[DataFrame]:
    """Compute :func:`uncoded_features` for each variant, reusing shared computation."""
    variant_blocks = extract_variant_blocks(reports, variants)
    return [
        _label_and_filter(blocks, registry, options)
        for blocks, options in zip(variant_blocks, variants, strict=True)
    ]


def _label_and_filter(
    blocks: DataFrame, registry: DataFrame, options: FeatureOptions
) -> DataFrame:
    return drop_duration_outliers(
        checkpoint_blocks(blocks, registry), options.outlier_factor
    )


def extract_features(
    reports: DataFrame,
    registry: DataFrame | None = None,
    options: FeatureOptions = STANDARD,
) -> DataFrame:
    """Transform raw position reports into one labelled feature row per block of each aircraft's track.

    The registry needs only ``registration``, ``icao24`` and ``icaoaircrafttype``, and is validated before processing.
    """
    validate_registry(registry)
    return finalise_features(
        checkpoint_blocks(extract_blocks(reports, options), registry), options
    )


def write_features(
    reports: DataFrame,
    registry: DataFrame | str | None,
    output_path: str,
    options: FeatureOptions = STANDARD,
    file_format: str = "csv",
) -> DataFrame:
    """Extract and return features, overwriting ``output_path`` unless the result is empty.

    ``registry`` is a DataFrame or a CSV file path. If it is ``None`` or the file is missing, the job warns and
    assigns placeholder labels to every block.
    """
    if not isinstance(registry, DataFrame):
        registry = read_registry_csv(reports.sparkSession, registry)
    validate_registry(registry)
    blocks = checkpoint_blocks(extract_blocks(reports, options), registry)
    return save_features(blocks, output_path, options, file_format)[0]


def labelled_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard blocks for ``data_dir``, joined to the registry and checkpointed."""
    return checkpoint_blocks(
        block_features(spark, data_dir), read_registry(spark, data_dir)
    )


def flight_features(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    options: FeatureOptions = STANDARD,
    file_format: str = "parquet",
) -> DataFrame:
    """Run the full feature job: clean tracks, compute and label blocks, drop duration outliers and write the result."""
    reports = read_reports(spark, data_dir)
    registry = read_registry(spark, data_dir)
    return write_features(
        reports,
        registry,
        output_path or new_scratch_path(spark, "features"),
        options,
        file_format,
    )


def flight_features_dated_dedup(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run the feature job with date-aware deduplication, for multi-day archives where a time of day can recur."""
    return flight_features(spark, data_dir, output_path, DATED_DEDUP)


def flight_features_carry_fill(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    options: FeatureOptions = CARRY_FILL,
) -> DataFrame:
    """Run the variant that carries values across gaps, accepts undated tracks and drops blocks with a null duration."""
    return flight_features(spark, data_dir, output_path, options, "csv")


def flight_features_no_registry(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    options: FeatureOptions = STANDARD,
) -> DataFrame:
    """Run the feature job without a registry, writing the same blocks as CSV with placeholder labels."""
    return write_features(
        read_reports(spark, data_dir),
        None,
        output_path or new_scratch_path(spark, "features"),
        options,
    )


def ordered_feature_export(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the feature table, export it as CSV with each track's blocks in order, and read it back with row numbers."""
    folder = new_scratch_path(spark, "features")
    features = write_and_reload(
        extract_features(read_reports(spark, data_dir), read_registry(spark, data_dir)),
        f"{folder}/table",
    )
    path = output_path or f"{folder}/export"
    return read_export(
        spark,
        path if export_features(features, path, single_file) else f"{folder}/none",
        features.schema,
    )


def block_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's time, speed, heading change and path length features, before labelling and filtering."""
    return extract_blocks(read_reports(spark, data_dir))


def enriched_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocks enriched with registry entries and type codes, before outlier removal."""
    labelled = labelled_blocks(spark, data_dir)
    return with_type_codes(labelled, build_type_codes(labelled))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled blocks that the duration filter removes, with their aircraft's median duration."""
    outliers = with_median_duration(labelled_blocks(spark, data_dir)).where(
        is_duration_outlier()
    )
    return outliers.select(
        *BLOCK_KEY, "reg_seq", "entry_time", "exit_time", "duration", "median_duration"
    )
