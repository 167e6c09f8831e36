"""Jobs that process a delivery of raw CSV files, including the main feature extraction job."""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.times import TWELVE_HOUR_FORMAT, UNPADDED_FORMATS
from trackspark.operators.blocks import (
    measure_blocks,
    compute_track_steps,
    drop_short_blocks,
)
from trackspark.operators.date_formats import CANDIDATE_DATE_FORMATS, standardise_dates
from trackspark.operators.labels import join_registry
from trackspark.operators.reports import parse_report_fields
from trackspark.options import STANDARD, FeatureOptions
from trackspark.plans.features import save_features
from trackspark.schema import REPORT_FIELDS
from trackspark.scratch import checkpoint
from trackspark.sources.registry_file import read_registry_csv
from trackspark.sources.report_files import salvage_reports, scan_reports
from trackspark.sources.sinks import (
    require_disjoint_paths,
    write_and_reload,
    write_table,
)
from trackspark.sources.tables import create_small_table

log = logging.getLogger(__name__)

TIER_OPTIONS = replace(STANDARD, min_rows=500)

_COUNT_METRICS = (
    "files_processed",
    "aircraft_found",
    "processed_aircraft",
    "extracted_features",
)
_TIMING_METRICS = ("total_time", "throughput", "read_time", "process_time", "post_time")


@dataclass(frozen=True)
class FeatureRun:
    """Output and metrics of a single feature job run.

    Attributes:
        features: The rows written.
        files_processed: Number of CSV files found, including skipped files.
        aircraft_found: Number of distinct aircraft in the input records.
        processed_aircraft: Number of aircraft whose track passed cleaning.
        extracted_features: Number of rows written.
        read_time: Seconds spent listing and parsing the files.
        process_time: Seconds spent cleaning tracks, computing block features and labelling blocks.
        post_time: Seconds spent encoding aircraft types, filtering and writing.
    """

    features: DataFrame
    files_processed: int
    aircraft_found: int
    processed_aircraft: int
    extracted_features: int
    read_time: float
    process_time: float
    post_time: float

    @property
    def total_time(self) -> float:
        return self.read_time + self.process_time + self.post_time

    @property
    def throughput(self) -> float:
        """Feature rows per second."""
        return self.extracted_features / self.total_time if self.total_time > 0 else 0.0

    def metrics(self) -> dict[str, float]:
        return {
            name: getattr(self, name) for name in (*_COUNT_METRICS, *_TIMING_METRICS)
        }

    def metrics_table(self) -> DataFrame:
        """Return :meth:`metrics` as a single-row DataFrame."""
        schema = ", ".join(
            [
                *(f"{name} bigint" for name in _COUNT_METRICS),
                *(f"{name} double" for name in _TIMING_METRICS),
            ]
        )
        return create_small_table(
            self.features.sparkSession, [self.metrics().values()], schema
        )


def run_feature_job(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    registry_path: str | None = None,
    options: FeatureOptions = STANDARD,
    file_format: str = "csv",
    infer_dates: bool = False,
) -> FeatureRun:
    """Build a labelled feature table at ``output_path`` from the CSV reports under ``input_dir``.

    Unusable files are skipped and logged, and placeholder labels are used if the registry is missing. Existing output
    is overwritten, but nothing is written if there are no features. A missing ``input_dir`` raises ``FileNotFoundError``.

    With ``infer_dates``, each top-level folder is treated as a receiver with its own date format, inferred from the
    formats in ``options`` and other common formats. Unpadded dates and 12-hour times are then also parsed.

    ``file_format`` is ``csv``, ``json``, ``parquet``, or one of the ordered exports ``ordered-csv`` and ``single-csv``.
    """
    require_disjoint_paths(spark, input_dir, output_path)
    start_time = time.monotonic()
    delivery = scan_reports(spark, input_dir)
    registry = read_registry_csv(spark, registry_path)
    reports = delivery.reports
    if infer_dates:
        date_formats = [
            UNPADDED_FORMATS.get(fmt, fmt)
            for fmt in (*options.date_formats, *CANDIDATE_DATE_FORMATS)
        ]
        time_formats = (*options.time_formats, TWELVE_HOUR_FORMAT)
        reports = standardise_dates(reports, date_formats, time_formats, "file_path")
        options = replace(
            options, date_formats=STANDARD.date_formats, time_formats=time_formats
        )
    read_time = time.monotonic() - start_time
    return _run_feature_job(
        reports,
        delivery.n_files,
        registry,
        output_path,
        options,
        file_format,
        read_time,
    )


def tier_file_counts(n_files: int) -> dict[str, int]:
    """Return the number of files in the small, medium and large tiers of a delivery."""
    if not n_files:
        return {}
    # Tier sizes: a quarter of the files (clamped to 1-10), half (clamped to 5-30, at most n_files), and all files.
    return {
        "small": min(10, max(1, n_files // 4)),
        "medium": min(30, max(5, n_files // 2), n_files),
        "large": n_files,
    }


def run_size_tiers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    registry_path: str | None = None,
    options: FeatureOptions = TIER_OPTIONS,
) -> DataFrame:
    """Run the feature job for each size tier, taking files in path order, and return each run's counts.

    Files are parsed once and never copied. Each tier's features are written to its own folder in ``output_dir``.
    """
    for tier in tier_file_counts(1):
        require_disjoint_paths(spark, input_dir, f"{output_dir}/{tier}")
    delivery = scan_reports(spark, input_dir)
    registry = read_registry_csv(spark, registry_path)
    file_counts = tier_file_counts(delivery.n_files)

    def run_tier(tier: str) -> tuple[str, int, int, int]:
        reports = delivery.reports
        if file_counts[tier] < delivery.n_files:
            last_path = delivery.files.orderBy("file_path").take(file_counts[tier])[-1][
                "file_path"
            ]
            reports = reports.where(F.col("file_path") <= last_path)
        run = _run_feature_job(
            reports, file_counts[tier], registry, f"{output_dir}/{tier}", options
        )
        return tier, run.files_processed, run.processed_aircraft, run.extracted_features

    # Run the tiers concurrently, since the smaller ones cannot saturate a cluster.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_tier), tier)
            for tier in file_counts
        ]
    results = [future.result() for future in futures]
    schema = "dataset_size string, files_processed bigint, processed_aircraft bigint, extracted_features bigint"
    return create_small_table(spark, results, schema)


def salvage_delivery(
    spark: SparkSession, input_dir: str, quarantine_path: str
) -> DataFrame:
    """Return all valid records under ``input_dir``, even from corrupt files, and quarantine malformed records."""
    require_disjoint_paths(spark, input_dir, quarantine_path)
    valid_records, malformed_records = salvage_reports(spark, input_dir)
    write_table(malformed_records, quarantine_path)
    return valid_records


def compact_delivery(spark: SparkSession, input_dir: str, table_path: str) -> DataFrame:
    """Overwrite ``table_path`` with the delivery's records as typed Parquet partitioned by day, and return the table."""
    require_disjoint_paths(spark, input_dir, table_path)
    delivery = scan_reports(spark, input_dir)
    columns = (
        "file_path",
        "record_no",
        "aircraft_id",
        "ts",
        "report_day",
        *REPORT_FIELDS,
    )
    typed = (
        delivery.records.withColumns(parse_report_fields())
        .withColumn("report_day", F.to_date("ts"))
        .select(*columns)
    )
    # Rebalancing produces a few large files per day and splits skewed days across tasks.
    return write_and_reload(
        typed.hint("rebalance", "report_day"), table_path, ["report_day"]
    ).select(*columns)


def _checkpoint_and_count_tracks(
    blocks: DataFrame, registry: DataFrame | None
) -> tuple[DataFrame, int]:
    """Label and checkpoint all blocks, counting their tracks in the same pass.

    Each track's first block gets a sentinel row with null ``n_points`` and ``tail``, so the registry join cannot fan it
    out. Sentinels are counted by the tasks that write the checkpoint, whose metrics Spark applies once even on retry.
    """
    flagged = blocks.withColumn(
        "is_flag",
        F.expr("explode(if(sample_index = 0, array(false, true), array(false)))"),
    )
    rows = flagged.withColumns(
        {name: F.expr(f"if(is_flag, NULL, {name})") for name in ("tail", "n_points")}
    )
    rows = (
        rows.drop("is_flag")
        if registry is None
        else join_registry(rows.drop("is_flag"), registry)
    )
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, F.count_if(F.isnull("n_points")).alias("n_tracks"))
    )
    return drop_short_blocks(checkpointed), observation.get["n_tracks"]


def _run_feature_job(
    reports: DataFrame,
    n_files: int,
    registry: DataFrame | None,
    output_path: str,
    options: FeatureOptions,
    file_format: str = "csv",
    read_time: float = 0.0,
) -> FeatureRun:
    process_start = time.monotonic()
    steps = compute_track_steps(reports, options)
    blocks, n_processed = _checkpoint_and_count_tracks(
        steps.map(measure_blocks, options).rows(), registry
    )
    n_found = steps.n_found
    process_end = time.monotonic()
    features, n_features = save_features(blocks, output_path, options, file_format)
    log.info(
        "%d files, %d aircraft of which %d were processed, %d features",
        n_files,
        n_found,
        n_processed,
        n_features,
    )
    return FeatureRun(
        features=features,
        files_processed=n_files,
        aircraft_found=n_found,
        processed_aircraft=n_processed,
        extracted_features=n_features,
        read_time=read_time,
        process_time=process_end - process_start,
        post_time=time.monotonic() - process_end,
    )
