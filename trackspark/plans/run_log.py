"""Performance reports from the feature job's run log: throughput and speedup between methods."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from time import time_ns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.text import finite_or_null
from trackspark.operators.rows import keep_first
from trackspark.scratch import checkpoint, new_scratch_path
from trackspark.sources.sinks import write_table, write_unless_empty
from trackspark.sources.tables import read_table, create_small_table, table_path

SERIAL = "cpu"
PARALLEL = "cpu_parallel"
GPU = "gpu"

_TRIAL_KEY = ["comparison_id", "dataset_size"]
_RUN_KEY = ["comparison_id", "run_method", "dataset_size"]
_TIMING_METRICS = ("total_time", "read_time", "process_time", "post_time")
_COUNT_METRICS = ("processed_aircraft", "extracted_features", "files_processed")
_RUN_SCHEMA = ", ".join(
    [
        "run_id bigint, comparison_id bigint, started_at timestamp_ntz, run_method string, dataset_size string",
        *(f"{name} double" for name in _TIMING_METRICS),
        *(f"{name} bigint" for name in _COUNT_METRICS),
        "error_text string",
    ]
)


def log_run(
    spark: SparkSession,
    data_dir: str,
    metrics: Mapping[str, float],
    comparison_id: int,
    method: str,
    size: str,
) -> None:
    """Append a just-completed run to ``job_runs``. Run IDs increase over time, so a rerun supersedes earlier runs."""
    started_at = datetime.now() - timedelta(seconds=metrics["total_time"])
    metric_values = (metrics[name] for name in (*_TIMING_METRICS, *_COUNT_METRICS))
    row = (
        time_ns() // 1000,
        comparison_id,
        started_at,
        method,
        size,
        *metric_values,
        None,
    )
    create_small_table(spark, [row], _RUN_SCHEMA).write.mode("append").parquet(
        table_path(data_dir, "job_runs")
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run, successful or not, for each comparison, method and dataset size.

    Method names are lowercased and non-finite timings are set to null.
    """
    normalised_df = runs.dropna(subset=_RUN_KEY).withColumn(
        "run_method", F.lower("run_method")
    )
    return keep_first(normalised_df, _RUN_KEY, F.desc("run_id")).withColumns(
        {name: finite_or_null(F.col(name)) for name in _TIMING_METRICS}
    )


def successful_runs_with_throughput(runs: DataFrame) -> DataFrame:
    """Return the latest runs, excluding failures, with their throughput in feature rows per second."""
    total_time = F.zeroifnull("total_time")
    n_rows = F.zeroifnull("extracted_features")
    return _successful_runs(runs).select(
        "comparison_id",
        F.upper("run_method").alias("run_method"),
        "dataset_size",
        "run_id",
        total_time.alias("total_time"),
        F.when(total_time > 0, n_rows / total_time).otherwise(0.0).alias("throughput"),
        n_rows.alias("extracted_features"),
    )


def compare_to_baseline(runs: DataFrame, baseline: str = SERIAL) -> DataFrame:
    """Join each successful non-baseline run to the baseline run with the same comparison and dataset size."""
    successful_runs = _successful_runs(runs)
    is_baseline = F.col("run_method") == baseline
    baseline_runs = successful_runs.where(is_baseline).selectExpr(
        *_TRIAL_KEY,
        "total_time AS baseline_time",
        "extracted_features AS baseline_rows",
    )
    candidate_runs = successful_runs.where(~is_baseline).selectExpr(
        *_TRIAL_KEY,
        "run_method",
        "total_time AS candidate_time",
        "extracted_features AS candidate_rows",
    )
    return candidate_runs.join(baseline_runs, _TRIAL_KEY)


def summarise_comparisons(
    runs: DataFrame, baseline: str = SERIAL, candidate: str = GPU
) -> DataFrame:
    """Summarise each comparison: datasets tested, candidate speedups, and ``detailed_results`` by method and size."""
    methods = {"baseline": baseline, "candidate": candidate}
    run_result = F.struct(
        "run_id", *_TIMING_METRICS, *_COUNT_METRICS, F.col("error_text").alias("error")
    )
    trials = (
        get_latest_runs(runs)
        .where(F.col("run_method").isin(baseline, candidate))
        .groupBy(*_TRIAL_KEY)
        .agg(
            *(
                F.max(F.when(F.col("run_method") == name, run_result)).alias(role)
                for role, name in methods.items()
            )
        )
    )
    succeeded = F.isnull("baseline.error") & F.isnull("candidate.error")
    speedup = F.when(
        succeeded, _speedup(F.col("baseline.total_time"), F.col("candidate.total_time"))
    )
    results_by_size = (
        F.map_from_entries(
            F.collect_list(F.when(F.isnotnull(role), F.struct("dataset_size", role)))
        ).alias(name)
        for role, name in methods.items()
    )
    return trials.groupBy("comparison_id").agg(
        F.count("*").alias("datasets_tested"),
        F.count(speedup).alias("n_speedups"),
        F.avg(speedup).alias("average_speedup"),
        F.max(speedup).alias("max_speedup"),
        F.min(speedup).alias("min_speedup"),
        F.struct(*results_by_size).alias("detailed_results"),
    )


def run_log_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the successful runs with their throughput, and export them as CSV if there are any."""
    runs = checkpoint(successful_runs_with_throughput(_read_runs(spark, data_dir)))
    write_unless_empty(runs, output_path or new_scratch_path(spark, "run-log"))
    return runs


def speedup_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the GPU speedup over CPU per comparison, and write the full report as one JSON record per comparison."""
    report = checkpoint(summarise_comparisons(_read_runs(spark, data_dir)))
    timestamped_df = report.withColumn("report_time", F.current_timestamp())
    write_table(
        timestamped_df, output_path or new_scratch_path(spark, "speedup-report"), "json"
    )
    return report.drop("detailed_results")


def speedup_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's speedup over the serial run, per comparison and dataset size."""
    pairs = compare_to_baseline(_read_runs(spark, data_dir))
    speedup = _speedup(F.col("baseline_time"), F.col("candidate_time")).alias("speedup")
    return pairs.select(
        *_TRIAL_KEY, "run_method", "baseline_time", "candidate_time", speedup
    ).where("speedup IS NOT NULL")


def parallel_speedup_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return serial and parallel runs side by side, and write them as CSV with one row per run."""
    pairs = compare_to_baseline(_read_runs(spark, data_dir)).where(
        F.col("run_method") == PARALLEL
    )
    speedups = checkpoint(
        pairs.selectExpr(
            *_TRIAL_KEY,
            "baseline_time AS cpu_time",
            "candidate_time AS parallel_time",
            "baseline_rows AS cpu_rows",
            "candidate_rows AS parallel_rows",
            "if(candidate_time > 0, bround(baseline_time / candidate_time, 2), NULL) AS speedup",
        )
    )
    unpivot_expr = f"stack(2, '{SERIAL}', cpu_time, cpu_rows, '{PARALLEL}', parallel_time, parallel_rows)"
    long_df = speedups.selectExpr(
        *_TRIAL_KEY, f"{unpivot_expr} AS (mode, time_sec, rows)"
    )
    write_table(
        long_df, output_path or new_scratch_path(spark, "parallel-speedup"), "csv"
    )
    return speedups


def run_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down runtime by phase for each method and size, with the maximum speedup from faster processing alone.

    Shares are relative to the summed time of the successful runs whose phase timings are all finite and non-negative.
    """
    phases = [name.removesuffix("_time") for name in _TIMING_METRICS[1:]]
    runs = _successful_runs(_read_runs(spark, data_dir)).where(
        " AND ".join(f"{phase}_time >= 0" for phase in phases)
    )
    elapsed = F.expr("sum(read_time + process_time + post_time)")
    return runs.groupBy("run_method", "dataset_size").agg(
        F.count("*").alias("n_runs"),
        *(
            F.try_divide(F.sum(f"{phase}_time"), elapsed).alias(f"{phase}_share")
            for phase in phases
        ),
        F.try_divide(elapsed, F.expr("sum(read_time + post_time)")).alias(
            "speedup_limit"
        ),
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def _successful_runs(runs: DataFrame) -> DataFrame:
    return get_latest_runs(runs).where("error_text IS NULL")


def _speedup(baseline_time: Column, candidate_time: Column) -> Column:
    return F.when(
        (baseline_time > 0) & (candidate_time > 0), baseline_time / candidate_time
    )
