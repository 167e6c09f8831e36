"""Turn aircraft position reports into feature tables."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from trackspark.options import CARRY_FILL, STANDARD, FeatureOptions
from trackspark.plans.deliveries import (
    TIER_OPTIONS,
    compact_delivery,
    run_feature_job,
    run_size_tiers,
    salvage_delivery,
)
from trackspark.plans.features import save_features, checkpoint_blocks
from trackspark.plans.resumable import ResumableRun
from trackspark.plans.run_log import PARALLEL, SERIAL, log_run
from trackspark.plans.stored_tracks import TrackStore
from trackspark.session import build_session
from trackspark.sources.export import EXPORT_FORMATS, export_features
from trackspark.sources.registry_file import read_registry_csv
from trackspark.sources.report_files import audit_tree
from trackspark.sources.sinks import FORMAT_OPTIONS, require_disjoint_paths, write_table
from trackspark.streaming.files import RESCAN_INTERVAL, FileIngest

log = logging.getLogger("trackspark")

_VARIANTS = {"linear": STANDARD, "carry": CARRY_FILL}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args)
    except (OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """turn a folder tree of CSV reports into a feature table, and print the run's metrics"""
    paths = (args.input, args.output, args.registry)
    run = run_feature_job(
        spark, *paths, _build_feature_options(args), args.format, args.infer_dates
    )
    print(json.dumps(run.metrics()))
    if args.run_log:
        log_run(
            spark, args.run_log, run.metrics(), args.comparison, args.method, args.size
        )


def _tiers(spark: SparkSession, args: argparse.Namespace) -> None:
    """run the feature job on a small, a medium and the full set of files"""
    tiers_df = run_size_tiers(
        spark, args.input, args.output, args.registry, _build_feature_options(args)
    )
    for tier in tiers_df.collect():
        print(json.dumps(tier.asDict()))


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """start or continue a feature run over a Parquet table of reports"""
    registry_df = read_registry_csv(spark, args.registry)
    run = ResumableRun(
        spark,
        args.input,
        registry_df,
        args.work_dir,
        args.output,
        _build_feature_options(args),
        args.shards,
    )
    is_published = run.advance(args.max_shards) is not None
    print(
        json.dumps(
            {"published": is_published, "pending_shards": len(run.pending_shards())}
        )
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """tell for every file of a folder tree whether the feature job can use it"""
    write_table(audit_tree(spark, args.input), args.output, args.format)


def _salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """store the sound records of all files, and the broken ones in a quarantine"""
    valid_df = salvage_delivery(spark, args.input, f"{args.output}/quarantine")
    write_table(valid_df, f"{args.output}/records")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """convert a folder tree of CSV reports into a typed Parquet table, divided by day"""
    compact_delivery(spark, args.input, args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """append the records of the CSV files that are new since the last call"""
    ingest = FileIngest(spark, args.output, args.input, args.rescan_every)
    ingest.catch_up(ingest.ticks())


def _gather(spark: SparkSession, args: argparse.Namespace) -> None:
    """gather a Parquet table of reports into a track store, from which later runs start"""
    require_disjoint_paths(spark, args.input, args.output)
    TrackStore.build(spark.read.parquet(args.input), args.output, args.dedup_by_date)


def _measure(spark: SparkSession, args: argparse.Namespace) -> None:
    """turn a track store into a feature table"""
    require_disjoint_paths(spark, args.input, args.output)
    options = _build_feature_options(args)
    registry_df = read_registry_csv(spark, args.registry)
    blocks = checkpoint_blocks(
        TrackStore(spark, args.input).blocks(options), registry_df
    )
    print(
        json.dumps(
            {
                "extracted_features": save_features(
                    blocks, args.output, options, args.format
                )[1]
            }
        )
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """write a Parquet feature table as CSV, with each track's blocks in order"""
    require_disjoint_paths(spark, args.input, args.output)
    export_features(spark.read.parquet(args.input), args.output, args.single_file)


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the result of any job that takes a folder of Parquet tables"""
    write_table(args.job(spark, args.input), args.output, args.format)


def _resolve_job(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(f"trackspark.{name}")
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"there is no job {name}") from error


def _build_feature_options(args: argparse.Namespace) -> FeatureOptions:
    option_names = ("min_rows", "sample_size", "outlier_factor", "dedup_by_date")
    format_args = {"date_formats": args.date_format, "time_formats": args.time_format}
    format_overrides = {
        name: tuple(patterns) for name, patterns in format_args.items() if patterns
    }
    return replace(
        _VARIANTS[args.variant],
        **{name: getattr(args, name) for name in option_names},
        **format_overrides,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trackspark", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[4]; by default that of the Spark configuration",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        defaults: FeatureOptions | None = None,
        file_format: str | None = None,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("output", help="the folder to write")
        if file_format:
            export_formats = EXPORT_FORMATS if defaults else ()
            subparser.add_argument(
                "--format",
                choices=[*FORMAT_OPTIONS, *export_formats],
                default=file_format,
            )
        if defaults:
            subparser.add_argument(
                "--registry", help="the aircraft registry's CSV file"
            )
            subparser.add_argument(
                "--min-rows",
                type=int,
                default=defaults.min_rows,
                help="least reports per track",
            )
            subparser.add_argument(
                "--sample-size",
                type=int,
                default=defaults.sample_size,
                help="points per block",
            )
            subparser.add_argument(
                "--outlier-factor",
                type=float,
                default=defaults.outlier_factor,
                help="duration limit",
            )
            subparser.add_argument(
                "--variant",
                choices=_VARIANTS,
                default="linear",
                help="how gaps are treated",
            )
            subparser.add_argument(
                "--dedup-by-date",
                action="store_true",
                help="keep equal times on different dates",
            )
            subparser.add_argument(
                "--date-format",
                action="append",
                help="such as dd/MM/yyyy, instead of the usual ones",
            )
            subparser.add_argument(
                "--time-format",
                action="append",
                help="such as HHmmss, instead of the usual one",
            )
        return subparser

    features_parser = add_command("features", _features, STANDARD, "csv")
    features_parser.add_argument(
        "--infer-dates",
        action="store_true",
        help="work out the date format of each top folder",
    )
    log_group = features_parser.add_argument_group("run log")
    log_group.add_argument(
        "--run-log",
        metavar="FOLDER",
        help="append the metrics to the job_runs table in this folder",
    )
    log_group.add_argument(
        "--comparison",
        type=int,
        default=0,
        help="the series of runs that this one belongs to",
    )
    log_group.add_argument(
        "--method",
        default=PARALLEL,
        help=f"how the job was run; {SERIAL} is the baseline",
    )
    log_group.add_argument(
        "--size", default="large", help="a name for the size of the input"
    )
    add_command("tiers", _tiers, TIER_OPTIONS)
    resume_parser = add_command("resume", _resume, STANDARD)
    resume_parser.add_argument(
        "--work-dir", required=True, help="where finished work is kept"
    )
    resume_parser.add_argument(
        "--shards", type=int, default=16, help="the number of pieces of the run"
    )
    resume_parser.add_argument(
        "--max-shards", type=int, help="stop after this many pieces"
    )
    add_command("audit", _audit, file_format="csv")
    add_command("salvage", _salvage)
    add_command("compact", _compact)
    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument(
        "--rescan-every",
        type=int,
        default=RESCAN_INTERVAL,
        help="calls between listings of all folders",
    )
    add_command("gather", _gather).add_argument(
        "--dedup-by-date", action="store_true", help="keep equal times on other dates"
    )
    add_command("measure", _measure, STANDARD, "csv")
    add_command("export", _export).add_argument(
        "--single-file", action="store_true", help="make the output one file"
    )
    table_parser = add_command("table", _table, file_format="parquet")
    table_parser.add_argument(
        "--job",
        type=_resolve_job,
        required=True,
        help="such as plans.flights.flight_legs",
    )
    return parser
