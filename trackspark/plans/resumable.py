"""A feature job that can resume from its last completed step."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark import filesystem
from trackspark.operators.blocks import FEATURE_FIELDS, extract_blocks
from trackspark.operators.reports import conform
from trackspark.options import STANDARD, FeatureOptions
from trackspark.plans.features import finalise_features, checkpoint_blocks
from trackspark.scratch import new_scratch_path
from trackspark.sources.batch_table import AppendTable
from trackspark.sources.sinks import require_disjoint_paths, write_table
from trackspark.sources.tables import read_registry, table_path
from trackspark.sources.versions import latest_version_path, publish_version


class ResumableRun:
    """Run the feature job on the Parquet table at ``reports_path``, recording each completed step in ``work_dir``.

    Reports are first hash-partitioned by aircraft into ``n_shards`` directories, so each later step reads only its own
    rows. Each shard's blocks are then written. Type codes and medians depend on all blocks, so they are computed last,
    together with the output. A step without a completion marker is rerun from the beginning.

    The table is published as the next version in ``output_path``, leaving the previous version intact until then. A
    work directory belongs to one run: resuming with different arguments, report files or registry rows is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        reports_path: str,
        registry: DataFrame | None,
        work_dir: str,
        output_path: str,
        options: FeatureOptions = STANDARD,
        n_shards: int = 16,
    ):
        require_disjoint_paths(spark, reports_path, output_path)
        self.spark = spark
        self.reports_path = reports_path
        self.registry = registry
        self.work_dir = work_dir
        self.output_path = output_path
        self.options, self.n_shards = options, n_shards
        self.blocks = AppendTable(spark, f"{work_dir}/blocks")

    def advance(self, max_shards: int | None = None) -> DataFrame | None:
        """Process up to ``max_shards`` pending shards. Return the feature table if it is complete, otherwise None."""
        self._claim_work_dir()
        reports = self._sharded_reports()
        for shard in self.pending_shards()[:max_shards]:
            self.blocks.append(
                extract_blocks(reports.where(F.col("shard") == shard), self.options),
                shard,
            )
        if self.pending_shards():
            return None
        if not self._is_done("published"):
            features = finalise_features(
                checkpoint_blocks(self.blocks.read(), self.registry), self.options
            )
            publish_version(self.spark, self.output_path, features.write.parquet)
            self._record("published")
        return self.spark.read.parquet(
            latest_version_path(self.spark, self.output_path)
        )

    def pending_shards(self) -> list[int]:
        return sorted(set(range(self.n_shards)) - set(self.blocks.batches()))

    def _sharded_reports(self) -> DataFrame:
        reports = conform(
            self.spark.read.parquet(self.reports_path), FEATURE_FIELDS
        ).where("aircraft_id IS NOT NULL")
        sharded_df = reports.withColumn(
            "shard", F.pmod(F.xxhash64("aircraft_id"), F.lit(self.n_shards))
        )
        path = f"{self.work_dir}/reports"
        if not self._is_done("sharded"):
            write_table(sharded_df, path, partition_by=["shard"])
            self._record("sharded")
        return self.spark.read.schema(sharded_df.schema).parquet(path)

    def _claim_work_dir(self) -> None:
        files = self.spark.read.load(
            self.reports_path, "binaryFile", recursiveFileLookup=True
        ).drop("content")
        fingerprints = [
            _fingerprint(df) for df in (files, self.registry) if df is not None
        ]
        run_signature = repr(
            (
                self.reports_path,
                self.output_path,
                self.options,
                self.n_shards,
                fingerprints,
            )
        )
        start_marker = (
            f"started-{hashlib.sha256(run_signature.encode()).hexdigest()[:16]}"
        )
        if not self._is_done(start_marker) and filesystem.list_child_names(
            self.spark, f"{self.work_dir}/steps"
        ):
            raise ValueError(
                f"{self.work_dir} holds the work of a run with other arguments or inputs"
            )
        self._record(start_marker)

    def _is_done(self, step: str) -> bool:
        return filesystem.exists(self.spark, f"{self.work_dir}/steps/{step}")

    def _record(self, step: str) -> None:
        filesystem.touch(self.spark, f"{self.work_dir}/steps/{step}")


def _fingerprint(df: DataFrame) -> tuple:
    """Return a fingerprint of the schema and rows that is independent of row order."""
    return (
        df.dtypes,
        *df.agg(
            F.count("*"),
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")),
        ).first(),
    )


def resumable_feature_run(
    spark: SparkSession, data_dir: str, n_shards: int = 2
) -> DataFrame:
    """Build the feature table one shard at a time, resuming each time from the state in the work directory alone."""
    base_dir = new_scratch_path(spark, "resumable")
    registry = read_registry(spark, data_dir)
    paths = {"work_dir": f"{base_dir}/work", "output_path": f"{base_dir}/features"}
    features = None
    while features is None:
        run = ResumableRun(
            spark,
            table_path(data_dir, "position_reports"),
            registry,
            **paths,
            n_shards=n_shards,
        )
        features = run.advance(max_shards=1)
    return features
