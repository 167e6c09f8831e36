"""A persistent store of reports grouped by aircraft, so that later runs and lookups can reuse the tracks.

Regular tracks are stored in a Parquet table bucketed by aircraft and sorted by arrival order, with the track's row
count on every row. Spark can then compute their blocks without counting, deduplicating or shuffling. Tracks too large
for one task are stored separately, range-partitioned by arrival order, and processed in slices as usual.
"""

from __future__ import annotations

import json
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackspark import filesystem
from trackspark.operators.blocks import (
    FEATURE_FIELDS,
    measure_blocks,
    drop_short_blocks,
    with_steps,
)
from trackspark.operators.cleaning import fill_tracks, raw_tracks
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.labels import validate_registry
from trackspark.operators.reports import conform, parse_report_fields, dedup_key
from trackspark.options import STANDARD, FeatureOptions
from trackspark.plans.features import finalise_features, checkpoint_blocks
from trackspark.schema import REPORT_FIELDS, REPORT_SCHEMA
from trackspark.scratch import new_scratch_path, passing_table, short_lived_stages
from trackspark.session import task_count_for_rows
from trackspark.sources.tables import read_reports
from trackspark.sources.versions import latest_version_path, publish_version

_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


class TrackStore:
    """The latest published version of the track store in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, latest_version_path(spark, folder))
        self._facts = json.loads(
            filesystem.read_text(spark, f"{self.path}/_store.json")
        )

    @classmethod
    def build(
        cls, reports: DataFrame, folder: str, by_date: bool = False
    ) -> TrackStore:
        """Publish the first report per aircraft and time of day, unmodified, superseding all earlier versions."""
        publish_version(
            reports.sparkSession, folder, partial(_write_store, reports, by_date)
        )
        return cls(reports.sparkSession, folder)

    def catalogue(self) -> DataFrame:
        """Return each aircraft's ``n_reports``, min and max ``seq``, and earliest and latest valid timestamps."""
        return self.spark.read.parquet(f"{self.path}/catalogue")

    def reports(self) -> DataFrame:
        return self._ordinary.drop("n_reports").union(self._long)

    def track(self, aircraft_id: str) -> DataFrame:
        """Return one aircraft's reports in arrival order, reading only its bucket and row groups."""
        # Spark only prunes buckets when the plan makes use of the bucketing, which this window ensures.
        row_num = (
            F.row_number()
            .over(Window.partitionBy("aircraft_id").orderBy("seq"))
            .alias("place")
        )
        regular_tracks = (
            self._ordinary.select("*", row_num)
            .where("place <= n_reports")
            .drop("place", "n_reports")
        )
        return (
            regular_tracks.union(self._long)
            .where(F.col("aircraft_id") == aircraft_id)
            .orderBy("seq")
        )

    def blocks(self, options: FeatureOptions = STANDARD) -> DataFrame:
        """Return the same result as ``extract_blocks`` on the raw reports. ``dedup_by_date`` must match the store."""
        if options.dedup_by_date != self._facts["by_date"]:
            raise ValueError(
                f"the store was built with by_date={self._facts['by_date']}, which the options must match"
            )
        eligible_df = self._ordinary.where(F.col("n_reports") >= options.min_rows)
        n_long_rows = self._facts["n_long_rows"]
        tracks = SkewAwareGroups(
            ("aircraft_id",),
            eligible_df,
            self._long if n_long_rows else None,
            n_long_rows,
        )
        filled_tracks = fill_tracks(
            tracks.map(conform, FEATURE_FIELDS).ordered_by("seq"),
            options,
            FEATURE_FIELDS,
        )
        return drop_short_blocks(
            with_steps(filled_tracks).map(measure_blocks, options).rows()
        )

    def features(
        self, registry: DataFrame | None = None, options: FeatureOptions = STANDARD
    ) -> DataFrame:
        """Return the same result as ``extract_features`` on the raw reports."""
        validate_registry(registry)
        return finalise_features(
            checkpoint_blocks(self.blocks(options), registry), options
        )

    @cached_property
    def _ordinary(self) -> DataFrame:
        location = f"{self.path}/tracks".replace("\\", "\\\\").replace("'", "\\'")
        with passing_table(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({REPORT_SCHEMA}, n_reports bigint) USING parquet CLUSTERED BY (aircraft_id) "
                f"SORTED BY (aircraft_id, seq) INTO {self._facts['n_buckets']} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @cached_property
    def _long(self) -> DataFrame:
        return self.spark.read.schema(REPORT_SCHEMA).parquet(f"{self.path}/long_tracks")


def _write_store(reports: DataFrame, by_date: bool, version: str) -> None:
    spark = reports.sparkSession
    path = filesystem.qualify_path(spark, version)
    target_buckets = max(
        task_count_for_rows(spark, reports.count()),
        spark.sparkContext.defaultParallelism,
    )
    n_buckets = min(target_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))
    with short_lived_stages(), passing_table(spark) as name:
        # With one partition per bucket, one shuffle covers deduplication, row counts and writing one file per bucket.
        raw = raw_tracks(
            reports.withColumn("seq", F.col("seq").cast("long")), REPORT_FIELDS
        )
        repartitioned = replace(
            raw, whole=raw.whole.repartition(n_buckets, "aircraft_id")
        )
        tracks = repartitioned.keep_first(dedup_key(by_date), "seq")
        counted_df = tracks.whole.withColumn(
            "n_reports", F.count("*").over(Window.partitionBy("aircraft_id"))
        )
        writer = counted_df.write.bucketBy(n_buckets, "aircraft_id").sortBy(
            "aircraft_id", "seq"
        )
        writer.saveAsTable(name, "parquet", path=f"{path}/tracks")
        long_tracks = (
            tracks.whole.limit(0)
            if tracks.hot is None
            else tracks.hot.orderBy("aircraft_id", "seq")
        )
        long_tracks.write.parquet(f"{path}/long_tracks")

    reader = spark.read.schema(REPORT_SCHEMA)
    by_aircraft = (
        reader.parquet(f"{path}/tracks", f"{path}/long_tracks")
        .withColumns(parse_report_fields(()))
        .groupBy("aircraft_id")
    )
    by_aircraft.agg(
        F.count("*").alias("n_reports"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).write.parquet(f"{path}/catalogue")
    metadata = {
        "n_buckets": n_buckets,
        "by_date": by_date,
        "n_long_rows": reader.parquet(f"{path}/long_tracks").count(),
    }
    filesystem.write_text(spark, f"{path}/_store.json", json.dumps(metadata))


def track_store(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the track store and query it for each track's report count, time span, block count and total distance."""
    store = TrackStore.build(
        read_reports(spark, data_dir), folder or new_scratch_path(spark, "tracks")
    )
    agg_exprs = F.count("*").alias("n_blocks"), F.sum("distance").alias(
        "total_distance"
    )
    block_stats = store.blocks().groupBy("aircraft_id").agg(*agg_exprs)
    return (
        store.catalogue()
        .join(block_stats, "aircraft_id", "left")
        .fillna(0, ["n_blocks"])
    )
