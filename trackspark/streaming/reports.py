"""Streams that incrementally update reports and simple aggregates over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.text import normalise_tail
from trackspark.functions.times import time_bucket_index, period_start
from trackspark.operators.fixes import usable_reports
from trackspark.operators.joins import join_skewed
from trackspark.operators.labels import normalise_registry
from trackspark.operators.reports import conform, numbers, timed
from trackspark.plans.updates import key_index_of, merge_reports
from trackspark.schema import AIRCRAFT_TYPE, NUMERIC_FIELDS, UNKNOWN
from trackspark.scratch import checkpoint
from trackspark.sources.batch_table import BY_AIRCRAFT, PartitionLayout
from trackspark.streaming.job import StreamJob

TRAFFIC_WINDOW_S = 15 * 60

_BY_DAY = PartitionLayout("window_start", "unix_date(date(window_start))")


class ReportDeduplicator(StreamJob):
    """Keep the first report per aircraft and clock time. Batches must arrive in ``seq`` order; their rows need not."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reports = self._append_table("reports", BY_AIRCRAFT)
        self.tables.append(key_index_of(self.reports))

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        merge_reports(self.reports, conform(batch_df), batch=batch)

    def table(self) -> DataFrame:
        return self.reports.read()


class LatestPositions(StreamJob):
    """Maintain each aircraft's latest position. The streaming state is one row per aircraft."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.positions = self._keyed_table("positions", "aircraft_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        sort_key = F.struct("ts", F.bitwise_not("seq").alias("earliness"))
        latest_fix = F.max_by(F.struct("ts", "seq", *NUMERIC_FIELDS), sort_key).alias(
            "fix"
        )
        fixes = usable_reports(conform(stream, NUMERIC_FIELDS))
        return (
            fixes.groupBy("aircraft_id").agg(latest_fix).select("aircraft_id", "fix.*")
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # Spark commits streaming state as rows are consumed, so materialise them once even for a replayed batch.
        self.positions.replace(checkpoint(batch_df), batch=batch)

    def table(self) -> DataFrame:
        return self.positions.read()


class TypeTraffic(StreamJob):
    """Maintain the report count, distinct aircraft count and mean speed per 15-minute window and aircraft type.

    Each batch is pre-aggregated by aircraft, type and window. Exact counts for the affected windows are then
    recomputed from the partial aggregates of all batches.
    """

    _KEY = ["window_start", AIRCRAFT_TYPE]

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame):
        super().__init__(spark, folder)
        registry_by_tail = normalise_registry(registry).groupBy(
            F.col("registration").alias("tail")
        )
        self.types = registry_by_tail.agg(
            F.min_by(AIRCRAFT_TYPE, "reg_seq").alias(AIRCRAFT_TYPE)
        )
        self.tallies = self._append_table("tallies", _BY_DAY)
        self.counts = self._keyed_table("counts", *self._KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = period_start(
            time_bucket_index(F.col("ts"), TRAFFIC_WINDOW_S), TRAFFIC_WINDOW_S
        )
        reports = timed(
            conform(stream, ("speed", "tail")).where("aircraft_id IS NOT NULL")
        )
        windowed = reports.withColumns(
            {"window_start": window_start, **numbers(["speed"])}
        )
        return windowed.select("window_start", "aircraft_id", "tail", "speed")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        by_tail = batch_df.groupBy("window_start", "aircraft_id", "tail").agg(
            F.count("*").alias("n_reports"),
            F.sum("speed").alias("speed_sum"),
            F.count("speed").alias("n_speeds"),
        )
        enriched = join_skewed(
            by_tail.withColumn("tail", normalise_tail(F.col("tail"))),
            self.types,
            ["tail"],
        )
        self.tallies.append(
            enriched.drop("tail").fillna(UNKNOWN, [AIRCRAFT_TYPE]), batch
        )

        affected_keys = self.tallies.read([batch]).select(*self._KEY).distinct()
        partial_aggregates = join_skewed(
            self.tallies.read(near=affected_keys), affected_keys, self._KEY, "left_semi"
        )
        counts = partial_aggregates.groupBy(*self._KEY).agg(
            F.sum("n_reports").alias("n_reports"),
            F.count_distinct("aircraft_id").alias("n_aircraft"),
            F.try_divide(F.sum("speed_sum"), F.sum("n_speeds")).alias("mean_speed"),
        )
        self.counts.replace(counts, affected_keys, batch)

    def table(self) -> DataFrame:
        return self.counts.read()
