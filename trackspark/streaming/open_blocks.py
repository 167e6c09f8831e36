"""Keyed streaming state that counts each aircraft's points and buffers those whose block isn't ready to emit.

To avoid skew, a batch's points bypass the stateful operator, where one task would get all of a busy aircraft's points.
They are numbered within the batch, in slices if needed, and aggregated to one *arrival* per aircraft: the number of new
points and the trailing points, which are the only ones that may need buffering. When blocks are ready, the operator
emits a *release*: the previous point count, the index up to which points can be emitted, and the buffered points.

Arrivals, states and releases thus have at most ``max(min_rows, sample_size)`` points each, regardless of batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.joins import join_skewed
from trackspark.operators.scans import group_size, position
from trackspark.options import STANDARD, FeatureOptions
from trackspark.scratch import checkpoint, stage_table
from trackspark.sources.batch_table import LatestBatchTable, bucket_count
from trackspark.streaming.job import StreamJob

POINT_FIELDS = ("ts", "speed", "heading", "lat", "lon")

# Buffered points are serialised as CSV so that pandas neither rounds timestamps nor converts nulls to NaN.
_POINT_SCHEMA = "ts timestamp_ntz, speed double, heading double, lat double, lon double"
_SERIALISATION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_INPUT_SCHEMA = "aircraft_id string, n_new long, last_points array<string>"
_STATE_SCHEMA = "n_points long, held array<string>"
_OUTPUT_SCHEMA = "aircraft_id string, n_before long, n_due long, held array<string>"


class OpenBlocks(StreamJob):
    """A stateful stream that turns arrivals into releases. The parent job calls :meth:`advance` once per batch."""

    def __init__(
        self, spark: SparkSession, folder: str, options: FeatureOptions = STANDARD
    ):
        super().__init__(spark, folder)
        self.min_rows = options.min_rows
        self.sample_size = options.sample_size
        self.arrivals = LatestBatchTable(spark, f"{folder}/arrivals")
        self.releases = LatestBatchTable(spark, f"{folder}/releases")
        self.tables += [self.arrivals, self.releases]

    def advance(self, points: DataFrame, batch: int) -> DataFrame:
        """Process new ``points`` and return all points of the blocks that become ready, each with its ``point_index``.

        Points must have ``aircraft_id``, ``seq`` and ``POINT_FIELDS``. Batch IDs are consecutive from 0. Retrying the
        latest call is idempotent: it leaves the state unchanged and returns the same points.
        """
        tracks = SkewAwareGroups.of(
            points.select("aircraft_id", "seq", *POINT_FIELDS), "aircraft_id"
        ).ordered_by("seq")
        indexed_points = checkpoint(
            tracks.scan(place=position(), n_new=group_size()).rows()
        )
        self.arrivals.put(
            _aggregate_new_points(indexed_points, max(self.min_rows, self.sample_size)),
            batch,
        )
        self.catch_up(self._arrival_stream, free_space=True)
        return _points_to_emit(indexed_points, self.releases.read(batch))

    def prepare(self, stream: DataFrame) -> DataFrame:
        update_fn = partial(_update_state, self.min_rows, self.sample_size)
        grouped = stream.groupBy("aircraft_id")
        return grouped.applyInPandasWithState(
            update_fn,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # Spark commits streaming state as rows are consumed, so materialise them once even for a replayed batch.
        self.releases.put(checkpoint(batch_df), batch)

    def table(self) -> DataFrame:
        """Read each aircraft's running ``n_points`` and buffered point count from the state store."""
        states = self.spark.read.format("statestore").load(f"{self.folder}/progress")
        return states.selectExpr(
            "key.*",
            "value.groupState.n_points",
            "size(value.groupState.held) AS n_waiting",
        )

    @cached_property
    def _arrival_stream(self) -> DataFrame:
        """The arrivals, in a separate session so state has a partition per table bucket, not per shuffle partition."""
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        session.conf.set("spark.sql.shuffle.partitions", bucket_count(self.spark))
        return (
            session.readStream.schema(_INPUT_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.arrivals.path)
        )


def _aggregate_new_points(indexed_points: DataFrame, n_last: int) -> DataFrame:
    csv_line = F.to_csv(F.struct(*POINT_FIELDS), _SERIALISATION_OPTIONS).alias("line")
    sorted_points = F.sort_array(F.collect_list(F.struct("place", csv_line)))
    last_points = indexed_points.where(F.col("place") >= F.col("n_new") - n_last)
    n_new = F.max("n_new").cast("long").alias("n_new")
    return last_points.groupBy("aircraft_id").agg(
        n_new, sorted_points["line"].alias("last_points")
    )


def _update_state(
    min_rows: int,
    sample_size: int,
    key: tuple[str],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    ((n_new, last_points),) = (
        row for pdf in arrivals for row in zip(pdf["n_new"], pdf["last_points"])
    )
    n_before, buffer = state.get if state.exists else (0, [])
    n_points = n_before + int(n_new)
    n_pending = n_points % sample_size if n_points >= min_rows else n_points
    recent_points = [*buffer, *last_points]
    state.update((n_points, recent_points[len(recent_points) - n_pending :]))
    if n_pending < len(buffer) + n_new:
        yield pd.DataFrame(
            [
                {
                    "aircraft_id": key[0],
                    "n_before": n_before,
                    "n_due": n_points - n_pending,
                    "held": buffer,
                }
            ]
        )


def _points_to_emit(indexed_points: DataFrame, releases: DataFrame) -> DataFrame:
    columns = [
        "aircraft_id",
        "n_due",
        F.expr("n_before + place AS point_index"),
        *POINT_FIELDS,
    ]
    # Stage the counts without the buffered points so Spark knows their size and can avoid shuffling the points.
    new_points = join_skewed(
        indexed_points, stage_table(releases.drop("held")), ["aircraft_id"], "inner"
    )
    lines = releases.selectExpr(
        "aircraft_id", "n_due", "n_before - size(held) AS n_before", "posexplode(held)"
    )
    buffered = lines.withColumns(
        {
            "place": F.col("pos"),
            "point": F.from_csv("col", _POINT_SCHEMA, _SERIALISATION_OPTIONS),
        }
    )
    points = new_points.select(*columns).union(
        buffered.select("*", "point.*").select(*columns)
    )
    return points.where("point_index < n_due").drop("n_due")
