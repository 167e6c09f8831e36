"""Parquet tables written in numbered, idempotent batches, so that a retry never duplicates or loses rows.

Each batch is written to its own folder and is committed only once its marker file exists. Rewriting a committed batch
is a no-op, and a folder left behind by an interrupted writer is never read. Concurrent writers are not supported.

A table with a :class:`PartitionLayout` partitions and sorts every batch by a key. An update then reads only the
partitions, and within them the row groups, that can contain its keys.

Compaction leaves superseded folders in place for in-flight readers. They are deleted only on request.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from trackspark import filesystem
from trackspark.operators.joins import join_skewed
from trackspark.sources.sinks import write_table

BUCKETS_SETTING = "spark.trackspark.tableBuckets"
MAX_PUSHDOWN_KEYS = 1_000

_BATCH = "batch_no"
_REMOVES = "removes_key"
_PART = "table_part"
_CHANGES, _SNAPSHOT = "changes", "snapshot"
# A keyed table writes a new snapshot once its deltas exceed this multiple of the current snapshot's size in bytes.
_CHANGES_PER_SNAPSHOT = 2


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions rows by the SQL expression ``part`` and sorts each partition by the column ``key``.

    The ``{n_buckets}`` placeholder is fixed when the table's first batch is written. It comes from ``BUCKETS_SETTING``
    and falls back to the session's default parallelism.
    """

    key: str
    part: str


BY_AIRCRAFT = PartitionLayout("aircraft_id", "pmod(xxhash64(aircraft_id), {n_buckets})")


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new table."""
    return int(
        spark.conf.get(BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism))
    )


class BatchTable(ABC):
    """Base class for tables stored as numbered batches under ``path``, with cleanup of superseded batches."""

    def __init__(self, spark: SparkSession, path: str, layout: PartitionLayout | None):
        self.spark = spark
        self.path = path
        self.layout = layout

    def batches(self) -> dict[int, str]:
        """Return the kind of each committed batch, keyed by batch number in ascending order."""
        return dict(
            sorted(
                (int(name), kind)
                for name, kind in self._finished().items()
                if name.isdigit()
            )
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def n_buckets(self) -> int:
        """Return the table's bucket count, or the count its first batch would use if none is committed yet."""
        return (
            self._description()["n_buckets"]
            if self._finished()
            else bucket_count(self.spark)
        )

    def free_superseded(self) -> list[str]:
        """Delete the superseded folders written by this run, and return those from earlier runs without deleting them.

        Call this between batches, when no DataFrame previously read from the table is still in use. The table's owner
        may delete the returned folders under the same condition.
        """
        return [
            folder
            for folder in self.superseded()
            if not filesystem.remove_owned_folder(self.spark, folder)
        ]

    def superseded(self) -> list[str]:
        """Return the folders that are no longer needed by readers or by a retry of the last batch."""
        needed = set(map(str, self._needed()))
        existing = set(filesystem.list_child_names(self.spark, self.path))
        folders = (
            f"{_BATCH}={name}" for name in self._finished() if name not in needed
        )
        return [f"{self.path}/{folder}" for folder in folders if folder in existing]

    @abstractmethod
    def _needed(self) -> Sequence[int | str]:
        """Return the names of the folders that are not superseded."""

    def _finished(self) -> dict[str, str]:
        markers = (
            name.split(".")
            for name in filesystem.list_child_names(
                self.spark, f"{self.path}/_finished"
            )
        )
        return {name: kind for name, kind, *_ in markers if name}

    def _paths(self, names: Sequence[int | str]) -> list[str]:
        if not names:
            raise FileNotFoundError(f"no batch has been stored in {self.path}")
        return [f"{self.path}/{_BATCH}={name}" for name in names]

    def _write(
        self, df: DataFrame, name: int | str, kind: str, is_clustered: bool = False
    ) -> None:
        (folder,) = self._paths([name])
        if not self._finished():
            self._describe(df)
        filesystem.make_folder(self.spark, folder)
        if self.layout:
            df = df.withColumn(_PART, self._part())
            df = df if is_clustered else df.hint("rebalance", _PART)
        self._store(df, folder)
        filesystem.touch(self.spark, f"{self.path}/_finished/{name}.{kind}")

    def _store(self, df: DataFrame, folder: str) -> None:
        if self.layout:
            write_table(
                df.sortWithinPartitions(_PART, self.layout.key),
                folder,
                partition_by=[_PART],
            )
        else:
            write_table(df, folder)

    def _describe(self, df: DataFrame) -> None:
        """Write the metadata that can't be inferred from the partitions, since an empty batch has none."""
        metadata = {
            "schema": df.schema.jsonValue(),
            "n_buckets": bucket_count(self.spark),
        }
        filesystem.write_text(
            self.spark, f"{self.path}/_table.json", json.dumps(metadata)
        )

    def _description(self) -> dict:
        return json.loads(filesystem.read_text(self.spark, f"{self.path}/_table.json"))

    def _part(self) -> Column:
        return F.expr(
            self.layout.part.format(n_buckets=self._description()["n_buckets"])
        ).cast("int")

    def _schema(self) -> StructType:
        return StructType.fromJson(self._description()["schema"]).toNullable()

    def _read(self, names: Sequence[int | str], near: Column) -> DataFrame:
        folders = self._paths(names)
        schema = self._schema().add(_BATCH, "string").add(_PART, "integer")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .where(near)
            .drop(_PART)
        )

    def _near(self, keys: DataFrame | None) -> Column:
        """Build a partition-pruning predicate for ``keys`` that also pushes down their values if there are few."""
        if keys is None or self.layout is None:
            return F.lit(True)
        key = F.col(self.layout.key)
        key_type = keys.schema[self.layout.key].dataType
        distinct_keys = (
            keys.where(key.isNotNull())
            .select(self._part().alias(_PART), key.cast("string"))
            .distinct()
        )
        key_rows = distinct_keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()
        if len(key_rows) > MAX_PUSHDOWN_KEYS:
            return F.col(_PART).isin(
                [
                    partition
                    for (partition,) in distinct_keys.select(_PART).distinct().collect()
                ]
            )
        values = [
            key_str if key_type == StringType() else F.lit(key_str).cast(key_type)
            for _, key_str in key_rows
        ]
        return F.col(_PART).isin(
            list({partition for partition, _ in key_rows})
        ) & key.isin(values)


class LatestBatchTable(BatchTable):
    """A staging table between two steps of a stream. Each batch supersedes all earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, layout=None)

    def put(self, df: DataFrame, batch: int) -> None:
        if batch not in self.batches():
            self._write(df, batch, _SNAPSHOT)

    def read(self, batch: int) -> DataFrame:
        return self._read([batch], F.lit(True)).drop(_BATCH)

    def _needed(self) -> list[int]:
        return list(self.batches())[-1:]


class AppendTable(BatchTable):
    """An append-only table with tiered compaction.

    Every ``fan_in`` consecutive batches are compacted into one folder, every ``fan_in`` of those again, and so on. The
    number of folders a reader opens therefore grows logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout | None = None,
        fan_in: int = 16,
    ):
        super().__init__(spark, path, layout)
        self.fan_in = fan_in

    def append(
        self, df: DataFrame, batch: int | None = None, is_clustered: bool = False
    ) -> None:
        """Write ``df`` as the given batch, which defaults to the next one.

        Set ``is_clustered`` to skip a shuffle when each task already holds rows from only a few table partitions.
        """
        batch = self.next_batch() if batch is None else batch
        if batch not in self.batches():
            self._write(df, batch, _CHANGES, is_clustered)
        span = 1
        while (batch + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        batch_range = range(batch + 1 - span, batch + 1)
        if (
            set(batch_range) <= set(self.batches())
            and len(self._folders(batch_range)) > 1
        ):
            self._write(
                self._merged(batch_range),
                f"{batch_range[0]}-{batch_range[-1]}",
                _SNAPSHOT,
            )

    def read(
        self, batches: Sequence[int] | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the given batches, or all by default. If ``near`` is given, rows with keys not in it may be pruned."""
        predicate = self._near(near)
        if (min_partition := self._lowest_part()) is not None:
            predicate &= F.isnull(_PART) | (F.col(_PART) >= min_partition)
        return self._read(
            self._folders(self.batches() if batches is None else batches), predicate
        ).drop(_BATCH)

    def drop_parts_below(self, min_partition: int) -> None:
        """Atomically drop partitions below ``min_partition``, including in future batches. Null partitions are kept."""
        filesystem.touch(self.spark, f"{self.path}/_lowest_part/{min_partition}")

    def superseded(self) -> list[str]:
        folders = super().superseded()
        if self.batches() and (min_partition := self._lowest_part()) is not None:
            for batch_path in self._paths(self._needed()):
                matches = (
                    re.fullmatch(rf"{_PART}=(-?\d+)", name)
                    for name in filesystem.list_child_names(self.spark, batch_path)
                )
                folders += [
                    f"{batch_path}/{match[0]}"
                    for match in matches
                    if match and int(match[1]) < min_partition
                ]
        return folders

    def _lowest_part(self) -> int | None:
        return max(
            map(
                int,
                filesystem.list_child_names(self.spark, f"{self.path}/_lowest_part"),
            ),
            default=None,
        )

    def _needed(self) -> list[int | str]:
        batches = list(self.batches())
        return list({*self._folders(batches), *batches[-1:]})

    def _merged(self, batches: Sequence[int]) -> DataFrame:
        return (
            self.read(batches) if self.layout else self.read(batches).hint("rebalance")
        )

    def _folders(self, batches: Iterable[int]) -> list[int | str]:
        """Return the smallest set of folders that covers exactly these batches."""
        remaining, names = set(batches), []
        compacted_ranges = (
            tuple(map(int, name.split("-"))) for name in self._finished() if "-" in name
        )
        for first, last in sorted(
            compacted_ranges, key=lambda bounds: bounds[0] - bounds[1]
        ):
            if first in remaining and remaining.issuperset(range(first, last + 1)):
                remaining.difference_update(range(first, last + 1))
                names.append(f"{first}-{last}")
        return [*names, *sorted(remaining)]


class KeyedTable(BatchTable):
    """A merge-on-read table in which a batch replaces all rows for its keys. The layout's key must be in ``key``.

    A batch stores only its own keys and rows as a delta, so its cost is proportional to the change. Readers select the
    latest version of each key. A full snapshot is written after ``max_batches`` batches, or sooner if the deltas have
    outgrown the last snapshot. This bounds both the merge work on read and the storage used by replaced rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_batches: int = 32,
        layout: PartitionLayout | None = None,
    ):
        super().__init__(spark, path, layout)
        self.key = list(key)
        self.max_batches = max_batches

    def replace(
        self, df: DataFrame, keys: DataFrame | None = None, batch: int | None = None
    ) -> None:
        """Delete the rows matching ``keys`` and insert ``df``. Without ``keys``, upsert. Null keys never match."""
        batch = self.next_batch() if batch is None else batch
        if batch in self.batches():
            return
        live_batches = self._live_batches()
        inserts = df.withColumn(_REMOVES, F.lit(False))
        deleted_keys = (df if keys is None else keys).select(*self.key).distinct()
        if not live_batches:
            self._write(inserts, batch, _SNAPSHOT)
        elif len(live_batches) >= self.max_batches or self._has_outgrown_snapshot(
            live_batches
        ):
            unchanged = join_skewed(
                self.read(), deleted_keys, self.key, "left_anti"
            ).withColumn(_REMOVES, F.lit(False))
            self._write(inserts.unionByName(unchanged), batch, _SNAPSHOT)
        else:
            tombstones = deleted_keys.withColumn(_REMOVES, F.lit(True))
            self._write(
                inserts.unionByName(tombstones, allowMissingColumns=True),
                batch,
                _CHANGES,
            )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, rows with keys not in it may be pruned."""
        live_batches = self._live_batches()
        predicate = self._near(near)
        batch = F.col(_BATCH).cast("long")
        df = self._read(live_batches, predicate).where(~F.col(_REMOVES))
        if len(live_batches) > 1:
            tombstones = self._read(live_batches[1:], predicate).where(F.col(_REMOVES))
            latest_tombstones = tombstones.groupBy(*self.key).agg(
                F.max(batch).alias("_replaced_in")
            )
            df = join_skewed(df, latest_tombstones, self.key).where(
                batch >= F.coalesce("_replaced_in", batch)
            )
        return df.drop(_BATCH, _REMOVES, "_replaced_in")

    def compact(self) -> None:
        """Write a snapshot as the next batch, superseding all others. Do not use on a table that a stream writes to."""
        if len(self._live_batches()) > 1:
            self._write(
                self.read().withColumn(_REMOVES, F.lit(False)),
                self.next_batch(),
                _SNAPSHOT,
            )

    def _has_outgrown_snapshot(self, live_batches: Sequence[int]) -> bool:
        snapshot_size, *delta_sizes = (
            filesystem.folder_size(self.spark, path)
            for path in self._paths(live_batches)
        )
        return sum(delta_sizes) > _CHANGES_PER_SNAPSHOT * snapshot_size

    def _needed(self) -> list[int]:
        return self._live_batches()

    def _live_batches(self) -> list[int]:
        batches = self.batches()
        latest_snapshot = max(
            (batch for batch, kind in batches.items() if kind == _SNAPSHOT), default=0
        )
        return [batch for batch in batches if batch >= latest_snapshot]
