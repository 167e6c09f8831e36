"""An indexed history table that lets a batch read only the matching rows, regardless of how many keys it has.

Spark can only push a short list of keys down into a scan, so a join with history scans all of it. Here each row has a
*cell*, an integer index key shared by the few rows that are read together. The rows of a batch are sorted by cell and
split into *buckets*: Parquet files of bounded size, with small row groups and a Bloom filter of their cells.
Compaction merges the buckets of several batches and splits them into more buckets with narrower ranges.

A lookup prunes buckets first by min/max cell range and then by Bloom filter, and reads only the matching row groups
from the rest. Tasks open the files through PyArrow, as they do for deliveries.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trackspark import filesystem
from trackspark.operators.cuts import RangeBoundaries
from trackspark.operators.rows import keep_first
from trackspark.scratch import stage_and_count
from trackspark.sources.batch_table import AppendTable
from trackspark.sources.bloom import bloom_filter, might_contain
from trackspark.sources.file_tree import Storage, open_storage
from trackspark.sources.sinks import write_table

BUCKET_ROWS_SETTING = "spark.trackspark.indexBucketRows"
PAGE_ROWS_SETTING = "spark.trackspark.indexPageRows"
BUCKET_ROWS, PAGE_ROWS = 500_000, 1_000

_CELLS_PER_LOT = 100_000
_CELLS_PER_TASK = 2_000
_PAGES_PER_READ = 32
_CELL, _VERSION = "table_cell", "table_version"
_BUCKET_SCHEMA = "file string, filter string, first bigint, last bigint"
_REQUEST_SCHEMA = pa.schema(
    [("file", pa.string()), ("filter", pa.string()), ("cells", pa.list_(pa.int64()))]
)


def cell_number(period: Column, key: Column | str) -> Column:
    """Return the cell for a key and period. Cells sort by period, so a batch with few periods overlaps few buckets."""
    return F.shiftleft(period.cast("long"), 32) + F.shiftrightunsigned(
        F.xxhash64(key), 32
    )


class IndexedTable(AppendTable):
    """An :class:`AppendTable` that supports lookups by ``cell``, a non-null expression over its columns.

    If ``unique`` lists key columns, a row supersedes any row from an earlier batch with the same key and cell.
    ``bytes_read`` accumulates the Bloom filter and bucket bytes read by this instance's lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cell: Column,
        unique: Sequence[str] = (),
        fan_in: int = 16,
    ):
        super().__init__(spark, path, fan_in=fan_in)
        self.cell, self.unique = cell, list(unique)
        self.bytes_read = spark.sparkContext.accumulator(0)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        batch = self.next_batch() if batch is None else batch
        super().append(
            df.withColumn(_VERSION, F.lit(batch).cast("long")) if self.unique else df,
            batch,
        )

    def read(
        self, batches: Sequence[int] | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the given batches (default: all). If ``near`` is given, read only the cells its rows belong to."""
        if near is not None:
            return self.fetch(near.select(self.cell), batches)
        return self._merged(self.batches() if batches is None else batches).drop(
            _VERSION
        )

    def fetch(
        self, cells: DataFrame, batches: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the rows of the given batches (default: all) whose cell is in the single-column ``cells``."""
        buckets = self._scan(
            self.batches() if batches is None else batches, "buckets", _BUCKET_SCHEMA
        )
        lookup_cells, n_cells = stage_and_count(cells.toDF(_CELL).distinct())
        range_id = RangeBoundaries.of(
            lookup_cells, [_CELL], n_cells, math.ceil(n_cells / _CELLS_PER_LOT)
        ).number()
        for bound in ("first", "last"):
            buckets = buckets.withColumn(_CELL, F.col(bound)).withColumn(
                f"{bound}_lot", range_id
            )
        overlapping = buckets.withColumn(
            "lot", F.explode(F.sequence("first_lot", "last_lot"))
        )
        cogrouped = (
            lookup_cells.withColumn("lot", range_id)
            .groupBy("lot")
            .cogroup(overlapping.groupBy("lot"))
        )
        requests = cogrouped.applyInArrow(
            _build_bucket_requests, "file string, filter string, cells array<bigint>"
        )

        schema = self._schema()
        storage = open_storage(self.spark, self.path)
        read_fn = partial(
            _read_cells, storage, to_arrow_schema(schema), self.bytes_read
        )
        n_tasks = self.spark.sparkContext.defaultParallelism
        if n_cells // _CELLS_PER_TASK > n_tasks:
            # Cap the task count: a request cannot be split, and empty tasks still have startup overhead.
            n_tasks = max(min(n_cells // _CELLS_PER_TASK, overlapping.count()), n_tasks)
        return self._current(
            requests.repartition(n_tasks, "file", "cells").mapInArrow(read_fn, schema)
        ).drop(_VERSION)

    def _scan(self, batches: Sequence[int], subdir: str, schema: object) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{run}/{subdir}" for run in self._paths(self._folders(batches)))
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self.unique, F.desc(_VERSION)) if self.unique else df

    def _merged(self, batches: Sequence[int]) -> DataFrame:
        return self._current(self._scan(batches, "rows", self._schema()))

    def _store(self, df: DataFrame, folder: str) -> None:
        options = {
            "maxRecordsPerFile": self.spark.conf.get(
                BUCKET_ROWS_SETTING, str(BUCKET_ROWS)
            ),
            "parquet.block.row.count.limit": self.spark.conf.get(
                PAGE_ROWS_SETTING, str(PAGE_ROWS)
            ),
            # Every lookup that hits a bucket reads its footer, so write only the statistics that lookups use.
            "parquet.size.statistics.enabled": False,
            **{
                f"parquet.column.statistics.enabled#{name}": False
                for name in df.columns
            },
        }
        # The row hash acts as a salt, letting a skewed cell span several tasks and buckets.
        partitioned = df.withColumn(_CELL, self.cell).repartitionByRange(
            _CELL, F.xxhash64(*df.columns)
        )
        write_table(
            partitioned.sortWithinPartitions(_CELL, *self.unique),
            f"{folder}/rows",
            **options,
        )

        stored = self.spark.read.schema(f"{_CELL} bigint").parquet(f"{folder}/rows")
        files = stored.groupBy(F.col("_metadata.file_name").alias("name")).agg(
            F.collect_set(_CELL).alias("cells")
        )
        filesystem.make_folder(self.spark, f"{folder}/filters")
        index_fn = partial(
            _index_buckets,
            open_storage(self.spark, self.path),
            folder.rpartition("/")[2],
        )
        write_table(files.mapInArrow(index_fn, _BUCKET_SCHEMA), f"{folder}/buckets")


def _index_buckets(
    storage: Storage, run: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each bucket's Bloom filter and yield its cell range. Unique file names prevent task attempt collisions."""
    file_system, root = storage
    for name, cell_list in (
        row
        for batch in batches
        for row in zip(batch["name"].to_pylist(), batch["cells"])
    ):
        cells = cell_list.values.to_numpy()
        filter_path = f"{run}/filters/{uuid.uuid4().hex}.bloom"
        with file_system.open_output_stream(f"{root}/{filter_path}") as stream:
            stream.write(bloom_filter(cells))
        bucket = {
            "file": f"{run}/rows/{name}",
            "filter": filter_path,
            "first": cells.min(),
            "last": cells.max(),
        }
        yield pa.RecordBatch.from_pylist([bucket])


def _build_bucket_requests(wanted: pa.Table, buckets: pa.Table) -> pa.Table:
    """Build one request per bucket with the ``wanted`` cells in its range, skipping buckets that have none."""
    cells = np.sort(wanted[_CELL].to_numpy())
    starts = np.searchsorted(cells, buckets["first"].to_numpy())
    stops = np.searchsorted(cells, buckets["last"].to_numpy(), side="right")
    matched = np.flatnonzero(starts < stops)
    cell_lists = [cells[starts[i] : stops[i]] for i in matched]
    return pa.table(
        [buckets["file"].take(matched), buckets["filter"].take(matched), cell_lists],
        schema=_REQUEST_SCHEMA,
    )


def _read_cells(
    storage: Storage,
    schema: pa.Schema,
    bytes_read: Accumulator,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, root = storage
    for bucket_path, filter_path, cell_list in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        cells = cell_list.values.to_numpy()
        with file_system.open_input_file(f"{root}/{filter_path}") as filter_file:
            candidate_mask, n_bytes = might_contain(filter_file, cells)
        bytes_read.add(n_bytes)
        if candidate_mask.any():
            with file_system.open_input_file(f"{root}/{bucket_path}") as bucket:
                for table in _read_row_groups(
                    bucket, cells[candidate_mask], bytes_read
                ):
                    yield from table.select(schema.names).cast(schema).to_batches()


def _read_row_groups(
    bucket: pa.NativeFile, cells: np.ndarray, bytes_read: Accumulator
) -> Iterator[pa.Table]:
    """Yield the rows matching ``cells``, which must be sorted, pruning row groups by their min/max statistics."""
    # A Parquet file ends with its footer length and four magic bytes. By default, PyArrow would read far more.
    footer_size = int.from_bytes(bucket.read_at(4, bucket.size() - 8), "little") + 8
    footer = pq.read_metadata(
        pa.BufferReader(bucket.read_at(footer_size, bucket.size() - footer_size))
    )
    bytes_read.add(footer_size)
    matching_groups = []
    for group_index in range(footer.num_row_groups):
        row_group = footer.row_group(group_index)
        cell_stats = row_group.column(footer.num_columns - 1).statistics
        if np.searchsorted(cells, cell_stats.min) < np.searchsorted(
            cells, cell_stats.max, side="right"
        ):
            matching_groups.append(group_index)
            bytes_read.add(
                sum(
                    row_group.column(i).total_compressed_size
                    for i in range(footer.num_columns)
                )
            )
    parquet_file = pq.ParquetFile(bucket, metadata=footer)
    for start in range(0, len(matching_groups), _PAGES_PER_READ):
        table = parquet_file.read_row_groups(
            matching_groups[start : start + _PAGES_PER_READ], use_threads=False
        )
        yield table.filter(pc.is_in(table[_CELL], pa.array(cells)))
