"""List and read the files of a folder tree on the executors.

Spark's file sources keep the whole listing on the driver, and they skip empty files and names that start with an
underscore. A delivery has a large number of small files and each must be accounted for, so here the listing is a
DataFrame. Tasks access storage through PyArrow, using the session's mounts and S3 settings; see :func:`open_storage`.

A folder's modification time (mtime) changes whenever an entry is added to it. Storing it as a *cursor* lets an
incremental listing skip an unchanged folder at the cost of a single mtime lookup.
"""

from __future__ import annotations

import io
import math
import os
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from trackspark import filesystem
from trackspark.scratch import checkpoint

ENTRIES_PER_TASK = 50_000
# Opening a folder takes about as long as listing this many entries.
_ENTRIES_PER_FOLDER = 20
_FIRST_PASS_FRACTION = 0.1
_ENTRIES_PER_PAGE = 10_000
_RANGES_PER_TASK = 2_000
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 4 << 20

# Maps Hadoop S3 settings (under the "fs.s3a." prefix) to PyArrow option names.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

# A listing entry is a file, a listed folder, a deleted folder, or a folder pending for the next pass. "number" holds a
# file's size, or a listed folder's mtime in nanoseconds if the storage provides one.
_FILE = "file"
_LISTED = "listed"
_GONE = "gone"
_WAITING = "waiting"
_ENTRY_SCHEMA = pa.schema(
    [("kind", pa.string()), ("path", pa.string()), ("number", pa.int64())]
)
_FILESYSTEMS_WITH_FOLDER_MTIME = ("local", "hdfs")
# Worst-case clock resolution in seconds, for file systems with and without sub-second timestamps respectively.
_FINE_TICK_S, _COARSE_TICK_S = 0.02, 2.0

Storage = tuple[fs.FileSystem, str]


@dataclass(frozen=True)
class Listing:
    """The ``files`` found and the updated ``cursors``: each a ``folder`` and its mtime ``stamp``, null if deleted."""

    files: DataFrame
    cursors: DataFrame


def open_storage(spark: SparkSession, root: str) -> Storage:
    """Resolve a folder visible to the session to a serializable PyArrow file system and a path on it.

    Fails fast if PyArrow cannot access the same folder, rather than letting tasks treat it as empty.
    """
    if not filesystem.is_folder(spark, root):
        raise FileNotFoundError(f"input folder not found: {root}")
    hadoop_fs, hadoop_path = filesystem.resolve_hadoop_path(spark, root)
    uri = hadoop_fs.resolvePath(hadoop_path).toUri().toASCIIString()
    try:
        file_system, path = storage_at(uri, hadoop_fs.getConf().get)
        if file_system.get_file_info(path).type != fs.FileType.Directory:
            raise FileNotFoundError(path)
    except (OSError, pa.ArrowException) as error:
        raise OSError(
            f"tasks read CSV files with PyArrow, which cannot open {root}: {error}"
        ) from error
    return file_system, path


def storage_at(uri: str, get_setting: Callable[[str], str | None]) -> Storage:
    """Return the PyArrow file system and path for a Hadoop URI, using ``get_setting`` to look up Hadoop settings."""
    scheme, bucket, path, *_ = urlsplit(uri)
    if scheme not in ("s3", "s3a", "s3n"):
        return fs.FileSystem.from_uri(uri)
    options = {
        option: value
        for name, option in _S3_SETTINGS.items()
        if (
            value := get_setting(f"fs.s3a.bucket.{bucket}.{name}")
            or get_setting(f"fs.s3a.{name}")
        )
    }
    file_system = (
        fs.S3FileSystem(**options)
        if options
        else fs.FileSystem.from_uri(f"s3://{bucket}")[0]
    )
    return file_system, bucket + unquote(path).rstrip("/")


def list_files(
    spark: SparkSession, root: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """List the relative ``file_path`` and ``size`` of every file under ``root``.

    A task stops opening folders after ``entries_per_task`` entries and defers the rest to the next pass, which
    distributes them across the cluster. The first task stops much sooner, so only a small tree is listed by one task.
    """
    return _as_listing(
        _scan_full_tree(
            spark, _FolderWalker(open_storage(spark, root), entries_per_task, False)
        )
    ).files


def list_changes(
    spark: SparkSession,
    root: str,
    cursors: DataFrame | None = None,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> Listing:
    """List the files in all folders created or modified since the given cursors, along with the updated cursors.

    Without cursors the whole tree is listed. Object stores have no folder mtimes, so they never produce cursors.
    """
    storage = open_storage(spark, root)
    walker = _FolderWalker(
        storage,
        entries_per_task,
        storage[0].type_name in _FILESYSTEMS_WITH_FOLDER_MTIME,
    )
    return _as_listing(
        _scan_full_tree(spark, walker)
        if cursors is None
        else _scan_changed_folders(walker, cursors)
    )


def read_task_count(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Return the number of tasks to use for reading ``n_files`` files totaling ``n_bytes``."""
    min_tasks = math.ceil(n_files / _RANGES_PER_TASK + n_bytes / _BYTES_PER_TASK)
    max_useful_tasks = n_files + n_bytes // _BYTES_PER_BATCH
    return max(
        min_tasks, min(max_useful_tasks, spark.sparkContext.defaultParallelism), 1
    )


def read_ranges(
    ranges: DataFrame, root: str, n_tasks: int, align_to_lines: bool = False
) -> DataFrame:
    """Add a ``content`` column with the bytes of each ``file_path`` from ``start`` up to ``end``.

    ``content`` is null if the file is missing or permission is denied. With ``align_to_lines``, both offsets are first
    advanced to the start of a line, and ``start`` is updated.
    """
    read_partition = partial(
        _read, open_storage(ranges.sparkSession, root), align_to_lines
    )
    schema = StructType([*ranges.schema.fields, StructField("content", BinaryType())])
    return ranges.repartition(n_tasks).mapInArrow(read_partition, schema)


def _as_listing(passes: Sequence[DataFrame]) -> Listing:
    entries = reduce(DataFrame.union, passes)
    kind = F.col("kind")
    files = entries.where(kind == _FILE).selectExpr(
        "path AS file_path", "number AS size"
    )
    return Listing(
        files,
        entries.where(kind.isin(_LISTED, _GONE)).selectExpr(
            "path AS folder", "number AS stamp"
        ),
    )


def _scan_full_tree(spark: SparkSession, walker: _FolderWalker) -> list[DataFrame]:
    root = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    first_pass = _run_listing_pass(
        root,
        replace(walker, budget=math.ceil(walker.budget * _FIRST_PASS_FRACTION)).walk,
    )
    return [
        first_pass,
        *_walk_subfolders(walker, first_pass.where(F.col("kind") == _WAITING)),
    ]


def _scan_changed_folders(walker: _FolderWalker, cursors: DataFrame) -> list[DataFrame]:
    """List new and modified folders. Every known folder is checked, since mtime changes don't propagate to parents."""
    changed = _run_listing_pass(
        _repartition_folders(walker, cursors, cursors.count()), walker.moved
    )
    if not (n_changed := changed.count()):
        return [changed]
    entries = _run_listing_pass(
        _repartition_folders(walker, changed, n_changed), walker.list_alone
    )
    known = cursors.selectExpr("folder AS path").join(
        entries.where(F.col("kind") == _GONE), "path", "left_anti"
    )
    return [
        entries,
        *_walk_subfolders(
            walker,
            entries.where(F.col("kind") == _WAITING).join(known, "path", "left_anti"),
        ),
    ]


def _walk_subfolders(walker: _FolderWalker, folders: DataFrame) -> Iterator[DataFrame]:
    while n_folders := folders.count():
        entries = _run_listing_pass(
            _repartition_folders(walker, folders, n_folders), walker.walk
        )
        folders = entries.where(F.col("kind") == _WAITING)
        yield entries


def _repartition_folders(
    walker: _FolderWalker, folders: DataFrame, n_folders: int
) -> DataFrame:
    min_tasks = math.ceil(
        n_folders * _ENTRIES_PER_FOLDER / (walker.budget * _FIRST_PASS_FRACTION)
    )
    return folders.repartition(
        min(
            n_folders or 1,
            max(folders.sparkSession.sparkContext.defaultParallelism, min_tasks),
        )
    )


def _run_listing_pass(
    folders: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
) -> DataFrame:
    """Run ``step`` on each partition of ``folders``. Entries are emitted in bounded pages regardless of folder size."""

    def paginate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = step(batches)
        while page := list(islice(entries, _ENTRIES_PER_PAGE)):
            yield pa.record_batch(list(zip(*page)), schema=_ENTRY_SCHEMA)

    return checkpoint(
        folders.mapInArrow(paginate_entries, "kind string, path string, number bigint")
    )


@dataclass(frozen=True)
class _FolderWalker:
    """Lists folders within a task. ``budget`` is the approximate limit on entries listed per walk."""

    storage: Storage
    budget: int
    takes_stamps: bool

    def moved(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Return the folders whose mtime differs from their cursor."""
        cursors = (cursor for batch in batches for cursor in batch.to_pylist())
        return (
            (_WAITING, row["folder"], None)
            for row in cursors
            if self._stamp(row["folder"]) != row["stamp"]
        )

    def list_alone(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """List folders non-recursively."""
        return (
            entry
            for batch in batches
            for entries in self._list_each(batch["path"].to_pylist())
            for entry in entries
        )

    def walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """List folders breadth-first until the budget is exhausted, then yield the unvisited ones as pending."""
        folders = deque(
            folder for batch in batches for folder in batch["path"].to_pylist()
        )
        budget = self.budget
        while folders and budget > 0:
            for entries in self._list_each(
                list(islice(folders, budget // _ENTRIES_PER_FOLDER + 1))
            ):
                folders.popleft()
                budget -= _ENTRIES_PER_FOLDER
                for kind, path, number in entries:
                    budget -= 1
                    if kind == _WAITING:
                        folders.append(path)
                    else:
                        yield kind, path, number
                if budget <= 0:
                    break
        yield from ((_WAITING, folder, None) for folder in folders)

    def _list_each(self, folders: Sequence[str]) -> Iterator[Iterator[tuple]]:
        """Read each folder's mtime, wait one clock tick, then list its entries.

        A file created within the same tick doesn't change the mtime, but the wait ensures it is listed. Any later file
        changes the mtime.
        """
        mtimes = [self._stamp(folder) for folder in folders]
        ticks = (
            _FINE_TICK_S if mtime % 10**9 else _COARSE_TICK_S
            for mtime in mtimes
            if mtime is not None
        )
        time.sleep(max(ticks, default=0))
        return map(self._entries, folders, mtimes)

    def _stamp(self, folder: str) -> int | None:
        file_system, root = self.storage
        file_info = (
            file_system.get_file_info(f"{root}/{folder}".rstrip("/"))
            if self.takes_stamps
            else None
        )
        return (
            file_info.mtime_ns
            if file_info and file_info.type == fs.FileType.Directory
            else None
        )

    def _entries(self, folder: str, mtime: int | None) -> Iterator[tuple]:
        file_system, root = self.storage
        if self.takes_stamps:
            yield _GONE if mtime is None else _LISTED, folder, mtime
            if mtime is None:
                return
        for name, size in _list_children(file_system, f"{root}/{folder}"):
            yield (
                (_WAITING, f"{folder}{name}/", None)
                if size is None
                else (_FILE, folder + name, size)
            )


def _list_children(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each entry in a folder. The size is ``None`` for subfolders.

    PyArrow loads a whole listing into memory, so local and mounted folders are streamed with ``os.scandir`` instead.
    """
    if file_system.type_name != "local":
        for entry in file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield entry.base_name, entry.size if entry.is_file else None
        return
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_dir() or entry.is_file():
                    yield entry.name, entry.stat().st_size if entry.is_file() else None


def _read(
    storage: Storage, align_to_lines: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = storage
    for batch in batches:
        schema = batch.schema.append(pa.field("content", pa.binary()))
        rows, n_bytes = [], 0
        for row in batch.to_pylist():
            try:
                with io.BufferedReader(
                    file_system.open_input_file(f"{root}/{row['file_path']}")
                ) as file:
                    start, end = row["start"], row["end"]
                    if align_to_lines:
                        start, end = _find_line_start(file, start), _find_line_start(
                            file, end
                        )
                    file.seek(start)
                    rows.append(
                        {**row, "start": start, "content": file.read(end - start)}
                    )
                    n_bytes += end - start
            except (FileNotFoundError, PermissionError):
                rows.append(row)
            if n_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _find_line_start(file: io.BufferedReader, offset: int) -> int:
    if offset == 0:
        return 0
    file.seek(offset - 1)
    return offset - 1 + len(file.readline())
