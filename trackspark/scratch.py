"""Checkpoints and staging tables, written to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackspark import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_tracked_stages: ContextVar[list[DataFrame] | None] = ContextVar(
    "watched", default=None
)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="trackspark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_folder(spark)}/trackspark-{label}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    path = new_scratch_path(spark, label)
    filesystem.make_folder(spark, path)
    try:
        yield path
    finally:
        filesystem.remove_owned_folder(spark, path)


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark keeps bucketing metadata only in its catalog, but the entry is needed only temporarily.
    """
    name = f"trackspark_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage, for a result that is read several times.

    While staging tables are being tracked, ``df`` is staged instead, as Spark's checkpoints can't be deleted on demand.
    """
    if _tracked_stages.get() is not None:
        return stage_table(df)
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame, **options: object) -> DataFrame:
    """Materialise ``df`` like :func:`checkpoint`, but as Parquet, for column pruning and accurate size statistics.

    The table is written to a new directory, which is deleted by :func:`discard_stage` or when the application exits.
    Keyword arguments are passed to the Parquet writer as options.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.options(**options).mode("errorifexists").parquet(path)
    return _register_stage(spark.read.schema(df.schema).parquet(path), path)


def stage_bucketed_table(
    df: DataFrame, n_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Stage ``df`` like :func:`stage_table`, but bucketed, so windows and aggregations by ``keys`` avoid a shuffle."""
    spark = df.sparkSession
    path = filesystem.qualify_path(spark, new_scratch_path(spark, "stage"))
    with passing_table(spark) as name:
        df.write.bucketBy(n_buckets, *keys).saveAsTable(name, "parquet", path=path)
        return _register_stage(spark.table(name), path)


def _register_stage(table: DataFrame, path: str) -> DataFrame:
    file_system, hadoop_path = filesystem.resolve_hadoop_path(table.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    _folders[table] = path
    if (tracked_tables := _tracked_stages.get()) is not None:
        tracked_tables.append(table)
    return table


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` with :func:`stage_table` and return it with the row count observed during the write."""
    observation = Observation()
    return (
        stage_table(df.observe(observation, F.count("*").alias("n_rows"))),
        observation.get["n_rows"],
    )


def discard_stage(table: DataFrame) -> None:
    """Delete a table returned by :func:`stage_table`, which must not be read again. A no-op for other DataFrames."""
    if path := _folders.pop(table, None):
        file_system, hadoop_path = filesystem.resolve_hadoop_path(
            table.sparkSession, path
        )
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def watched_stages() -> Iterator[list[DataFrame]]:
    """Yield a list that tracks the tables staged within this context."""
    tables = []
    token = _tracked_stages.set(tables)
    try:
        yield tables
    finally:
        _tracked_stages.reset(token)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete the tables staged within this context on exit, so they don't accumulate in a long-running stream."""
    with watched_stages() as tables:
        try:
            yield
        finally:
            for table in tables:
                discard_stage(table)
