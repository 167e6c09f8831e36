"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_created_folders: set[str] = set()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path used by Spark's file sources: absolute, with a scheme, and not URL-encoded."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a folder, recursively."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents. This run owns the folder, and may delete it, only if it didn't exist before."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        _created_folders.add(qualify_path(spark, path))


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder if :func:`make_folder` created it or its direct parent in this run; otherwise return False."""
    qualified_path = qualify_path(spark, path)
    if _created_folders.isdisjoint((qualified_path, qualified_path.rpartition("/")[0])):
        return False
    fs, hadoop_path = resolve_hadoop_path(spark, qualified_path)
    fs.delete(hadoop_path, True)
    _created_folders.discard(qualified_path)
    return True


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating any missing parent folders."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
