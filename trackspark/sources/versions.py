"""Atomically replaced outputs: each is written as a new version and committed by creating a marker file.

On any file system, readers see either the previous output or the new one, never a partial write. Nothing is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from trackspark import filesystem


def publish_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` with a new path in ``folder``, commit it as the latest version, and return the path."""
    version = f"v{max(_list_versions(spark, folder), default=0) + 1}"
    write_fn(f"{folder}/{version}")
    filesystem.touch(spark, f"{folder}/_published/{version}")
    return f"{folder}/{version}"


def latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version in ``folder``."""
    published = _list_versions(spark, f"{folder}/_published")
    if not published:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return f"{folder}/v{max(published)}"


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name[1:])
        for name in filesystem.list_child_names(spark, folder)
        if re.fullmatch(r"v\d+", name)
    ]
