"""Write results as CSV, JSON or Parquet folders."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackspark import filesystem

log = logging.getLogger(__name__)

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
    },
    "json": {"ignoreNullFields": False, "timestampNTZFormat": _TIMESTAMP_FORMAT},
    "parquet": {},
}

# Name prefixes of the entries that a completed or interrupted Spark write leaves in its output folder.
_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary", "__magic")


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if the output overlaps the job's input, since it would overwrite the input or be read by the next run."""
    source, target = (
        filesystem.qualify_path(spark, path).rstrip("/") + "/"
        for path in (input_path, output_path)
    )
    if source.startswith(target):
        raise ValueError(
            f"the output {output_path} would replace the input {input_path}"
        )
    if target.startswith(source):
        raise ValueError(f"the output {output_path} lies inside the input {input_path}")


def _check_replaceable(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    output_prefixes = (*_OUTPUT_PREFIXES, *(f"{column}=" for column in partition_by))
    unexpected = [
        name
        for name in filesystem.list_child_names(spark, path)
        if not name.startswith(output_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"will not replace {path}: it holds {unexpected[0]}, which is not an earlier output"
        )


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Write ``df`` to the folder ``path``, overwriting previous output. Raise if the folder contains anything else.

    CSV is written with a header, empty fields for nulls and doubled quotes, and without trimming whitespace. Extra
    keyword arguments are passed to the writer as options.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"file_format must be one of {tuple(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    _check_replaceable(df.sparkSession, path, partition_by)
    writer = df.write.format(file_format).options(
        partitionOverwriteMode="static", **FORMAT_OPTIONS[file_format]
    )
    writer.options(**options).partitionBy(*partition_by).mode("overwrite").save(path)


def has_rows(df: DataFrame, path: str) -> bool:
    """Return whether ``df`` has any rows to write to ``path``, logging a warning if it is empty."""
    if is_empty := df.isEmpty():
        log.warning("no rows to write, so %s is left as it was", path)
    return not is_empty


def write_unless_empty(
    df: DataFrame,
    path: str,
    file_format: str = "csv",
    source_df: DataFrame | None = None,
) -> int:
    """Write ``df`` unless it is empty, and return the number of rows written.

    ``source_df`` is a materialised table that is empty exactly when ``df`` is. Checking it avoids evaluating ``df``.
    """
    if not has_rows(df if source_df is None else source_df, path):
        return 0
    observation = Observation()
    write_table(
        df.observe(observation, F.count("*").alias("n_rows")), path, file_format
    )
    return observation.get["n_rows"]


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back."""
    write_table(df, path, "parquet", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
