"""Read the aircraft registry from its CSV file."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark import filesystem
from trackspark.functions.csv_text import field_value
from trackspark.operators.labels import normalise_registry
from trackspark.scratch import checkpoint, stage_table
from trackspark.sources.csv_files import explode_records, read_splits

log = logging.getLogger(__name__)


def read_registry_csv(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the registry as strings with normalised registrations. Warn and return None if the file is missing.

    ``registration``, ``icao24`` and ``icaoaircrafttype`` are required and any other columns are kept. ``reg_seq``
    orders the rows and defaults to the record number if the file has no such column. A corrupt file raises an error,
    since continuing without it would mislabel every block.
    """
    if path is None or not filesystem.exists(spark, path):
        log.warning(
            "aircraft registry not found (%s): every block is labelled UNKNOWN",
            path or "none given",
        )
        return None
    if filesystem.is_folder(spark, path):
        raise IsADirectoryError(f"the aircraft registry must be one CSV file: {path}")
    folder, name = posixpath.split(path)
    size = F.lit(filesystem.file_size(spark, path)).cast("long")
    listing = spark.range(1, numPartitions=1).select(
        F.lit(name).alias("file_path"), size.alias("size")
    )
    splits = checkpoint(read_splits(listing, folder or "."))
    header, parse_error = splits.select("header", "defect").first()
    if parse_error:
        raise ValueError(f"cannot read the aircraft registry {path}: {parse_error}")

    columns = {"reg_seq": F.col("record_no")}
    for column in dict.fromkeys(filter(None, header)):
        columns[column] = field_value("fields", header.index(column))
    columns["reg_seq"] = columns["reg_seq"].cast("long")
    records = explode_records(splits, F.lit(True)).where("record_no > 0")
    return stage_table(
        normalise_registry(
            records.select(*(value.alias(column) for column, value in columns.items()))
        )
    )
