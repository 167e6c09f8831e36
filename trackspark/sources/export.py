"""Export a feature table to CSV for non-Spark scripts, with the header they expect and each track's blocks in order."""

from __future__ import annotations

import csv
import io
from contextlib import closing

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackspark import filesystem
from trackspark.functions.csv_text import split_nullable_fields
from trackspark.operators.groups import scan_table
from trackspark.operators.joins import join_skewed
from trackspark.operators.scans import running_sum
from trackspark.schema import BLOCK_KEY
from trackspark.scratch import passing_folder, stage_table
from trackspark.session import default_task_count
from trackspark.sources.csv_files import explode_records, read_splits
from trackspark.sources.report_files import HEADER_NAMES, find_csv_files
from trackspark.sources.sinks import has_rows, write_table
from trackspark.sources.tables import create_small_table

ORDERED_PARTS = "ordered-csv"
SINGLE_FILE = "single-csv"
EXPORT_FORMATS = (ORDERED_PARTS, SINGLE_FILE)

_HEADERS = {name: HEADER_NAMES[name] for name in ("aircraft_id", "tail")}
# Spark pads part file numbers to five digits. Beyond that, the file names would no longer sort in numeric order.
_MAX_PARTS = 100_000


def export_features(
    features: DataFrame,
    path: str,
    single_file: bool = False,
    source: DataFrame | None = None,
) -> int:
    """Overwrite the export at ``path``, unless ``features`` is empty, and return the number of records written.

    Records are sorted by aircraft, block and ``reg_seq``, which is not written. Nulls become empty fields, and empty
    strings are quoted. ``path`` becomes a folder of part files, each with a header, that are sorted and written in
    parallel and ordered by file name. With ``single_file``, the part files are concatenated into one file at ``path``.

    ``source`` is a materialized table that is empty exactly when ``features`` is. Passing it avoids computing
    ``features`` just to check for rows.
    """
    if not has_rows(features if source is None else source, path):
        return 0
    spark = features.sparkSession
    sort_columns = [
        name for name in (*BLOCK_KEY, "reg_seq") if name in features.columns
    ]
    sorted_df = features.orderBy(*sort_columns)
    if default_task_count(spark) > _MAX_PARTS:
        sorted_df = features.repartitionByRange(
            _MAX_PARTS, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    observation = Observation()
    records = (
        sorted_df.drop("reg_seq")
        .withColumnsRenamed(_HEADERS)
        .observe(observation, F.count("*").alias("n_rows"))
    )
    if single_file:
        _write_single_file(records, path)
    else:
        write_table(records, path, "csv")
    return observation.get["n_rows"]


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the export of a table with this schema, adding a 1-based ``record_no``. A missing export yields no rows."""
    fields = [field for field in schema if field.name != "reg_seq"]
    if not filesystem.exists(spark, path):
        nulls = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        return spark.range(0).select(F.col("id").alias("record_no"), *nulls)
    if filesystem.is_folder(spark, path):
        folder, files = path, find_csv_files(spark, path)
    else:
        folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
        files = create_small_table(
            spark,
            [(name, filesystem.file_size(spark, path))],
            "file_path string, size bigint",
        )
    raw_records = explode_records(read_splits(files, folder), F.lit(True)).where(
        "record_no > 0"
    )
    parsed_fields = split_nullable_fields(F.col("record")).alias("fields")
    records = stage_table(raw_records.select("file_path", "record_no", parsed_fields))
    counts_by_file = scan_table(
        records.groupBy("file_path").count(), "file_path", through=running_sum("count")
    )
    values = (
        F.col("fields")[index].cast(field.dataType).alias(field.name)
        for index, field in enumerate(fields)
    )
    record_no = F.expr("through - count + record_no AS record_no")
    return join_skewed(records, counts_by_file, ["file_path"]).select(
        record_no, *values
    )


def _write_single_file(records: DataFrame, path: str) -> None:
    spark = records.sparkSession
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(records.columns)
    _check_replaceable(spark, path, ",".join(records.columns[:3]).encode())
    file_system, target = filesystem.resolve_hadoop_path(spark, path)
    with passing_folder(spark, "export") as temp_folder:
        write_table(records, temp_folder, "csv", header=False)
        with closing(file_system.create(target)) as output:
            output.write(header.getvalue().encode())
            for name in filesystem.list_child_names(spark, temp_folder):
                if name.startswith("part-"):
                    part_file_system, part_path = filesystem.resolve_hadoop_path(
                        spark, f"{temp_folder}/{name}"
                    )
                    with closing(part_file_system.open(part_path)) as stream:
                        stream.transferTo(output)


def _check_replaceable(spark: SparkSession, path: str, header_prefix: bytes) -> None:
    """Raise if ``path`` exists and does not look like a previous export. A truncated export may be overwritten."""
    if filesystem.is_folder(spark, path):
        raise FileExistsError(f"will not replace the folder {path} by a file")
    if filesystem.exists(spark, path):
        file_system, target = filesystem.resolve_hadoop_path(spark, path)
        with closing(file_system.open(target)) as stream:
            if not header_prefix.startswith(stream.readNBytes(len(header_prefix))):
                raise FileExistsError(
                    f"will not replace {path}: it is not an earlier export"
                )
