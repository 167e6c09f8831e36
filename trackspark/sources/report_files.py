"""Read a delivery: a folder tree of CSV position reports whose files may differ in schema or be corrupt."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.csv_text import field_value, has_unclosed_quote
from trackspark.operators.groups import scan_table
from trackspark.operators.scans import running_sum
from trackspark.schema import REPORT_COLUMNS
from trackspark.scratch import checkpoint, stage_table
from trackspark.sources.csv_files import explode_records, whole_file_splits, read_splits
from trackspark.sources.file_tree import list_files
from trackspark.sources.tables import read_table

log = logging.getLogger(__name__)

# Maps each report column to its CSV header. Names must match exactly but may appear in any order.
HEADER_NAMES = {
    "aircraft_id": "ID",
    "report_time": "Time",
    "report_date": "Date",
    "altitude": "Altitude",
    "speed": "Speed",
    "heading": "Heading",
    "lat": "Lat",
    "lon": "Lon",
    "tail": "Tail",
    "metar": "Metar",
}
RECORD_COLUMNS = ("file_path", "record_no", *REPORT_COLUMNS)


@dataclass(frozen=True)
class Delivery:
    """The result of a single read of CSV files. ``rows`` is a materialised table of their records and status."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """The data records of the valid files, as strings, with ``file_path`` and ``record_no``."""
        return self.rows.where("record_no > 0").select(*RECORD_COLUMNS)

    @property
    def reports(self) -> DataFrame:
        """The records with a ``seq`` column that increases by file path and then by record number."""
        return self.rows.where("record_no > 0").selectExpr(
            "first_seq + record_no AS seq", *RECORD_COLUMNS
        )

    @property
    def files(self) -> DataFrame:
        """The ``file_path`` and ``status`` of every file that was opened."""
        return (
            self.rows.where("record_no IS NULL OR record_no = 0")
            .select("file_path", "status")
            .distinct()
        )

    @property
    def skipped(self) -> DataFrame:
        return self.files.where("status != 'ok'")

    @property
    def n_files(self) -> int:
        return sum(n_files for _, n_files, _ in self._by_status)

    def log_skipped(self) -> None:
        """Log the skipped files, with one warning per reason."""
        for status, n_files, example_path in self._by_status:
            if status != "ok":
                log.warning(
                    "skipped %d file(s) as %s, such as %s",
                    n_files,
                    status,
                    example_path,
                )

    @cached_property
    def _by_status(self) -> list[Row]:
        return (
            self.files.groupBy("status").agg(F.count("*"), F.min("file_path")).collect()
        )


def is_csv_file() -> Column:
    """Check that ``file_path`` ends in lower-case ``.csv`` and has no segment that starts with a dot."""
    path = F.col("file_path")
    return path.endswith(".csv") & ~path.startswith(".") & ~path.contains("/.")


def find_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``file_path`` and ``size`` of the CSV files under ``root``, which must exist."""
    return list_files(spark, root).where(is_csv_file())


def scan_reports(spark: SparkSession, root: str) -> Delivery:
    """Read all CSV files under ``root``. Files that are corrupt or lack ``ID`` are logged and skipped entirely."""
    # A file has fewer records than bytes, so the total size of earlier files is a collision-free sequence offset.
    files = scan_table(
        find_csv_files(spark, root), "file_path", first_seq=running_sum("size")
    )
    files = checkpoint(
        files.withColumn("first_seq", F.col("first_seq") - F.col("size"))
    )
    delivery = Delivery(
        stage_table(delivery_rows(read_splits(files, root), "first_seq"))
    )
    delivery.log_skipped()
    return delivery


def delivery_rows(splits: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the rows of a :class:`Delivery` from file splits, passing ``extra_cols`` through."""
    df = _with_column_indexes(splits).withColumn("status", _file_status())
    return _with_report_fields(explode_records(df, F.col("status") == "ok")).select(
        *RECORD_COLUMNS, "status", *extra_cols
    )


def salvage_reports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read all CSV files under ``root`` permissively, and return the valid and the quarantined records.

    Every file with a valid header containing ``ID`` is read. Quarantined records include a ``reason`` and raw bytes.
    """
    record = F.col("record")
    splits = _with_column_indexes(
        read_splits(find_csv_files(spark, root), root)
    ).withColumns(
        {
            "n_columns": F.array_size("header"),
            "last_no": F.col("records_before") + F.array_size("records") - 1,
        }
    )
    reason = (
        F.when(~F.is_valid_utf8(record), "bad_encoding")
        .when(
            (F.col("record_no") == F.col("last_no")) & has_unclosed_quote(record),
            "open_quote",
        )
        .when(F.array_size("fields") > F.col("n_columns"), "too_many_fields")
    )
    is_corrupt = F.isnotnull("reason")
    validated = (
        explode_records(splits, _has_id_column())
        .where("record_no > 0")
        .withColumn("reason", reason)
        .withColumns(
            {
                "content": F.when(is_corrupt, record.cast("binary")),
                "fields": F.when(~is_corrupt, F.col("fields")),
            }
        )
    )
    staged = stage_table(
        _with_report_fields(validated).select(*RECORD_COLUMNS, "reason", "content")
    )
    quarantine = staged.where(is_corrupt).select(
        "file_path", "record_no", "reason", "content"
    )
    return staged.where(~is_corrupt).select(*RECORD_COLUMNS), quarantine


def audit_tree(spark: SparkSession, root: str) -> DataFrame:
    """Run the same audit as :func:`report_file_audit` on the files under ``root``."""
    files = list_files(spark, root)
    return _audit_files(read_splits(files.where(is_csv_file()), root), files)


def report_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the feature job can use each file in the ``report_files`` table, and which columns are missing."""
    files = read_table(spark, data_dir, "report_files")
    return _audit_files(whole_file_splits(files.where(is_csv_file())), files)


def _audit_files(splits: DataFrame, files: DataFrame) -> DataFrame:
    missing_columns = (
        F.when(~F.array_contains("header", name), name)
        for name in HEADER_NAMES.values()
    )
    split_stats = splits.select(
        "file_path",
        _file_status().alias("status"),
        F.concat_ws(",", *missing_columns).alias("missing_columns"),
        F.array_size("records").alias("n_records"),
    )
    is_valid = F.col("status") == "ok"
    file_stats = split_stats.groupBy("file_path", "status").agg(
        F.when(is_valid, F.sum("n_records") - 1).alias("n_records"),
        F.when(is_valid, F.first("missing_columns")).alias("missing_columns"),
    )
    ignored = files.where(~is_csv_file()).select(
        "file_path", F.lit("ignored").alias("status")
    )
    return file_stats.unionByName(ignored, allowMissingColumns=True)


def _has_id_column() -> Column:
    return F.array_contains("header", HEADER_NAMES["aircraft_id"])


def _file_status() -> Column:
    return F.coalesce("defect", F.when(_has_id_column(), "ok").otherwise("no_id"))


def _with_column_indexes(splits: DataFrame) -> DataFrame:
    """Add the header index of each report column, computed once per split; -1 if the column is missing."""
    return splits.withColumns(
        {
            column: F.expr(f"int(array_position(header, '{name}')) - 1")
            for column, name in HEADER_NAMES.items()
        }
    )


def _with_report_fields(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {column: field_value("fields", column) for column in HEADER_NAMES}
    )
