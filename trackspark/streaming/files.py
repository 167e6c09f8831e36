"""A stream that appends the records of each new CSV file in a folder tree to a table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.scratch import stage_table
from trackspark.sources.csv_files import read_splits
from trackspark.sources.file_tree import list_changes
from trackspark.sources.indexed_table import IndexedTable
from trackspark.sources.report_files import Delivery, delivery_rows, is_csv_file
from trackspark.streaming.job import StreamJob

RESCAN_INTERVAL = 100


class FileIngest(StreamJob):
    """Ingest the valid CSV files under ``root``, parsing each with its own header. Files must appear atomically.

    Spark's file source lists the whole tree on every trigger, tracks every path in one process, and ignores empty files
    and names that start with an underscore. This job stores a cursor per folder instead. Each trigger lists only the
    changed folders, on the executors, and compares them with the files already seen in those folders. Each batch's file
    list is persisted before the files are read, so a retry after a failure produces the same batch of records.

    A full rescan runs every ``rescan_every`` triggers to find files in folders whose modification time was set back.
    Set it to 1 for mounts that don't maintain modification times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        root: str,
        rescan_every: int = RESCAN_INTERVAL,
    ):
        super().__init__(spark, folder)
        self.root, self.rescan_every = root, rescan_every
        self.seen = IndexedTable(
            spark,
            f"{folder}/seen",
            F.xxhash64(F.regexp_extract("file_path", r"(?s)\A.*/", 0)),
        )
        self.tables.append(self.seen)
        self.cursors = self._keyed_table("cursors", "folder")
        self.records = self._append_table("records")

    def ticks(self) -> DataFrame:
        """Return the rate stream that drives this job, with one row per trigger."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        use_cursors = self.cursors.batches() and batch % self.rescan_every
        listing = list_changes(
            self.spark, self.root, self.cursors.read() if use_cursors else None
        )
        self._note_new(listing.files.where(is_csv_file()))
        # Advance cursors only after their files are recorded, so a failure in between just lists those folders again.
        if not listing.cursors.isEmpty():
            self.cursors.replace(
                listing.cursors.where("stamp IS NOT NULL"), keys=listing.cursors
            )
        for pending_batch in range(self.records.next_batch(), self.seen.next_batch()):
            self.records.append(
                delivery_rows(read_splits(self.seen.read([pending_batch]), self.root)),
                pending_batch,
            )

    def table(self) -> DataFrame:
        return Delivery(self.records.read()).records

    def skipped_files(self) -> DataFrame:
        """Return the ``file_path`` and ``status`` of each skipped file."""
        return Delivery(self.records.read()).skipped

    def _note_new(self, files: DataFrame) -> None:
        if self.seen.batches() and not files.isEmpty():
            files = stage_table(
                files.join(self.seen.read(near=files), "file_path", "left_anti")
            )
        if not self.seen.batches() or not files.isEmpty():
            self.seen.append(files)
