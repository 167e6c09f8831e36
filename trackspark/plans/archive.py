"""A rolling archive of recent reports, with a feature table kept in sync."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark import filesystem
from trackspark.functions.times import parse_date
from trackspark.options import STANDARD, FeatureOptions
from trackspark.plans.updates import aircraft_in, feature_table, refresh_features
from trackspark.scratch import new_scratch_path, short_lived_stages
from trackspark.sources.batch_table import AppendTable, PartitionLayout
from trackspark.sources.tables import read_registry, read_reports

CUTOFFS = (date(2024, 2, 21), date(2024, 2, 22))

_DAY_COLUMN = "archive_day"


class ReportArchive:
    """Raw reports partitioned by date, and their features without ``type_code``, both stored in ``folder``.

    Duplicates are archived too, since one is used once the report that deduplication preferred expires. Expiry drops
    whole day partitions without rewriting the others, and recomputes only the aircraft with reports in them. Any
    failed call is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: DataFrame,
        options: FeatureOptions = STANDARD,
    ):
        self.spark = spark
        self.folder = folder
        self.registry = registry
        self.options = options
        self._reports = AppendTable(
            spark, f"{folder}/reports", PartitionLayout("aircraft_id", _DAY_COLUMN)
        )
        self._features = feature_table(spark, f"{folder}/features")

    def add(self, reports: DataFrame, delivery: int) -> None:
        """Idempotently append batch ``delivery`` and refresh its aircraft. Reports for expired days are ignored."""
        epoch_day = F.unix_date(
            parse_date(F.col("report_date"), self.options.date_formats)
        )
        with short_lived_stages():
            self._reports.append(reports.withColumn(_DAY_COLUMN, epoch_day), delivery)
            self._refresh(self._reports.read(), self._reports.read([delivery]))

    def expire(self, cutoff: date) -> None:
        """Remove reports dated before ``cutoff``. Reports with a null or unparseable date are retained.

        The cutoff is recorded first and the reports are dropped last, so the next call completes an interrupted one.
        """
        filesystem.touch(self.spark, f"{self.folder}/_cutoffs/{cutoff.isoformat()}")
        latest_cutoff = date.fromisoformat(
            filesystem.list_child_names(self.spark, f"{self.folder}/_cutoffs")[-1]
        )
        cutoff_day = (latest_cutoff - date(1970, 1, 1)).days
        archived = self._reports.read()
        expired = archived.where(F.col(_DAY_COLUMN) < cutoff_day)
        if not expired.isEmpty():
            with short_lived_stages():
                self._refresh(
                    archived.where(
                        F.isnull(_DAY_COLUMN) | (F.col(_DAY_COLUMN) >= cutoff_day)
                    ),
                    expired,
                )
        self._reports.drop_parts_below(cutoff_day)

    def free_space(self) -> list[str]:
        """Delete expired partitions and superseded features written by this run, and return those from other runs."""
        self._features.compact()
        return [*self._reports.free_superseded(), *self._features.free_superseded()]

    def reports(self) -> DataFrame:
        return self._reports.read().drop(_DAY_COLUMN)

    def features(self) -> DataFrame:
        return self._features.read()

    def _refresh(self, reports: DataFrame, changed_reports: DataFrame) -> None:
        refresh_features(
            self._features,
            reports,
            aircraft_in(changed_reports),
            self.registry,
            self.options,
        )


def expire_old_reports(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = CUTOFFS
) -> DataFrame:
    """Archive all reports, apply each retention cutoff in order, reclaim storage and return the features."""
    archive = ReportArchive(
        spark, new_scratch_path(spark, "archive"), read_registry(spark, data_dir)
    )
    archive.add(read_reports(spark, data_dir), delivery=0)
    for cutoff in cutoffs:
        archive.expire(cutoff)
    archive.free_space()
    return archive.features()
