"""Row-level transformations of raw reports: schema conformance, type parsing and deduplication."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.text import to_number
from trackspark.functions.times import to_timestamp
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.rows import keep_first, with_columns_once
from trackspark.schema import NUMERIC_FIELDS, REPORT_FIELDS, require_columns
from trackspark.session import task_count_for_rows


def conform(
    reports: DataFrame, fields: Sequence[str] = REPORT_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``seq``, the key columns and ``fields`` cast to strings, and the expressions in ``keep``.

    Missing optional columns are filled with nulls.
    """
    require_columns(
        reports.columns, ("seq", "aircraft_id", "report_time"), "position reports"
    )
    input_columns = set(reports.columns)
    names = ("aircraft_id", "report_date", "report_time", *fields)
    cast_exprs = (
        f"string({name if name in input_columns else 'NULL'}) AS {name}"
        for name in names
    )
    return reports.selectExpr("seq", *cast_exprs, *keep)


def numbers(fields: Sequence[str] = NUMERIC_FIELDS) -> dict[str, Column]:
    """Return ``withColumns`` expressions that parse the numeric columns among a raw report's ``fields``."""
    return {name: to_number(F.col(name)) for name in fields if name in NUMERIC_FIELDS}


def parse_report_fields(fields: Sequence[str] = NUMERIC_FIELDS) -> dict[str, Column]:
    """Return the expressions from :func:`numbers` plus the report's parsed timestamp ``ts``."""
    return {
        "ts": to_timestamp(F.col("report_date"), F.col("report_time")),
        **numbers(fields),
    }


def timed(reports: DataFrame) -> DataFrame:
    """Add ``ts`` to raw reports and drop those whose date or time cannot be parsed."""
    return with_columns_once(reports, parse_report_fields(())).where("ts IS NOT NULL")


def dedup_key(by_date: bool = False) -> tuple[str, ...]:
    """Return the columns that identify duplicate reports, compared as exact strings."""
    return (
        ("aircraft_id", "report_time", "report_date")
        if by_date
        else ("aircraft_id", "report_time")
    )


def deduplicate_reports(
    reports: DataFrame, by_date: bool = False, order_by: str = "seq"
) -> DataFrame:
    """Drop reports with a null ``aircraft_id`` and deduplicate the rest, keeping the first to arrive."""
    return keep_first(
        reports.where("aircraft_id IS NOT NULL"), dedup_key(by_date), order_by
    )


def filter_new_reports(
    reports: DataFrame,
    seen: DataFrame | None,
    order_by: str = "seq",
    n_buckets: int = 1,
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_reports` and exclude keys in ``seen``. Both inputs are read several times.

    Seen keys are unioned with the reports and sort ahead of their duplicates, so one shuffle handles both steps.
    Afterwards, each partition's non-skewed aircraft belong to one of ``n_buckets`` buckets, by ``xxhash64`` of their ID.
    """
    incoming = reports.where("aircraft_id IS NOT NULL").withColumn(
        "_is_new", F.lit(True)
    )
    candidates = incoming
    if seen is not None:
        seen_keys = seen.where("aircraft_id IS NOT NULL").select(
            *dedup_key(), F.lit(False).alias("_is_new")
        )
        candidates = incoming.unionByName(seen_keys, allowMissingColumns=True)
    tracks = SkewAwareGroups.of(
        candidates, "aircraft_id", shuffle=partial(_repartition_by_bucket, n_buckets)
    ).within("_task")
    return (
        tracks.keep_first(dedup_key(), "_is_new", order_by)
        .where("_is_new")
        .drop("_is_new", "_task")
        .rows()
    )


def _repartition_by_bucket(
    n_buckets: int, rows: DataFrame, n_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition into a multiple of ``n_buckets`` partitions, so rows with the same ``_task`` share a bucket."""
    n_partitions = n_buckets * math.ceil(
        task_count_for_rows(rows.sparkSession, n_rows) / n_buckets
    )
    partition_id = F.pmod(F.xxhash64(*keys), F.lit(n_partitions)).cast("int")
    return rows.withColumn("_task", partition_id).repartitionById(
        n_partitions, F.col("_task")
    )
