"""Parse dates in an archive where each receiver uses its own date format.

A date such as ``03/04/2024`` matches two formats. The receiver's other reports resolve this: each date that matches
only one format counts as a vote for it. Votes are counted in one pre-aggregated pass, yielding one row per receiver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.times import (
    TIME_FORMATS,
    DEFAULT_DATE,
    combine_date_time,
    parse_date,
)
from trackspark.operators.joins import join_skewed
from trackspark.schema import require_columns
from trackspark.scratch import stage_table

log = logging.getLogger(__name__)

CANDIDATE_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyyMMdd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
)


def parse_report_dates(
    reports: DataFrame,
    date_formats: Sequence[str] = CANDIDATE_DATE_FORMATS,
    time_formats: Sequence[str] = TIME_FORMATS,
    path_column: str = "source_file",
) -> DataFrame:
    """Add ``receiver``, ``date_format``, ``ambiguous``, ``report_day`` and ``ts`` to every raw report.

    The receiver is the path up to its first slash. A date is ``ambiguous`` if several formats parse it as a valid
    date. The matching format with the most votes from the receiver is used; on a tie, or without a path, the first
    listed match is used. Format and day are null if no format matches, and ``ts`` is also null if the time can't be
    parsed. A warning is logged for each receiver with no valid timestamp.
    """
    require_columns(
        reports.columns, (path_column, "report_date", "report_time"), "position reports"
    )
    formats = list(dict.fromkeys(date_formats))
    date_exprs = {
        f"_day_{i}": parse_date(F.col("report_date"), [fmt])
        for i, fmt in enumerate(formats)
    }
    with_receiver = reports.withColumn(
        "receiver", F.substring_index(path_column, "/", 1)
    )
    # Materialise the votes so the table has a known size, which Spark checks before broadcasting it.
    receiver_votes = stage_table(
        _count_format_votes(with_receiver, date_exprs, time_formats)
    )
    for (receiver,) in (
        receiver_votes.where("NOT _timed").select("receiver").toLocalIterator()
    ):
        log.warning(
            "receiver %s has no readable timestamp; its date or time format may be another one",
            receiver,
        )

    vote_counts = [
        F.when(F.isnotnull(name), F.zeroifnull(f"{name}_votes")) for name in date_exprs
    ]
    max_votes = F.array_max(F.array(*vote_counts))

    def select_by_max_votes(values: Sequence[Column | str]) -> Column:
        return F.coalesce(
            *(
                F.when(votes == F.col("_most"), value)
                for votes, value in zip(vote_counts, values)
            )
        )

    with_votes = (
        join_skewed(with_receiver, receiver_votes, ["receiver"])
        .withColumns(date_exprs)
        .withColumn("_most", max_votes)
    )
    output_exprs = {
        "date_format": select_by_max_votes(formats),
        "ambiguous": _count_matching_formats(date_exprs) > 1,
        "report_day": select_by_max_votes([F.col(name) for name in date_exprs]),
    }
    parsed = with_votes.withColumns(output_exprs).drop(
        "_most", "_timed", *date_exprs, *(f"{name}_votes" for name in date_exprs)
    )
    return parsed.withColumn(
        "ts", combine_date_time(F.col("report_day"), F.col("report_time"), time_formats)
    )


def standardise_dates(
    reports: DataFrame,
    date_formats: Sequence[str] = CANDIDATE_DATE_FORMATS,
    time_formats: Sequence[str] = TIME_FORMATS,
    path_column: str = "source_file",
) -> DataFrame:
    """Reformat each date that :func:`parse_report_dates` can parse to ``yyyy-MM-dd``, which all jobs accept."""
    parsed = parse_report_dates(reports, date_formats, time_formats, path_column)
    standardised_date = F.coalesce(F.col("report_day").cast("string"), "report_date")
    return parsed.withColumn("report_date", standardised_date).select(*reports.columns)


def _count_format_votes(
    reports: DataFrame, date_exprs: dict[str, Column], time_formats: Sequence[str]
) -> DataFrame:
    """Count each receiver's format votes and flag if it has any timestamp, parsing each of its distinct dates once."""
    has_valid_time = combine_date_time(
        F.lit(DEFAULT_DATE), F.col("report_time"), time_formats
    ).isNotNull()
    date_counts = reports.groupBy("receiver", "report_date").agg(
        F.count("*").alias("n_reports"), F.bool_or(has_valid_time).alias("has_clock")
    )
    n_matches = _count_matching_formats(date_exprs)
    votes = (
        F.sum(F.when(F.isnotnull(name) & (n_matches == 1), F.col("n_reports"))).alias(
            f"{name}_votes"
        )
        for name in date_exprs
    )
    has_timestamp = F.bool_or(F.col("has_clock") & (n_matches > 0)).alias("_timed")
    return (
        date_counts.withColumns(date_exprs)
        .groupBy("receiver")
        .agg(has_timestamp, *votes)
    )


def _count_matching_formats(date_exprs: dict[str, Column]) -> Column:
    return sum(F.isnotnull(name).cast("int") for name in date_exprs)
