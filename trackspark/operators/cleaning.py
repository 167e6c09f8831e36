"""Clean raw reports into tracks: deduplicate, fill nulls, order by time and add Earth-centred (ECEF) coordinates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.geo import ecef
from trackspark.functions.times import DEFAULT_DATE, to_timestamp
from trackspark.operators import fill
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.reports import conform, numbers, dedup_key
from trackspark.operators.scans import (
    Scan,
    first_non_null,
    greatest,
    group_size,
    position,
)
from trackspark.options import STANDARD, FeatureOptions
from trackspark.schema import NUMERIC_FIELDS, REPORT_FIELDS, TEXT_FIELDS, UNKNOWN


def raw_tracks(reports: DataFrame, fields: Sequence[str]) -> SkewAwareGroups:
    """Group reports by ``aircraft_id``, dropping null IDs and projecting to ``fields``."""
    reports_with_id = conform(reports, fields).where("aircraft_id IS NOT NULL")
    text_sizes = [_estimate_text_bytes(name) for name in fields if name in TEXT_FIELDS]
    return SkewAwareGroups.of(
        reports_with_id,
        "aircraft_id",
        text_bytes=sum(text_sizes) if text_sizes else None,
    )


def _estimate_text_bytes(name: str) -> Column:
    """Estimate a text field's total bytes per track after its nulls are filled with the first non-null value."""
    length = F.octet_length(name)
    first_length = F.min_by(length, F.when(F.isnotnull(name), F.col("seq")))
    return F.zeroifnull(F.sum(length)) + F.count_if(F.isnull(name)) * F.zeroifnull(
        first_length
    )


def build_deduplicated_tracks(
    reports: DataFrame, fields: Sequence[str] = (), by_date: bool = False
) -> SkewAwareGroups:
    """Return :func:`raw_tracks` without duplicate reports, ready for scans in arrival order."""
    return (
        raw_tracks(reports, fields)
        .ordered_by("seq")
        .keep_first(dedup_key(by_date), "seq")
    )


def build_filled_tracks(
    reports: DataFrame,
    options: FeatureOptions,
    fields: Sequence[str],
    flagged: Sequence[str] = (),
) -> SkewAwareGroups:
    """Return the typed reports of every accepted track, with nulls filled in arrival order.

    Only ``fields`` are read and filled, and ``x``, ``y`` and ``z`` are added when they include the position. Each
    of the ``flagged`` fields gets a column ``<field>_reported`` that is false where its value was missing, and
    ``track_rows`` is the row count of the report's track.
    """
    tracks = build_deduplicated_tracks(reports, fields, options.dedup_by_date)
    return fill_tracks(tracks.without_short(options.min_rows), options, fields, flagged)


def fill_tracks(
    tracks: SkewAwareGroups,
    options: FeatureOptions,
    fields: Sequence[str],
    flagged: Sequence[str] = (),
) -> SkewAwareGroups:
    """Like :func:`build_filled_tracks`, for raw tracks that are already deduplicated and in arrival order."""
    return fill_variants(tracks, {"": options}, fields, flagged).drop("accepted")


def fill_variants(
    tracks: SkewAwareGroups,
    variants: Mapping[str, FeatureOptions],
    fields: Sequence[str],
    flagged: Sequence[str] = (),
) -> SkewAwareGroups:
    """Compute :func:`fill_tracks` in one pass for several variants, which must share date and time formats.

    Each variant gets its own numeric fields, coordinates and ``accepted`` flag, suffixed with its key in
    ``variants``. A track is kept if any variant accepts it.
    """
    options = next(iter(variants.values()))
    numeric_fields = [name for name in fields if name in NUMERIC_FIELDS]
    text_fields = [name for name in fields if name in TEXT_FIELDS]
    ts = to_timestamp(
        F.col("report_date"),
        F.col("report_time"),
        options.date_formats,
        options.time_formats,
    )
    date_exprs = {
        "dated": F.isnotnull("report_date"),
        "report_date": F.nvl("report_date", F.lit(DEFAULT_DATE)),
    }
    typed = (
        tracks.with_columns(date_exprs)
        .with_columns({"ts": ts, **numbers(numeric_fields)})
        .with_columns({f"{name}_reported": F.isnotnull(name) for name in flagged})
        .with_columns(
            {
                name + suffix: F.col(name)
                for suffix in variants
                if suffix
                for name in numeric_fields
            }
        )
        .drop("report_date", "report_time")
    )
    fill_specs = [
        fill.METHODS[opts.fill](name + suffix)
        for suffix, opts in variants.items()
        for name in numeric_fields
    ]
    accept_conditions = {
        f"accepted{suffix}": f"track_rows >= {opts.min_rows} AND (track_dated OR {opts.keep_undated})"
        for suffix, opts in variants.items()
    }
    track_scans = {"track_rows": group_size(), "track_dated": greatest("dated")}
    track_scans |= {f"first_{name}": first_non_null(name) for name in text_fields}
    filled = (
        fill.fill_gaps(typed, fill_specs, **track_scans)
        .where(" OR ".join(accept_conditions.values()))
        .select(
            "aircraft_id",
            "seq",
            "track_rows",
            F.expr("if(dated OR NOT track_dated, ts, NULL) AS ts"),
            *(spec.column for spec in fill_specs),
            *(
                F.expr(condition).alias(name)
                for name, condition in accept_conditions.items()
            ),
            *(f"{name}_reported" for name in flagged),
            *(
                F.coalesce(name, f"first_{name}", F.lit(UNKNOWN)).alias(name)
                for name in text_fields
            ),
        )
    )
    if not {"lat", "lon"} <= set(fields):
        return filled
    coords_by_suffix = {
        suffix: ecef(F.col(f"lat{suffix}"), F.col(f"lon{suffix}"))
        for suffix in variants
    }
    return filled.with_columns(
        {
            axis + suffix: coords[axis]
            for suffix, coords in coords_by_suffix.items()
            for axis in coords
        }
    )


def number_by_time(tracks: SkewAwareGroups, **extra_scans: Scan) -> SkewAwareGroups:
    """Add a 0-based ``point_index`` ordered by ``ts`` (nulls last, ties in arrival order), plus any extra scans."""
    ordered_tracks = tracks.with_columns({"untimed": F.isnull("ts")}).ordered_by(
        "untimed", "ts", "seq"
    )
    return ordered_tracks.scan(point_index=position(), **extra_scans)


def clean_points(
    reports: DataFrame,
    options: FeatureOptions = STANDARD,
    fields: Sequence[str] = REPORT_FIELDS,
) -> SkewAwareGroups:
    """Return the rows of :func:`build_filled_tracks`, indexed in time order."""
    return number_by_time(build_filled_tracks(reports, options, fields))


def find_rejected_tracks(
    reports: DataFrame, options: FeatureOptions = STANDARD
) -> DataFrame:
    """Return the aircraft rejected during cleaning, with their row counts and rejection reason."""
    return screen_tracks(reports, options).where("reason IS NOT NULL")


def screen_tracks(reports: DataFrame, options: FeatureOptions = STANDARD) -> DataFrame:
    """Return each aircraft's report count before and after deduplication, and its rejection reason or null."""
    track_stats = (
        raw_tracks(reports, ()).map(_count_reports, options.dedup_by_date).rows()
    )
    lacks_required_date = ~(F.col("dated") | options.keep_undated)
    reason = F.when(F.col("n_rows") < options.min_rows, "too_few_rows").when(
        lacks_required_date, "missing_date"
    )
    return track_stats.select(
        "aircraft_id", "n_reports", "n_rows", reason.alias("reason")
    )


def _count_reports(reports: DataFrame, by_date: bool) -> DataFrame:
    deduplicated = reports.groupBy(*dedup_key(by_date)).agg(
        F.count("*").alias("copies"),
        F.min_by(F.isnotnull("report_date"), "seq").alias("dated"),
    )
    return deduplicated.groupBy("aircraft_id").agg(
        F.sum("copies").alias("n_reports"),
        F.count("*").alias("n_rows"),
        F.bool_or("dated").alias("dated"),
    )


def order_by_best_clock(reports: DataFrame) -> DataFrame:
    """Index each deduplicated track by timestamp if it has any, falling back to time of day, then arrival order."""
    report_time = F.col("report_time")
    has_timestamps = F.isnotnull("last_ts")
    has_times = F.isnotnull("last_clock")
    tracks = (
        build_deduplicated_tracks(reports)
        .select(
            "aircraft_id",
            "seq",
            to_timestamp(F.col("report_date"), report_time).alias("ts"),
            to_timestamp(F.lit(DEFAULT_DATE), report_time).alias("clock"),
        )
        .scan(last_ts=greatest("ts"), last_clock=greatest("clock"))
        .select(
            "aircraft_id",
            "seq",
            F.when(has_timestamps, "timestamp")
            .when(has_times, "time_only")
            .otherwise("arrival")
            .alias("order_basis"),
            F.when(has_timestamps, F.col("ts")).otherwise(F.col("clock")).alias("ts"),
        )
    )
    return (
        number_by_time(tracks)
        .rows()
        .select("aircraft_id", "point_index", "seq", "order_basis", "ts")
    )
