"""Methods for filling nulls in the numeric columns of ordered tracks. Non-null values are never changed.

A fill method is a function that takes a column name and returns a :class:`Fill`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackspark.functions.geo import wrap_angle
from trackspark.functions.times import seconds_between
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.scans import (
    Scan,
    first_non_null,
    following,
    gap_endpoints,
    local_position,
    previous,
)


class Fill(NamedTuple):
    """The ``estimate`` that replaces nulls in one ``column``, and the ``scans`` it depends on."""

    column: str
    scans: Mapping[str, Scan]
    estimate: Column


def fill_gaps(
    tracks: SkewAwareGroups, fill_specs: Iterable[Fill], **extra_scans: Scan
) -> SkewAwareGroups:
    """Apply the fills and any extra scans in one pass over the tracks in their current order."""
    fill_specs = list(fill_specs)
    fill_scans = {
        name: scan for spec in fill_specs for name, scan in spec.scans.items()
    }
    fill_exprs = {
        spec.column: F.coalesce(spec.column, spec.estimate) for spec in fill_specs
    }
    return (
        tracks.scan(**fill_scans, **extra_scans)
        .with_columns(fill_exprs)
        .drop(*fill_scans)
    )


def linear(column: str) -> Fill:
    """Interpolate linearly by row position. Leading and trailing nulls take the nearest non-null value."""
    before = f"{column}_before"
    after = f"{column}_after"
    # Halving the values avoids overflow on subtraction without changing rounding. Keep this expression short: all
    # fields are filled in one generated method, which the JVM compiles only if it is at most 8,000 bytes.
    half_slope = (
        f"(0.5D * {after}.value - 0.5D * {before}.value) / ({after}.at - {before}.at)"
    )
    interpolated = (
        f"2D * ({half_slope} * (row_index - {before}.at) + 0.5D * {before}.value)"
    )
    estimate = f"coalesce({interpolated}, {before}.value, {after}.value)"
    gap_start, gap_end = gap_endpoints(column)
    return Fill(
        column,
        {"row_index": local_position(), before: gap_start, after: gap_end},
        F.expr(estimate),
    )


def carry(column: str) -> Fill:
    """Forward-fill with the last non-null value. Leading nulls are backfilled with the first non-null value."""
    scans = {
        f"{column}_before": previous(column),
        f"{column}_first": first_non_null(column),
    }
    return Fill(column, scans, F.coalesce(*scans))


def interpolate_by_time(
    column: str, max_gap_s: float, min_angle: float | None = None
) -> Fill:
    """Interpolate by elapsed ``ts``, but only between non-null values at most ``max_gap_s`` apart.

    If ``min_angle`` is set, values are degrees, interpolated along the shorter arc and wrapped to the range that
    starts at ``min_angle``.
    """
    observation = (
        f"if({column} IS NULL, NULL, named_struct('ts', ts, 'value', {column}))"
    )
    scans = {
        f"{column}_before": previous(observation),
        f"{column}_after": following(observation),
    }
    before, after = scans
    start = F.col(f"{before}.value")
    gap = seconds_between(F.col(f"{before}.ts"), F.col(f"{after}.ts"))
    delta = F.col(f"{after}.value") - start
    fraction = seconds_between(F.col(f"{before}.ts"), F.col("ts")) / gap
    if min_angle is None:
        return Fill(column, scans, F.when(gap <= max_gap_s, start + delta * fraction))
    return Fill(
        column,
        scans,
        F.when(
            gap <= max_gap_s,
            wrap_angle(start + wrap_angle(delta) * fraction, min_angle),
        ),
    )


# Fill methods selectable through ``FeatureOptions.fill``.
METHODS = {"linear": linear, "carry": carry}
