"""Segmentation of flights into climb, level and descent phases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.times import microseconds_between, seconds_interval
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.legs import build_leg_fixes
from trackspark.operators.scans import following, previous, running_sum
from trackspark.schema import LEG_KEY

SPAN_HALF_WIDTH_S = 30
MAX_LEVEL_RATE_FT_MIN = 300

# Markers with the same timestamp sort in this order, which makes both span boundaries inclusive.
_SPAN_START, _FIX, _SPAN_END = -1, 0, 1
_MICROSECONDS_PER_MINUTE = 60_000_000


def find_phases(
    reports: DataFrame,
    reach_s: int = SPAN_HALF_WIDTH_S,
    max_level_rate: float = MAX_LEVEL_RATE_FT_MIN,
) -> DataFrame:
    """Return one row per run of a leg's consecutive fixes in the same phase. Fixes with no altitude are ignored.

    A fix's span contains the leg's fixes within ``reach_s`` seconds of it, and its vertical rate is measured from the
    first of them to the last. The phase is ``climb`` or ``descent`` if the absolute rate exceeds ``max_level_rate``
    feet per minute, ``unknown`` if the span contains no other fix, and ``level`` otherwise.
    """
    fixes = build_leg_fixes(reports, ("altitude", "speed")).where(
        "altitude IS NOT NULL"
    )
    runs = (
        _with_span_endpoints(fixes, reach_s)
        .select(
            *LEG_KEY,
            "ts",
            "altitude",
            "speed",
            _classify_phase(max_level_rate).alias("phase"),
        )
        .ordered_by("ts")
        .sharing_slices()
        .scan(last_phase=previous("phase"))
        .with_columns({"changed": F.expr("if(phase != last_phase, 1, 0)")})
        .scan(phase_index=running_sum("changed"))
    )
    return runs.aggregate(
        (*LEG_KEY, "phase_index", "phase"),
        start_time=F.min("ts"),
        end_time=F.max("ts"),
        n_fixes=F.count("*"),
        start_altitude=F.min_by("altitude", "ts"),
        end_altitude=F.max_by("altitude", "ts"),
        mean_speed=F.avg("speed"),
    )


def _with_span_endpoints(fixes: SkewAwareGroups, reach_s: int) -> SkewAwareGroups:
    """Add ``first_ts``, ``first_altitude``, ``last_ts`` and ``last_altitude`` of each fix's span.

    Each fix emits a marker row at both span boundaries. In time order, each marker takes the nearest fix in the span.
    Unlike a range frame, this runs in linear time regardless of fix density, and works across slices of a skewed leg.
    """
    ts, marker = F.col("ts"), F.col("mark")
    fix_values = {
        name: f"if(mark = {_FIX}, {name}, NULL)" for name in ("ts", "altitude")
    }
    start_scans = {
        f"first_{name}": following(value) for name, value in fix_values.items()
    }
    end_scans = {f"last_{name}": previous(value) for name, value in fix_values.items()}
    marker_columns = {
        _FIX: ("altitude", "speed"),
        _SPAN_START: start_scans,
        _SPAN_END: end_scans,
    }
    aggregates = [
        F.max(F.when(marker == kind, F.col(name))).alias(name)
        for kind in marker_columns
        for name in marker_columns[kind]
    ]
    return (
        fixes.select(*LEG_KEY, "ts", "altitude", "speed")
        .copied_for("mark", list(marker_columns))
        .with_columns({"marked_ts": ts + seconds_interval(marker * reach_s)})
        .ordered_by("marked_ts", "mark")
        .scan(**start_scans, **end_scans)
        .merge_copies(len(marker_columns), [*LEG_KEY, "ts"], *aggregates)
    )


def _classify_phase(max_level_rate: float) -> Column:
    # Cross-multiply instead of dividing, so whole-foot changes exactly at the threshold compare as equal to it.
    elapsed_us = microseconds_between(F.col("first_ts"), F.col("last_ts"))
    scaled_gain = (
        F.col("last_altitude") - F.col("first_altitude")
    ) * _MICROSECONDS_PER_MINUTE
    threshold = elapsed_us * float(max_level_rate)
    return (
        F.when(elapsed_us == 0, "unknown")
        .when(scaled_gain > threshold, "climb")
        .when(scaled_gain < -threshold, "descent")
        .otherwise("level")
    )
