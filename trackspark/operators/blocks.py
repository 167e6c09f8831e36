"""Split ordered points into fixed-size blocks and compute per-block metrics.

A block's row count is bounded by the block size, so per-block windows and aggregations need no skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackspark.functions.geo import angle_between, norm
from trackspark.functions.times import seconds_between
from trackspark.operators.cleaning import (
    build_deduplicated_tracks,
    fill_variants,
    build_filled_tracks,
    number_by_time,
)
from trackspark.operators.groups import SkewAwareGroups
from trackspark.operators.scans import previous
from trackspark.options import STANDARD, FeatureOptions
from trackspark.schema import BLOCK_COLUMNS, BLOCK_KEY, MOTION_FIELDS
from trackspark.scratch import stage_table

MIN_BLOCK_POINTS = 2
PLANAR_AXES = ("x", "y")

# Report fields used to compute features.
FEATURE_FIELDS = (*MOTION_FIELDS, "tail")

# With these options, a duration or distance that can't be computed stays null.
_KEEP_MISSING = FeatureOptions(drop_untimed_blocks=True, skip_missing_positions=False)


def extract_blocks(reports: DataFrame, options: FeatureOptions = STANDARD) -> DataFrame:
    """Transform raw reports into unlabelled feature rows. Non-skewed tracks are shuffled once."""
    return drop_short_blocks(extract_all_blocks(reports, options))


def extract_variant_blocks(
    reports: DataFrame, variants: Sequence[FeatureOptions]
) -> list[DataFrame]:
    """Compute :func:`extract_blocks` for each variant, shuffling, parsing and sorting the reports only once."""
    if (
        len(
            {
                (opts.dedup_by_date, tuple(opts.date_formats), tuple(opts.time_formats))
                for opts in variants
            }
        )
        != 1
    ):
        raise ValueError(
            "variants must agree in dedup_by_date, date_formats and time_formats"
        )
    steps = _compute_variant_steps(reports, variants)
    blocks = stage_table(
        drop_short_blocks(
            steps.map(measure_blocks, _KEEP_MISSING, F.col("size"), ["variant"]).rows()
        )
    )
    return [
        _fill_missing_metrics(
            blocks.where(F.col("variant") == variant_index).drop("variant"), opts
        )
        for variant_index, opts in enumerate(variants)
    ]


def _compute_variant_steps(
    reports: DataFrame, variants: Sequence[FeatureOptions]
) -> SkewAwareGroups:
    """Return :func:`compute_track_steps` rows for all variants, with the ``variant`` index and block ``size``."""
    options_by_suffix = {
        f"_{variant_index}": opts for variant_index, opts in enumerate(variants)
    }
    tracks = build_deduplicated_tracks(
        reports, FEATURE_FIELDS, variants[0].dedup_by_date
    )
    points = fill_variants(
        tracks.without_short(min(opts.min_rows for opts in variants)),
        options_by_suffix,
        FEATURE_FIELDS,
    )
    variant_structs = (
        F.struct(
            F.lit(variant_index).alias("variant"),
            F.lit(opts.sample_size).alias("size"),
            *(
                F.col(name + suffix).alias(name)
                for name in ("accepted", "speed", "turn", "step")
            ),
        )
        for variant_index, (suffix, opts) in enumerate(options_by_suffix.items())
    )
    steps = with_steps(points, list(options_by_suffix))
    return steps.select(
        "aircraft_id", "point_index", "ts", "tail", F.inline(F.array(*variant_structs))
    ).where("accepted")


def extract_all_blocks(
    reports: DataFrame, options: FeatureOptions = STANDARD
) -> DataFrame:
    """Return the blocks of every accepted track with their ``n_points``, including single-point blocks."""
    return compute_track_steps(reports, options).map(measure_blocks, options).rows()


def drop_short_blocks(blocks: DataFrame) -> DataFrame:
    """Drop blocks with too few points to compute a step."""
    return blocks.where(F.col("n_points") >= MIN_BLOCK_POINTS).drop("n_points")


def compute_track_steps(
    reports: DataFrame, options: FeatureOptions = STANDARD
) -> SkewAwareGroups:
    """Return cleaned points with heading change (``turn``) and planar distance (``step``) from the previous point."""
    required_cols = (
        "aircraft_id",
        "seq",
        "track_rows",
        "ts",
        "tail",
        "speed",
        "heading",
        *PLANAR_AXES,
    )
    return with_steps(
        build_filled_tracks(reports, options, FEATURE_FIELDS).select(*required_cols)
    )


def with_steps(
    points: SkewAwareGroups, suffixes: Sequence[str] = ("",)
) -> SkewAwareGroups:
    """Index filled points in time order, and add the ``turn`` and planar ``step`` from the previous point.

    ``suffixes`` lists each variant's column name suffix when the points contain several variants.
    """
    lags, step_exprs = {}, {}
    for suffix in suffixes:
        heading, *axes = (name + suffix for name in ("heading", *PLANAR_AXES))
        lags |= {f"last_{name}": previous(name) for name in (heading, *axes)}
        step_exprs[f"turn{suffix}"] = angle_between(
            F.col(f"last_{heading}"), F.col(heading)
        )
        step_exprs[f"step{suffix}"] = norm(
            F.col(axis) - F.col(f"last_{axis}") for axis in axes
        )
    return number_by_time(points, **lags).with_columns(step_exprs)


def measure_blocks(
    steps: DataFrame,
    options: FeatureOptions = STANDARD,
    size: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate :func:`compute_track_steps` rows into per-block time, speed, heading change and path length.

    ``size`` overrides the fixed block size with a column, and ``keep`` lists additional grouping columns.
    """
    size = F.lit(options.sample_size) if size is None else size
    keys = [*BLOCK_KEY, *keep]
    block_exprs = {
        "sample_index": block_number("point_index", size),
        "is_first": F.col("point_index") % size == 0,
    }
    points = steps.withColumns(block_exprs).withColumn(
        "tail", F.expr("if(is_first, tail, NULL)")
    )
    # Aggregating a string column would force a sort of all points. Grouping by tail allows a hash aggregate
    # instead, which produces two rows per block: one for its first point and one for the remaining points.
    partial_aggs = points.groupBy(*keys, "is_first", "tail").agg(
        F.expr("count(*) AS n_points"),
        F.expr("max_by(ts, point_index) AS last_ts"),
        F.expr("sum(speed) AS speed_sum"),
        F.expr("count(speed) AS n_speeds"),
        F.expr("avg(turn) AS mean_turn"),
        F.expr("sum(step) AS path"),
    )
    blocks = partial_aggs.groupBy(*keys).agg(
        F.expr("sum(n_points) AS n_points"),
        F.expr("max(tail) AS tail"),
        F.expr("max(last_ts) FILTER (WHERE is_first) AS entry_time"),
        F.expr("max(last_ts) FILTER (WHERE NOT is_first) AS exit_time"),
        F.expr("zeroifnull(try_divide(sum(speed_sum), sum(n_speeds))) AS mean_speed"),
        F.expr(
            "zeroifnull(max(mean_turn) FILTER (WHERE NOT is_first)) AS mean_changeofheading"
        ),
        F.expr("max(path) FILTER (WHERE NOT is_first) AS path"),
    )
    # A filled track has coordinates at all of its points or at none, so path is null exactly when one is missing.
    metrics = {
        "duration": seconds_between(F.col("entry_time"), F.col("exit_time")),
        "distance": F.col("path"),
    }
    return _fill_missing_metrics(blocks.withColumns(metrics), options).select(
        *BLOCK_COLUMNS, *keep, "n_points"
    )


def _fill_missing_metrics(blocks: DataFrame, options: FeatureOptions) -> DataFrame:
    """Replace null durations and distances with 0 where the options require it."""
    zero_fill = {
        "duration": not options.drop_untimed_blocks,
        "distance": options.skip_missing_positions,
    }
    return blocks.withColumns(
        {
            name: F.zeroifnull(name)
            for name, should_fill in zero_fill.items()
            if should_fill
        }
    )


def block_number(index_col: str, size: int | Column) -> Column:
    """Return the block number for a 0-based row index."""
    return F.call_function("div", F.col(index_col), F.lit(size))


def assign_blocks(tracks: SkewAwareGroups, sample_size: int) -> SkewAwareGroups:
    """Order filled tracks by time, and add each point's ``point_index`` and the ``sample_index`` of its block."""
    return number_by_time(tracks).with_columns(
        {"sample_index": block_number("point_index", sample_size)}
    )


def summarise_blocks(
    points: SkewAwareGroups, keys: tuple[str, ...] = BLOCK_KEY, **agg_exprs: Column
) -> DataFrame:
    """Return one row per block of at least two points, with ``n_points`` and the given aggregates."""
    return points.aggregate(keys, n_points=F.count("*"), **agg_exprs).where(
        F.col("n_points") >= MIN_BLOCK_POINTS
    )


def preceding_rows_window(
    keys: Sequence[str] = BLOCK_KEY, order: str = "point_index"
) -> WindowSpec:
    """Return a window over the rows of a block that precede the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def turn_from_last_heading(earlier: WindowSpec) -> Column:
    """Return the smallest angle between this row's heading and the last non-null one in the ``earlier`` window."""
    return angle_between(
        F.last("heading", ignorenulls=True).over(earlier), F.col("heading")
    )


def distance_from_last_position(
    earlier: WindowSpec, axes: Sequence[str] = PLANAR_AXES
) -> Column:
    """Return the Euclidean distance to this row's position from the last non-null one in the ``earlier`` window."""
    return norm(
        F.col(axis) - F.last(axis, ignorenulls=True).over(earlier) for axis in axes
    )
