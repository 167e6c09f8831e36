"""Skew-aware ordered operations per key that stay distributed when one key holds much of the data.

``Window.partitionBy(key)`` sends an entire group to one task, and adaptive query execution (AQE) cannot split it.
:class:`SkewAwareGroups` counts the rows per group first and then processes them in two branches:

* Regular groups are shuffled once by key. All later windows and aggregates on that key reuse the shuffle.
* Hot groups are range-partitioned into slices by the sort order. Windows run per slice, and one summary row per slice
  propagates counts and adjacent values across slice boundaries (see :mod:`trackspark.operators.scans`). Consecutive
  scans with the same ordering can share the slices, which are then shuffled and staged only once.

Both branches give the same results, and the hot branch is omitted from the plan when no group is hot. The row counts
also determine the partition count of each branch, so per-task memory doesn't grow with the table. If hash
partitioning would overload a partition with regular groups, the largest of them are treated as hot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackspark.operators.cuts import MAX_SLICES, RangeBoundaries
from trackspark.operators.rows import keep_first
from trackspark.operators.scans import ROW, ROWS_BEFORE, Scan
from trackspark.scratch import checkpoint, stage_bucketed_table, stage_table
from trackspark.session import default_task_count, rows_per_task, task_count_for_rows

# A group is hot when its row count exceeds this setting. If unset, the threshold is the smaller of the table's rows
# per core and the target rows per task, with NEVER_HOT_ROWS as a lower bound.
HOT_ROWS_SETTING = "spark.trackspark.hotGroupRows"
NEVER_HOT_ROWS = 100_000

# If a group averages more text bytes per row than this, its size is its total text bytes divided by this value.
ROW_TEXT_BYTES = 256

# Below this many hot groups, they are selected with a pushed-down IN filter. Otherwise a semi join is used.
MAX_NAMED_GROUPS = 1_000

# Slice summaries are broadcast if their size, measured as strings, is at most this many bytes.
MAX_BROADCAST_BYTES = 16 * 2**20

_SLICES_PER_TASK = 16

# Hash partitioning is balanced when groups are small enough for this many to fit in one task.
_EVEN_GROUPS_PER_TASK = 32

_SLICE, _IS_LAST = "_slice", "_is_last"


@dataclass(frozen=True)
class SkewAwareGroups:
    """A table grouped by non-null ``keys`` and split into regular groups (``whole``) and hot groups (``hot``).

    ``n_found`` is the group count from :meth:`of`. It is exact for a single string key; other keys are counted by hash.
    ``in_slices`` is ``hot`` with its slice ID column, set while the next scan can reuse the staged partitioning.
    ``fixed_keys`` are the keys known to be constant across all hot rows.
    ``hot_weight`` is the memory footprint of a hot row relative to a typical row.
    """

    keys: tuple[str, ...]
    whole: DataFrame
    hot: DataFrame | None = None
    n_hot_rows: int = 0
    order: tuple[str, ...] = ()
    cuts: RangeBoundaries | None = None
    n_found: int | None = None
    shares_slices: bool = False
    in_slices: DataFrame | None = None
    fixed_keys: tuple[str, ...] = ()
    hot_weight: float = 1

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        *keys: str,
        counted: DataFrame | None = None,
        shuffle: Callable[[DataFrame, int, Sequence[str]], DataFrame] | None = None,
        text_bytes: Column | None = None,
    ) -> SkewAwareGroups:
        """Group ``rows`` by ``keys``. The input is read up to three times, so it should be a table or a checkpoint.

        ``counted`` is a table with the same keys that is cheaper to count. ``shuffle`` replaces hash partitioning for
        the regular groups and receives their rows, row count and keys. ``text_bytes`` is an aggregate expression for
        a group's total text size, used to assign fewer rows per task when rows are wide.
        """
        is_single_string_key = len(keys) == 1 and dict(rows.dtypes)[keys[0]] == "string"
        group_id = F.col(keys[0]) if is_single_string_key else F.xxhash64(*keys)
        size = (
            F.count("*")
            if text_bytes is None
            else F.greatest(F.count("*"), F.ceil(text_bytes / ROW_TEXT_BYTES))
        )
        agg_exprs = (
            size.alias("count"),
            F.count("*").alias("_rows"),
            F.min(F.hash(*keys)).alias("_hash"),
        )
        sizes = (
            (rows if counted is None else counted)
            .groupBy(group_id.alias("_label"))
            .agg(*agg_exprs)
        )
        hot_sizes, threshold, n_rows, n_groups, max_regular_size = (
            _collect_hot_group_stats(sizes)
        )
        hot_groups, regular_groups = sizes.where(
            F.col("count") > threshold
        ), sizes.where(F.col("count") <= threshold)
        n_regular_rows = n_rows - sum(
            group_size for group_size, _ in hot_sizes.values()
        )
        if len(hot_sizes) >= MAX_NAMED_GROUPS:
            n_regular_rows, max_regular_size = (
                n or 0
                for n in regular_groups.agg(F.sum("count"), F.max("count")).first()
            )
        capacity = 2 * max(threshold, rows_per_task(rows.sparkSession))
        if shuffle is None and capacity < min(
            n_regular_rows, _EVEN_GROUPS_PER_TASK * max_regular_size
        ):
            hot_groups = hot_groups.union(
                _find_overflow_groups(regular_groups, n_regular_rows, capacity)
            )
            hot_sizes = {
                label: (group_size, n)
                for label, group_size, n, _ in hot_groups.dropna().take(
                    MAX_NAMED_GROUPS
                )
            }
        if not hot_sizes:
            return cls(
                keys,
                (shuffle or _repartition_bounded)(rows, n_regular_rows, keys),
                n_found=n_groups,
            )
        if len(hot_sizes) >= MAX_NAMED_GROUPS:
            hot_groups = stage_table(hot_groups)
            hot_ids = hot_groups.select("_label")
            regular, hot = (
                rows.join(hot_ids, group_id == F.col("_label"), how)
                for how in ("left_anti", "left_semi")
            )
            hot_size, n_hot_rows = (
                hot_groups.dropna().agg(F.sum("count"), F.sum("_rows")).first()
            )
        else:
            is_hot = group_id.isin(list(hot_sizes))
            regular = rows.where(~is_hot | group_id.isNull())
            hot = rows.where(is_hot)
            hot_size, n_hot_rows = map(sum, zip(*hot_sizes.values(), strict=True))
        weight = hot_size / n_hot_rows
        fixed_keys = keys if len(hot_sizes) == 1 else ()
        regular = (shuffle or _repartition_bounded)(regular, n_regular_rows, keys)
        hot = _stage_in_bounded_files(hot, n_rows, weight)
        return cls(
            keys,
            regular,
            hot,
            n_hot_rows,
            n_found=n_groups,
            fixed_keys=fixed_keys,
            hot_weight=weight,
        )

    @property
    def hot_size(self) -> int:
        """The hot row count, weighted by memory footprint relative to a typical row."""
        return math.ceil(self.n_hot_rows * self.hot_weight)

    def map(self, step: Callable[..., DataFrame], *args, **kwargs) -> SkewAwareGroups:
        """Apply ``step`` to both branches. It must be row-wise, pre-aggregate, or work on subsets of bounded size."""
        hot = None if self.hot is None else step(self.hot, *args, **kwargs)
        return replace(
            self, whole=step(self.whole, *args, **kwargs), hot=hot, in_slices=None
        )

    def where(self, condition: Column | str) -> SkewAwareGroups:
        return self._map_in_place(lambda rows: rows.where(condition))

    def select(self, *columns: Column | str) -> SkewAwareGroups:
        return self.map(lambda rows: rows.select(*columns))

    def with_columns(self, columns: Mapping[str, Column]) -> SkewAwareGroups:
        apply = (
            self._map_in_place
            if columns.keys().isdisjoint((*self.keys, *self.order))
            else self.map
        )
        return apply(lambda rows: rows.withColumns(dict(columns)))

    def drop(self, *names: str) -> SkewAwareGroups:
        return self._map_in_place(lambda rows: rows.drop(*names))

    def copied_for(self, name: str, values: Sequence[object]) -> SkewAwareGroups:
        """Replicate each row by exploding ``values`` into column ``name``. Downstream task counts scale to match."""
        exploded = self.map(
            lambda rows: rows.withColumn(name, F.explode(F.lit(list(values))))
        )
        return replace(exploded, n_hot_rows=self.n_hot_rows * len(values))

    def merge_copies(
        self, n_copies: int, by: Sequence[str], *agg_exprs: Column
    ) -> SkewAwareGroups:
        """Undo :meth:`copied_for` by aggregating the ``n_copies`` rows per value of ``by``, which includes the keys.

        The aggregation needs a hash table entry per output row, so hot rows are first shuffled into bounded partitions.
        """
        hot = (
            None
            if self.hot is None
            else _repartition_bounded(self.hot, self.hot_size, by)
        )
        repartitioned = replace(self, hot=hot, n_hot_rows=self.n_hot_rows // n_copies)
        return repartitioned.map(lambda rows: rows.groupBy(*by).agg(*agg_exprs))

    def without_short(self, min_rows: int) -> SkewAwareGroups:
        """Drop regular groups smaller than ``min_rows`` to reduce downstream work. Hot groups are always kept."""
        with_size = self.whole.withColumn(
            "_size", F.count("*").over(Window.partitionBy(*self.keys))
        )
        return replace(
            self, whole=with_size.where(F.col("_size") >= min_rows).drop("_size")
        )

    def keep_first(self, by: Sequence[str], *order: str) -> SkewAwareGroups:
        """Deduplicate on ``by``, which must include the keys, keeping the first row by ``order``.

        Regular groups compare each row with the previous one, which is cheaper than a window partition per value.
        """
        extra_keys = [name for name in by if name not in self.keys]
        window = _build_window_clause(self.keys, [*extra_keys, *order])
        has_previous = f"lag(true, 1, false) OVER ({window})"
        is_duplicate = " AND ".join(
            [
                has_previous,
                *(f"{name} <=> lag({name}) OVER ({window})" for name in extra_keys),
            ]
        )
        regular = (
            self.whole.selectExpr("*", f"{is_duplicate} AS _repeats")
            .where("NOT _repeats")
            .drop("_repeats")
        )
        hot = (
            None
            if self.hot is None
            else _deduplicate_bounded(self.hot, self.hot_size, by, order)
        )
        return replace(self, whole=regular, hot=hot, in_slices=None)

    def ordered_by(self, *order: str) -> SkewAwareGroups:
        """Set the ascending sort order for later scans. It must have no ties within a group when a scan runs.

        This samples the hot rows, so it is best called before a step that shuffles them. Range boundaries lead with
        the group keys: sharing boundaries across groups would produce a summary for every group in every slice.
        """
        if self.hot is None:
            return replace(self, order=order)
        spark = self.hot.sparkSession
        n_slices = _SLICES_PER_TASK * max(
            default_task_count(spark), task_count_for_rows(spark, self.hot_size)
        )
        leading_keys = [key for key in self.keys if key not in self.fixed_keys]
        boundaries = RangeBoundaries.of(
            self.hot,
            list(dict.fromkeys([*leading_keys, *order])),
            self.n_hot_rows,
            n_slices,
        )
        return replace(
            self, order=order, cuts=boundaries, shares_slices=False, in_slices=None
        )

    def sharing_slices(self) -> SkewAwareGroups:
        """Reuse slices across scans in the current order, so only the first scan shuffles and stages the hot rows.

        Reuse requires that only filters and column changes are applied between scans.
        """
        return replace(self, shares_slices=True)

    def within(self, *extra_keys: str) -> SkewAwareGroups:
        """Add ``extra_keys`` to the partition keys of later scans, keeping the sort order."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def scan(self, **scans: Scan) -> SkewAwareGroups:
        """Add one column per keyword, computed over each group in the current order."""
        if not self.order:
            raise ValueError("call ordered_by() before scan()")
        regular = _apply_window_scans(
            self.whole, _build_window_clause(self.keys, self.order), scans
        ).drop(ROW)
        if self.hot is None:
            return replace(self, whole=regular)
        scanned = self._carry_over_cuts(self._scan_slices(scans), scans)
        return replace(
            self,
            whole=regular,
            hot=scanned.drop(_SLICE),
            in_slices=scanned if self.shares_slices else None,
        )

    def aggregate(self, by: Sequence[str], **aggregations: Column) -> DataFrame:
        """Aggregate to one row per value of ``by``. Include the keys to avoid reshuffling the regular groups."""
        agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
        return self.map(lambda rows: rows.groupBy(*by).agg(*agg_exprs)).rows()

    def rows(self) -> DataFrame:
        """Return the union of the regular and hot rows."""
        return self.whole if self.hot is None else self.whole.unionByName(self.hot)

    def _map_in_place(self, step: Callable[[DataFrame], DataFrame]) -> SkewAwareGroups:
        if self.in_slices is None:
            return self.map(step)
        sliced = step(self.in_slices)
        return replace(
            self, whole=step(self.whole), hot=sliced.drop(_SLICE), in_slices=sliced
        )

    def _scan_slices(self, scans: Mapping[str, Scan]) -> DataFrame:
        slice_key = [_SLICE, *self.keys]
        slice_window = _build_window_clause(slice_key, self.order)
        scans = {**scans, _IS_LAST: Scan("lead(false, 1, true) OVER ({window})")}
        if self.in_slices is not None:
            return _apply_window_scans(self.in_slices, slice_window, scans)
        sliced = self.cuts.add_number(self.hot, _SLICE)
        if not self.shares_slices:
            return stage_table(
                _apply_window_scans(
                    _repartition_slices(sliced, self.hot_size, slice_key),
                    slice_window,
                    scans,
                )
            )
        spark = self.hot.sparkSession
        target_tasks = max(
            self.hot_size // NEVER_HOT_ROWS, spark.sparkContext.defaultParallelism
        )
        n_buckets = min(
            max(
                min(target_tasks, default_task_count(spark)),
                task_count_for_rows(spark, self.hot_size),
            ),
            MAX_SLICES,
        )
        scanned = _apply_window_scans(
            sliced.repartition(n_buckets, *slice_key), slice_window, scans
        )
        return stage_bucketed_table(scanned, n_buckets, slice_key)

    def _carry_over_cuts(self, rows: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        slice_key = [_SLICE, *self.keys]
        group_window = _build_window_clause(self.keys, [_SLICE])
        summaries = (
            rows.where(f"{ROW} = 0 OR {_IS_LAST}")
            .groupBy(*slice_key)
            .agg(
                F.expr(f"max({ROW}) + 1 AS _n_rows"),
                *(
                    F.expr(f"{scan.summary.format(own=name)} AS {name}")
                    for name, scan in scans.items()
                ),
            )
            .selectExpr(
                "*", f"sum(_n_rows) OVER ({group_window}) - _n_rows AS {ROWS_BEFORE}"
            )
        )
        carry_cols = {name: f"_received_{name}" for name in scans}
        carry_exprs = (
            f"{scans[name].across.format(summary=name, window=group_window)} AS {carry_cols[name]}"
            for name in scans
        )
        # Stage the summaries so their size is known and can be checked before broadcasting.
        carry_values = stage_table(
            summaries.selectExpr(*slice_key, ROWS_BEFORE, *carry_exprs)
        )
        merged_cols = {
            name: F.expr(scan.merge.format(own=name, received=carry_cols[name]))
            for name, scan in scans.items()
        }
        temp_cols = (_IS_LAST, ROW, ROWS_BEFORE, *carry_cols.values())
        return (
            _join_summaries(rows, self.hot_size, carry_values, slice_key)
            .withColumns(merged_cols)
            .drop(*temp_cols)
        )


def scan_table(rows: DataFrame, *order: str, **scans: Scan) -> DataFrame:
    """Run scans over an entire table in the given order, splitting it into slices if it is large."""
    single_group = SkewAwareGroups.of(
        checkpoint(rows.withColumn("_table", F.lit(0))), "_table"
    )
    return single_group.ordered_by(*order).scan(**scans).rows().drop("_table")


def _stage_in_bounded_files(rows: DataFrame, n_rows: int, weight: float) -> DataFrame:
    """Stage up to ``n_rows`` rows in task-sized files, so reads are parallel even if the source was a single file."""
    max_rows = rows_per_task(rows.sparkSession)
    return (
        stage_table(rows)
        if n_rows <= max_rows
        else stage_table(rows, maxRecordsPerFile=math.ceil(max_rows / weight))
    )


def _repartition_bounded(
    rows: DataFrame, n_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from ``n_rows`` to bound partition size.

    AQE would size partitions by compressed bytes, which greatly underestimates the memory a row needs in each
    downstream sort.
    """
    n_partitions = _get_partition_count(rows.sparkSession, n_rows)
    return (
        rows.repartition(*keys)
        if n_partitions == 1
        else rows.repartition(n_partitions, *keys)
    )


def _get_partition_count(spark: SparkSession, n_rows: int) -> int:
    n_tasks = task_count_for_rows(spark, n_rows)
    return 1 if n_tasks == 1 else max(n_tasks, spark.sparkContext.defaultParallelism)


def _find_overflow_groups(sizes: DataFrame, n_rows: int, capacity: float) -> DataFrame:
    """Return the groups that overflow a :func:`_repartition_bounded` partition limited to ``capacity`` rows.

    Partitions are filled smallest group first. As the partition count grows, more large groups hash to the fullest one.
    """
    partition_id = F.pmod(
        "_hash", F.lit(_get_partition_count(sizes.sparkSession, n_rows))
    )
    cumulative_size = F.sum("count").over(
        Window.partitionBy(partition_id).orderBy("count", "_label")
    )
    return (
        sizes.withColumn("_taken", cumulative_size)
        .where(F.col("_taken") > capacity)
        .drop("_taken")
    )


def _repartition_slices(
    rows: DataFrame, n_rows: int, slice_key: Sequence[str]
) -> DataFrame:
    """Repartition like :func:`_repartition_bounded`, but assign slices to partitions round-robin.

    With hash partitioning, the largest partition would grow with the partition count.
    """
    spark = rows.sparkSession
    if (n_tasks := task_count_for_rows(spark, n_rows)) == 1:
        return rows.repartition(*slice_key)
    return rows.repartitionById(
        max(n_tasks, spark.sparkContext.defaultParallelism), F.col(_SLICE)
    )


def _join_summaries(
    rows: DataFrame, n_rows: int, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its slice summary while keeping partition size bounded.

    By default, Spark would sort all rows in a fixed number of tasks once the summaries exceed its broadcast threshold.
    """
    if task_count_for_rows(rows.sparkSession, n_rows) == 1:
        return rows.join(summaries, keys, "left")
    (n_bytes,) = summaries.selectExpr(
        "zeroifnull(sum(octet_length(string(struct(*)))))"
    ).first()
    if n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(summaries), keys, "left")
    return _repartition_bounded(rows, n_rows, keys).join(
        summaries.hint("shuffle_hash"), keys, "left"
    )


def _deduplicate_bounded(
    rows: DataFrame, n_rows: int, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Run :func:`keep_first` on bounded partitions instead of sorting a full core's share of the rows in each task.

    Duplicates are first salted across all tasks, so at most one row per key and salt reaches the final pass.
    """
    spark = rows.sparkSession
    if (
        n_tasks := task_count_for_rows(spark, n_rows)
    ) <= spark.sparkContext.defaultParallelism:
        return keep_first(rows, by, *order)
    salted = rows.withColumn("_lot", F.pmod(F.xxhash64(*order), F.lit(n_tasks)))
    salted_key = [*by, "_lot"]
    candidates = keep_first(
        _repartition_bounded(salted, n_rows, salted_key), salted_key, *order
    ).drop("_lot")
    return keep_first(_repartition_bounded(candidates, n_rows, by), by, *order)


def _collect_hot_group_stats(
    sizes: DataFrame,
) -> tuple[dict[object, tuple[int, int]], float, int, int, int]:
    """Collect hot group sizes by label, the hot threshold, row and group counts, and the largest regular group size.

    Runs in a single pass. Sizes are weighted by row width, so each hot group maps to ``(size, actual row count)``.
    If ``MAX_NAMED_GROUPS`` hot groups are returned, there may be more, and the largest regular group size is unknown.
    """
    spark = sizes.sparkSession
    large_label = F.when(
        F.col("count") > _get_hot_threshold(spark, 0), F.col("_label")
    ).alias("_large")
    # Two rollup rows have a null label: the subtotal of all small groups, and the grand total, which sorts first.
    agg_exprs = (
        F.sum("count").alias("n"),
        F.count("*").alias("g"),
        F.sum("_rows"),
        F.max("count").alias("most"),
    )
    totals = (
        sizes.select(large_label, "count", "_rows").rollup("_large").agg(*agg_exprs)
    )
    top_rows = totals.orderBy(F.desc("n")).take(MAX_NAMED_GROUPS + 2)
    _, n_rows, n_groups, *_ = top_rows[0] if top_rows else (None, 0, 0)
    threshold = _get_hot_threshold(spark, n_rows or 0)
    hot_sizes = {
        label: (size, n)
        for label, size, _, n, _ in top_rows
        if label is not None and size > threshold
    }
    max_regular_size = max(
        (row.most for row in top_rows if row.most and row.most <= threshold), default=0
    )
    return hot_sizes, threshold, n_rows or 0, n_groups, max_regular_size


def _get_hot_threshold(spark: SparkSession, n_rows: int) -> float:
    if configured := spark.conf.get(HOT_ROWS_SETTING, None):
        return int(configured)
    return max(
        min(n_rows / spark.sparkContext.defaultParallelism, rows_per_task(spark)),
        NEVER_HOT_ROWS,
    )


def _build_window_clause(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _apply_window_scans(
    rows: DataFrame, window: str, scans: Mapping[str, Scan]
) -> DataFrame:
    numbered = rows.selectExpr(
        "*", f"bigint(row_number() OVER ({window})) - 1 AS {ROW}"
    )
    return numbered.selectExpr(
        "*",
        *(
            f"{scan.within.format(window=window)} AS {name}"
            for name, scan in scans.items()
        ),
    )
